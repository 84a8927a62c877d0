"""Additive incident totals and the published measures derived from them.

Totals can be partially aggregated before a shuffle, rolled up to a coarser grain, and corrected
by adding negative amounts. Means and rates are computed only in the final step, from integers.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from beatwatch.functions.columns import reused
from beatwatch.functions.ratios import ratio, rounded_ratio, to_wide_decimal
from beatwatch.functions.risk import score_to_points, risk_points
from beatwatch.operators.features import PLACE_COLUMNS
from beatwatch.rules import DEFAULT_RULES, POINTS_PER_RISK_UNIT, RiskRules

# Maps each total to the incident column it sums.
_SUM_COLUMNS = {
    "severity_total": "severity_score",
    "severe_count": "high_severity_target",
    "night_count": "high_risk_time",
    "arrest_count": "arrest_flag",
    "domestic_count": "domestic_flag",
    "latitude_total": "latitude",
    "longitude_total": "longitude",
}
_TOTAL_COLUMNS = ("crime_count", "risk_points", *_SUM_COLUMNS)


class _Mean(NamedTuple):
    """A total divided by the incident count. Means of integers are rounded exactly."""

    total: str
    digits: int
    unit: int = 1
    whole: bool = True


_MEANS = {
    "avg_severity": _Mean("severity_total", 2),
    "avg_risk_score": _Mean("risk_points", 3, unit=POINTS_PER_RISK_UNIT),
    "high_severity_rate": _Mean("severe_count", 3),
    "night_rate": _Mean("night_count", 3),
    "arrest_rate": _Mean("arrest_count", 3),
    "avg_arrest_rate": _Mean("arrest_count", 3),
    "avg_domestic_rate": _Mean("domestic_count", 3),
    "center_latitude": _Mean("latitude_total", 6, whole=False),
    "center_longitude": _Mean("longitude_total", 6, whole=False),
}


def measures(*names: str) -> list[Column]:
    """Return the named measures as expressions over a table of totals."""
    return [_measure(name) for name in names]


def required_totals(names: Iterable[str]) -> list[str]:
    """Return the total columns needed to compute the named measures."""
    return ["crime_count", *sorted({_MEANS[name].total for name in names})]


def total_aggregates(df: DataFrame, weight: str | None = None) -> list[Column]:
    """Return an aggregate for each total whose source column exists. Spark prunes unused ones.

    If ``weight`` is given, each row is weighted by that column; -1 retracts a row.
    """
    weight_sql = f" * {weight}" if weight else ""
    aggregates = [expr(f"sum({weight})" if weight else "count(1)").alias("crime_count")]
    aggregates += [
        expr(f"sum({source}{weight_sql}) AS {name}")
        for name, source in _SUM_COLUMNS.items()
        if source in df.columns
    ]
    if "risk_score" in df.columns:
        points = score_to_points(expr(f"risk_score{weight_sql}"))
        aggregates.append(F.sum(to_wide_decimal(points)).alias("risk_points"))
    return aggregates


def rollup_aggregates(totals: DataFrame) -> list[Column]:
    """Return aggregates that roll a table of totals up to a coarser grain."""
    return [
        expr(f"sum({name}) AS {name}")
        for name in totals.columns
        if name in _TOTAL_COLUMNS
    ]


def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*total_aggregates(df))


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(*rollup_aggregates(totals))


def aggregate_risk_totals(
    incidents: DataFrame,
    *keys: str,
    within: Sequence[str] = (),
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute group totals, including risk, in one scan without scoring individual incidents.

    Incidents in the same district and area share their frequencies, so these are computed after
    aggregation. ``within`` lists the keys that partition the frequency counts.
    """
    place_totals = aggregate_totals(incidents, *dict.fromkeys((*keys, *PLACE_COLUMNS)))
    return roll_up(with_risk_points(place_totals, within, rules), *keys)


def with_risk_points(
    place_totals: DataFrame,
    within: Sequence[str] = (),
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``risk_points`` to totals grouped by at least district and area.

    Each window partition holds one row per combination of codes, regardless of incident volume.
    """

    def frequency(place_col: str) -> Column:
        total = F.sum("crime_count").over(Window.partitionBy(*within, place_col))
        return when(col(place_col).isNotNull(), total).otherwise(0)

    # Apply the district window last so that a downstream groupBy on district needs no shuffle.
    with_counts = place_totals.withColumn("_in_area", frequency("community_area"))
    with_counts = with_counts.withColumn("_in_district", frequency("district"))
    frequency_total = to_wide_decimal("crime_count") * (
        col("_in_area") + col("_in_district")
    )
    points = risk_points(
        to_wide_decimal("severity_total"),
        to_wide_decimal("night_count"),
        frequency_total,
        rules,
    )
    return with_counts.withColumn("risk_points", points).drop(
        "_in_area", "_in_district"
    )


@reused
def _measure(name: str) -> Column:
    mean, count = _MEANS[name], col("crime_count")
    if mean.whole:
        return rounded_ratio(mean.total, count * mean.unit, mean.digits).alias(name)
    return F.round(ratio(mean.total, count), mean.digits).alias(name)
