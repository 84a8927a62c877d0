"""Normalize and compare incident data from cities with different source schemas."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    date_from_unix_date,
    expr,
    lit,
    percentile,
    try_element_at,
    try_to_timestamp,
    unix_micros,
)

from beatwatch import schemas
from beatwatch.functions.columns import evaluate_once
from beatwatch.functions.ratios import rounded_ratio
from beatwatch.functions.risk import risk_points
from beatwatch.functions.timestamps import day_number, parse_time
from beatwatch.operators.cleaning import clean
from beatwatch.operators.features import PLACE_COLUMNS, with_flags
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.totals import (
    measures,
    total_aggregates,
    rollup_aggregates,
    with_risk_points,
)
from beatwatch.operators.values import reindex_by_names
from beatwatch.rules import DEFAULT_RULES, POINTS_PER_RISK_UNIT, RiskRules

_REQUIRED_COLUMNS = ("date", "primary_type", "latitude", "longitude")


@dataclass(frozen=True)
class CityExtract:
    """One city's incidents and the mapping from its source schema to the raw schema.

    Attributes:
        columns: Maps raw column names to source column names where they differ. Missing columns
            become null, but date, offence and coordinates are required.
        date_pattern: Spark datetime pattern for date strings in a non-standard format.
        true_words: Flag values that are treated as true.
        offences: Maps the city's offence names to standard names where they differ.
        lenient_dates: Whether to also accept looser variants of the standard date format.
    """

    city: str
    rows: DataFrame
    columns: Mapping[str, str] = field(default_factory=dict)
    date_pattern: str | None = None
    true_words: tuple[str, ...] = DEFAULT_RULES.true_words
    offences: Mapping[str, str] = field(default_factory=dict)
    lenient_dates: bool = False

    def to_raw(self, *extra_cols: Column) -> DataFrame:
        """Convert to the typed raw schema, prepending ``city`` and appending ``extra_cols``."""
        required_cols = [self.columns.get(name, name) for name in _REQUIRED_COLUMNS]
        schemas.require_columns(
            self.rows,
            dict.fromkeys([*required_cols, *self.columns.values()]),
            self.city,
        )
        normalized_cols = {
            "date": self._date(),
            "primary_type": self._offence(),
            "arrest": self._column("arrest").cast("string").isin(*self.true_words),
            "domestic": self._column("domestic").cast("string").isin(*self.true_words),
        }
        raw_cols = {
            f.name: normalized_cols.get(f.name, self._column(f.name)).try_cast(
                f.dataType
            )
            for f in schemas.TYPED_RAW
        }
        raw_cols["date"] = evaluate_once(raw_cols["date"])
        aliased_cols = (col.alias(name) for name, col in raw_cols.items())
        return self.rows.select(
            lit(self.city).alias("city"), *aliased_cols, *extra_cols
        )

    def _column(self, name: str) -> Column:
        source_name = self.columns.get(name, name)
        return (
            F.col(f"`{source_name}`") if source_name in self.rows.columns else lit(None)
        )

    def _date(self) -> Column:
        date = self._column("date")
        if self.date_pattern:
            # TIMESTAMP_NTZ has no parser that returns null on bad input, so parse as UTC instead.
            utc_string = concat(date, lit(" Z"))
            utc_timestamp = try_to_timestamp(utc_string, lit(f"{self.date_pattern} X"))
            epoch = lit("1970-01-01").cast("timestamp_ntz")
            return epoch + unix_micros(utc_timestamp) * expr("INTERVAL 0.000001 SECOND")
        is_string = self.rows.select(date).schema[0].dataType == schemas.TEXT
        return parse_time(date, self.lenient_dates) if is_string else date

    def _offence(self) -> Column:
        offence = self._column("primary_type").cast("string")
        if not self.offences:
            return offence
        offence_map = create_map(
            *(lit(name) for pair in self.offences.items() for name in pair)
        )
        return coalesce(try_element_at(offence_map, offence), offence)


def union_extracts(extracts: Sequence[CityExtract], *extra_cols: Column) -> DataFrame:
    """Union all city extracts into a single DataFrame in the typed raw schema."""
    return functools.reduce(
        DataFrame.unionByName, (extract.to_raw(*extra_cols) for extract in extracts)
    )


def compare_cities(
    extracts: Sequence[CityExtract], rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per city with volume, severity and risk computed under the same rules.

    Place codes are city-specific, so frequencies are counted within each city. As a result,
    ``avg_risk_score`` grows with city size and with ``area_coverage``, the share of incidents
    that have an area. Compare cities on ``avg_base_risk``, which excludes the frequencies.
    The daily rate uses the 5th to 95th percentile of dates to limit the effect of outliers.
    """
    incidents = with_flags(clean(union_extracts(extracts), rules), rules)
    dated_df = incidents.withColumn("day", day_number("date_ts"))
    grouped = dated_df.groupingSets(
        [["city", *PLACE_COLUMNS], ["city", "day"]], "city", *PLACE_COLUMNS, "day"
    )
    totals_df = checkpoint_with_stats(grouped.agg(*total_aggregates(incidents))).compact
    date_ranges_df = (
        totals_df.filter("day IS NOT NULL")
        .groupBy("city")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            percentile("day", [0.05, 0.95], F.col("crime_count")).alias("middle"),
        )
    )
    scored_df = with_risk_points(
        totals_df.filter("day IS NULL"), within=["city"], rules=rules
    )
    count_with_area = expr(
        "sum(if(community_area IS NULL, 0, crime_count)) AS in_areas"
    )
    city_totals_df = (
        scored_df.groupBy("city")
        .agg(*rollup_aggregates(scored_df), count_with_area)
        .join(date_ranges_df, "city")
    )

    count = F.col("crime_count")
    base_points = risk_points(F.col("severity_total"), F.col("night_count"), 0, rules)
    metrics_df = city_totals_df.select(
        "city",
        count,
        date_from_unix_date("first").alias("first_day"),
        date_from_unix_date("last").alias("last_day"),
        F.round(count / expr("(middle[1] - middle[0]) / 0.9 + 1"), 2).alias(
            "incidents_per_day"
        ),
        *measures("avg_severity", "high_severity_rate", "night_rate", "arrest_rate"),
        rounded_ratio(base_points, count * POINTS_PER_RISK_UNIT, 3).alias(
            "avg_base_risk"
        ),
        *measures("avg_risk_score"),
        rounded_ratio("in_areas", count, 3).alias("area_coverage"),
    )
    city_names = list(dict.fromkeys(extract.city for extract in extracts))
    return reindex_by_names(metrics_df, "city", city_names, crime_count=0)
