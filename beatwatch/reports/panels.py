"""Dashboard panels beyond the basic summaries. All expect incidents with flag columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, grouping, lit, when

from beatwatch.functions.ratios import ratio, rounded_ratio, to_wide_decimal
from beatwatch.operators.features import PLACE_COLUMNS
from beatwatch.operators.totals import (
    measures,
    aggregate_risk_totals,
    rollup_aggregates,
    aggregate_totals,
    with_risk_points,
)
from beatwatch.rules import DEFAULT_RULES, POINTS_PER_RISK_UNIT, RiskRules

SLICERS = ("crime_year", "district", "primary_type", "time_bucket")
PERCENTILES = (25, 50, 75, 90, 99)


def executive_kpis(incidents: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return a single row of KPIs. For empty input, the count is 0 and the means are null."""
    return aggregate_risk_totals(incidents, rules=rules).select(
        coalesce("crime_count", lit(0)).alias("total_records"),
        *measures("avg_risk_score", "high_severity_rate"),
    )


def risk_breakdown(incidents: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Break down each district's mean risk score into its components.

    The two frequency components grow with the row count, while severity and night do not. As
    ``frequency_share`` approaches 1, the score ranks districts almost entirely by volume.
    """
    totals_df = aggregate_risk_totals(incidents, "district", rules=rules)
    count = col("crime_count")
    severity_points = to_wide_decimal("severity_total") * rules.points_per_tier
    night_points = to_wide_decimal("night_count") * rules.night_points
    frequency_points = col("risk_points") - severity_points - night_points
    district_points = when(
        col("district").isNotNull(), to_wide_decimal(count) * count
    ).otherwise(0)
    area_points = frequency_points - district_points
    components = {
        "severity": severity_points,
        "night": night_points,
        "district": district_points,
        "area": area_points,
    }
    return totals_df.select(
        "district",
        count,
        *measures("avg_risk_score"),
        *(
            rounded_ratio(points, count * POINTS_PER_RISK_UNIT, 3).alias(f"{name}_part")
            for name, points in components.items()
        ),
        rounded_ratio(frequency_points, "risk_points", 3).alias("frequency_share"),
    )


def slicer_totals(
    incidents: DataFrame,
    slicers: Sequence[str] = SLICERS,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the KPIs for every slicer combination, listing the active slicers in ``sliced_by``.

    The cube runs on pre-aggregated rows to avoid expanding each incident once per grouping set.
    """
    totals_df = aggregate_risk_totals(incidents, *slicers, rules=rules)
    sliced_by = concat_ws(",", *(when(grouping(name) == 0, name) for name in slicers))
    cube_df = totals_df.cube(*slicers).agg(
        sliced_by.alias("sliced_by"), *rollup_aggregates(totals_df)
    )
    return cube_df.select(
        "sliced_by",
        *slicers,
        "crime_count",
        *measures("avg_risk_score", "high_severity_rate"),
    )


def weekday_hour_heatmap(incidents: DataFrame) -> DataFrame:
    """Return volume and severity for all 168 hours of the week, even those with no incidents."""
    join_keys = ["crime_dayofweek", "crime_hour"]
    hour_grid_df = incidents.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS crime_dayofweek", "int(id % 24) AS crime_hour"
    )
    return (
        hour_grid_df.join(aggregate_totals(incidents, *join_keys), join_keys, "left")
        .fillna(0, ["crime_count", "severe_count"])
        .select(
            *join_keys, "crime_count", "severe_count", *measures("high_severity_rate")
        )
    )


def area_rates(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute incidents per 1,000 residents for every area present in either input."""
    with_area_df = incidents.filter(col("community_area").isNotNull())
    rate_per_1000 = when(
        col("residents") > 0, ratio(col("crime_count") * 1000, "residents")
    )
    return (
        areas.join(
            aggregate_totals(with_area_df, "community_area"), "community_area", "full"
        )
        .fillna(0, ["crime_count", "severe_count"])
        .select(
            "community_area", "area_name", "residents", "crime_count", "severe_count"
        )
        .withColumn("rate_per_1000", rate_per_1000)
    )


def adjusted_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Compute arrest rates adjusted for offence mix, so that districts are comparable.

    Arrest rates vary widely by offence type. ``expected_rate`` applies the city-wide rate for each
    type to the district's offence mix, and an ``arrest_ratio`` above 1 means the district makes
    more arrests than expected.
    """
    type_window = Window.partitionBy("primary_type")
    count, arrests, expected = map(
        F.sum, ("crime_count", "arrest_count", "expected_arrests")
    )
    citywide_rate = ratio(arrests.over(type_window), count.over(type_window))
    return (
        aggregate_totals(incidents, "district", "primary_type")
        .withColumn("expected_arrests", col("crime_count") * citywide_rate)
        .groupBy("district")
        .agg(
            count.alias("crime_count"),
            ratio(arrests, count).alias("arrest_rate"),
            ratio(expected, count).alias("expected_rate"),
            ratio(arrests, expected).alias("arrest_ratio"),
        )
    )


def risk_quantiles(
    incidents: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rules: RiskRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute nearest-rank percentiles of the risk score for each offence type.

    Type, place and time of day determine the score, so each type has few distinct scores. Their
    counts are as compact as a quantile sketch and give exact results.
    """
    totals_df = aggregate_totals(
        incidents, "primary_type", "high_risk_time", *PLACE_COLUMNS
    )
    scores_df = with_risk_points(totals_df, rules=rules).selectExpr(
        "primary_type", "crime_count", "risk_points div crime_count AS points"
    )
    type_window = Window.partitionBy("primary_type")
    return (
        scores_df.select(
            "primary_type",
            "points",
            F.sum("crime_count").over(type_window.orderBy("points")).alias("within"),
            F.sum("crime_count").over(type_window).alias("crime_count"),
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter("within * 100 >= crime_count * percent")
        .groupBy("primary_type", "percent", "crime_count")
        .agg((F.min("points") / float(POINTS_PER_RISK_UNIT)).alias("risk_score"))
    )
