"""Top-N rankings of hours, districts, offence types and individual incidents.

Ranks are computed over aggregated rows, one per hour, district or offence type. Tied rows share a
rank and are all kept, so a result can have more than N rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, grouping, lit, rank, when

from beatwatch.functions.ratios import ratio
from beatwatch.functions.timestamps import month_number
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.ordering import top_n_per_group
from beatwatch.operators.totals import measures, aggregate_risk_totals
from beatwatch.rules import DEFAULT_RULES, RiskRules


def peak_hours(incidents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the hours of day with the most incidents, city-wide and per district."""
    scope = when(grouping("district") == 1, "city").otherwise("district")
    counts_df = incidents.groupingSets(
        [["crime_hour"], ["district", "crime_hour"]], "district", "crime_hour"
    ).agg(scope.alias("scope"), count("*").alias("crime_count"))
    rank_window = Window.partitionBy("scope", "district").orderBy(desc("crime_count"))
    return (
        counts_df.select("scope", "district", "crime_hour", "crime_count")
        .filter("scope = 'city' OR district IS NOT NULL")
        .withColumn("hour_rank", rank().over(rank_window))
        .filter(col("hour_rank") <= top_n)
    )


def top_risk_districts(
    incidents: DataFrame, top_n: int = 5, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top districts by mean risk score, ranked on the rounded value that is reported."""
    ranked_df = _rank_districts(
        aggregate_risk_totals(incidents, "district", rules=rules)
    )
    return ranked_df.filter(col("risk_rank") <= top_n)


def persistent_risk_districts(
    incidents: DataFrame, top_n: int = 5, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Count each district's months in the top N by risk, and find its longest streak.

    Each month is scored on its own frequencies; otherwise a district's all-time volume would
    dominate every monthly ranking.
    """
    dated_df = incidents.withColumn("month", month_number("date_ts"))
    monthly_df = aggregate_risk_totals(
        dated_df, "month", "district", within=["month"], rules=rules
    )
    ranked_df = _rank_districts(monthly_df, "month").withColumn(
        "in_top", col("risk_rank") <= top_n
    )

    # Gaps and islands: month minus row number is constant across consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy("district", "in_top").orderBy("month")
    )
    streaks_df = (
        ranked_df.repartition("district")
        .withColumn("run", col("month") - row_number)
        .groupBy("district", "in_top", "run")
        .agg(count("*").alias("months"), F.min("risk_rank").alias("best_rank"))
    )
    top_months = when(col("in_top"), col("months")).otherwise(0)
    return streaks_df.groupBy("district").agg(
        F.sum("months").cast("int").alias("months_ranked"),
        F.min("best_rank").alias("best_rank"),
        F.sum(top_months).cast("int").alias("months_in_top"),
        F.max(top_months).cast("int").alias("longest_streak"),
    )


def top_types_per_area(incidents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each area's most frequent offences; ``city_ratio`` > 1 means over-represented."""
    counts = checkpoint_with_stats(
        incidents.groupBy("community_area", "primary_type").agg(
            count("*").alias("crime_count")
        ),
        total=F.sum("crime_count"),
    )
    type_total = F.sum("crime_count").over(Window.partitionBy("primary_type"))
    area_window = Window.partitionBy("community_area")
    area_share = ratio("crime_count", F.sum("crime_count").over(area_window))
    return (
        counts.compact.withColumn(
            "city_share", ratio(type_total, lit(counts.stats["total"]))
        )
        .filter(col("community_area").isNotNull())
        .withColumn("type_rank", rank().over(area_window.orderBy(desc("crime_count"))))
        .withColumn("area_share", area_share)
        .withColumn("city_ratio", ratio("area_share", "city_share"))
        .filter(col("type_rank") <= top_n)
        .drop("city_share")
    )


def riskiest_incidents(features: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each district's highest-risk incidents, breaking ties by recency, then lowest ID."""
    output_cols = ["id", "date_ts", "risk_score"]
    sort_order = [desc("risk_score"), desc("date_ts"), asc("id")]
    top_df = top_n_per_group(
        features.select("district", *output_cols), ["district"], sort_order, top_n
    )
    return top_df.select("district", "position", *output_cols)


def _rank_districts(district_totals: DataFrame, *partition_cols: str) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(desc("avg_risk_score"))
    return (
        district_totals.filter(col("district").isNotNull())
        .select(*partition_cols, "district", "crime_count", *measures("avg_risk_score"))
        .withColumn("risk_rank", rank().over(rank_window))
    )
