"""Severity analysis: association with other factors and sensitivity to the tier scheme."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, sqrt

from beatwatch.functions.columns import to_indicator
from beatwatch.functions.ratios import ratio, ratio_or_zero
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.totals import measures
from beatwatch.operators.values import reindex_by_names, value_counts
from beatwatch.rules import DEFAULT_RULES, HIGHEST_TIER, LOWEST_TIER, RiskRules

FACTORS = ("crime_hour", "crime_dayofweek", "crime_month", "district", "community_area")


def severity_association(
    incidents: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V (``strength``) for each factor vs. severity."""
    severe_count = F.sum("high_severity_target").alias("severe")
    level_counts_df = value_counts(
        incidents, factors, F.count("*").alias("rows"), severe_count
    )
    factor_window = Window.partitionBy("column_name")
    overall_rate = ratio(
        F.sum("severe").over(factor_window), F.sum("rows").over(factor_window)
    )
    rates_df = level_counts_df.filter(~col("is_null")).withColumn("rate", overall_rate)

    # A level's two contingency table cells have the same squared residual, so one term covers both.
    expected = col("rows") * col("rate")
    term = ratio_or_zero((col("severe") - expected) ** 2, expected * (1 - col("rate")))
    chi_square_df = rates_df.groupBy(col("column_name").alias("factor")).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").cast("int").alias("level_count"),
        F.sum(term).alias("chi_square"),
    )
    cramers_v = least(sqrt(ratio_or_zero("chi_square", "row_count")), lit(1.0))
    all_factors_df = reindex_by_names(
        chi_square_df, "factor", factors, row_count=0, level_count=0, chi_square=0.0
    )
    return all_factors_df.withColumn("strength", cramers_v)


def compare_severity_schemes(
    incidents: DataFrame, schemes: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each district's severity metrics under each tier scheme.

    A scheme assigns an offence its highest valid tier, defaulting to the lowest tier. All incidents
    are therefore counted in the lowest tier first, then deltas reassign the listed offences.
    """
    tiers_df = (
        schemes.filter(col("tier").between(LOWEST_TIER, HIGHEST_TIER))
        .groupBy("scheme", "primary_type")
        .agg(F.max("tier").alias("tier"))
    )
    counts_df = checkpoint_with_stats(
        incidents.groupBy("district", "primary_type", "severity_score").count()
    ).compact

    # The output has one row per scheme and district, so this cross join is of comparable size.
    baseline_df = (
        counts_df.groupBy("district", "severity_score")
        .agg(F.sum("count").alias("count"), lit(LOWEST_TIER).alias("tier"))
        .crossJoin(schemes.select("scheme").distinct())
    )
    deltas_df = join_lookup(counts_df, tiers_df, ["primary_type"], "inner").selectExpr(
        "district",
        "severity_score",
        "scheme",
        f"stack(2, {LOWEST_TIER}, -count, tier, count) AS (tier, count)",
    )

    count, tier = col("count"), col("tier")
    totals_df = (
        baseline_df.unionByName(deltas_df)
        .groupBy("scheme", "district")
        .agg(
            F.sum(count).alias("crime_count"),
            F.sum(count * tier).alias("severity_total"),
            F.sum(count * to_indicator(tier >= rules.high_severity_from)).alias(
                "severe_count"
            ),
            F.sum(count * to_indicator(tier != col("severity_score"))).alias(
                "changed_rows"
            ),
        )
    )
    measure_cols = measures("avg_severity", "high_severity_rate")
    return totals_df.select(
        "scheme", "district", "crime_count", *measure_cols, "changed_rows"
    )
