"""Incident-level features: time flags, severity target, frequencies and risk score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from beatwatch.functions.columns import to_indicator, reused
from beatwatch.functions.risk import risk_score
from beatwatch.functions.timestamps import iso_weekday
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.rules import DEFAULT_RULES, RiskRules

# Maps each place code column to the column that holds its incident count.
FREQUENCY_COLUMNS = {
    "district": "district_crime_count",
    "community_area": "community_crime_count",
}
PLACE_COLUMNS = tuple(FREQUENCY_COLUMNS)


def build_features(
    cleaned_df: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Build one feature row per cleaned row, with frequencies computed from the same input."""
    return with_risk(
        with_flags(cleaned_df, rules),
        checkpoint_with_stats(count_by_place(cleaned_df)),
        rules,
    )


def with_flags(cleaned_df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add the features that depend only on the row itself.

    The weekday is renumbered from Monday, so the output of either cleaning job is accepted.
    """
    return cleaned_df.withColumns(_flag_columns(rules))


def count_by_place(cleaned_df: DataFrame) -> DataFrame:
    """Count incidents by district and community area, so that one scan gives both frequencies."""
    return cleaned_df.groupBy(*PLACE_COLUMNS).agg(count("*").alias("crime_count"))


def with_risk(
    incidents: DataFrame, counts: CheckpointedFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Add both frequencies from the checkpointed ``count_by_place`` output, and the risk score.

    A place code that is null or missing from ``counts`` gets frequency 0.
    """
    enriched_df = incidents
    for join_key, name in FREQUENCY_COLUMNS.items():
        key_counts = counts.compact.groupBy(join_key).agg(
            F.sum("crime_count").alias("count")
        )
        lookup = key_counts.withColumnRenamed("count", name)
        enriched_df = join_lookup(
            enriched_df,
            lookup,
            [join_key],
            size_bytes=counts.size_bytes,
            key_counts=key_counts,
        )
    frequencies = {name: coalesce(name, lit(0)) for name in FREQUENCY_COLUMNS.values()}
    return enriched_df.select(
        *incidents.columns,
        *(value.alias(name) for name, value in frequencies.items()),
        risk_score(sum(frequencies.values()), rules).alias("risk_score"),
    )


@reused
def _flag_columns(rules: RiskRules) -> dict[str, Column]:
    weekday = iso_weekday("date_ts")
    return {
        "crime_dayofweek": weekday,
        "is_weekend": to_indicator(weekday.isin(*rules.weekend_days)),
        "high_risk_time": to_indicator(col("crime_hour").isin(*rules.high_risk_hours)),
        "high_severity_target": to_indicator(
            col("severity_score") >= rules.high_severity_from
        ),
    }
