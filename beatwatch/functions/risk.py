"""Column expressions that implement the risk rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rint, when

from beatwatch.functions.columns import as_column
from beatwatch.rules import LOWEST_TIER, POINTS_PER_RISK_UNIT, RiskRules


def severity_tier(offence: Column | str, rules: RiskRules) -> Column:
    """Return the highest tier that lists the offence, defaulting to the lowest tier."""
    offence = as_column(offence)
    result = lit(LOWEST_TIER)
    for tier, offence_names in sorted(rules.severity_tiers.items()):
        result = when(offence.isin(*offence_names), tier).otherwise(result)
    return result


def time_bucket(hour: Column | str, rules: RiskRules) -> Column:
    """Map an hour to its time-of-day bucket. The last bucket wraps past midnight to the first."""
    hour = as_column(hour)
    result = lit(rules.time_buckets[max(rules.time_buckets)])
    for start_hour, name in sorted(rules.time_buckets.items()):
        result = when(hour >= start_hour, name).otherwise(result)
    return result


def risk_points(
    tier_sum: Column, night_count: Column, frequency: Column | int, rules: RiskRules
) -> Column:
    """Compute integer risk points. The formula is linear, so it works per incident or on sums."""
    return (
        tier_sum * rules.points_per_tier + night_count * rules.night_points + frequency
    )


def risk_score(frequency: Column, rules: RiskRules) -> Column:
    """Compute an incident's risk score, given the incident frequency of its district and area."""
    points = risk_points(col("severity_score"), col("high_risk_time"), frequency, rules)
    return points / float(POINTS_PER_RISK_UNIT)


def score_to_points(score: Column | str) -> Column:
    """Convert a stored risk score back to integer points."""
    return rint(as_column(score) * POINTS_PER_RISK_UNIT).cast("long")
