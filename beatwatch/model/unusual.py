"""Anomaly ranking of individual incidents by surprisal.

The model is the empirical distribution of the data: the frequency of each offence and, given the
offence, of each area, hour and weekday. An incident's surprisal is the negative base-2 logarithm of
its probability, so each additional bit means half as likely. It decomposes into one component per
column, which explains why the incident is anomalous. Counts are leave-one-out, so an incident does
not count towards its own probability.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, floor, lit, log2, struct

from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.ordering import with_running_totals

# Maps each surprisal component to the column it scores.
_SURPRISAL_COMPONENTS = {
    "offence_bits": "primary_type",
    "place_bits": "community_area",
    "hour_bits": "crime_hour",
    "weekday_bits": "crime_dayofweek",
}
_PROFILE_COLUMNS = list(_SURPRISAL_COMPONENTS.values())

# Additive smoothing applied to the count of every possible value (Jeffreys' prior).
_PSEUDO_COUNT = 0.5


def rank_incidents_by_surprisal(incidents: DataFrame) -> DataFrame:
    """Return each incident's ``surprise_bits``, its components and its rank (1 is most unusual)."""
    surprisals = checkpoint_with_stats(
        _with_surprisal(
            checkpoint_with_stats(incidents.groupBy(*_PROFILE_COLUMNS).count()).compact
        )
    ).compact

    bits = col("surprise_bits")
    score_counts = surprisals.groupBy(bits).agg(F.sum("count").alias("count"))
    ranks = with_running_totals(
        score_counts, [], [bits.desc()], ["count"], slice_by=floor(-bits)
    )
    ranks = ranks.select(bits, (col("count_before") + 1).alias("unusual_rank"))

    # Wrap the join key in a struct so that null areas still match.
    profile = struct(*_PROFILE_COLUMNS).alias("profile")
    profile_scores = surprisals.join(ranks, "surprise_bits").select(
        profile, "unusual_rank", bits, *_SURPRISAL_COMPONENTS
    )
    keyed_incidents = incidents.select(
        "id", "date_ts", "primary_type", "community_area", profile
    )
    return join_lookup(keyed_incidents, profile_scores, ["profile"]).drop("profile")


def _with_surprisal(profiles: DataFrame) -> DataFrame:
    """Add the surprisal and its components to each profile.

    A window partition is bounded by one offence's profiles: at most 168 per area.
    """
    counts = profiles.agg(
        expr("coalesce(sum(count), 0) AS incidents"),
        *(count_distinct(struct(column)).alias(column) for column in _PROFILE_COLUMNS),
    ).first()

    def count_within_offence(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy("primary_type", *columns))

    def surprisal_bits(column: str) -> Column:
        if column == "primary_type":
            matches = col("of_offence")
            total = lit(counts.incidents)
        else:
            matches = count_within_offence(column)
            total = col("of_offence")
        probability = (matches - 1 + _PSEUDO_COUNT) / (
            total - 1 + _PSEUDO_COUNT * counts[column]
        )
        return F.round(F.abs(log2(probability)), 3)

    return (
        profiles.withColumn("of_offence", count_within_offence())
        .withColumns(
            {
                component: surprisal_bits(column)
                for component, column in _SURPRISAL_COMPONENTS.items()
            }
        )
        .withColumn("surprise_bits", F.round(sum(map(col, _SURPRISAL_COMPONENTS)), 3))
        .drop("of_offence")
    )
