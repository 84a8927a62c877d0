"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    spark_partition_id,
    xxhash64,
)

from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.session import cores, skew_threshold, max_broadcast_bytes

# Expected number of sampled rows for a key right at the skew threshold.
_SAMPLES_PER_HOT_KEY = 20

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    size_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with a left, inner, semi or anti join.

    The lookup's size is measured first. A small lookup is broadcast to avoid shuffling ``rows``.
    A large one uses a shuffle join, with hot keys (including null) joined separately.

    Args:
        size_bytes: Measured size of the checkpointed table that the lookup is derived from.
            Avoids checkpointing the lookup again.
        key_counts: The join keys of ``rows``, with their approximate frequency in ``count``.
            Avoids the scan for hot keys. Rare keys may be omitted.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup join cannot be {how!r}")
    on = list(on)
    if size_bytes is None:
        checkpointed = checkpoint_with_stats(lookup)
        lookup = checkpointed.frame
        size_bytes = checkpointed.size_bytes
    if size_bytes <= max_broadcast_bytes(rows.sparkSession):
        return rows.join(_broadcast(lookup), on, how)

    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    if key_counts is None:
        key_counts = estimate_key_counts(rows, on)
    hot_keys = _find_hot_keys(key_counts, key_hash)
    hinted_lookup = lookup.hint(_choose_join_strategy(rows.sparkSession, size_bytes))
    if not hot_keys.rows:
        return rows.join(hinted_lookup, on, how)

    def filter_by_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            _broadcast(hot_keys.frame), key_hash == col("_crowded"), join_type
        )

    regular_joined = filter_by_hot_keys(rows, "anti").join(hinted_lookup, on, how)
    hot_joined = _join_hot_keys(
        filter_by_hot_keys(rows, "semi"),
        checkpoint_with_stats(filter_by_hot_keys(lookup, "semi")),
        on,
        how,
    )
    return regular_joined.unionByName(hot_joined)


def estimate_key_counts(rows: DataFrame, on: list[str]) -> DataFrame:
    """Estimate ``key_counts`` from a sample. Sampling affects the join strategy, not the result."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / skew_threshold(rows.sparkSession))
    grouped_sample = rows.select(*on).sample(fraction, seed=0).groupBy(*on)
    return grouped_sample.agg((count("*") / fraction).alias("count"))


def _broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame, coalescing it first so it is collected in one wave of tasks."""
    return broadcast(df.coalesce(cores(df.sparkSession)))


def _choose_join_strategy(spark: SparkSession, size_bytes: int) -> str:
    """Choose shuffle hash, or sort-merge if a lookup partition is too large for a hash table."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if size_bytes <= num_partitions * max_broadcast_bytes(spark)
        else "merge"
    )


def _find_hot_keys(key_counts: DataFrame, key_hash: Column) -> CheckpointedFrame:
    return checkpoint_with_stats(
        key_counts.filter(col("count") > skew_threshold(key_counts.sparkSession))
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(key_hash.alias("_crowded"))
    )


def _join_hot_keys(
    rows: DataFrame, hot_lookup: CheckpointedFrame, on: list[str], how: str
) -> DataFrame:
    """Broadcast the lookup rows for hot keys, or use a salted join if they are too large.

    The salt is derived from the input partition id. Unlike a row hash, it spreads out exact
    duplicates; unlike a random number, it is stable across task retries.
    """
    spark = rows.sparkSession
    if hot_lookup.size_bytes <= max_broadcast_bytes(spark):
        return rows.join(_broadcast(hot_lookup.frame), on, how)
    num_salts = cores(spark)
    salted = rows.withColumn("_lane", spark_partition_id() % num_salts)
    replicated = hot_lookup.frame.withColumn(
        "_lane", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*on, "_lane"], how).drop("_lane")
