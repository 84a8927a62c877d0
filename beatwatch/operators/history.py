"""Count, for each row, the rows with the same key and a strictly earlier timestamp.

The count is the total for all previous days, taken from a small table of daily counts, plus the
count within the row's own day. Non-skewed days use a window rank, with one shuffle for all keys.
Days too large for one task are aggregated by timestamp instead, and their running totals are
computed in hourly buckets.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    expr,
    hour,
    lit,
    posexplode,
    rank,
)

from beatwatch.functions.timestamps import day_number
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import (
    CheckpointedFrame,
    collect_bounded,
    checkpoint_with_stats,
)
from beatwatch.operators.ordering import with_running_totals
from beatwatch.session import skew_threshold, max_broadcast_bytes

_MAX_CALENDAR_DAYS = 10_000 * 366


def with_prior_counts(
    df: DataFrame, time_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a count of prior rows for each key column. Null keys get 0.

    ``output_cols`` maps each key column to the name of its count column. The key columns must
    share a type, and ``time_col`` must not contain nulls. The input may be checkpointed, so pass
    only the required columns.
    """
    dated = df.withColumn("_day", day_number(time_col))
    daily = checkpoint_with_stats(dated.groupBy("_day", *output_cols).count())
    skewed_days = _find_skewed_days(daily.compact)

    is_skewed = col("_day").isin(skewed_days)
    parts = (
        [
            _prior_counts_by_timestamp(
                dated.filter(is_skewed), daily, time_col, output_cols
            )
        ]
        if skewed_days
        else []
    )
    if not skewed_days or not daily.frame.filter(~is_skewed).isEmpty():
        parts.append(
            _prior_counts_by_rank(dated, daily, ~is_skewed, time_col, output_cols)
        )
    return functools.reduce(DataFrame.unionByName, parts).select(
        *df.columns, *output_cols.values()
    )


def _find_skewed_days(daily: DataFrame) -> list[int]:
    totals = daily.groupBy("_day").agg(F.sum("count").alias("count"))
    skewed = totals.filter(col("count") > skew_threshold(daily.sparkSession))
    return [
        day for day, _ in collect_bounded(skewed, _MAX_CALENDAR_DAYS, "crowded days")
    ]


def _daily_opening_counts(daily: DataFrame, *keys: str) -> DataFrame:
    """Return the ``count`` per key and day, with the total for previous days in ``_opening``."""
    day_counts = daily.groupBy(*keys, "_day").agg(F.sum("count").alias("count"))
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_day"))
    return day_counts.withColumn("_opening", running_total - col("count"))


def _prior_counts_by_rank(
    dated: DataFrame,
    daily: CheckpointedFrame,
    day_filter: Column,
    time_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    ranks = {
        output_col: rank().over(Window.partitionBy(key, "_day").orderBy(time_col)) - 1
        for key, output_col in output_cols.items()
    }
    result = dated.filter(day_filter).repartition("_day").withColumns(ranks)
    for key, output_col in output_cols.items():
        day_counts = _daily_opening_counts(daily.compact, key).filter(day_filter)
        joined = join_lookup(
            result,
            day_counts.drop("count"),
            [key, "_day"],
            size_bytes=daily.size_bytes,
            key_counts=day_counts,
        )
        total = coalesce(col("_opening") + col(output_col), lit(0))
        result = joined.withColumn(output_col, total).drop("_opening")
    return result


def _prior_counts_by_timestamp(
    dated: DataFrame,
    daily: CheckpointedFrame,
    time_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Precompute the full prior count per timestamp, so each key column needs only one join."""
    unpivoted = posexplode(array(*output_cols)).alias("_column", "_key")
    group_cols = ["_column", "_key", "_day"]
    timestamp_counts = checkpoint_with_stats(
        dated.select(unpivoted, "_day", time_col).groupBy(*group_cols, time_col).count()
    ).compact
    non_null = timestamp_counts.filter(col("_key").isNotNull())
    opening_counts = _daily_opening_counts(
        daily.compact.select(unpivoted, "_day", "count"), "_column", "_key"
    )
    prior_counts = checkpoint_with_stats(
        with_running_totals(
            non_null, group_cols, [asc(time_col)], ["count"], slice_by=hour(time_col)
        )
        .join(opening_counts.drop("count"), group_cols)
        .select(
            "_column", "_key", time_col, expr("_opening + count_before AS _earlier")
        )
    )

    result = dated
    for index, (key, output_col) in enumerate(output_cols.items()):
        if prior_counts.size_bytes > max_broadcast_bytes(dated.sparkSession):
            # Checkpoint first: this join scans its input twice to isolate hot timestamps.
            result = checkpoint_with_stats(result).frame
        key_filter = col("_column") == index
        renames = {"_key": key, "_earlier": output_col}
        result = join_lookup(
            result,
            prior_counts.frame.filter(key_filter)
            .withColumnsRenamed(renames)
            .select(key, time_col, output_col),
            [key, time_col],
            size_bytes=prior_counts.size_bytes,
            key_counts=timestamp_counts.filter(key_filter).withColumnsRenamed(renames),
        )
    return result.fillna(0, list(output_cols.values()))
