"""Stratified random splits with exact sizes, deterministic regardless of input order."""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from beatwatch.functions.columns import evaluate_once
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.session import cores, skew_threshold

SplitSizes = Mapping[int, Sequence[int]]


@dataclass(frozen=True)
class StratifiedSplit:
    """Rows with a zero-based split index in ``part``, and the split sizes for each class."""

    rows: DataFrame
    sizes: SplitSizes

    def part(self, index: int) -> DataFrame:
        return self.rows.filter(col("part") == index).drop("part")

    def size(self, index: int) -> int:
        return sum(split_sizes[index] for split_sizes in self.sizes.values())


def stratified_split(
    df: DataFrame,
    label_col: str,
    classes: Sequence[int],
    get_split_sizes: Callable[[Mapping[int, int]], SplitSizes],
    seed: int,
) -> StratifiedSplit:
    """Split each class into the sizes that ``get_split_sizes`` computes from the class counts.

    Every row gets a random key, and each split is a range of keys. Only the keys at the split
    boundaries are looked up, which avoids a full sort of any class.
    """
    copies = col("_copies")
    row_counts = checkpoint_with_stats(
        df.filter(col(label_col).isin(*classes))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies")),
        most_copies=F.max(copies),
        **{
            f"class_{value}": F.sum(when(col(label_col) == value, copies))
            for value in classes
        },
    )
    class_counts = {value: row_counts.stats[f"class_{value}"] or 0 for value in classes}
    sizes = get_split_sizes(class_counts)
    offsets = {
        value: list(itertools.accumulate(sizes[value][:-1])) for value in classes
    }
    keyed_df = _explode_counts(row_counts).select(
        *df.columns, _random_key(df.columns, seed)
    )
    boundaries = _find_keys_at_offsets(
        keyed_df, label_col, offsets, sum(class_counts.values())
    )

    part = lit(0)
    for value in classes:
        class_boundaries = [
            boundaries[value, offset]
            for offset in offsets[value]
            if (value, offset) in boundaries
        ]
        split_index = sum(
            ((col("_draw") >= boundary).cast("int") for boundary in class_boundaries),
            lit(0),
        )
        part = when(col(label_col) == value, split_index).otherwise(part)
    return StratifiedSplit(keyed_df.withColumn("part", part).drop("_draw"), sizes)


def _explode_counts(row_counts: CheckpointedFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, numbered in ``_copy``.

    Rows with very high counts are exploded across several tasks to avoid skew.
    """
    df = row_counts.frame
    spark = row_counts.frame.sparkSession
    chunk_size = skew_threshold(spark)
    chunks = df.filter(col("_copies") <= chunk_size).withColumn(
        "_from", lit(1).cast("long")
    )
    if (row_counts.stats["most_copies"] or 0) > chunk_size:
        skewed_chunks = checkpoint_with_stats(
            df.filter(col("_copies") > chunk_size)
            .withColumn("_from", expr(f"explode(sequence(1L, _copies, {chunk_size}L))"))
            .repartition(cores(spark), *df.columns, "_from")
        )
        chunks = chunks.unionByName(skewed_chunks.frame)
    copy_number = expr(
        f"explode(sequence(_from, least(_from + {chunk_size - 1}, _copies)))"
    )
    return chunks.withColumn("_copy", copy_number)


def _random_key(columns: Sequence[str], seed: int) -> Column:
    """Return a uniform 64-bit key that depends only on the seed, the row and its ``_copy``.

    Including ``_copy`` gives duplicate rows independent keys. The hash skips nulls, so a null
    flag for each column is hashed as well.
    """
    null_flags = (col(name).isNull() for name in columns)
    return evaluate_once(xxhash64(lit(seed), "_copy", *columns, *null_flags)).alias(
        "_draw"
    )


def _find_keys_at_offsets(
    keyed_df: DataFrame,
    label_col: str,
    offsets: Mapping[int, list[int]],
    total_rows: int,
) -> dict[tuple[int, int], int]:
    """Map each (class, offset) to the key at that zero-based position in the class's sorted keys.

    Keys are counted in about ``sqrt(total_rows)`` buckets, which are balanced because the keys are
    uniform. Only the bucket that contains an offset is sorted: a million rows out of a trillion.
    """
    bucket_bits = max(1, math.isqrt(total_rows).bit_length())
    bucketed_df = keyed_df.select(
        label_col, "_draw", shiftright("_draw", 64 - bucket_bits).alias("_bucket")
    )
    target_offsets = lit(None).cast("array<bigint>")
    for value, positions in offsets.items():
        class_offsets = lit(sorted(set(positions))).cast("array<bigint>")
        target_offsets = when(col(label_col) == value, class_offsets).otherwise(
            target_offsets
        )

    running_count = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("_bucket")
    )
    target_buckets = (
        bucketed_df.groupBy(label_col, "_bucket")
        .count()
        .withColumn("_before", running_count - col("count"))
        .withColumn("_offset", explode(target_offsets))
        .filter("_offset >= _before AND _offset < _before + count")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(label_col, "_offset").orderBy("_draw")
    )
    boundaries_df = (
        bucketed_df.join(broadcast(target_buckets), [label_col, "_bucket"])
        .withColumn("_smaller", col("_before") + rank_in_bucket - 1)
        .filter("_smaller = _offset")
    )
    return {
        (row[label_col], row["_offset"]): row["_draw"]
        for row in boundaries_df.collect()
    }
