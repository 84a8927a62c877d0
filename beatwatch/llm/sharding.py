"""Partition ordered groups of rows into contiguous shards, minimising the largest shard size.

Each group spans a range of cumulative size offsets. A capacity is feasible if greedily filling the
shards in order covers all groups, and a binary search finds the smallest feasible capacity. The
search only needs the groups near shard boundaries, so only those are collected to the driver.
"""

import bisect
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    when,
)

from beatwatch.llm import frames
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.ordering import with_running_totals

RECORD_OVERHEAD = 16

# Offsets are indexed by cells of 2**10, 2**20, ... units. Each group is assigned to the smallest
# cell that fully contains it, so a cell has at most 2**10 groups regardless of their sizes.
_CELL_BITS = 10
_LEVELS = 6


@dataclass(frozen=True)
class ShardAssignment:
    """Rows with a zero-based ``shard`` and ``slot`` within that shard, plus the shard sizes."""

    rows: DataFrame
    sizes: Sequence[int]

    def write(self, path: str) -> None:
        """Write a new Parquet dataset partitioned by shard, without another shuffle."""
        self.rows.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes, including record overhead."""
    return octet_length(frames.text_or_empty()).cast("long") + RECORD_OVERHEAD


def shard_documents(docs: DataFrame, n_shards: int) -> ShardAssignment:
    """Shard documents by byte size, co-locating identical texts. Null text is treated as empty."""
    return assign_shards(
        docs, n_shards, stored_size(), frames.digest(), frames.doc_id()
    )


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group_key: Column, tie_breaker: Column
) -> ShardAssignment:
    """Sort rows by ``group_key`` and ``tie_breaker``, nulls first, and shard at group boundaries.

    The result minimises the largest shard size. Within that capacity, boundaries are adjusted to
    balance the shards instead of leaving the last ones empty. Groups are never split, regardless of
    size, so shards stay empty if there are too few groups. Sizes that are null or below 1 count as
    1. Duplicate rows each get their own slot, in unspecified order.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    indexed, row_count, total = _sort_and_index_rows(df, size, group_key, tie_breaker)
    search = _ShardBoundarySearch(
        _compute_group_spans(indexed, row_count), total, row_count, n_shards
    )
    bounds = search.minimax_cuts()
    first_rows = frames.nested_literal(
        [search.row_at(bound) for bound in bounds[:-1]], "array<long>"
    )

    def binary_search_step(shard: Column, stride: Column) -> Column:
        can_advance = get(first_rows, shard + stride) <= col("number")
        return when(can_advance, shard + stride).otherwise(shard)

    strides = lit([2**power for power in reversed(range(n_shards.bit_length()))])
    sharded = indexed.withColumn(
        "shard", aggregate(strides, lit(0), binary_search_step)
    )
    slot = col("number") - get(first_rows, "shard")
    sizes = [end - start for start, end in itertools.pairwise(bounds)]
    return ShardAssignment(
        frames.unnest_columns(sharded, shard=col("shard"), slot=slot), sizes
    )


def _sort_and_index_rows(
    df: DataFrame, size: Column, group_key: Column, tie_breaker: Column
) -> tuple[DataFrame, int, int]:
    """Sort and index the rows in one shuffle, and return them with their count and total size.

    Range partitioning may split a group, or even duplicate rows from different input partitions.
    """
    keyed = frames.nest_columns(
        df,
        greatest(size.cast("long"), lit(1)).alias("size"),
        group_key.alias("group"),
        tie_breaker.alias("tie"),
        spark_partition_id().alias("origin"),
    )
    ordered = keyed.repartitionByRange("group", "tie", "origin").sortWithinPartitions(
        "group", "tie"
    )
    id_cols = spark_partition_id().alias("range"), monotonically_increasing_id().alias(
        "serial"
    )
    stored = frames.store(
        ordered.select("row", "size", "group", *id_cols), "ordered-rows"
    )

    stats = (
        stored.groupBy("range")
        .agg(F.min("serial"), F.count("*"), F.sum("size"))
        .collect()
    )
    id_offsets = [0] * (max((row["range"] for row in stats), default=0) + 1)
    row_count = total = 0
    for partition_id, min_id, count, partition_size in sorted(stats):
        id_offsets[partition_id] = row_count - min_id
        row_count = row_count + count
        total = total + partition_size
    row_index = col("serial") + get(
        frames.nested_literal(id_offsets, "array<long>"), "range"
    )
    return stored.withColumn("number", row_index), row_count, total


def _compute_group_spans(indexed: DataFrame, row_count: int) -> DataFrame:
    groups = indexed.groupBy("group").agg(
        F.min("number").alias("first_row"), F.sum("size").alias("size")
    )
    rows_per_bucket = (
        row_count // (8 * frames.get_shuffle_partitions(indexed.sparkSession)) + 1
    )
    bucket = expr(f"first_row div {rows_per_bucket}")
    offsets = with_running_totals(
        groups.drop("group"), [], [col("first_row")], ["size"], bucket
    )
    spans = offsets.selectExpr(
        "size_before AS start",
        "size_before + size AS stop",
        "first_row",
        f"int(ceil(length(bin(start ^ (stop - 1))) / {_CELL_BITS})) AS level",
        f"shiftright(start, {_CELL_BITS} * level) * {_LEVELS} + level AS cell",
    )
    return checkpoint_with_stats(spans.drop("level")).frame


class _ShardBoundarySearch:
    """Search for optimal shard boundaries, fetching group spans lazily.

    Unfetched ranges are assumed to allow a boundary at any offset. This relaxation is optimistic,
    so a capacity it rejects is truly infeasible, and a plan that uses only known group boundaries
    is optimal.
    """

    def __init__(self, spans: DataFrame, total: int, row_count: int, n_shards: int):
        self._spans = spans
        self._total = total
        self._shards = n_shards
        self._known = {total: (total, row_count)}
        self._starts = [total]
        self._guessed: set[int] = set()
        self._fetch(col("stop") - col("start") > total // n_shards)
        self._oversize = [
            (start, self._known[start][0] - start) for start in self._starts[:-1]
        ]

    def minimax_cuts(self) -> list[int]:
        """Return the start offset of each shard, followed by the end offset of the last."""
        while True:
            capacity = bisect.bisect_left(
                range(self._total + 1), True, key=self._feasible
            )
            self._guessed.clear()
            bounds = self._even_cuts(capacity)
            if not self._guessed:
                return bounds
            cells = {
                (offset >> _CELL_BITS * level) * _LEVELS + level
                for offset in self._guessed
                for level in range(1, _LEVELS + 1)
            }
            self._fetch(expr(f"cell IN ({', '.join(map(str, cells))})"))

    def row_at(self, bound: int) -> int:
        return self._known[bound][1]

    def _feasible(self, capacity: int) -> bool:
        offset = 0
        for _ in range(self._shards):
            offset = self._cuts_around(offset + capacity)[0]
        return offset == self._total

    def _even_cuts(self, capacity: int) -> list[int]:
        """Place each boundary near an even split of the remaining size, provided the rest fits."""
        min_bounds = [self._total]
        for _ in range(self._shards - 1):
            min_bounds.append(self._cuts_around(min_bounds[-1] - capacity)[1])
        bounds = [0]
        while min_bounds:
            start = self._cuts_around(bounds[-1])[0]
            oversized = [size for offset, size in self._oversize if offset >= start]
            target_size = (self._total - start - sum(oversized)) // max(
                1, len(min_bounds) - len(oversized)
            )
            target = start + max(1, target_size)
            lower, upper = self._cuts_around(target)
            nearest = (
                lower if lower > start and target - lower <= upper - target else upper
            )
            bounds.append(
                min(
                    max(nearest, min_bounds.pop()),
                    self._cuts_around(start + capacity)[0],
                )
            )
        return bounds

    def _cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate boundaries at or below and at or above ``offset``."""
        offset = min(max(offset, 0), self._total)
        if offset in self._known:
            return offset, offset
        start = self._starts[bisect.bisect_right(self._starts, offset) - 1]
        if start < offset < self._known[start][0]:
            return start, self._known[start][0]
        self._guessed.add(offset)
        return offset, offset

    def _fetch(self, predicate: Column) -> None:
        rows = (
            self._spans.filter(predicate).select("start", "stop", "first_row").collect()
        )
        self._known |= {start: (stop, first_row) for start, stop, first_row in rows}
        self._starts = sorted(self._known)
