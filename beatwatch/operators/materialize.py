"""Helpers for materializing a DataFrame once and reusing it."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from beatwatch.session import cores, rows_per_task, get_checkpoint_dir

Key = TypeVar("Key")
Result = TypeVar("Result")

_BYTES_PER_FIELD = 8

# Up to this many rows, shuffle overhead outweighs the gain from parallelism.
_SMALL_TABLE_ROWS = 50_000

# Below this size, reading the data takes about as long as launching the task.
_MIN_TASK_BYTES = 2**22


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the statistics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    stats: Mapping[str, Any]

    @property
    def has_few_rows(self) -> bool:
        return self.rows <= min(
            _SMALL_TABLE_ROWS, rows_per_task(self.frame.sparkSession)
        )

    @property
    def compact(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if small so that grouping needs no shuffle."""
        return self.frame.coalesce(1) if self.has_few_rows else self.frame

    @property
    def packed(self) -> DataFrame:
        """The DataFrame with small partitions coalesced, but not to fewer than one per core."""
        target_partitions = self.size_bytes // _MIN_TASK_BYTES
        return self.frame.coalesce(
            max(target_partitions, cores(self.frame.sparkSession))
        )


def checkpoint_with_stats(frame: DataFrame, **stats: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame to shared storage so it survives executor loss.

    The row count, estimated size and any aggregates in ``stats`` are collected in the same pass.
    """
    get_checkpoint_dir(frame.sparkSession)
    size_exprs = [
        _estimated_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    ]
    observation = Observation()
    observed = frame.observe(
        observation,
        expr("count(1) AS _rows"),
        expr(
            f"coalesce(sum({_BYTES_PER_FIELD}L + {' + '.join(size_exprs)}), 0) AS _bytes"
        ),
        *(column.alias(name) for name, column in stats.items()),
    )
    checkpointed = observed.checkpoint()
    metrics = observation.get
    return CheckpointedFrame(
        checkpointed,
        metrics["_rows"],
        metrics["_bytes"],
        {name: metrics[name] for name in stats},
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small parameter table, raising instead of truncating if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"More than {max_rows:,} {description}; they would not fit in memory"
        )
    return rows


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]], at_once: int = 8
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


def _estimated_size_sql(column: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimated_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join([str(_BYTES_PER_FIELD), *field_sizes])
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimated_size_sql(f"to_json({column})", StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_BYTES_PER_FIELD} + coalesce(octet_length({column}), 0)"
    return str(_BYTES_PER_FIELD)
