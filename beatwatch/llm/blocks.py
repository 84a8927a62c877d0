"""DataFrames of compressed array blocks, for matrices too large to store as one row per entry.

Each row holds the destination ``group``, a ``topic``, the ``origin`` that produced it, and the
packed arrays. Its ``tally`` holds metrics to be summed across all rows.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm.chunks import to_arrow_batches, iter_rows
from beatwatch.llm.frames import get_shuffle_partitions
from beatwatch.operators.batches import Batches
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats

BLOCK_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "topic": pa.string(),
        "origin": pa.int64(),
        "arrays": pa.binary(),
        "tally": pa.map_(pa.string(), pa.float64()),
    }
)


class Block(NamedTuple):
    group: int
    topic: str
    origin: int
    arrays: bytes
    tally: Mapping[str, float] | None = None

    def array(self, name: str) -> np.ndarray:
        """Decompress the named array, widening counts to int64 and floats to float64."""
        header, _, payload = self.arrays.partition(b"\n")
        start, stop, stored_dtype, shape, dtype = json.loads(header)[name]
        planes = np.frombuffer(zstandard.decompress(payload[start:stop]), np.uint8)
        values = (
            planes.reshape(np.dtype(stored_dtype).itemsize, -1)
            .T.ravel()
            .view(stored_dtype)
        )
        return values.reshape(shape).astype(dtype)


# One group's blocks keyed by topic, with each list sorted by origin.
BlocksByTopic = Mapping[str, list[Block]]


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays of bytes, counts or floats. Floats are downcast to float32.

    Arrays are stored one byte plane at a time, so the zero high bytes of small counts compress well.
    """
    header = {}
    payload = bytearray()
    compressor = zstandard.ZstdCompressor(level=3)
    for name, values in arrays.items():
        dtype = values.dtype
        if dtype.kind in "if":
            stored_dtype = (
                np.float32
                if dtype.kind == "f"
                else np.min_scalar_type(values.max(initial=0))
            )
            values = values.astype(stored_dtype)
            dtype = np.dtype(f"{dtype.kind}8")
        start = len(payload)
        stream = compressor.compressobj(values.nbytes)
        for plane in values.ravel().view(np.uint8).reshape(-1, values.itemsize).T:
            payload += stream.compress(plane.tobytes())
            payload += stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        payload += stream.flush()
        header[name] = start, len(payload), values.dtype.str, values.shape, dtype.str
    return json.dumps(header).encode() + b"\n" + payload


def concat_block_arrays(blocks: Iterable[Block], name: str) -> np.ndarray:
    """Concatenate the named array from each block along the last axis."""
    return np.concatenate([block.array(name) for block in blocks], axis=-1)


def blocks_to_batches(blocks: Iterable[Block]) -> Batches:
    return to_arrow_batches(blocks, BLOCK_SCHEMA, lambda block: len(block.arrays))


def filter_by_topic(blocks_df: DataFrame, *topics: str) -> DataFrame:
    return blocks_df.where(col("topic").isin(*topics))


def checkpoint_with_totals(blocks_df: DataFrame, *metrics: str) -> CheckpointedFrame:
    """Checkpoint the blocks and sum the given metrics from their ``tally`` column."""
    sums = {name: coalesce(F.sum(col("tally")[name]), lit(0.0)) for name in metrics}
    return checkpoint_with_stats(blocks_df, **sums)


def repartition_by_group(blocks_df: DataFrame) -> DataFrame:
    """Repartition blocks by group and cache them for reuse. Lost partitions are fetched again."""
    partitioned_df = blocks_df.repartition(
        get_shuffle_partitions(blocks_df.sparkSession), "group"
    )
    return partitioned_df.sortWithinPartitions("group").persist(
        StorageLevel.MEMORY_ONLY
    )


def apply_per_group(
    func: Callable[[int, BlocksByTopic], Iterable[tuple]],
    blocks_df: DataFrame,
    other_df: DataFrame | None = None,
    schema: pa.Schema = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each group's blocks. ``repartition_by_group`` output is not reshuffled."""

    def apply(key: tuple, *tables: pa.Table) -> pa.Table:
        blocks_by_topic = defaultdict(list)
        rows = iter_rows(batch for table in tables for batch in table.to_batches())
        for block in sorted(
            (Block(*row) for row in rows), key=lambda block: block.origin
        ):
            blocks_by_topic[block.topic].append(block)
        return pa.Table.from_batches(
            to_arrow_batches(func(key[0].as_py(), blocks_by_topic), schema), schema
        )

    grouped = blocks_df.groupBy("group")
    output_schema = from_arrow_schema(schema)
    if other_df is None:
        return grouped.applyInArrow(lambda key, table: apply(key, table), output_schema)
    cogrouped = grouped.cogroup(other_df.groupBy("group"))
    return cogrouped.applyInArrow(
        lambda key, left, right: apply(key, left, right), output_schema
    )
