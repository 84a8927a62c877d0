"""Helpers for streaming texts and rows through a task in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatwatch.operators.batches import Batches

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in CPU cache.
CHUNK_BYTES = 2**20

# Estimated per-row overhead, excluding text. Bounds the number of rows in a chunk.
_ROW_BYTES = 256


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even chunks of about ``chunk_bytes`` of ``text``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        target_offsets = np.linspace(
            0, end_offsets[-1], -(-end_offsets[-1] // chunk_bytes) + 1
        )
        boundaries = np.unique(
            np.searchsorted(end_offsets, target_offsets, side="right")
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch[start:end]


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_arrow_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    size_fn: Callable[[tuple], int] = lambda row: 0,
) -> Batches:
    """Buffer rows into batches of about 1 MB, estimating each row's payload with ``size_fn``."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*buffer))), schema)

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row) + _ROW_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
