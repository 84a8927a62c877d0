"""Helpers for processing a task's Arrow batches in bounded memory."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def iter_chunks(
    batches: Batches, chunk_size: int, sorted_by: str | None = None
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``chunk_size`` rows.

    Rows with the same ``sorted_by`` value stay in the same table.
    """
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        if buffered_rows >= chunk_size:
            split_index = (
                _count_matching_last_key(buffer[-1][sorted_by], batch[sorted_by])
                if sorted_by
                else 0
            )
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
                buffer = []
                buffered_rows = 0
                batch = batch[split_index:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_matching_last_key(previous_keys: pa.Array, current_keys: pa.Array) -> int:
    return pc.equal(current_keys, previous_keys[-1]).true_count
