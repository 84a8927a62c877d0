"""The bigram count matrix, hash-partitioned on both words into a 2D grid of cells.

This limits skew by spreading a frequent word over a full row and column of cells. Unigram
statistics are stored separately, in vocabulary partitions nested within those rows and columns.

Documents are processed in chunks. Each chunk sends its distinct bigrams and their counts to the
cells, and keeps an inverted index (``roster``) of their source documents. On a large grid this
would produce many tiny blocks, so bigrams are routed through relays that pre-aggregate the counts
of several senders for one region. This limits each group's fan-in and fan-out to a few hundred.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

from beatwatch.llm import words as W
from beatwatch.llm.blocks import (
    Block,
    BlocksByTopic,
    blocks_to_batches,
    concat_block_arrays,
    pack_arrays,
)
from beatwatch.llm.chunks import iter_text_chunks
from beatwatch.operators.batches import Batches

ROLES = ("context", "word")

# Fields a cell returns per bigram: its negative log probability and its word's training count.
RESPONSE_FIELDS = ("cost", "seen")

# Terminates each text and is the first word's context. Cannot collide with a lowercased word.
_END_TOKEN = "E"

_CHUNK_BYTES = 2**22
_MIN_GRID_SIDE = 8


class RoleVocabulary(NamedTuple):
    """The distinct words in one role, sorted by hash, and each bigram's index into them."""

    hashes: np.ndarray
    spellings: pa.Array
    of_pair: np.ndarray

    def spell(self, word_indices: np.ndarray) -> np.ndarray:
        """Serialize words as text, which compresses to a third of the size of their hashes."""
        return np.frombuffer(self.spellings.take(word_indices).buffers()[2], np.uint8)


class BigramCounts(NamedTuple):
    """Distinct bigrams sorted by context and word, with training counts and each input's index."""

    sides: dict[str, RoleVocabulary]
    counts: np.ndarray
    of_input: np.ndarray


@dataclass(frozen=True)
class Grid:
    side: int

    @classmethod
    def holding(cls, text_bytes: int, cell_bytes: int) -> "Grid":
        return cls(max(_MIN_GRID_SIDE, math.isqrt(text_bytes // cell_bytes) + 1))

    def regions(self, max_fan_out: int) -> list[int]:
        """Return the number of cells a receiver covers at each hop. The last covers one cell."""
        num_hops = next(n for n in itertools.count(1) if max_fan_out**n >= self.side**2)
        fan_out = math.ceil(self.side ** (2 / num_hops))
        return [fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))]

    def receivers(self, bigrams: BigramCounts, region: int, lane: int) -> np.ndarray:
        """Return each bigram's next-hop group. ``lane`` selects among a region's relays (one per cell)."""
        row, column = (
            _hash_partition(vocab.hashes, self.side)[vocab.of_pair]
            for vocab in bigrams.sides.values()
        )
        group_ids = (row * self.side + column) // region * region + lane % region
        return group_ids.astype(np.min_scalar_type(self.side**2 + region))

    def slices(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's vocabulary partition, which is non-decreasing in the hash."""
        return _hash_partition(hashes, self.side * (self.side // 4))


def split_into_pairs(grid: Grid, region: int, batches: Batches) -> Batches:
    """Emit ``pairs`` blocks for the first hop, plus a ``roster`` block keyed by each chunk's id."""
    start_index = TaskContext.get().partitionId() << 32
    for chunk_index, docs in enumerate(
        iter_text_chunks(batches, _CHUNK_BYTES), start_index
    ):
        yield from blocks_to_batches(_split_chunk(grid, region, -1 - chunk_index, docs))


def merge_bigram_counts(blocks: list[Block]) -> BigramCounts:
    """Sum the bigram counts in the blocks received by one group."""
    contexts, words = (
        _build_role_vocabulary(concat_block_arrays(blocks, role)) for role in ROLES
    )
    context_indices = np.repeat(
        contexts.of_pair, concat_block_arrays(blocks, "followers")
    )
    return _aggregate_bigrams(
        contexts._replace(of_pair=context_indices),
        words,
        concat_block_arrays(blocks, "counts"),
    )


def relay_pairs(
    grid: Grid, region: int, number: int, topics: BlocksByTopic
) -> Iterator[Block]:
    bigrams = merge_bigram_counts(topics["pairs"])
    return _partition_bigrams(bigrams, grid.receivers(bigrams, region, number), number)


def relay_answers(
    grid: Grid, region: int, number: int, topics: BlocksByTopic
) -> Iterator[Block]:
    bigrams = merge_bigram_counts(topics["pairs"])
    positions = _get_send_positions(grid.receivers(bigrams, region, number))
    stats = {
        name: concat_block_arrays(topics["answer"], name)[positions]
        for name in RESPONSE_FIELDS
    }
    return build_responses(number, topics["pairs"], bigrams, stats)


def build_responses(
    number: int,
    request_blocks: list[Block],
    bigrams: BigramCounts,
    stats: dict[str, np.ndarray],
) -> Iterator[Block]:
    """Yield a response per sender with the statistics for its bigrams, in request order."""
    ends = np.cumsum([len(block.array("counts")) for block in request_blocks])
    for block, bigram_indices in zip(request_blocks, np.split(bigrams.of_input, ends)):
        response = {name: values[bigram_indices] for name, values in stats.items()}
        yield Block(block.origin, "answer", number, pack_arrays(**response))


def iter_run_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values in a sorted array."""
    bounds = (
        [0, *np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]
        if len(values)
        else []
    )
    return (
        (int(values[start]), slice(start, stop))
        for start, stop in itertools.pairwise(bounds)
    )


def sum_by_index(index: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(index, weights, length).astype(np.int64)


def _split_chunk(
    grid: Grid, region: int, chunk_id: int, docs: pa.RecordBatch
) -> Iterator[Block]:
    lowercased = pc.ascii_lower(docs["text"].cast(pa.string()))
    tokens = W.split_words(pc.binary_join_element_wise(lowercased, _END_TOKEN, " "))
    words = _build_role_vocabulary(tokens.data)
    doc_indices = tokens.owners
    held_out = docs["held_out"].to_numpy(zero_copy_only=False)
    bigrams = _aggregate_bigrams(
        words._replace(of_pair=np.roll(words.of_pair, 1)), words, ~held_out[doc_indices]
    )
    receivers = grid.receivers(
        bigrams, region, lane=xxhash.xxh32_intdigest(str(chunk_id).encode())
    )
    yield from _partition_bigrams(bigrams, receivers, chunk_id)

    send_positions = _get_send_positions(receivers)[bigrams.of_input]
    inverted_index = pack_arrays(
        doc_id=docs["doc_id"].fill_null(0).to_numpy().view(np.uint64),
        unnamed=docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
        held_out=held_out,
        owners=np.sort(send_positions * len(docs) + doc_indices) % len(docs),
        occurrences=np.bincount(send_positions),
    )
    yield Block(chunk_id, "roster", chunk_id, inverted_index)


def _build_role_vocabulary(word_bytes: np.ndarray) -> RoleVocabulary:
    starts, ends = W.word_spans(word_bytes)
    hashes, inverse_indices = np.unique(
        W.hash_spans(word_bytes, starts, ends), return_inverse=True
    )
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[inverse_indices] = np.arange(len(starts))
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(word_bytes))),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return RoleVocabulary(hashes, words.take(unique_indices), inverse_indices)


def _aggregate_bigrams(
    contexts: RoleVocabulary, words: RoleVocabulary, counts: np.ndarray
) -> BigramCounts:
    vocab_size = len(words.hashes)
    keys, inverse_indices = np.unique(
        contexts.of_pair * vocab_size + words.of_pair, return_inverse=True
    )
    vocabs = contexts._replace(of_pair=keys // vocab_size), words._replace(
        of_pair=keys % vocab_size
    )
    return BigramCounts(
        dict(zip(ROLES, vocabs)),
        sum_by_index(inverse_indices, counts, len(keys)),
        inverse_indices,
    )


def _partition_bigrams(
    bigrams: BigramCounts, receivers: np.ndarray, origin: int
) -> Iterator[Block]:
    contexts, words = bigrams.sides.values()
    order = np.argsort(receivers, kind="stable")
    for receiver, run_slice in iter_run_slices(receivers[order]):
        indices = order[run_slice]
        context_starts = np.flatnonzero(np.diff(contexts.of_pair[indices], prepend=-1))
        arrays = pack_arrays(
            context=contexts.spell(contexts.of_pair[indices[context_starts]]),
            followers=np.diff(context_starts, append=len(indices)),
            word=words.spell(words.of_pair[indices]),
            counts=bigrams.counts[indices],
        )
        yield Block(receiver, "pairs", origin, arrays)


def _get_send_positions(receivers: np.ndarray) -> np.ndarray:
    """Return each bigram's position in send order, which is also the response order."""
    positions = np.empty(len(receivers), np.int64)
    positions[np.argsort(receivers, kind="stable")] = np.arange(len(receivers))
    return positions


def _hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)
