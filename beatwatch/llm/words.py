"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\v\f\r"

# Tables of the bytes that make up a word. Every byte of a non-ASCII character does.
NOT_SPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Texts laid end to end as UTF-8, each closed by a line break, and where their words lie."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return group_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Find the runs of ``word_bytes`` in texts that are not null."""
    closed = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    bounds = np.frombuffer(closed.buffers()[1], np.int32, len(closed) + 1)
    data = np.frombuffer(closed.buffers()[2], np.uint8, bounds[-1])
    starts, ends = word_spans(data, word_bytes)
    return TokenizedTexts(
        data, bounds, starts, ends, np.diff(np.searchsorted(starts, bounds))
    )


def word_spans(
    data: np.ndarray, word_bytes: bytes = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in bytes that end with a separator."""
    edges = np.flatnonzero(
        np.diff(translate(data, word_bytes).view(bool), prepend=False)
    )
    return edges[::2].copy(), edges[1::2].copy()


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each element's group."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each element's place in its group."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers under which neighbours look unrelated."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, of any length, read eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def piece(start: np.ndarray, left: np.ndarray) -> np.ndarray:
        content = eight_at[start] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(content + left.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = piece(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) // 8
        span = np.repeat(long, further)
        skipped = 8 * (positions_in_group(further) + 1)
        pieces = piece(starts[span] + skipped, lengths[span] - skipped)
        hashes[long] += np.add.reduceat(pieces, np.cumsum(further) - further)
    return hashes


def hash_windows(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each word, a hash of the words at these offsets from it, whichever text they are in."""
    windows = np.zeros_like(hashes)
    for offset in offsets:
        factor = mix64(np.array([offset + 1], np.uint64)) | np.uint64(1)
        ahead = hashes[offset:]
        windows[: len(ahead)] += ahead * factor
    return windows


def count_remaining_words(counts: np.ndarray) -> np.ndarray:
    """For each word, the number of words from it to the end of its text, itself included."""
    return np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix of hashes as an Arrow array of lists of signed numbers."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
