"""Weighted shingling, ProbMinHash signatures (Ertl, 2020) and probability Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatwatch.llm import words as W

# Limits the number of Poisson arrivals sampled per batch.
_ARRIVALS_PER_BATCH = 2**18


class Shingles(NamedTuple):
    """Distinct shingles stored contiguously by text, with weights that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return W.group_indices(np.diff(self.bounds))

    def of_texts(self, start: int, stop: int) -> "Shingles":
        span = slice(self.bounds[start], self.bounds[stop])
        bounds = self.bounds[start : stop + 1] - span.start
        return Shingles(self.hashes[span], self.weights[span], bounds)


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build weighted shingles of ``width`` words from ASCII-lowercased texts.

    A shorter text yields one shingle, or none if it has no words. A shingle that occurs n times has
    weight 1 + ln n before normalisation, so repetition counts without dominating the text.
    """
    words = W.split_words(pc.ascii_lower(texts))
    text_ids = words.owners
    # Pad between texts so that a short text's only shingle does not overlap the next text.
    positions = np.arange(len(text_ids)) + text_ids * width
    padded = np.zeros(len(text_ids) + len(texts) * width, np.uint64)
    padded[positions] = words.hashes()
    is_start = (
        W.count_remaining_words(words.counts)
        >= np.minimum(words.counts, width)[text_ids]
    )
    hashes = W.hash_windows(padded, range(width))[positions[is_start]]
    text_ids = text_ids[is_start]

    text_bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    for start, stop in zip(text_bounds, text_bounds[1:]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    unique_idx = np.flatnonzero(is_first)
    weights = 1 + np.log(np.diff(unique_idx, append=len(hashes)))
    weights /= np.bincount(text_ids[unique_idx], weights)[text_ids[unique_idx]]
    return Shingles(
        hashes[unique_idx], weights, np.searchsorted(unique_idx, text_bounds)
    )


def compute_signatures(shingles: Shingles, length: int) -> np.ndarray:
    """Compute ProbMinHash signatures, one row per text.

    Two rows match in a slot with probability equal to the texts' probability Jaccard similarity.

    Each shingle generates arrivals at random slots as a Poisson process, with its hash as the seed
    and its weight as the rate. Each slot keeps the earliest shingle. A shingle is dropped once its
    elapsed time passes the largest slot minimum of its text, which is immediate for most shingles.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * length, np.inf)
    signatures = np.zeros(n_texts * length, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_ids = shingles.owners
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = max(1, min(n_drawn // 2, _ARRIVALS_PER_BATCH // len(hashes)))
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[
            :, None
        ]
        bits = W.mix64(hashes + counters * W.GOLDEN_RATIO_64)
        intervals = (
            -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40) / rates
        )
        times = elapsed + (
            np.cumsum(intervals, axis=0) if batch_size > 1 else intervals
        )
        slots = text_ids * length + ((bits.view(np.int64) & 2**24 - 1) * length >> 24)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        draw_idx, shingle_idx = np.nonzero(times == min_times[slots])
        signatures[slots[draw_idx, shingle_idx]] = hashes[shingle_idx]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, length).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        elapsed = times[-1, active]
        n_drawn += batch_size
    return signatures.reshape(n_texts, length)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two texts (Moulton and Jiang, 2018).

    This is the sum, over shared shingles i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i), and
    equals standard Jaccard similarity if no shingle repeats. Sorting by x / y turns the inner sums
    into cumulative sums.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(
    left: Shingles, right: Shingles, columns_at_once: int = 4096
) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of left and right texts.

    If the shared shingles have total weight a in one text and b in the other, the bound is
    1 / (1/a + 1/b - 1), which is exact for equal weights. Matrix products compute a and b for all
    pairs at once.
    """
    shared = np.intersect1d(
        _sorted_unique(left.hashes), _sorted_unique(right.hashes), True
    )
    left_overlap, right_overlap = np.zeros(
        (2, len(left.bounds) - 1, len(right.bounds) - 1)
    )
    for start in range(0, len(shared), columns_at_once):
        columns = shared[start : start + columns_at_once]
        x = _build_weight_matrix(left, columns)
        y = _build_weight_matrix(right, columns)
        left_overlap += x @ np.sign(y).T
        right_overlap += np.sign(x) @ y.T
    product = left_overlap * right_overlap
    return product / np.maximum(left_overlap + right_overlap - product, 1e-30)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _build_weight_matrix(shingles: Shingles, columns: np.ndarray) -> np.ndarray:
    in_range = np.flatnonzero(
        (shingles.hashes >= columns[0]) & (shingles.hashes <= columns[-1])
    )
    col_idx = np.searchsorted(columns, shingles.hashes[in_range])
    found = columns[col_idx] == shingles.hashes[in_range]
    matrix = np.zeros((len(shingles.bounds) - 1, len(columns)), np.float32)
    matrix[shingles.owners[in_range[found]], col_idx[found]] = shingles.weights[
        in_range[found]
    ]
    return matrix
