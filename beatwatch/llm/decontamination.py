"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions.

A seed is the hash of the tokens selected by a fixed mask, so substitutions at the other positions
do not change it (Ma, Tromp and Li, 2002). Document seeds are joined to benchmark seeds, and each
hit is then verified by comparing the surrounding tokens one by one.

A Bloom filter of the benchmark seeds prunes nearly all of the corpus before that join. Its size
is capped; an oversized benchmark raises the false positive rate but causes no false negatives.
"""

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    collect_set,
    expr,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    when,
    zip_with,
)

from beatwatch.functions.columns import evaluate_once
from beatwatch.llm import frames
from beatwatch.llm import words as W
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats

# The Bloom filter has four 64-bit cells per seed, up to 32 MB. A seed sets three bits of one cell.
_CELLS_PER_SEED = 4
_MAX_CELL_BITS = 22
_BIT_FIELDS = (0, 6, 12)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"

_SEED_SCHEMA = "seed long, position int, n_tokens int, context array<long>"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedSettings:
    """Settings for spaced-seed matching.

    An overlap is ``window`` consecutive tokens with at most ``substitutions`` mismatches. In a
    mask, 1 marks a token to hash and 0 a token to ignore. The masks are rejected unless every
    possible overlap is detected by at least one of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")

    def __post_init__(self):
        if any(
            set(mask) - {"0", "1"} or not 0 < len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("A mask is made of 0 and 1, and no longer than the window")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError("These masks would miss some overlaps")

    def tolerance(self, length: int) -> int:
        """Return how many substitutions the masks always tolerate in ``length`` tokens.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for mismatches in itertools.combinations(range(length), count):
                if not any(
                    placement.isdisjoint(mismatches) for placement in placements
                ):
                    return count - 1
        return self.substitutions

    @property
    def margin(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark ``item_id``.

    The overlap spans document tokens ``[first_token, stop_token)`` and starts at ``item_token`` in
    the item; ``substitutions`` is the mismatch count of its best window. Tokens are lowercased runs
    of letters and digits. An item shorter than the window must match in full, within the masks'
    ``tolerance``, and an item shorter than every mask is ignored. Null and empty texts never match,
    long texts are not truncated, and duplicate rows on either side count once. A passage shared by
    several items is compared only once, then attributed to each of them.
    """
    item_seeds = frames.store(_build_benchmark_seeds(benchmark, settings), "item-seeds")
    matches = frames.store(
        _find_verified_hits(docs, item_seeds, settings), "verified-hits"
    )
    item_positions = item_seeds.select("passage", "item_id", "item_position")
    return (
        join_lookup(matches, item_positions, ["passage"], "inner")
        .groupBy(
            "doc_id", "digest", "item_id", expr("position - item_position AS shift")
        )
        .agg(
            F.min("first_token").alias("first_token"),
            F.max("stop_token").alias("stop_token"),
            F.min("substitutions").alias("substitutions"),
        )
        .withColumn("item_token", expr("first_token - shift"))
        .drop("shift")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return each row's contamination flag, matching item IDs and longest overlap in tokens.

    The flag depends only on the text, not the ID. An empty benchmark flags nothing.
    """
    overlaps_by_digest = (
        find_overlaps(docs, benchmark, settings)
        .groupBy("digest")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            expr("max(stop_token - first_token) AS overlap_tokens"),
        )
    )
    doc_digests = docs.select(frames.doc_id(), frames.digest())
    return join_lookup(doc_digests, overlaps_by_digest, ["digest"]).selectExpr(
        "doc_id",
        "overlap_tokens IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(overlap_tokens, 0) AS overlap_tokens",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return the uncontaminated rows with all their columns, skipping the item ID lookup."""
    hits = _find_verified_hits(
        docs, _build_benchmark_seeds(benchmark, settings), settings
    )
    return frames.exclude_by_digest(docs, hits)


def _find_verified_hits(
    docs: DataFrame, item_seeds: DataFrame, settings: SeedSettings
) -> DataFrame:
    """Return the document seed hits whose context matches a benchmark ``passage``."""
    passages = checkpoint_with_stats(
        item_seeds.select("seed", "passage", "item_context", "width").distinct()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(passages)
    )
    rows = docs.select(frames.doc_id(), frames.digest(), "text")
    seeds = frames.scan_texts(
        rows, functools.partial(_extract_seeds, settings, bloom_filter), _SEED_SCHEMA
    )
    candidates = frames.store(seeds, "sieved-seeds")
    hits = join_lookup(
        candidates, passages.frame, ["seed"], "inner", size_bytes=passages.size_bytes
    )
    return _find_matching_spans(hits, settings)


def _build_benchmark_seeds(benchmark: DataFrame, settings: SeedSettings) -> DataFrame:
    """Extract every item's seeds, each with the ``width`` of the window that must match around it.

    Rows with the same seed, context and width share a 128-bit ``passage`` hash.
    """
    items = benchmark.select("item_id", "text").distinct()
    return frames.scan_texts(
        items, functools.partial(_extract_seeds, settings, None), _SEED_SCHEMA
    ).selectExpr(
        "item_id",
        "position AS item_position",
        "seed",
        "context AS item_context",
        f"least(n_tokens, {settings.window}) AS width",
        "unhex(left(sha2(to_json(struct(seed, context, width)), 256), 32)) AS passage",
    )


def _find_matching_spans(hits: DataFrame, settings: SeedSettings) -> DataFrame:
    """Slide a window over each hit's contexts and return the token span of the matching windows.

    A window that extends outside either text never matches.
    """
    tolerances = lit(
        [settings.tolerance(width) for width in range(settings.window + 1)]
    )
    costs = zip_with(
        "context",
        "item_context",
        lambda doc_hash, item_hash: when(
            (doc_hash == 0) | (item_hash == 0), settings.window + 1
        ).otherwise((doc_hash != item_hash).cast("int")),
    )
    window_cost_sql = (
        "i -> aggregate(slice(costs, i, width), 0, (total, cost) -> total + cost)"
    )
    windows = expr(
        f"""transform(transform(sequence(1, size(costs) - width + 1), {window_cost_sql}),
                      (cost, start) -> named_struct(
                          'token', position - {settings.margin} + start, 'cost', cost))"""
    )
    matching_windows = F.filter(
        windows, lambda window: window["cost"] <= get(tolerances, "width")
    )
    return (
        hits.withColumn("costs", evaluate_once(costs))
        .withColumn("windows", evaluate_once(matching_windows))
        .filter("size(windows) > 0")
        .selectExpr(
            "doc_id",
            "digest",
            "passage",
            "position",
            "array_min(windows.token) AS first_token",
            "array_max(windows.token) + width AS stop_token",
            "array_min(windows.cost) AS substitutions",
        )
    )


def _extract_seeds(
    settings: SeedSettings, sieve: Broadcast | None, texts: pa.Array
) -> frames.ScanResult:
    """Extract seeds with their surrounding token hashes, zero-padded outside the text.

    If the broadcast Bloom filter ``sieve`` is given, return only the seeds that pass it.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    words = W.split_words(normalized, W.LETTER_OR_DIGIT)
    hashes = words.hashes()
    remaining = W.count_remaining_words(words.counts)
    mask_results = []
    for mask in settings.masks:
        seeds = W.hash_windows(hashes, _get_mask_offsets(mask))
        indices = (
            np.arange(len(seeds))
            if sieve is None
            else _probe_bloom_filter(sieve.value, seeds)
        )
        indices = indices[remaining[indices] >= len(mask)]
        mask_results.append((indices, seeds[indices]))
    indices, seeds = map(np.concatenate, zip(*mask_results))

    text_indices = words.owners[indices]
    positions = words.counts[text_indices] - remaining[indices]
    offsets = np.arange(-settings.margin, settings.window)
    in_bounds = (offsets >= -positions[:, None]) & (offsets < remaining[indices, None])
    context = hashes.take(indices[:, None] + offsets, mode="clip") * in_bounds
    return text_indices, {
        "seed": seeds.view(np.int64),
        "position": positions,
        "n_tokens": words.counts[text_indices],
        "context": W.to_arrow_lists(context),
    }


def _build_bloom_filter(passages: CheckpointedFrame) -> np.ndarray:
    cell_bits = min((_CELLS_PER_SEED * passages.rows + 1).bit_length(), _MAX_CELL_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    cell_index = shiftrightunsigned("seed", 64 - cell_bits)
    indices, bitmasks = (
        passages.frame.groupBy(cell_index)
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
        .columns
    )
    bloom_filter = np.zeros(2**cell_bits, np.uint64)
    bloom_filter[indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    return bloom_filter


def _probe_bloom_filter(sieve: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cells = sieve[(seeds >> np.uint64(65 - len(sieve).bit_length())).view(np.int64)]
    might_contain = np.uint64(1)
    for shift in _BIT_FIELDS:
        might_contain = might_contain & (
            cells >> ((seeds >> np.uint64(shift)) & np.uint64(63))
        )
    return np.flatnonzero(might_contain)
