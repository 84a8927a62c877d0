"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Identical texts collapse into one node. Nodes whose signatures match on a whole band share a bucket,
and two nodes in a bucket get an edge if their exact similarity reaches the threshold. The resulting
classes match an all-pairs comparison within each bucket, but the pairs are never materialized:

1. Each member is compared with its bucket's leader. This resolves a large group of near duplicates
   in linear time.
2. In buckets that still contain several classes, a text remains a candidate only if enough of its
   shingles occur in other classes for it to match the bucket's hub, the text with the most shared
   shingle weight. This prunes texts that only share a passage or a template.
3. The remaining candidates are compared across classes, block by block: first against a few blocks
   of their bucket, starting with the hub's, then against more only while they remain unmerged.

Texts are compared in groups of bounded size, called panels. A panel emits only the edges that merge
two classes.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from beatwatch.llm import frames, probminhash
from beatwatch.llm import words as W
from beatwatch.llm.chunks import iter_text_chunks
from beatwatch.operators.batches import Batches
from beatwatch.operators.components import connected_components
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats

# Rounding tolerances for exact similarities and for upper bounds summed in single precision.
_EXACT_SLACK, _BOUND_SLACK = 1e-9, 1e-3

# Minimum bytes counted per text, which limits a block to a few hundred texts.
_MIN_LOAD = 4096

# A leader is cheap to replicate, so each block of its followers is split into this many panels.
_LEADER_PANELS = 8

# Growth factor for the number of blocks per bucket covered by each round of comparisons.
_WAVE_GROWTH = 4


@dataclass(frozen=True)
class NearSettings:
    """Near-duplicate settings. The default bands miss 1 in 17,000 pairs at the threshold.

    Attributes:
        block_bytes: Bytes of text on each side of a panel. Affects performance, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6
    block_bytes: int = 2**21

    def __post_init__(self):
        counts = self.shingle_words, self.bands, self.band_slots, self.block_bytes
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts be positive"
            )


def near_duplicate_classes(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Assign each row a ``class_id``: the smallest ``doc_id`` in its connected component.

    Identical texts always share a class, with null treated as empty text. A text without words has
    no other matches. Long texts are not truncated. Duplicate rows are preserved, and a class whose
    ids are all null has a null ``class_id``. Empty input produces empty output.
    """
    doc_keys = docs.select(frames.doc_id(), frames.digest())
    labelled_docs = join_lookup(
        doc_keys, _find_representatives(docs, settings), ["digest"]
    )
    return labelled_docs.selectExpr(
        "doc_id", "if(keeper IS NULL, doc_id, keeper.doc_id) AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Keep exactly one row per class, choosing the smallest id and preserving all columns."""
    representatives = checkpoint_with_stats(
        _find_representatives(docs, settings), repeats=F.max("keeper.may_repeat")
    )
    nested_docs = frames.nest_columns(docs, frames.doc_id(), frames.digest())
    retained_docs = join_lookup(
        nested_docs,
        representatives.frame,
        ["digest"],
        size_bytes=representatives.size_bytes,
    ).filter("keeper IS NULL OR (keeper.digest = digest AND keeper.doc_id <=> doc_id)")
    if representatives.stats["repeats"]:
        deduplicated_docs = retained_docs.filter("keeper.may_repeat").dropDuplicates(
            ["digest"]
        )
        retained_docs = retained_docs.filter(
            "keeper.may_repeat IS NOT TRUE"
        ).unionByName(deduplicated_docs)
    return frames.unnest_columns(retained_docs)


def _find_representatives(docs: DataFrame, settings: NearSettings) -> DataFrame:
    """Return the representative (``keeper``) for each ``digest`` in a class with multiple rows."""
    nodes = _build_sketched_nodes(docs, settings)
    members = _get_bucket_members(nodes)
    texts = _get_candidate_texts(members, nodes, docs)
    labelled_nodes = nodes.drop("buckets").withColumn("class", col("node"))
    for merges in _iter_class_merges(members, texts, settings):
        labelled_nodes = _relabel_classes(labelled_nodes, merges)
    labelled_nodes = frames.store(labelled_nodes, "classes")

    sort_key = struct("first.unnamed", "first.doc_id", "digest", "first.may_repeat")
    class_stats = labelled_nodes.groupBy("class").agg(
        F.min(sort_key).alias("keeper"), expr("sum(rows) rows")
    )
    duplicate_classes = class_stats.filter("rows > 1").drop("rows")
    return join_lookup(labelled_nodes, duplicate_classes, ["class"], "inner").select(
        "digest", "keeper"
    )


def _iter_class_merges(
    members: DataFrame, texts: DataFrame, settings: NearSettings
) -> Iterator[CheckpointedFrame]:
    """Yield the class merges from each round of panels until no bucket can produce a new edge."""
    merges = _find_class_components(
        _build_leader_panels(members, settings), texts, settings
    )
    yield merges
    candidates = members.filter("node != leader").withColumn("class", col("node"))
    for round_num in itertools.count(1):
        candidates = _find_remaining_candidates(
            _relabel_classes(candidates, merges), texts, settings
        )
        if candidates is None:
            return
        layouts = _plan_bucket_blocks(candidates, settings)
        block_limit = _WAVE_GROWTH**round_num
        merges = _find_class_components(
            _block_panels(candidates, layouts, block_limit), texts, settings
        )
        yield merges
        if layouts.stats["widest"] <= block_limit:
            return


def _build_sketched_nodes(docs: DataFrame, settings: NearSettings) -> DataFrame:
    """Build one numbered ``node`` per distinct text, with its LSH ``buckets`` and ``first`` row."""
    load_bytes = greatest(octet_length(frames.text_or_empty()), lit(_MIN_LOAD)).alias(
        "load"
    )
    keyed_docs = docs.select(frames.doc_id(), frames.digest(), load_bytes, "text")
    sketches = frames.store(
        frames.scan_texts(
            keyed_docs,
            functools.partial(_compute_band_keys, settings),
            "buckets array<long>",
        ).withColumn("node", monotonically_increasing_id()),
        "sketches",
    )
    counts_by_id = sketches.groupBy("digest", "doc_id").agg(
        count("*").alias("rows"), F.min("node").alias("node")
    )
    first_row = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, rows > 1 AS may_repeat))"
    )
    digest_stats = counts_by_id.groupBy("digest").agg(
        first_row.alias("first"),
        F.sum("rows").alias("rows"),
        F.min("node").alias("chosen"),
    )
    return (
        join_lookup(sketches, digest_stats.filter("rows > 1"), ["digest"])
        .filter("chosen IS NULL OR chosen = node")
        .selectExpr(
            "node",
            "digest",
            "load",
            "buckets",
            "coalesce(rows, 1) AS rows",
            "coalesce(first, struct(doc_id IS NULL AS unnamed, doc_id, false AS may_repeat)) first",
        )
    )


def _compute_band_keys(settings: NearSettings, texts: pa.Array) -> frames.ScanResult:
    shingles = probminhash.weighted_shingles(texts, settings.shingle_words)
    signatures = probminhash.compute_signatures(
        shingles, settings.bands * settings.band_slots
    )
    salted = W.mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * W.GOLDEN_RATIO_64
    )
    band_keys = W.to_arrow_lists(
        salted.reshape(len(texts), settings.bands, -1).sum(axis=2)
    )
    row_indices = np.arange(len(texts))
    return row_indices, {
        "buckets": band_keys.take(
            pa.array(row_indices, mask=np.diff(shingles.bounds) == 0)
        )
    }


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, each with its bucket's ``leader``."""
    entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), expr("count(1) size")
    )
    candidate_buckets = buckets.filter("size > 1").drop("size")
    return frames.store(
        join_lookup(entries, candidate_buckets, ["bucket"], "inner"), "bucket-members"
    )


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the texts to compare, deduplicated by node."""
    candidate_nodes = nodes.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = join_lookup(
        docs.select(frames.digest(), "text"), candidate_nodes, ["digest"], "inner"
    )
    return frames.store(
        candidate_texts.select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )


def _relabel_classes(rows: DataFrame, merges: CheckpointedFrame) -> DataFrame:
    joined = join_lookup(rows, merges.frame, ["class"], size_bytes=merges.size_bytes)
    return joined.withColumn("class", coalesce("component", "class")).drop("component")


def _build_leader_panels(members: DataFrame, settings: NearSettings) -> DataFrame:
    """Build panels that pair each leader with blocks of its followers from all buckets."""
    followers = (
        members.filter("node != leader").select("leader", "node", "load").distinct()
    )
    num_blocks = ceil(F.sum("load") * _LEADER_PANELS / settings.block_bytes).alias(
        "blocks"
    )
    leaders = checkpoint_with_stats(followers.groupBy("leader").agg(num_blocks))
    left = leaders.packed.selectExpr(
        "leader",
        "explode(sequence(0, blocks - 1)) AS block",
        "0 AS side",
        "leader AS node",
    )
    right = join_lookup(
        followers, leaders.frame, ["leader"], size_bytes=leaders.size_bytes
    ).selectExpr("leader", "pmod(xxhash64(node), blocks) AS block", "1 AS side", "node")
    return left.unionByName(right).selectExpr(
        "concat_ws(' ', leader, block) AS panel", "side", "node", "node AS class"
    )


def _find_remaining_candidates(
    followers: DataFrame, texts: DataFrame, settings: NearSettings
) -> DataFrame | None:
    """Return the followers that could still merge two classes in a bucket, or None if none remain.

    A text's ``mass`` is the total weight of its shingles that also occur in other classes. The
    similarity of texts with masses a and b is at most 1 / (1/a + 1/b - 1), and so at most min(a, b).
    """
    multiclass_members = checkpoint_with_stats(
        _filter_multiclass_groups(followers.drop("is_hub"), "bucket")
    )
    if not multiclass_members.rows:
        return None
    candidate_texts = join_lookup(
        texts,
        multiclass_members.packed.select("node", "class").distinct(),
        ["node"],
        "inner",
    )
    extract_shingles = functools.partial(_extract_shingles, settings.shingle_words)
    shingles = frames.scan_texts(
        candidate_texts, extract_shingles, "shingle long, weight double"
    )
    shared_mass = (
        _filter_multiclass_groups(shingles, "shingle")
        .groupBy("node")
        .agg(expr("sum(weight) mass"))
    )
    min_similarity = settings.threshold - _BOUND_SLACK
    eligible_members = join_lookup(
        multiclass_members.packed,
        shared_mass.filter(col("mass") >= min_similarity),
        ["node"],
        "inner",
    )
    hubs = eligible_members.groupBy("bucket").agg(
        expr("max(struct(mass, node)) AS hub")
    )
    candidates = (
        join_lookup(eligible_members, hubs, ["bucket"], "inner")
        .filter(expr("1 / (1 / mass + 1 / hub.mass - 1)") >= min_similarity)
        .select(*multiclass_members.frame.columns, expr("node = hub.node AS is_hub"))
    )
    remaining = checkpoint_with_stats(_filter_multiclass_groups(candidates, "bucket"))
    return remaining.packed if remaining.rows else None


def _filter_multiclass_groups(rows: DataFrame, key: str) -> DataFrame:
    groups = rows.groupBy(key).agg(expr("min(class) != max(class) AS mixed"))
    return join_lookup(rows, groups.filter("mixed").select(key), [key], "semi")


def _extract_shingles(width: int, texts: pa.Array) -> frames.ScanResult:
    shingles = probminhash.weighted_shingles(texts, width)
    return shingles.owners, {
        "shingle": shingles.hashes.view(np.int64),
        "weight": shingles.weights,
    }


def _plan_bucket_blocks(
    members: DataFrame, settings: NearSettings
) -> CheckpointedFrame:
    """Split each bucket into ``blocks``, reserving the first ``major`` for its ``largest`` class.

    No blocks are reserved if the bucket fits in a single block.
    """
    needs_split = F.sum("load") > settings.block_bytes
    largest_class_blocks = when(
        needs_split, ceil(F.max("load") / settings.block_bytes)
    ).otherwise(0)
    other_blocks = ceil((F.sum("load") - F.max("load")) / settings.block_bytes)
    class_sizes = members.groupBy("bucket", "class").agg(F.sum("load").alias("load"))
    layouts = class_sizes.groupBy("bucket").agg(
        when(needs_split, max_by("class", "load")).alias("largest"),
        largest_class_blocks.alias("major"),
        (largest_class_blocks + other_blocks).alias("blocks"),
    )
    return checkpoint_with_stats(layouts, widest=F.max("blocks"))


def _block_panels(
    members: DataFrame, layouts: CheckpointedFrame, block_limit: int
) -> DataFrame:
    """Build panels that pair each bucket's first ``block_limit`` blocks with all of its blocks.

    Block pairs within the largest class are skipped.
    """
    hash_sql = "if(is_hub, 0, xxhash64(node))"
    block_sql = f"if(class = largest, pmod({hash_sql}, major), major + pmod({hash_sql}, blocks - major))"
    first_block_sql = "if(block < major, major, 0)"
    last_block_sql = f"if(block < {block_limit}, blocks, {block_limit}) - 1"
    return (
        join_lookup(members, layouts.frame, ["bucket"], size_bytes=layouts.size_bytes)
        .withColumn("block", expr(block_sql))
        .filter(f"{first_block_sql} <= {last_block_sql}")
        .withColumn(
            "opposite", expr(f"explode(sequence({first_block_sql}, {last_block_sql}))")
        )
        .selectExpr(
            "concat_ws(' ', bucket, least(block, opposite), greatest(block, opposite)) AS panel",
            "int(block > opposite) AS side",
            "node",
            "class",
        )
    )


def _find_class_components(
    panel_members: DataFrame, texts: DataFrame, settings: NearSettings
) -> CheckpointedFrame:
    """Verify the panels and map each ``class`` that has an edge to its connected ``component``."""
    edges = (
        join_lookup(panel_members, texts, ["node"], "inner")
        .repartition(frames.get_shuffle_partitions(panel_members.sparkSession), "panel")
        .sortWithinPartitions("panel", "side")
        .select("panel", "side", "class", "text")
        .mapInArrow(functools.partial(_verify_panels, settings), "a long, b long")
    )
    return checkpoint_with_stats(
        connected_components(edges).withColumnRenamed("node", "class")
    )


def _verify_panels(settings: NearSettings, batches: Batches) -> Batches:
    for table in _rebatch_by_panel(batches):
        texts = table["text"].combine_chunks()
        shingles = probminhash.weighted_shingles(texts, settings.shingle_words)
        panels, sides, classes = (
            table[name].to_numpy() for name in ("panel", "side", "class")
        )
        bounds = [0, *np.flatnonzero(panels[1:] != panels[:-1]) + 1, len(panels)]
        edges = []
        for start, stop in zip(bounds, bounds[1:]):
            panel_shingles = shingles.of_texts(start, stop)
            sides_and_classes = sides[start:stop], classes[start:stop].copy()
            edges += _find_class_edges(
                panel_shingles, *sides_and_classes, settings.threshold
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _rebatch_by_panel(batches: Batches) -> Iterator[pa.Table]:
    """Regroup rows sorted by panel into small tables without splitting any panel."""
    buffer = []
    for chunk in iter_text_chunks(batches):
        last_panel = chunk["panel"][-1]
        last_panel_start = chunk["panel"].index(last_panel).as_py()
        if last_panel_start or (buffer and buffer[-1]["panel"][-1] != last_panel):
            yield pa.Table.from_batches([*buffer, chunk[:last_panel_start]])
            buffer = []
        buffer.append(chunk[last_panel_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_class_edges(
    panel_shingles: probminhash.Shingles,
    sides: np.ndarray,
    classes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield the class pairs merged by one panel. A one-sided panel is compared with itself."""
    split = np.count_nonzero(sides == 0) % len(sides)
    left = panel_shingles.of_texts(0, split or len(sides))
    right = panel_shingles.of_texts(split, len(sides))
    candidate_mask = (
        probminhash.similarity_upper_bounds(left, right) >= threshold - _BOUND_SLACK
    )
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        for j in (
            np.flatnonzero(candidate_mask[i] & (classes[split:] != classes[i])) + split
        ):
            if classes[i] == classes[j]:
                continue
            pair = panel_shingles.of_texts(i, i + 1), panel_shingles.of_texts(j, j + 1)
            if probminhash.probability_jaccard(*pair) >= threshold - _EXACT_SLACK:
                yield classes[i], classes[j]
                classes[classes == classes[j]] = classes[i]
