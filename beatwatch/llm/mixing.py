"""Weighted source mixing in which every output shard is an unbiased sample of the mixture.

Each source's documents are concatenated in a seeded order, repeated over epochs up to the source's
target, and split into blocks. A binary tree over the shards then divides these exact block quotas:
each node assigns a multivariate hypergeometric sample of its quota to its left child and the rest
to its right child. This matches a global shuffle of all blocks without performing one. Each shard
takes its own range of every source's permuted blocks and shuffles its documents locally.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftright,
    xxhash64,
)

from beatwatch.llm import frames
from beatwatch.llm.splitting_tree import split_quotas
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.operators.ordering import with_running_totals

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block numbers.
_PRIME = 1_609_587_929_392_839_161


@dataclass(frozen=True)
class MixSettings:
    """Size and shard layout settings for a mix.

    Attributes:
        volume: The target word count, as a multiple of the corpus word count.
        max_epochs: The maximum number of times a document may be sampled.
        block_words: The size, in words, of the blocks assigned to shards.
        min_shards: The number of shards, increased if they would exceed ``max_shard_words``.
    """

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    min_shards: int = 64
    max_shard_words: int = 2**27
    seed: int = 0

    def __post_init__(self):
        counts = (
            self.max_epochs,
            self.block_words,
            self.min_shards,
            self.max_shard_words,
        )
        if self.volume < 0 or min(counts) < 1:
            raise ValueError(
                "Epochs, blocks and shards must be positive, and volume not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    """Per-source targets and document placements for a mix.

    Attributes:
        sources: ``source``, ``weight``, ``source_size`` and ``target``, keyed by ``source_key``.
        placements: One row per document occurrence, with its ``epoch``, ``shard`` and ``position``.
    """

    sources: DataFrame
    placements: DataFrame

    def apply(
        self, docs: DataFrame, places: tuple[str, ...] = ("epoch", "shard", "position")
    ) -> DataFrame:
        """Return each row once per placement, adding the placement columns named in ``places``."""
        placements = self.placements.select("digest", *places)
        placed_docs = join_lookup(
            frames.nest_columns(docs, _document_key()), placements, ["digest"], "inner"
        )
        return frames.unnest_columns(
            placed_docs, **{name: col(name) for name in places}
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write a new Parquet dataset partitioned by shard, with each shard in shuffled order."""
        sorted_docs = (
            self.apply(docs)
            .repartition("shard")
            .sortWithinPartitions("shard", "position")
        )
        sorted_docs.write.partitionBy("shard").parquet(path)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each document's word count as ``size``, which is 0 for null or empty text.

    Rows with the same id, source and text (nulls compare equal) collapse into one document, with
    the row count in ``copies``. All copies count towards the source size and are sampled together.
    """
    size = (
        regexp_count(frames.text_or_empty(), lit(frames.WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    row_sizes = docs.select(
        _document_key(), frames.doc_id(), col("source").cast("string"), size
    )
    doc_sizes = row_sizes.groupBy(*row_sizes.columns).agg(count("*").alias("copies"))
    return checkpoint_with_stats(
        doc_sizes.withColumn("source_key", _source_key())
    ).frame


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit(list(weight_cycle)), source_index % len(weight_cycle))
    return doc_sizes.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix from ``compute_document_sizes`` output and a table of ``source`` and ``weight``.

    The volume is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. Documents are never
    split, however long, so a source misses its target by at most half a document. Sample counts
    within a source differ by at most one.

    Null is a valid source. A source with no positive weight or no words contributes nothing,
    duplicate weight rows are summed, and empty input produces an empty plan. The plan depends on
    the seed and the rows, not on row order. Documents are distributed across tasks even within one
    source, but the list of sources, one number each, must fit in a single task.
    """
    sources = _compute_source_targets(doc_sizes, weights, settings)
    num_shards = max(
        settings.min_shards, -int(-sources.stats["words"] // settings.max_shard_words)
    )
    block_shards = _assign_blocks_to_shards(sources, num_shards, settings.seed)
    placements = join_lookup(
        _explode_epochs(doc_sizes, sources, settings),
        block_shards,
        ["kind", "block"],
        "inner",
    )
    sort_key = xxhash64(lit(settings.seed), "epoch", "digest")
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, "digest", "epoch")
        )
        - 1
    )
    return MixPlan(
        sources.frame.select("source_key", "source", "weight", "source_size", "target"),
        placements.select(
            *doc_sizes.columns, "epoch", "shard", position.alias("position")
        ),
    )


def _document_key() -> Column:
    return frames.digest(col("doc_id"), col("source"))


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> CheckpointedFrame:
    """Compute each source's ``target``, block ``quota`` and numeric index ``kind``.

    Uses water-filling: sources reach their cap in order of size divided by weight. Assuming that
    the first k sources are capped underestimates the words per unit of weight unless k is correct,
    so the maximum over all k is the true value.
    """
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        expr("sum(size * copies) AS source_size")
    )
    weights_by_source = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key().alias("source_key")
    )
    weighted_sources = source_sizes.join(
        weights_by_source.agg(expr("double(sum(weight)) AS weight")),
        "source_key",
        "left",
    )

    cap = col("source_size") * settings.max_epochs
    weight = col("weight")
    asc_window = Window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    desc_window = Window.orderBy((cap / weight).desc_nulls_first(), desc("source_key"))
    global_window = Window.partitionBy()
    volume = F.sum("source_size").over(global_window) * float(settings.volume)
    words_per_weight = (volume - (F.sum(cap).over(asc_window) - cap)) / F.sum(
        weight
    ).over(desc_window)
    uncapped_target = coalesce(F.max("level").over(global_window) * weight, lit(0.0))
    return checkpoint_with_stats(
        weighted_sources.withColumns(
            {"level": words_per_weight, "kind": row_number().over(asc_window) - 1}
        )
        .withColumn("target", least(uncapped_target, cap.cast("double")))
        .withColumn("quota", ceil(col("target") / settings.block_words)),
        words=coalesce(F.sum("target"), lit(0.0)),
    )


def _explode_epochs(
    doc_sizes: DataFrame, sources: CheckpointedFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document and epoch whose midpoint offset is below the source's target."""
    source_targets = sources.frame.select("source_key", "kind", "source_size", "target")
    hashed_docs = join_lookup(
        doc_sizes, source_targets, ["source_key"], size_bytes=sources.size_bytes
    ).select(
        "*",
        xxhash64(lit(settings.seed), "digest").alias("draw"),
        expr("size * copies words"),
    )
    slice_bits = (
        4 * frames.get_shuffle_partitions(doc_sizes.sparkSession)
    ).bit_length()
    order_cols = [col("draw"), col("digest")]
    doc_offsets = with_running_totals(
        hashed_docs,
        ["kind"],
        order_cols,
        ["words"],
        shiftright("draw", 64 - slice_bits),
    )
    return (
        doc_offsets.withColumn("epoch", explode(lit(list(range(settings.max_epochs)))))
        .withColumn("middle", expr("epoch * source_size + words_before + words / 2"))
        .filter("middle < target")
        .withColumn("block", floor(col("middle") / settings.block_words))
    )


def _assign_blocks_to_shards(
    sources: CheckpointedFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign blocks to shards by mapping each shard's rank range through a permutation."""
    ranks = split_quotas(sources.frame, num_shards, seed).withColumn(
        "rank", expr("explode(sequence(first, first + share - 1))")
    )
    offset = xxhash64(lit(seed), "kind")
    block = pmod(col("rank").cast("decimal(18)") * _PRIME + offset, col("quota"))
    return ranks.select("kind", block.cast("long").alias("block"), "shard")
