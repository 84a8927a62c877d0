"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's output and writes Parquet to the shared directory, so losing
an executor never forces an earlier stage to be recomputed.

Every stage processes texts without truncation, preserves all input columns regardless of name,
accepts nulls in any column, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.llm import decontamination, mixing, near_duplicates, quality, sharding
from beatwatch.llm.queries import SHARDS, table
from beatwatch.session import new_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules or have null or empty text.

    Duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster. Treat null text as empty."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the benchmark in ``sf_dir``. Keep null or empty texts."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to meet its source's target weight.

    Null is treated as its own source, and duplicate rows are kept or dropped together.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes)).apply(
        docs, places=()
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Identical texts share a shard; null counts as empty."""
    return sharding.shard_documents(docs, SHARDS).rows


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    scratch_dir = new_scratch_dir(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
