"""Named queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    sha2,
    sort_array,
    struct,
)

from beatwatch.datasets import get_table_path
from beatwatch.llm import (
    chat,
    chat_audit,
    decontamination,
    frames,
    language_model,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    sharding,
    warc,
)
from beatwatch.operators.joins import join_lookup
from beatwatch.session import new_scratch_dir

SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations as formatted text, token ids and loss masks."""
    turns = table(spark, data_dir, "conversations")
    return chat.format_conversations(turns, chat.ChatCodec.load(spark))


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and audit the content decoded from the text and the loss mask."""
    codec = chat.ChatCodec.load(turns.sparkSession)
    return chat_audit.audit_conversations(
        chat.format_conversations(turns, codec), codec
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families that each document declares."""
    docs = table(spark, data_dir, "documents")
    return licences.scan_licences(docs, licences.train_licence_model(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    doc_sizes = mixing.compute_document_sizes(table(spark, data_dir, "documents"))
    mix = mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    placements = sort_array(collect_list(struct("shard", "position"))).alias("places")
    usage = mix.placements.groupBy("digest").agg(
        F.sum("size").alias("taken"), placements
    )
    return (
        join_lookup(
            doc_sizes.join(usage, "digest", "left"),
            mix.sources.drop("source"),
            ["source_key"],
        )
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(places, array()) AS places",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read back the record metadata."""
    warc_dir = new_scratch_dir(spark, "warc")
    warc.write_pages(table(spark, data_dir, "pages"), warc_dir)
    return warc.read_pages(spark, warc_dir).drop("url", "html")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    doc_metadata = table(spark, data_dir, "documents").select(
        frames.doc_id(),
        sharding.stored_size().alias("size"),
        crc32(frames.text_or_empty()).alias("text_crc32"),
        frames.digest(),
    )
    keys = col("size"), col("digest"), col("doc_id")
    return sharding.assign_shards(doc_metadata, SHARDS, *keys).rows.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text signals, probability of being good and ``kept`` flag."""
    return quality.score_quality(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
        "objections",
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split of the corpus."""
    held_out = expr("crc32(string(doc_id)) % 10 <=> 0")
    return language_model.score_documents(table(spark, data_dir, "documents"), held_out)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    cleaned = line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))
    text_hash = sha2(frames.text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_hash)


QUERIES = (
    quality_verdicts,
    duplicate_classes,
    deduplicated_lines,
    contaminated_documents,
    document_licences,
    document_perplexities,
    source_mix,
    document_shards,
    chat_examples,
    archived_pages,
)
