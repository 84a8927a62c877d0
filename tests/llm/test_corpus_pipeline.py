"""End-to-end tests that check the effect of each pipeline stage on synthetic documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    create_df,
)


def write_data_dir(spark, data_dir, docs, benchmark_rows):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_df(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(99, 20)
    clean_rows = [
        (doc_id, generate_text(doc_id), "ab"[doc_id % 2]) for doc_id in range(100, 160)
    ]
    bad_rows = [
        (200, generate_text(200).replace(" ", "### "), "a"),
        (201, replace_words(generate_text(100), [50]), "a"),
        (202, f"{generate_text(202)} {replace_words(benchmark_text, [9])}", "a"),
    ]
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] != -7]
    docs = create_documents_df(spark, [*clean_rows, *bad_rows, *edge_case_rows])
    data_dir = write_data_dir(spark, tmp_path, docs, [(1, benchmark_text)])

    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source", *COLLIDING_COLUMNS]
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - filtered == Counter([200, 1, 2, 3, None, 8, 2**63 - 1])
    assert filtered - deduplicated == Counter([201, 5, 6])
    assert deduplicated - decontaminated == Counter([202])
    assert {mixed[doc_id] / decontaminated[doc_id] for doc_id in decontaminated} == {
        0,
        1,
        2,
        3,
    } and sharded == mixed
    assert docs.select("shard", "slot").distinct().count() == mixed.total()


def test_empty_corpus_returns_no_rows(spark, tmp_path, no_docs):
    result = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, no_docs, []))
    assert result.columns == [*no_docs.columns, "shard", "slot"] and result.isEmpty()
