"""Test the line deduplication index against reference SQL run over the full corpus."""

import random

import pytest
from pyspark.sql.functions import coalesce, lit, sha2

from beatwatch.llm import queries, statements
from beatwatch.llm.line_dedup import LineIndex, LineSettings, remove_repeated_lines
from beatwatch.sources import files
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    check_and_extract_documents,
    generate_text,
    run_sql,
)

FOOTER = "Subscribe to our made-up newsletter"


def assert_matches_reference(deduplicated_df, docs):
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    expected = run_sql(statements.DEDUPLICATED_LINES, documents=docs)
    assert_same_table(
        deduplicated_df.select("doc_id", "n_lines", "n_dropped", text_hash), expected
    )


def test_sample_matches_reference_sql(spark, small_data, sample):
    expected = run_sql(statements.DEDUPLICATED_LINES, documents=sample("documents"))
    assert_same_table(queries.deduplicated_lines(spark, small_data), expected)


def test_out_of_order_batches_match_full_corpus_result(spark, tmp_path, as_if_huge):
    rng = random.Random(1)
    lines = [
        FOOTER,
        f" {FOOTER.upper()}\t\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        FOOTER + " ",
    ]
    lines += [generate_text(seed, 6) for seed in range(50)]
    rows = [(id, "\n".join(rng.choices(lines, k=id % 6))) for id in range(60)] + [
        (60, None)
    ]
    rng.shuffle(rows)
    levels = []
    for batch in (0, 1, 2, 1, 3, 4):
        index = LineIndex(spark, str(tmp_path / "it's here"), LineSettings(fan_in=2))
        index.add(f"batch {batch}", create_documents_df(spark, rows[batch::5]))
        levels.append(index.levels)
    assert levels == [[0], [1], [1, 0], [1, 0], [2], [2, 0]]
    assert_matches_reference(
        index.remove_repeats(create_documents_df(spark, rows)),
        create_documents_df(spark, rows),
    )


def test_index_skips_known_duplicates_and_preserves_state_on_write_failure(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("Stopped")

    index = LineIndex(spark, str(tmp_path))
    index.add("newest", create_documents_df(spark, [(id, FOOTER) for id in (7, 8, 9)]))
    index.add(
        "older", create_documents_df(spark, [(1, f"{FOOTER}\n{generate_text(1, 9)}")])
    )
    assert spark.read.parquet(str(tmp_path / "level-*")).count() == 2

    next_batch_df = create_documents_df(spark, [(10, FOOTER)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_write)
        index.add("later", next_batch_df)
    reopened_index = LineIndex(spark, str(tmp_path))
    assert reopened_index.remove_repeats(next_batch_df).first().n_dropped == 1
    reopened_index.add("later", next_batch_df)
    assert reopened_index.remove_repeats(next_batch_df).first().n_dropped == 0
    with pytest.raises(ValueError, match="built with"):
        LineIndex(spark, str(tmp_path), LineSettings(min_chars=5))


def test_removes_only_duplicate_footers_from_edge_case_rows(spark):
    def append_footers(text):
        return text and f"{text}\n{FOOTER}\n{FOOTER}"

    docs = create_documents_df(
        spark,
        [
            (id, append_footers(text), source)
            for id, text, source in make_edge_case_rows()
        ],
    )
    expected = [
        (id, append_footers(text) if id == 2**63 - 1 else text, source)
        for id, text, source in make_edge_case_rows()
    ]
    assert_same_rows(
        check_and_extract_documents(remove_repeated_lines(docs, batches=2)), expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
