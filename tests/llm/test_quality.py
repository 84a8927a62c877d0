"""Test text counts against SQL and the label model against known accuracies and held-out labels."""

import numpy as np
import pytest

from beatwatch.llm import quality, queries, statements
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    check_and_extract_documents,
    generate_text,
    create_df,
    run_sql,
)


def assert_counts_match_reference(scored_df, docs):
    expected = run_sql(statements.BASIC_TEXT_COUNTS, documents=docs)
    assert_same_table(scored_df.select(*expected.column_names), expected)


def test_sample_counts_match_reference_and_predictions_match_labels(
    spark, small_data, sample
):
    scored_df = queries.quality_verdicts(spark, small_data)
    assert_counts_match_reference(scored_df, sample("documents"))
    rows = scored_df.join(sample("labels"), "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed]) > 0.98
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    eight_gram = "a b c d e f g h"
    texts = [text for _, text, _ in make_edge_case_rows() if len(text or "") < 10**5]
    texts += [
        eight_gram,
        f"{eight_gram} x {eight_gram} a",
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \nx\r\n\n#<|>",
    ]
    docs = create_documents_df(spark, enumerate(texts))
    assert_counts_match_reference(quality.score_quality(docs), docs)


def test_learns_noisy_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.6])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.45])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 4)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 4)) < 0.8)
    rules = [quality.QualityRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    schema = "a int, b int, c int, d int"

    model = quality.fit_label_model(create_df(spark, votes.tolist(), schema), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    predictions_df = create_df(spark, [(1, 1, 0, -1), (-1, 0, 0, 1)], schema).select(
        model.probability()
    )
    good_doc_score, bad_doc_score = (
        probability for (probability,) in predictions_df.collect()
    )
    assert good_doc_score > 0.9 and bad_doc_score < 0.2


def test_filter_keeps_clean_edge_case_rows_and_drops_low_quality_text(
    spark, as_if_huge
):
    # Synthetic text, deliberately corrupted for this test.
    low_quality_texts = [
        generate_text(7).upper().replace(" ", "!! "),
        generate_text(8).replace(" ", " | "),
        "buy " * 99,
    ]
    filtered_df = quality.filter_by_quality(
        create_documents_df(
            spark, [*make_edge_case_rows(), *enumerate(low_quality_texts, 100)]
        )
    )
    expected = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 100
    ]
    assert_same_rows(check_and_extract_documents(filtered_df), expected)


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    docs = create_documents_df(
        spark, ((seed, generate_text(seed, 20 + seed)) for seed in range(200))
    )
    assert quality.filter_by_quality(docs).count() == 200


def test_empty_input_returns_no_rows(no_docs):
    assert quality.filter_by_quality(no_docs).collect() == []
