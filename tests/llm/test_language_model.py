"""Test the sampler against exact distributions, and scores against SQL and probability axioms."""

import itertools
import math
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from beatwatch.llm import queries, statements
from beatwatch.llm.language_model import GibbsSettings, score_documents
from beatwatch.llm.pitman_yor import Restaurants
from tests.compare import assert_same_table
from tests.llm.corpora import create_documents_df, run_sql

FAST_SETTINGS = GibbsSettings(burn_in=1, samples=2)


def compute_log_seating_weights(customers, discount):
    """Return the log total weight of Chinese restaurant process seatings for each table count.

    The recurrence adds one customer at a time.
    """
    log_weights = np.array([-np.inf, 0.0])
    for num_seated in range(1, customers):
        log_join_weights = log_weights + np.log(
            num_seated - discount * np.arange(num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_join_weights, -np.inf), np.append(-np.inf, log_weights)
        )
    return log_weights


def assert_matches_baseline(scores_df, docs, held_out_ids):
    expected = run_sql(
        statements.UNIGRAM_SCORES, {"held_out": held_out_ids}, documents=docs
    )
    assert_same_table(scores_df.select(*expected.column_names), expected)


@pytest.mark.parametrize("customers", [2, 9, 256, 257, 3000])
@pytest.mark.parametrize("appeal", [0.01, 3.0, 400.0])
def test_sampled_table_counts_match_exact_distribution(customers, appeal):
    log_weights = compute_log_seating_weights(customers, 0.7) + np.arange(
        customers + 1
    ) * math.log(appeal)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ np.arange(customers + 1)
    std = math.sqrt(probs @ (np.arange(customers + 1) - mean) ** 2)

    samples = Restaurants(0.7, 1).reseat(
        np.full(20_000, customers), appeal, np.random.default_rng(1)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.02)


def test_gibbs_chain_converges_to_seating_posterior():
    level = Restaurants(0.6, 1.5)
    customers = np.array([3, 2])
    parent_probs = np.array([0.5, 0.2])
    posterior = {
        tables: math.prod(level.new_mass(table) for table in range(sum(tables)))
        * math.prod(
            math.exp(compute_log_seating_weights(c, 0.6)[t]) * p**t
            for c, t, p in zip(customers, tables, parent_probs)
        )
        for tables in itertools.product((1, 2, 3), (1, 2))
    }
    rng, tables = np.random.default_rng(1), np.ones((30_000, 2), int)
    for _ in range(8):
        table_weights = (
            level.draw_openness(tables.sum(axis=1), rng)[:, None] * parent_probs
        )
        tables = level.reseat(
            np.tile(customers, len(tables)), table_weights.ravel(), rng
        ).reshape(-1, 2)
    for seating, weight in posterior.items():
        frequency = (tables == seating).all(axis=1).mean()
        assert frequency == pytest.approx(weight / sum(posterior.values()), abs=0.01)


def test_baseline_matches_sql_and_model_beats_it_on_held_out_data(
    spark, small_data, sample
):
    scores_df = queries.document_perplexities(spark, small_data)
    doc_ids = (row.doc_id for row in sample("documents").select("doc_id").collect())
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    assert_matches_baseline(scores_df, sample("documents"), held_out_ids)
    held_out_rows = scores_df.filter("held_out").collect()
    assert np.mean([0 > row.score > row.base_score for row in held_out_rows]) > 0.9


def test_probabilities_sum_to_one_and_are_independent_of_partitioning_and_fan_out(
    spark,
):
    """With q(w) = P(w | start) P(end | w), the probabilities of all texts must sum to 1.

    Texts of up to two words determine the Markov chain's transition matrix, up to a rescaling of
    its states that does not change the sum over all lengths.
    """
    rng = np.random.default_rng(2)
    vocab = ["a", "b", "c", "unseen"]
    train_texts = [" ".join(rng.choice(vocab[:3], rng.integers(4))) for _ in range(900)]
    eval_texts = ["", *vocab, *map(" ".join, itertools.product(vocab, repeat=2))]
    rows = [*enumerate(eval_texts), *enumerate([*train_texts, *["a B a b"] * 200], 100)]

    def compute_probs(docs, settings=FAST_SETTINGS):
        scores_df = score_documents(docs, col("doc_id") < 100, settings).filter(
            "held_out"
        )
        return np.array(
            [10**row.score for row in scores_df.orderBy("doc_id").collect()]
        )

    probs = compute_probs(create_documents_df(spark, rows))
    p_empty = probs[0]
    p_one_word = probs[1:5]
    p_two_words = probs[5:].reshape(4, 4)
    continuation_mass = np.linalg.solve(
        np.eye(4) - p_two_words / p_one_word[:, None], np.ones(4)
    )
    assert p_empty + p_one_word @ continuation_mass == pytest.approx(1, abs=1e-3)
    assert p_two_words[0, 1] > 2 * p_two_words[0, 2] > 100 * p_two_words[0, 3] > 0
    reordered_df = create_documents_df(spark, rows[::-1]).repartition(5)
    assert (
        compute_probs(reordered_df, replace(FAST_SETTINGS, max_fan_out=5)).tolist()
        == probs.tolist()
    )


def test_scores_all_edge_case_rows(odd_docs):
    settings = replace(FAST_SETTINGS, cell_bytes=15_000, max_fan_out=8)
    scores_df = score_documents(odd_docs, col("doc_id") == 9, settings)
    reindexed_df = odd_docs.coalesce(1).withColumn(
        "doc_id", monotonically_increasing_id()
    )
    expected = run_sql(
        statements.UNIGRAM_SCORES, {"held_out": [12]}, documents=reindexed_df
    )
    assert_same_table(
        scores_df.select(*expected.column_names[1:]), expected.drop("doc_id")
    )
    assert scores_df.filter("score < 0 AND perplexity > 1").count() == 13
    assert (
        scores_df.filter("doc_id IS NULL").count()
        == 2
        == scores_df.filter("abs(doc_id) > 8").count()
    )


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    settings = GibbsSettings(burn_in=0, samples=1)
    [row] = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(True), settings
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(no_docs, lit(False), settings).collect() == []
