"""Test mix targets against iterative redistribution, and the splitting tree's distribution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from beatwatch.llm import mixing, queries
from beatwatch.llm.splitting_tree import hypergeometric, split_quotas
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    check_and_extract_documents,
    generate_text,
    create_df,
    split_words,
)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        budget, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            weights.values()
        )
        shares = {
            source: budget * weight / total_weight for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def build_mix_plan(docs, settings=mixing.MixSettings(block_words=50, min_shards=5)):
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df), settings)


def assert_valid_mix(mix_rows, input_rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_expected_targets(sizes)
    assert_same_rows(
        (row[:4] for row in mix_rows),
        (
            (id, len(split_words(text)), sizes[source], float(targets[source]))
            for id, text, source in input_rows
        ),
    )
    for row in mix_rows:
        assert row.taken == row.size * len(row.places) <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_sample_mix_meets_source_targets(spark, small_data, sample):
    rows = sample("documents").select("doc_id", "text", "source").collect()
    mix_rows = queries.source_mix(spark, small_data).collect()
    assert_valid_mix(mix_rows, rows)
    positions_by_shard = defaultdict(list)
    for shard, position in (placement for row in mix_rows for placement in row.places):
        positions_by_shard[shard].append(position)
    assert len(positions_by_shard) > 55
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_edge_case_sources_are_capped_at_three_epochs(
    spark, odd_docs, tmp_path, as_if_huge
):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_valid_mix(
        queries.source_mix(spark, str(tmp_path)).collect(), make_edge_case_rows()
    )


def test_written_mix_is_balanced_and_independent_of_row_order(spark, tmp_path):
    rows = [(id, generate_text(id, 10), "aaabbc"[id % 6]) for id in range(600)]
    docs = create_documents_df(spark, rows)
    reordered_docs = create_documents_df(spark, rows[::-1]).repartition(2)
    build_mix_plan(docs).write(docs, str(tmp_path / "mix"))
    reordered_mix_df = build_mix_plan(reordered_docs).apply(reordered_docs)
    written_df = spark.read.parquet(str(tmp_path / "mix"))

    assert Counter(
        source for *_, source in check_and_extract_documents(written_df)
    ) == {"a": 100, "b": 200, "c": 300}
    assert {row["count"] for row in written_df.groupBy("shard").count().collect()} == {
        120
    }
    columns = "doc_id", "epoch", "shard", "position"
    assert_same_rows(
        written_df.select(*columns).collect(),
        reordered_mix_df.select(*columns).collect(),
    )


def test_excludes_sources_with_zero_null_or_missing_weight(spark):
    docs = create_documents_df(
        spark, [(id, generate_text(id, 10), source) for id, source in enumerate("abcd")]
    )
    weight_rows = [("a", 1.0), ("b", 0.0), ("c", None)]
    weights_df = create_df(spark, weight_rows, "source string, weight double")
    mix = mixing.plan_mix(mixing.compute_document_sizes(docs), weights_df)
    assert [row.doc_id for row in mix.apply(docs).collect()] == [0, 0, 0]


def test_empty_input_returns_empty_mix(no_docs):
    assert build_mix_plan(no_docs).apply(no_docs).collect() == []


def test_draws_follow_hypergeometric_distribution(spark):
    draw = hypergeometric(lit(20), lit(7), lit(15), col("id"))
    counts = dict(spark.range(40_000).groupBy(draw).count().collect())
    pmf = {
        k: math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        for k in range(2, 8)
    }
    assert {k: count / 40_000 for k, count in counts.items()} == pytest.approx(
        pmf, abs=0.01
    )


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance(spark):
    quotas = [60_000, 0, 30_000, 9_997, 5]
    num_shards = 300
    quotas_df = create_df(spark, list(enumerate(quotas)), "kind int, quota long")
    shares = np.zeros((num_shards, len(quotas)), int)
    for row in split_quotas(quotas_df, num_shards, seed=1).orderBy("shard").collect():
        assert row.first == shares[:, row.kind].sum()
        shares[row.shard, row.kind] = row.share
    assert shares.sum(axis=0).tolist() == quotas and set(shares.sum(axis=1)) == {
        333,
        334,
    }
    for kind in (0, 2, 3):
        rate = quotas[kind] / sum(quotas)
        assert shares[:, kind].var() == pytest.approx(333 * rate * (1 - rate), rel=0.3)
