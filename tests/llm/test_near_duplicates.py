"""Test signatures, similarities and duplicate clusters against an all-pairs reference."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from beatwatch.llm import near_duplicates, probminhash, queries
from beatwatch.llm.near_duplicates import (
    NearSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    lowercase_ascii,
    make_edge_case_rows,
    check_and_extract_documents,
    generate_text,
    split_words,
)


def compute_shingle_weights(text):
    words = split_words(lowercase_ascii(text))
    starts = range(max(1, len(words) - 4)) if words else []
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(x, y):
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n_i
        / sum(
            n_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), n_j in weight_pair_counts.items()
        )
        for (x_i, y_i), n_i in weight_pair_counts.items()
        if x_i and y_i
    )


def cluster_by_brute_force(rows):
    weights = {id: compute_shingle_weights(text) for id, text in rows}
    inverted_index = defaultdict(list)
    for id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(id)
    overlap_counts = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    labels = {id: id for id in weights}
    for (left, right), count in overlap_counts.items():
        is_candidate = 2 * count > max(len(weights[left]), len(weights[right]))
        if (
            is_candidate
            and probability_jaccard(weights[left], weights[right]) >= 0.8 - 1e-9
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                id: low if label == high else label for id, label in labels.items()
            }
    return labels.items()


def test_similarity_upper_bound_and_estimate_agree_with_reference():
    base = generate_text(1, 60)
    texts = [base, replace_words(base, [5]), f"{base} {base}", base + " la" * 40]
    texts += ["la " * 9, "La", "", "la"]
    shingles = probminhash.weighted_shingles(pa.array(texts), 5)
    bounds = probminhash.similarity_upper_bounds(shingles, shingles, columns_at_once=16)
    signatures = probminhash.compute_signatures(shingles, 4096)
    for i, j in itertools.combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            compute_shingle_weights(texts[i]), compute_shingle_weights(texts[j])
        )
        pair = shingles.of_texts(i, i + 1), shingles.of_texts(j, j + 1)
        assert probminhash.probability_jaccard(*pair) == pytest.approx(expected)
        assert bounds[i, j] >= expected - 1e-5
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([generate_text(1, 9), generate_text(2, 3000), ""])
    batched = probminhash.compute_signatures(
        probminhash.weighted_shingles(texts, 5), 64
    )
    for i in range(3):
        unbatched = probminhash.compute_signatures(
            probminhash.weighted_shingles(texts[i : i + 1], 5), 64
        )
        assert (unbatched[0] == batched[i]).all()


def test_sample_clusters_match_brute_force(spark, small_data, sample):
    expected = cluster_by_brute_force(
        sample("documents").select("doc_id", "text").collect()
    )
    assert_same_rows(queries.duplicate_classes(spark, small_data).collect(), expected)


@pytest.mark.parametrize("block_bytes", [2**21, 5000])
def test_clusters_match_brute_force_with_many_pairs_near_threshold(spark, block_bytes):
    rng = random.Random(3)
    base = generate_text(1, 200)
    texts = [base]
    for i in range(90):
        positions = rng.sample(range(200), rng.randint(2, 6))
        texts.append(replace_words(rng.choice(texts), positions, i))
    texts += [f"{base} {generate_text(100 + seed, 70)}" for seed in range(20)] + [
        generate_text(2)
    ] * 50
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows), NearSettings(block_bytes=block_bytes)
    )
    assert_same_rows(result_df.collect(), cluster_by_brute_force(rows))


def make_templated_pages(unique_word_counts):
    """Build one page per count: a shared 100-word template followed by that many unique words."""
    return [
        (id, " ".join([generate_text(1, 100), *(f"own{id}x{i}" for i in range(count))]))
        for id, count in enumerate(unique_word_counts)
    ]


def test_separates_templated_pages_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_block_panels", lambda *_: pytest.fail("They met")
    )
    result_df = near_duplicate_classes(
        create_documents_df(spark, make_templated_pages([15, 18] * 200))
    )
    assert_same_rows(result_df.collect(), [(id, id) for id in range(400)])


def test_page_with_few_unique_words_links_similar_templated_pages(spark):
    rows = make_templated_pages([*range(13, 28)] * 3 + [3])
    expected = dict(cluster_by_brute_force(rows))
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows), NearSettings(block_bytes=10_000)
    )
    assert (
        dict(result_df.collect()) == expected and 10 < len(set(expected.values())) < 30
    )


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark, as_if_huge):
    rows = [
        *make_edge_case_rows(),
        (30, replace_words(generate_text(1), [60]), "web"),
        (31, generate_text(5).title()),
    ]
    actual = check_and_extract_documents(
        drop_near_duplicates(create_documents_df(spark, rows))
    )
    assert_same_rows(actual, [rows[i] for i in (0, 2, 5, 7, 9, 10, 11, 12, 13)])


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_classes(no_docs).collect() == []
