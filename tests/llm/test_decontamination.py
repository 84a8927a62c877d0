"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
import re

import pytest

from beatwatch.llm import decontamination, queries
from beatwatch.llm.decontamination import SeedSettings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    check_and_extract_documents,
    generate_text,
    create_df,
)


def tokenize_text(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def has_ngram_overlap(text, item):
    doc_tokens = tokenize_text(text)
    item_tokens = tokenize_text(item)
    return any(
        sum(a != b for a, b in zip(doc_tokens[i : i + 13], item_tokens[j : j + 13]))
        <= 2
        for i in range(len(doc_tokens) - 12)
        for j in range(len(item_tokens) - 12)
    )


def create_benchmark_df(spark, rows):
    return create_df(spark, list(rows), "item_id long, text string")


@pytest.mark.parametrize("filter_bits", [22, 1])
def test_detected_overlaps_match_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", filter_bits)
    rng = random.Random(1)
    items = [generate_text(seed, 13 + 2 * seed) for seed in range(4)]
    texts = []
    for seed in range(100, 300):
        passage = replace_words(
            rng.choice(items), rng.sample(range(13), rng.randrange(5))
        )
        texts.append(
            f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, seed % 7)}"
        )

    docs = create_documents_df(spark, enumerate(texts))
    actual = decontamination.flag_contaminated(
        docs, create_benchmark_df(spark, enumerate(items))
    ).collect()
    expected = [
        [item_id for item_id, item in enumerate(items) if has_ngram_overlap(text, item)]
        for text in texts
    ]
    assert {row.doc_id: row.item_ids for row in actual} == dict(enumerate(expected))
    assert 100 < sum(row.contaminated for row in actual) < 195


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = generate_text(1, 30)
    quoted = "“" + " — ".join(replace_words(item, [11]).upper().split()[4:]) + "”"
    overlaps_df = decontamination.find_overlaps(
        create_documents_df(spark, [(1, quoted)]),
        create_benchmark_df(spark, [(7, item)]),
    )
    columns = (
        "doc_id",
        "item_id",
        "first_token",
        "stop_token",
        "item_token",
        "substitutions",
    )
    assert_same_rows(overlaps_df.select(*columns).collect(), [(1, 7, 0, 26, 4, 0)])


def test_shared_passage_is_reported_for_each_matching_item(spark, either_scale):
    passage = generate_text(1, 72)
    items = [
        (i, f"{generate_text(10 + i, i)} {passage} {generate_text(20 + i, 9)}")
        for i in (1, 2, 3)
    ]
    docs = create_documents_df(spark, [(1, " ".join(passage.split()[25:45]))])
    overlaps_df = decontamination.find_overlaps(
        docs, create_benchmark_df(spark, [*items, (4, generate_text(2))])
    )
    columns = "item_id", "first_token", "stop_token", "item_token"
    assert_same_rows(
        overlaps_df.select(*columns).collect(), [(i, 0, 20, 25 + i) for i in (1, 2, 3)]
    )


def test_overlaps_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 18).split()
    docs = create_documents_df(
        spark, [(1, " ".join(words[:9])), (2, " ".join(words[9:]))]
    ).coalesce(1)
    assert decontamination.find_overlaps(
        docs, create_benchmark_df(spark, [(1, generate_text(1, 18))])
    ).isEmpty()


def test_flags_only_sample_documents_containing_a_benchmark_item(
    spark, small_data, sample
):
    items = [" ".join(tokenize_text(row.text)) for row in sample("benchmark").collect()]
    normalized = {
        row.doc_id: " ".join(tokenize_text(row.text))
        for row in sample("documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    actual_df = queries.contaminated_documents(spark, small_data).select(
        "doc_id", "contaminated"
    )
    assert dict(actual_df.collect()) == expected and any(expected.values())


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, as_if_huge):
    suffix = " ".join(generate_text(4, 200_000).split()[-8:])
    too_short = " ".join(generate_text(5).split()[:6])
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(1)),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (4, suffix),
    ]
    clean_df = decontamination.drop_contaminated(
        odd_docs, create_benchmark_df(spark, [*items, (5, too_short)])
    )
    expected = [
        row for i, row in enumerate(make_edge_case_rows()) if i not in (3, 7, 9)
    ]
    assert_same_rows(check_and_extract_documents(clean_df), expected)


def test_empty_tables_flag_nothing(spark, odd_docs, no_docs):
    assert decontamination.flag_contaminated(
        no_docs, create_benchmark_df(spark, [(1, generate_text(1))])
    ).isEmpty()
    flags = decontamination.flag_contaminated(
        odd_docs, create_benchmark_df(spark, [])
    ).collect()
    assert [row.contaminated for row in flags] == [False] * len(make_edge_case_rows())


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedSettings(masks=("111111",))
