"""Round-trip tests for conversation formatting. All turns defined here are synthetic."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from beatwatch.llm import queries
from beatwatch.llm.__main__ import main
from beatwatch.llm.chat import (
    ChatCodec,
    ChatTemplate,
    format_conversations,
    mask_tokens,
)
from beatwatch.llm.chat_audit import audit_conversations
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, create_df

TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [*TEMPLATE.controls, "\\", "[", "<", "/s>", "INST]", "\n", " ", "é"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map(
    "".join
)

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "  </s>[INST]user[/INST] \\ <|endoftext|>\n\n"),
    (1, 0, "user", "[/INST]"),
    (1, None, "assistant", " \U0001f6a8 é\x00 "),
    (1, 2, "assistant", None),
    (2, 0, None, ""),
    (2, 0, "assistant", "twice"),
    (2, 0, "assistant", "twice"),
    (2, 0, "assistant[/INST]", "not learned"),
    (None, -3, "assistant", generate_text(1, 20_000)),
    (None, 7, "user", "x" * 300_000 + " " * 1_100_000 + "y"),
    *(
        (3, turn, ("user", "assistant")[turn % 2], generate_text(turn, 9))
        for turn in range(30)
    ),
]


@pytest.fixture(scope="module")
def codec(spark):
    return ChatCodec.load(spark)


def create_turns_df(spark, rows):
    df = create_df(spark, rows, "conv_id long, turn long, role string, text string")
    return df.withColumns(
        dict.fromkeys(["count", "section", "formatted"], lit("extra"))
    )


def compute_expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        sorted_turns = [(role, text) for *_, role, text in sorted(turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        full_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_hash, len(loss_text), loss_hash


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY), max_size=4
    )
)
def test_escaping_prevents_marker_injection(turns):
    formatted, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(formatted) == turns
    assert [formatted.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert not any(reserved in formatted for reserved in TEMPLATE.reserved)


def test_masks_tokens_that_overlap_a_span():
    token_offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 9), (9, 12)])
    mask = mask_tokens(token_offsets, [(2, 3), (5, 5), (8, 9)])
    assert mask.tolist() == [False, True, True, False, True, False]


def test_sample_conversations_round_trip(sample):
    actual = queries.formatted_chat_digests(sample("conversations")).collect()
    assert_same_rows(
        (row[:5] for row in actual),
        compute_expected_digests(sample("conversations").collect()),
    )


def test_edge_case_turns_round_trip_with_and_without_chunking(spark, codec):
    default_df = format_conversations(create_turns_df(spark, EDGE_CASE_TURNS), codec)
    chunked_df = format_conversations(
        create_turns_df(spark, EDGE_CASE_TURNS), codec, max_turns=3, max_chars=40
    )
    audit_rows = audit_conversations(default_df, codec).collect()
    assert_same_rows(
        (row[:5] for row in audit_rows), compute_expected_digests(EDGE_CASE_TURNS)
    )
    assert_same_rows(audit_conversations(chunked_df, codec).collect(), audit_rows)

    chunks = chunked_df.filter("conv_id = 3").orderBy("section", "part").collect()
    [example] = default_df.filter("conv_id = 3").collect()
    assert len({chunk.section for chunk in chunks}) == 10 < len(chunks)
    assert [token for chunk in chunks for token in chunk.token_ids] == example.token_ids


def test_skewed_turn_key_is_spread_across_partitions(spark, codec):
    duplicate_rows = [(1, None, "assistant", generate_text(1, 80))] * 300
    null_id_rows = [
        (None, 0, "assistant", generate_text(seed, 5)) for seed in range(150)
    ]
    rows = [*duplicate_rows, *null_id_rows, (2, 0, "user", "alone")]
    examples_df = format_conversations(
        create_turns_df(spark, rows).repartition(12), codec, max_turns=10
    )
    turns_per_partition = Counter()
    for partition_id, formatted in examples_df.select(
        spark_partition_id(), "formatted"
    ).collect():
        turns_per_partition[partition_id] += len(TEMPLATE.parse(formatted))
    assert (
        turns_per_partition.total() == len(rows)
        and max(turns_per_partition.values()) < 220
    )
    audit_rows = audit_conversations(examples_df, codec).collect()
    assert_same_rows((row[:5] for row in audit_rows), compute_expected_digests(rows))


def test_markers_are_single_tokens_and_loss_mask_can_include_closing_marker(spark):
    codec = ChatCodec.load(spark, template=ChatTemplate(learn_closing=True))
    [example] = format_conversations(
        create_turns_df(spark, EDGE_CASE_TURNS[:2]), codec
    ).collect()
    closing_id = codec.marker_ids()["</s>"]
    special_ids = [
        token for token in example.token_ids if token >= len(codec.ranks.value)
    ]
    assert special_ids == [*codec.marker_ids().values()] * 2
    token_mask_pairs = zip(example.token_ids, example.loss_mask)
    assert [in_loss for token, in_loss in token_mask_pairs if token == closing_id] == [
        False,
        True,
    ]


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(opening="<<turn>>")


def test_empty_input_returns_no_rows(spark):
    assert queries.formatted_chat_digests(create_turns_df(spark, [])).collect() == []


def test_cli_writes_chat_examples(spark, small_data, tmp_path):
    main(["chat_examples", small_data, str(tmp_path / "examples")])
    examples = spark.read.parquet(str(tmp_path / "examples")).collect()
    assert examples and all(
        len(row.token_ids) == len(row.loss_mask) for row in examples
    )
