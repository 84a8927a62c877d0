"""Format conversations for supervised fine-tuning, with loss masks aligned by byte offsets.

Each conversation is rendered in full and tokenized once. Target turn spans and token spans are
both sorted, so each turn's tokens can be found by binary search.
"""

import base64
import functools
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm import frames
from beatwatch.llm.chunks import to_arrow_batches, iter_rows, iter_text_chunks
from beatwatch.operators.batches import Batches
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats

Turn = tuple[str, str]

# Common pre-tokenization pattern for byte-level BPE. Whitespace runs are bounded to avoid a regex
# stack overflow. The group needs no backtracking and is matched as a unit.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,9999}(?!\S)|\s"

# Range partitioning samples the sort keys, so they include only a text prefix of this length.
_SORTED_CHARS = 256

# The vocabulary is broadcast to every executor. The largest public ones are a tenth of this size.
_MAX_VOCABULARY_BYTES = 2**26

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``divider``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of any marker or ``reserved`` string. This prevents special token injection and is reversible.

    Attributes:
        learn_closing: Whether a target turn's closing marker also contributes to the loss.
    """

    opening: str = "[INST]"
    divider: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>", "<|startoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self):
        forbidden_chars = {control[:1] for control in self.controls} | {"\\"}
        if len(set(self.markers)) < 3 or any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings must differ, never overlap and hold no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, content: str) -> str:
        content = content.replace("\\", "\\\\")
        for control in self.controls:
            content = content.replace(control, f"{control[0]}\\{control[1:]}")
        return content

    def unescape(self, content: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", content)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the UTF-8 byte spans that contribute to the loss."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.divider
            body = self.escape(text)
            start = offset + len(header.encode())
            end = start + len(body.encode())
            offset = end + len(self.closing.encode())
            if role in self.learned_roles:
                spans.append((start, offset if self.learn_closing else end))
            segments += header, body, self.closing
        return "".join(segments), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation back into turns."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.divider))) for turn in turns]


@dataclass(frozen=True)
class ChatCodec:
    """A chat template and a byte-level tokenizer with a special token for each template marker."""

    template: ChatTemplate
    ranks: Broadcast
    split_pattern: str

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        ranks_file: str | None = None,
        template: ChatTemplate = ChatTemplate(),
        split_pattern: str = SPLIT_PATTERN,
    ) -> "ChatCodec":
        """Load and broadcast a ``tiktoken`` vocabulary, by default from ``TOKENIZER_DIR``."""
        path = Path(
            ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        if path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(template, spark.sparkContext.broadcast(ranks), split_pattern)

    def marker_ids(self) -> dict[str, int]:
        """Return marker token ids, which follow the vocabulary and a reserved end-of-text id."""
        return dict(
            zip(
                self.template.markers,
                itertools.count(max(self.ranks.value.values()) + 2),
            )
        )

    def tokenizer(self) -> tiktoken.Encoding:
        vocabulary = {
            "mergeable_ranks": self.ranks.value,
            "special_tokens": self.marker_ids(),
        }
        return tiktoken.Encoding("chat", pat_str=self.split_pattern, **vocabulary)

    def offset_encoder(self) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes text into token ids and their UTF-8 byte spans."""
        tokenizer = self.tokenizer()
        marker_ids = self.marker_ids()
        token_lengths = np.zeros(tokenizer.n_vocab, np.int64)
        token_lengths[list(self.ranks.value.values())] = list(
            map(len, self.ranks.value)
        )
        token_lengths[list(marker_ids.values())] = [
            len(marker.encode()) for marker in marker_ids
        ]

        def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
            ids = tokenizer.encode_to_numpy(text, allowed_special="all").astype(
                np.int32
            )
            ends = np.cumsum(token_lengths[ids])
            return ids, np.column_stack([ends - token_lengths[ids], ends])

        return encode


def format_conversations(
    turns_df: DataFrame, codec: ChatCodec, max_turns: int = 4096, max_chars: int = 2**20
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has the ``formatted`` text, its ``token_ids`` and a ``loss_mask``. Rows are sorted
    by turn (nulls last), role and the first 256 characters of text, with the text's hash as a
    tiebreaker. Duplicate rows are kept as repeated turns. A null role or text is treated as empty,
    rows with a null id form one conversation, and empty input produces no examples.

    Most conversations produce a single example, flagged ``is_whole``. A conversation with more than
    ``max_turns`` rows gets one ``section`` per range of ``max_turns`` turn numbers and is spread
    evenly across tasks, even if all its rows have the same turn. A new, higher-numbered ``part``
    starts in each task and whenever the current part reaches ``max_chars`` characters. Splits occur
    only at the markers between turns, so concatenating the parts in order gives exactly the tokens
    of the full conversation. No text is truncated or dropped.
    """
    join_key = expr("coalesce(string(bigint(conv_id)), 'null') AS conversation")
    normalized_df = turns_df.select(
        join_key,
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        frames.text_or_empty("role").alias("role"),
        frames.text_or_empty().alias("text"),
    )
    oversized = checkpoint_with_stats(
        normalized_df.groupBy("conversation").count().where(col("count") > max_turns)
    )
    section = expr(f"if(count IS NULL, 0, coalesce(turn div {max_turns}, {2**63 - 1}))")
    sectioned_df = join_lookup(
        normalized_df,
        oversized.frame,
        ["conversation"],
        size_bytes=oversized.size_bytes,
        key_counts=oversized.frame,
    ).withColumns({"section": section, "undivided": isnull("count")})
    text_sort_keys = substring("text", 1, _SORTED_CHARS), xxhash64("text")
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", *text_sort_keys]
    encode = functools.partial(_encode_examples, codec, max_chars)

    def encode_partitions(partitioned_df: DataFrame, first_part: Column) -> DataFrame:
        return (
            partitioned_df.sortWithinPartitions(*sort_keys)
            .select(
                "conv_id",
                "section",
                first_part.alias("part"),
                "undivided",
                "role",
                "text",
            )
            .mapInArrow(encode, from_arrow_schema(_EXAMPLE_SCHEMA))
        )

    num_partitions = frames.get_shuffle_partitions(turns_df.sparkSession)
    examples_df = encode_partitions(
        sectioned_df.where("undivided").repartition(num_partitions, "conv_id"), lit(0)
    )
    if not oversized.rows:
        return examples_df
    oversized_turns_df = sectioned_df.where("NOT undivided").withColumn(
        "origin", spark_partition_id()
    )
    range_partitioned_df = oversized_turns_df.repartitionByRange(
        num_partitions, *sort_keys, "origin"
    )
    return examples_df.union(
        encode_partitions(
            range_partitioned_df, expr("shiftleft(bigint(spark_partition_id()), 32)")
        )
    )


def mask_tokens(
    token_spans: np.ndarray, target_spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of tokens overlapping a target span. Spans must be sorted and end-exclusive."""
    mask = np.zeros(len(token_spans), bool)
    token_starts, token_ends = token_spans.T.copy()
    for start, end in target_spans:
        if start < end:
            mask[
                token_ends.searchsorted(start, "right") : token_starts.searchsorted(end)
            ] = True
    return mask


def _encode_examples(codec: ChatCodec, max_chars: int, batches: Batches) -> Batches:
    encode = codec.offset_encoder()

    def iter_examples() -> Iterator[tuple]:
        rows = iter_rows(iter_text_chunks(batches))
        for group_key, group in itertools.groupby(rows, lambda row: row[:4]):
            conv_id, section, first_part, is_unsplit = group_key
            parts = _split_conversation((row[4:] for row in group), max_chars)
            for part, (turns, is_last) in enumerate(parts, first_part):
                formatted, target_spans = codec.template.render(turns)
                token_ids, token_spans = encode(formatted)
                loss_mask = mask_tokens(token_spans, target_spans)
                is_whole = is_unsplit and is_last and part == 0
                yield conv_id, section, part, is_whole, formatted, token_ids, loss_mask

    return to_arrow_batches(
        iter_examples(), _EXAMPLE_SCHEMA, lambda example: len(example[4])
    )


def _split_conversation(
    turns: Iterable[Turn], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    buffer, num_chars = [], 0
    for role, text in turns:
        if num_chars >= max_chars:
            yield buffer, False
            buffer, num_chars = [], 0
        buffer.append((role, text))
        num_chars += len(role) + len(text) + 1
    yield buffer, True
