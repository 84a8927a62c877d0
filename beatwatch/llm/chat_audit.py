"""Audit formatted conversations by decoding them to verify model inputs and training targets."""

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm import frames
from beatwatch.llm.chat import ChatCodec
from beatwatch.llm.chunks import to_arrow_batches, iter_rows, iter_text_chunks
from beatwatch.operators.batches import Batches

_PART_FIELDS = {
    "conv_id": pa.int64(),
    "section": pa.int64(),
    "part": pa.int64(),
    "is_whole": pa.bool_(),
}
_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_loss_tokens",
)
_DECODED_SCHEMA = pa.schema(
    _PART_FIELDS
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"turns": pa.string(), "loss": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "turns": pa.string(), "loss": pa.string()}
)


def audit_conversations(examples: DataFrame, codec: ChatCodec) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation using only its examples.

    ``turns_sha256`` hashes each parsed role and text, each followed by a newline.
    ``loss_sha256`` hashes the decoded, unescaped tokens selected by the loss mask. Only the parts
    of split conversations are shuffled; they are hashed incrementally, in order.
    """
    loss_tokens = expr("filter(token_ids, (id, at) -> loss_mask[at]) AS learned")
    decoded = examples.select(
        *_PART_FIELDS, col("formatted").alias("text"), size("token_ids"), loss_tokens
    ).mapInArrow(
        functools.partial(_decode_examples, codec), from_arrow_schema(_DECODED_SCHEMA)
    )
    text_columns = ("turns", "loss")
    digests = {
        name: expr(f"if(is_whole, sha2({name}, 256), {name})") for name in text_columns
    }
    parts = frames.store(decoded.withColumns(digests), "chat-audit")

    split_parts = parts.where("NOT is_whole")
    split_digests = (
        split_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .select(*_DIGEST_SCHEMA.names)
        .mapInArrow(_chain_digests, from_arrow_schema(_DIGEST_SCHEMA))
        .withColumnRenamed("conv_id", "chained_id")
    )
    totals = split_parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    split_audits = totals.join(split_digests, expr("conv_id <=> chained_id"))
    columns = [
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
        "n_tokens",
        "n_loss_tokens",
    ]
    return (
        parts.where("is_whole")
        .selectExpr(*columns)
        .union(split_audits.selectExpr(*columns))
    )


def _decode_examples(codec: ChatCodec, batches: Batches) -> Batches:
    tokenizer = codec.tokenizer()
    template = codec.template

    def iter_decoded_rows() -> Iterator[tuple]:
        for *part_fields, formatted, n_tokens, loss_tokens in iter_rows(
            iter_text_chunks(batches)
        ):
            turns = template.parse(formatted)
            loss_text = template.unescape(tokenizer.decode(loss_tokens))
            counts = (
                len(turns),
                len(loss_text),
                len(formatted),
                n_tokens,
                len(loss_tokens),
            )
            yield *part_fields, *counts, "".join(
                f"{role}\n{text}\n" for role, text in turns
            ), loss_text

    return to_arrow_batches(
        iter_decoded_rows(), _DECODED_SCHEMA, lambda row: len(row[-2])
    )


def _chain_digests(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple]:
        for conv_id, parts in itertools.groupby(iter_rows(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for _, turns_text, loss_text in parts:
                turns_hash.update(turns_text.encode())
                loss_hash.update(loss_text.encode())
            yield conv_id, turns_hash.hexdigest(), loss_hash.hexdigest()

    return to_arrow_batches(iter_digests(), _DIGEST_SCHEMA)
