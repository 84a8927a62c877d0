"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatwatch.llm.chunks import iter_text_chunks
from beatwatch.operators.batches import Batches
from beatwatch.operators.joins import join_lookup
from beatwatch.session import new_scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# (source text index of each output row, output columns by name)
ScanResult = tuple[np.ndarray, Mapping[str, np.ndarray | pa.Array]]


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def digest(*labels: Column) -> Column:
    """Return a 128-bit hash of a row's text and any ``labels``, treating null text as empty."""
    payload = text_or_empty()
    if labels:
        payload = concat(
            to_json(array(*(label.cast("string") for label in labels))), payload
        )
    return unhex(substring(sha2(payload, 256), 1, 32)).alias("digest")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested value as a single literal, regardless of its number of elements."""
    return from_json(lit(json.dumps(value)), data_type)


def deterministic_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared scratch directory and reading it back.

    Unlike a checkpoint, the result supports column pruning.
    """
    path = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nest_columns(rows: DataFrame, *temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(struct("*").alias("row"), *temp_columns)


def unnest_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct; ``new_columns`` replace same-named columns or are appended."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def exclude_by_digest(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose text ``digest`` does not appear in ``excluded``."""
    digests = excluded.select("digest").distinct()
    return unnest_columns(
        join_lookup(nest_columns(docs, digest()), digests, ["digest"], "anti")
    )


def scan_texts(
    rows: DataFrame, scan_fn: Callable[[pa.Array], ScanResult], result_ddl: str
) -> DataFrame:
    """Flat-map ``scan_fn`` over ``text``, replacing it with the columns in ``result_ddl``.

    ``scan_fn`` receives complete texts in chunks of about 1 MB, with nulls as empty strings.
    """
    passthrough_schema = rows.drop("text").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(result_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    passthrough_names = passthrough_schema.names

    def scan_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            text_indices, columns = scan_fn(chunk["text"])
            passthrough = {
                name: chunk[name].take(text_indices) for name in passthrough_names
            }
            yield pa.RecordBatch.from_pydict(passthrough | dict(columns), arrow_schema)

    return rows.withColumn("text", text_or_empty()).mapInArrow(scan_batches, schema)
