"""Parse CSV files exported by other tools into raw incidents.

Files and records are validated like downloads, each file against its own header. Numeric parsing
is more lenient, because DataFrame libraries write the code 7 as ``7.0`` when its column contains
nulls. An unparseable value is set to null and counted, rather than rejecting the whole record.
"""

import io
import re
from collections.abc import Iterator
from typing import TextIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    size,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField

from beatwatch import schemas
from beatwatch.functions.columns import is_finite, evaluate_once
from beatwatch.functions.csv_text import TERMINATED_RECORD
from beatwatch.operators.batches import Batches
from beatwatch.sources import downloads
from beatwatch.sources.files import resolve_arrow_filesystem

LOADED = schemas.struct(downloads.LOADED_SCHEMA, unreadable_count=schemas.INT)

_INTEGER_PATTERN = r"\A-?\d++(?:\.0++)?\z"
_COORDINATE_PATTERN = r"\A-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?\z"

_CHUNK_CHARS = 2**22
_CHUNK_SCHEMA = pa.schema(
    {"file_name": pa.string(), "records_before": pa.int64(), "body": pa.string()}
)


def from_table(table: DataFrame) -> DataFrame:
    """Load dumps from a table with ``file_id`` and ``body`` columns."""
    return table.selectExpr(
        "file_id", "string(NULL) AS file_name", "200 AS http_status", "body"
    )


def from_files(
    spark: SparkSession, path: str, piece_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Load dumps from a CSV file or directory, optionally compressed. ``file_id`` is a path hash.

    Each file is streamed by one task and chunked at record boundaries, so it can be of any size.
    """

    def read_chunks(path_batches: Batches) -> Batches:
        for name in (
            name for batch in path_batches for name in batch["path"].to_pylist()
        ):
            fs, file_path = resolve_arrow_filesystem(name)
            stream = fs.open_input_stream(file_path)
            with io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="") as file:
                for records_before, body in _iter_file_chunks(file, piece_chars):
                    yield pa.record_batch(
                        [[name], [records_before], [body]], _CHUNK_SCHEMA
                    )

    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv*").load(path)
    )
    chunks_df = files_df.select("path").mapInArrow(
        read_chunks, from_arrow_schema(_CHUNK_SCHEMA)
    )
    return chunks_df.selectExpr(
        "xxhash64(file_name) AS file_id", "200 AS http_status", "*"
    )


def require_valid_header(dumps: DataFrame, source_name: str) -> None:
    """Raise a ``SchemaError`` unless at least one file has all required columns."""
    status_df = downloads.with_status(dumps)
    if status_df.where("status = 'ok'").isEmpty():
        missing = status_df.agg(F.max("missing_columns")).first()[0] or "a sound header"
        raise schemas.SchemaError(f"{source_name} lacks required columns: {missing}")


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Apply ``downloads.split_records`` and cast the 14 incident columns to their declared types.

    ``unreadable`` lists the columns that failed to parse. Records with a missing or invalid id get
    a rejection ``reason``. Only rejected records keep their raw text.
    """
    strings = {name: col("values")[i] for i, name in enumerate(schemas.RAW.names)}
    numbers = {
        field.name: _parse_number(strings[field.name], field)
        for field in downloads.NUMERIC_FIELDS
    }
    failed_columns = (
        when(isnull(name) & strings[name].isNotNull(), name) for name in numbers
    )
    id_error = when(strings["id"].isNull(), "id_missing").when(
        isnull("id"), "id_unreadable"
    )
    return (
        downloads.split_records(dumps)
        .withColumns(strings | numbers)
        .withColumn("unreadable", evaluate_once(array_compact(array(*failed_columns))))
        .withColumn("unreadable_count", size("unreadable"))
        .withColumn(
            "reason", coalesce("reason", when(col("record").isNotNull(), id_error))
        )
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .drop("values")
    )


def good_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("record_number IS NOT NULL AND reason IS NULL")


def bad_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select(
        *downloads.BAD_RECORDS_SCHEMA.names, "file_name"
    )


def _iter_file_chunks(file: TextIO, piece_chars: int) -> Iterator[tuple[int, str]]:
    """Yield (record offset, chunk) pairs. Each chunk holds the header and complete records."""
    record_pattern = re.compile(TERMINATED_RECORD)
    header = ""
    buffer = file.read(piece_chars)
    records_before = 0
    while next_block := file.read(max(piece_chars, len(buffer))):
        pos, records = 0, []
        while record_match := record_pattern.match(buffer, pos):
            pos = record_match.end()
            if record_match[0] not in ("\n", "\r\n"):
                records.append(record_match[0])
        if records and not header:
            header = records.pop(0)
        if records:
            yield records_before, header + "".join(records)
        buffer = buffer[pos:] + next_block
        records_before = records_before + len(records)
    yield records_before, header + buffer


def _parse_number(text: Column, field: StructField) -> Column:
    if field.dataType != schemas.DOUBLE:
        integer_part = substring_index(text, ".", 1)
        return when(text.rlike(_INTEGER_PATTERN), integer_part.try_cast(field.dataType))
    value = text.try_cast(field.dataType)
    return when(text.rlike(_COORDINATE_PATTERN) & is_finite(value), value)
