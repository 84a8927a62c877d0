"""Read and write Parquet and CSV tables with schema enforcement."""

from collections.abc import Mapping, Sequence
from pathlib import PurePath
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from beatwatch import schemas
from beatwatch.sources import dumps, files

TABLE_FORMATS = ("parquet", "csv")

# RFC 4180 instead of Spark's defaults, which escape with backslashes and trim outer whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Fields may contain line breaks, which makes CSV files unsplittable, so keep each file small.
_CSV_RECORDS_PER_FILE = 1_000_000

# Spark reads a quoted empty string as null unless nullValue is set to something else.
_NULL_SENTINEL = "\uffff\ufffe no value \ufffe\uffff"

# Marks a CSV directory as well-formed, so it can be read with Spark's faster native reader.
_CSV_MARKER_FILE = "_BEATWATCH"


class Shape(NamedTuple):
    rows: int
    columns: int


class CountedFrame:
    """A DataFrame wrapper that counts rows during the first action, without an extra scan."""

    def __init__(self, frame: DataFrame):
        self._observation = Observation()
        self.frame = frame.observe(self._observation, expr("count(1) AS rows"))

    @property
    def shape(self) -> Shape:
        return Shape(self._observation.get["rows"], len(self.frame.columns))


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    alternative_types: Mapping[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Read a Parquet table and validate its schema.

    Passing the schema to the reader instead would silently fill a missing column with nulls.
    """
    return schemas.conform(spark.read.parquet(path), schema, path, alternative_types)


def row_position() -> Column:
    """Return a row's physical position in its Parquet table.

    The position distinguishes duplicate rows, regardless of how the scan is split.
    """
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read the schema's columns by name. Empty fields are null, and ``7.0`` is a valid integer.

    With ``keep_empty_text``, a quoted empty field is an empty string, matching ``write_csv``.
    Parsing is strict: a value that cannot be cast, a record with the wrong field count or a file
    with a mismatched header fails the read.
    """
    raw_df = _read_csv_text(spark, path, keep_empty_text)
    schemas.require_columns(raw_df, schema.names, path)
    return raw_df.selectExpr(*map(_cast_sql, schema))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a CSV file or a directory of CSV files, optionally compressed."""
    return ".csv" in PurePath(path).suffixes or files.glob_exists(
        spark, f"{path}/*.csv*"
    )


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the CSV or Parquet output of an upstream job."""
    if is_csv(spark, path):
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema, schemas.TYPED_RAW_COLUMNS)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw extract. In CSV, empty strings are null; in Parquet, date and flags may be typed.

    For CSV dumps, only valid records are returned. The jobs also quarantine and count invalid ones.
    """
    if is_dump(spark, path):
        parsed = dumps.parse_dumps(read_dumps(spark, path))
        return dumps.good_records(parsed).select(*schemas.RAW.names)
    if is_csv(spark, path):
        return read_csv(spark, path, schemas.RAW, keep_empty_text=False)
    return read_parquet(spark, path, schemas.RAW, schemas.TYPED_RAW_COLUMNS)


def is_dump(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains CSV that was not written by ``write_csv``."""
    return is_csv(spark, path) and not files.exists(spark, f"{path}/{_CSV_MARKER_FILE}")


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read dumps from a Parquet table, or from CSV files (at least one must have all columns)."""
    if not is_csv(spark, path):
        return dumps.from_table(read_parquet(spark, path, schemas.DUMPS))
    dumps_df = dumps.from_files(spark, path)
    dumps.require_valid_header(dumps_df, path)
    return dumps_df


def read_all_columns(
    spark: SparkSession, path: str, required_schema: StructType
) -> DataFrame:
    """Read all columns of a table as stored, validating the required ones."""
    if is_csv(spark, path):
        df = _read_csv_text(spark, path, keep_empty_text=True)
        schemas.require_columns(df, required_schema.names, path)
    else:
        df = spark.read.parquet(path)
        schemas.conform(df, required_schema, path)
    return df


def write_table(frame: DataFrame, path: str, table_format: str = "parquet") -> Shape:
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"Unknown format {table_format!r}; expected one of {TABLE_FORMATS}"
        )
    return (
        write_csv(frame, path) if table_format == "csv" else write_parquet(frame, path)
    )


def write_parquet(frame: DataFrame, path: str) -> Shape:
    """Write a Parquet table, overwriting any existing data."""
    counted = CountedFrame(frame)
    counted.frame.write.mode("overwrite").parquet(path)
    return counted.shape


def write_csv(frame: DataFrame, path: str) -> Shape:
    """Write a directory of CSV files with headers. File name order preserves any sort order."""
    counted = CountedFrame(frame)
    writer = counted.frame.write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    )
    writer.mode("overwrite").csv(path, lineSep="\n")
    files.write_text(frame.sparkSession, f"{path}/{_CSV_MARKER_FILE}", "")
    return counted.shape


def create_small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _read_csv_text(spark: SparkSession, path: str, keep_empty_text: bool) -> DataFrame:
    reader = spark.read.options(**_CSV_DIALECT, multiLine=True, enforceSchema=False)
    return reader.csv(
        path, mode="FAILFAST", nullValue=_NULL_SENTINEL if keep_empty_text else ""
    )


def _cast_sql(field: StructField) -> str:
    """Build a SQL expression that casts a string column to its declared type."""
    name = f"`{field.name}`"
    dtype = field.dataType.simpleString()
    if field.dataType == schemas.TEXT:
        return name
    stripped = f"regexp_replace({name}, '[.]0+$', '')"
    cleaned = (
        f"if(contains({name}, '.'), {stripped}, {name})" if "int" in dtype else name
    )
    on_error = f"raise_error('Unreadable {field.name}: ' || {name})"
    return f"if({name} != '', coalesce(try_cast({cleaned} AS {dtype}), {on_error}), NULL) AS {name}"
