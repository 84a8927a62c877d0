"""Parse downloaded CSV files, stored one per row, into raw incidents.

Bad input never raises. Every file gets a status and every invalid record a rejection reason, so
one corrupt download does not block the others.

Large tables are parsed in the scan stage, without a shuffle; a value is limited to 2 GB, so no
single file can dominate. Parsing is about 30 times slower than scanning, however, so tables with
few splits are first repartitioned across all cores: by file, then by record to balance large files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField

from beatwatch import schemas
from beatwatch.functions import csv_text
from beatwatch.functions.columns import null_as_false, is_finite, evaluate_once
from beatwatch.session import cores

INTEGER_PATTERN = r"\A-?\d++\z"
DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
NAN_LITERAL = "nan"

NUMERIC_FIELDS = [field for field in schemas.RAW if field.dataType != schemas.TEXT]
_FILE_METADATA_COLUMNS = ("file_id", "file_name", "status", "missing_columns")

# The input is repartitioned unless it has more than this many splits per core.
_SPLITS_PER_CORE = 4

LOADED_SCHEMA = schemas.struct(schemas.struct(file_id=schemas.LONG), schemas.RAW)
REJECTED_FILES_SCHEMA = schemas.struct(
    file_id=schemas.LONG,
    file_name=schemas.TEXT,
    reason=schemas.TEXT,
    missing_columns=schemas.TEXT,
)
BAD_RECORDS_SCHEMA = schemas.struct(
    file_id=schemas.LONG,
    record_number=schemas.INT,
    record=schemas.TEXT,
    reason=schemas.TEXT,
)


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per record, or one with a null ``record_number`` for a file without records.

    Rows include their file's ``status`` and ``missing_columns``. ``reason`` is set for malformed
    records; otherwise ``values`` holds the 14 incident columns as strings. A large file may arrive
    in chunks, each with the header and its record offset in ``records_before``.
    """
    fields = col("fields")
    reason = (
        when(col("record").isNull(), None)
        .when(fields.isNull(), "broken_quoting")
        .when(size(fields) != col("width"), "field_count")
    )
    column_indices = range(len(schemas.RAW))
    selected_fields = array(*(get(fields, get("positions", i)) for i in column_indices))
    values = array(*(csv_text.value(get("picked", i)) for i in column_indices))
    return (
        _repartition_records(files)
        .withColumn("fields", evaluate_once(csv_text.fields(col("record"))))
        .withColumn("reason", reason)
        .withColumn("picked", evaluate_once(selected_fields))
        .withColumn("values", evaluate_once(when(col("reason").isNull(), values)))
        .select(*_FILE_METADATA_COLUMNS, "record_number", "record", "reason", "values")
    )


def parse_downloads(files: DataFrame) -> DataFrame:
    """Apply ``split_records`` and cast the 14 incident columns to their declared types.

    ``reason`` also covers missing ids and invalid numbers. Only rejected records keep their raw
    text in ``record``.
    """
    strings = {name: col("values")[i] for i, name in enumerate(schemas.RAW.names)}
    numbers = {
        field.name: _parse_number(strings[field.name], field)
        for field in NUMERIC_FIELDS
    }
    reason = when(col("reason").isNotNull() | col("record").isNull(), col("reason"))
    reason = reason.when(strings["id"].isNull(), "id_missing")
    for field in NUMERIC_FIELDS:
        parse_failed = col(field.name).isNull() & _has_value(strings[field.name], field)
        reason = reason.when(parse_failed, f"{field.name}_unreadable")
    return (
        split_records(files)
        .withColumns(strings | numbers)
        .withColumn("reason", evaluate_once(reason))
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .drop("values")
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("record_number IS NOT NULL AND reason IS NULL").select(
        *LOADED_SCHEMA.names
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).select(*BAD_RECORDS_SCHEMA.names)


def refused_files(parsed: DataFrame) -> DataFrame:
    rejected_df = parsed.filter(col("status") != "ok")
    return rejected_df.withColumn("reason", col("status")).select(
        *REJECTED_FILES_SCHEMA.names
    )


def _repartition_records(files: DataFrame) -> DataFrame:
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", lit(0))
    num_cores = cores(files.sparkSession)
    if (
        not files.isStreaming
        and files.rdd.getNumPartitions() > _SPLITS_PER_CORE * num_cores
    ):
        return _extract_records(files)
    record_bucket = expr("record_number div 1000")
    records = _extract_records(
        files.repartition(num_cores, "file_id", "records_before")
    )
    return records.repartition(num_cores, "file_id", record_bucket)


def _extract_records(files: DataFrame) -> DataFrame:
    """Explode files into raw records, with the header's ``width`` and column ``positions``."""
    lines = csv_text.records(col("body"))
    data_lines = when(
        col("status") == "ok", F.filter(lines, lambda _, index: index > 0)
    )
    positions = transform(
        lit(schemas.RAW.names),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    file_columns = (*_FILE_METADATA_COLUMNS, "positions", "width")
    return (
        with_status(files)
        .withColumns({"positions": positions, "width": size("header")})
        .select(*file_columns, "records_before", posexplode_outer(data_lines))
        .selectExpr(
            *file_columns, "records_before + pos + 1 AS record_number", "col AS record"
        )
    )


def with_status(files: DataFrame) -> DataFrame:
    """Validate each file's HTTP response and header, which must list every column exactly once."""
    required = lit(schemas.RAW.names)
    header = csv_text.fields(col("first_line"))
    missing = array_sort(array_except(required, "header"))
    match_count = size(F.filter("header", lambda name: array_contains(required, name)))
    status = (
        when(~null_as_false(col("http_status") == 200), "http_error")
        .when(~null_as_false(col("body").rlike(r"[^\r\n]")), "empty")
        .when((size(missing) > 0) | (match_count != len(schemas.RAW)), "bad_header")
        .otherwise("ok")
    )
    return (
        files.withColumn("body", csv_text.strip_bom(col("body")))
        .withColumn(
            "first_line", evaluate_once(csv_text.extract_first_record(col("body")))
        )
        .withColumn("header", evaluate_once(coalesce(header, array())))
        .withColumn("status", evaluate_once(status))
        .withColumn(
            "missing_columns",
            when(col("status") == "bad_header", array_join(missing, ",")),
        )
    )


def _parse_number(text: Column, field: StructField) -> Column:
    """Cast a plain numeric string to the field's type; return null if invalid or out of range."""
    value = text.try_cast(field.dataType)
    if field.dataType == schemas.DOUBLE:
        return when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)
    return when(text.rlike(INTEGER_PATTERN), value)


def _has_value(text: Column, field: StructField) -> Column:
    """Check that a value is present. Publishers leave missing coordinates empty or use ``nan``."""
    return (
        lower(text) != NAN_LITERAL
        if field.dataType == schemas.DOUBLE
        else text.isNotNull()
    )
