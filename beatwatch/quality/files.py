"""Data quality checks for downloaded CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_and,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    when,
)

from beatwatch import schemas
from beatwatch.functions.timestamps import parse_time
from beatwatch.sources import downloads

FILE_CHECK_SCHEMA = schemas.struct(
    file_id=schemas.LONG,
    status=schemas.TEXT,
    missing_columns=schemas.TEXT,
    good_records=schemas.LONG,
    bad_records=schemas.LONG,
)

# One bit per type, narrowest first, so one bit_and finds the types compatible with all values.
_TYPE_BITS = {"integer": 1, "double": 2, "boolean": 4, "timestamp": 8}


def check_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation status and valid and invalid record counts."""
    return (
        downloads.parse_downloads(files_df)
        .groupBy("file_id", "status", "missing_columns")
        .agg(
            count("record_number").alias("records"),
            count("reason").alias("bad_records"),
        )
        .withColumn("good_records", col("records") - col("bad_records"))
        .select(*FILE_CHECK_SCHEMA.names)
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Count accepted files by column and inferred type.

    Multiple types for one column mean that schema inference would be inconsistent across files.
    A column gets the first type compatible with all its values, or ``empty`` if it has no values.
    """
    accepted_df = downloads.split_records(files_df).filter(col("status") == "ok")
    null_values = array_repeat(lit(None), len(schemas.RAW))
    values_df = accepted_df.select(
        "file_id",
        posexplode(coalesce("values", null_values)).alias("position", "value"),
    )
    type_masks_df = values_df.groupBy("file_id", "position").agg(
        bit_and(_compatible_type_mask(col("value"))).alias("fits"),
        count("value").alias("values"),
    )
    inferred_type = when(col("values") == 0, "empty")
    for type_name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(col("fits").bitwiseAND(bit) != 0, type_name)
    return type_masks_df.groupBy(
        lit(schemas.RAW.names)[col("position")].alias("column_name"),
        inferred_type.otherwise("string").alias("inferred_type"),
    ).agg(count("*").alias("file_count"), F.sum("values").alias("value_count"))


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of compatible types, or null for a null value. Cheap checks run first."""
    return (
        when(value.isNull(), None)
        .when(parse_time(value).isNotNull(), _TYPE_BITS["timestamp"])
        .when(lower(value).isin("true", "false"), _TYPE_BITS["boolean"])
        .when(lower(value) == downloads.NAN_LITERAL, _TYPE_BITS["double"])
        .when(~value.rlike(downloads.DECIMAL_PATTERN), 0)
        .when(value.contains("."), _TYPE_BITS["double"])
        .otherwise(_TYPE_BITS["integer"] | _TYPE_BITS["double"])
    )
