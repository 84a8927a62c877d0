"""Extracts from the publisher's source table, whose dates and flags may be typed or strings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, expr, lit

from beatwatch import schemas
from beatwatch.functions.columns import is_finite, evaluate_once
from beatwatch.functions.timestamps import (
    day_number,
    day_start,
    format_time,
    parse_time,
)
from beatwatch.operators.ordering import with_running_totals
from beatwatch.session import skew_threshold

FIRST_YEAR = 2023
MAX_EXTRACT_ROWS = 50_000


def filter_recent_geolocated(
    source: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Select the raw columns of geolocated incidents whose source ``year`` is >= ``first_year``."""
    condition = (
        (col("year") >= first_year) & is_finite("latitude") & is_finite("longitude")
    )
    return source.filter(condition).select(*schemas.RAW.names)


def cast_to_raw_strings(df: DataFrame) -> DataFrame:
    """Cast the date and flags to strings. Empty strings become null, as in any raw CSV file."""
    string_columns = [
        field.name for field in schemas.RAW if field.dataType == schemas.TEXT
    ]
    if not _has_string_dates(df):
        df = df.withColumn("date", evaluate_once(format_time(_timestamp_column(df))))
    return df.withColumns(
        {name: expr(f"nullif(string({name}), '')") for name in string_columns}
    )


def raw_extract(source: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    return cast_to_raw_strings(filter_recent_geolocated(source, first_year))


def take_earliest(df: DataFrame, limit: int = MAX_EXTRACT_ROWS) -> DataFrame:
    """Return the first ``limit`` rows by date (nulls last), breaking ties by ID.

    A plain sort and limit would send ``limit`` rows from every partition to one task. Instead,
    daily counts identify the day on which the limit is reached, and the scan skips later rows.
    """
    timestamp = _timestamp_column(df)
    day_window = Window.orderBy(asc_nulls_last("day"))
    cutoff = (
        df.groupBy(day_number(timestamp).alias("day"))
        .count()
        .withColumn("so_far", F.sum("count").over(day_window))
        .filter(col("so_far") >= limit)
        .orderBy("so_far")
        .first()
    )
    if cutoff is None:
        return df
    candidates = df
    if cutoff.day is not None:
        candidates = df.filter(timestamp < day_start(cutoff.day + 1))

    sort_keys = [timestamp.asc_nulls_last(), asc("id")]
    if cutoff.so_far <= skew_threshold(df.sparkSession):
        return candidates.orderBy(*sort_keys).limit(limit)
    ranked_df = with_running_totals(
        candidates.withColumn("rows", lit(1)), [], sort_keys, ["rows"]
    )
    return ranked_df.filter(col("rows_before") < limit).select(*df.columns)


def _has_string_dates(df: DataFrame) -> bool:
    return df.schema["date"].dataType == schemas.TEXT


def _timestamp_column(df: DataFrame) -> Column:
    if _has_string_dates(df):
        return parse_time("date", lenient=True)
    return col("date").cast("timestamp_ntz")
