"""Ingestion job: land recent, geolocated source incidents as raw CSV."""

from pyspark.sql import SparkSession

from beatwatch import schemas
from beatwatch.operators.extracts import (
    FIRST_YEAR,
    cast_to_raw_strings,
    take_earliest,
    filter_recent_geolocated,
)
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.plans.loading import open_raw
from beatwatch.sources.tables import read_csv, write_csv

PREVIEW_ROWS = 5


def run(
    spark: SparkSession,
    source: str,
    output: str,
    first_year: int = FIRST_YEAR,
    cap: int | None = None,
) -> Report:
    """Write ``raw_csv`` and read back a preview. ``cap`` limits the output to the earliest rows."""
    source_df, load_report = open_raw(spark, source, output)
    extract_df = filter_recent_geolocated(source_df, first_year)
    if cap is not None:
        extract_df = take_earliest(extract_df, cap)
    csv_dir = OutputLayout(output).raw_csv
    shape = write_csv(cast_to_raw_strings(extract_df), csv_dir)
    preview = read_csv(spark, csv_dir, schemas.RAW).take(PREVIEW_ROWS)
    return load_report | Report(
        {"raw": shape}, {"preview": [row.asDict() for row in preview]}
    )
