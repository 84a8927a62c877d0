"""Load jobs: parse CSV downloads or dumps into the raw table and quarantine malformed input."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, count_if

from beatwatch import schemas
from beatwatch.operators.materialize import cached, run_concurrently
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.quality.files import check_files
from beatwatch.sources import dumps as dump_files
from beatwatch.sources.downloads import (
    NUMERIC_FIELDS,
    bad_records,
    get_valid_records,
    parse_downloads,
    refused_files,
)
from beatwatch.sources.tables import (
    is_dump,
    read_dumps,
    read_parquet,
    read_raw,
    write_parquet,
)


def run(spark: SparkSession, downloads: str, output: str) -> Report:
    """Write ``raw`` and the file and record quarantine tables, parsing each file once."""
    layout = OutputLayout(output)
    with cached(
        parse_downloads(read_parquet(spark, downloads, schemas.DOWNLOADS))
    ) as parsed_df:
        # Run this write first to populate the cache. Concurrent writes would repeat the parsing.
        raw_shape = write_parquet(get_valid_records(parsed_df), layout.raw)
        quarantine_tasks = {
            "refused_files": lambda: write_parquet(
                refused_files(parsed_df), layout.refused_files
            ),
            "bad_records": lambda: write_parquet(
                bad_records(parsed_df), layout.bad_records
            ),
        }
        return Report({"raw": raw_shape} | run_concurrently(spark, quarantine_tasks))


def load_dumps(spark: SparkSession, dumps: str, output: str) -> Report:
    """Write ``raw_from_dumps`` and the quarantine tables, and count unparseable values."""
    layout = OutputLayout(output)
    observation = Observation()
    count_exprs = (
        count_if(array_contains("unreadable", field.name)).alias(field.name)
        for field in NUMERIC_FIELDS
    )
    with cached(dump_files.parse_dumps(read_dumps(spark, dumps))) as parsed_df:
        valid_df = dump_files.good_records(parsed_df).observe(observation, *count_exprs)
        raw_shape = write_parquet(
            valid_df.select(*dump_files.LOADED.names), layout.raw_from_dumps
        )
        rejected_files_df = refused_files(parsed_df).distinct()
        bad_records_df = dump_files.bad_records(parsed_df)
        quarantine_tasks = {
            "refused_files": lambda: write_parquet(
                rejected_files_df, layout.refused_files
            ),
            "bad_records": lambda: write_parquet(bad_records_df, layout.bad_records),
        }
        shapes = {"raw": raw_shape} | run_concurrently(spark, quarantine_tasks)
    return Report(shapes, {"unreadable_values": observation.get})


def open_raw(spark: SparkSession, path: str, output: str) -> tuple[DataFrame, Report]:
    """Read a raw extract for a job. Dumps are loaded first so that no data is silently dropped."""
    if not is_dump(spark, path):
        return read_raw(spark, path), Report()
    load_report = load_dumps(spark, path, output)
    return read_raw(spark, OutputLayout(output).raw_from_dumps), load_report


def check(spark: SparkSession, downloads: str, output: str) -> Report:
    """Write each file's validation result to ``file_check`` without loading any records."""
    results_df = check_files(read_parquet(spark, downloads, schemas.DOWNLOADS))
    return Report(
        {"file_check": write_parquet(results_df, OutputLayout(output).file_check)}
    )
