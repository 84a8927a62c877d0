"""Data quality checks exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch import datasets
from beatwatch.plans import cleaning, loading
from beatwatch.plans.layout import OutputLayout
from beatwatch.quality import extract, feed, files, stages
from beatwatch.session import new_scratch_dir
from beatwatch.sources.tables import read_parquet


def raw_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download and return its status, missing columns and valid/invalid counts."""
    output_dir = new_scratch_dir(spark, "file-check")
    loading.check(spark, datasets.get_table_path(data_dir, "raw_files"), output_dir)
    return read_parquet(
        spark, OutputLayout(output_dir).file_check, files.FILE_CHECK_SCHEMA
    )


def infer_raw_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the downloads, with a file count for each inferred type."""
    return files.infer_column_types(datasets.table(spark, data_dir, "raw_files"))


def rejected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined during cleaning, each with all of its rejection reasons."""
    output_dir = new_scratch_dir(spark, "rejected")
    cleaning.quarantine(
        spark, datasets.get_table_path(data_dir, "incidents"), output_dir
    )
    rejected_df = read_parquet(
        spark, OutputLayout(output_dir).rejected_incidents, cleaning.REJECTED_SCHEMA
    )
    return rejected_df.select("id", "date", "primary_type", "reasons")


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and dropped-row counts for each stage from source to model input."""
    return stages.stage_shapes(datasets.table(spark, data_dir, "source_records"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw extract: nulls, distinct values, min and max."""
    return extract.column_profile(datasets.table(spark, data_dir, "incidents"))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate incident IDs in the extract, which inflate incident counts."""
    return extract.find_duplicate_ids(datasets.table(spark, data_dir, "incidents"))


def reconcile_cleaning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summaries produced by strict and lenient cleaning."""
    return extract.reconcile_cleaning(datasets.table(spark, data_dir, "incidents"))


def severity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often feed updates upgrade, downgrade or withdraw the initial report."""
    return feed.severity_revisions(datasets.table(spark, data_dir, "incident_feed"))
