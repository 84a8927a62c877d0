"""Cleaning: build the cleaned table and the five curated summaries from the raw extract."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import array_contains, count_if, split

from beatwatch import schemas
from beatwatch.operators.cleaning import clean, get_rejected_rows, validity_checks
from beatwatch.plans.common import Report, publish_summaries
from beatwatch.plans.layout import OutputLayout
from beatwatch.plans.loading import open_raw
from beatwatch.reports.summaries import CURATED
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.tables import (
    CountedFrame,
    read_stage,
    write_parquet,
    write_table,
)

REJECTED_SCHEMA = schemas.struct(schemas.RAW, reasons=schemas.TEXT)


def run(
    spark: SparkSession,
    raw: str,
    output: str,
    lenient: bool = False,
    rules: RiskRules = DEFAULT_RULES,
    table_format: str = "parquet",
) -> Report:
    """Write ``cleaned`` and ``curated``, or their lenient counterparts.

    Strict mode parses one date format and numbers weekdays from Sunday. Lenient mode parses
    several formats and numbers weekdays from Monday. Both can share an output root.
    """
    layout = OutputLayout(output)
    cleaned_path = layout.cleaned_lenient if lenient else layout.cleaned
    curated_dir = layout.curated_lenient if lenient else layout.curated

    raw_df, load_report = open_raw(spark, raw, output)
    extract = CountedFrame(raw_df)
    cleaned = clean(
        extract.frame, rules, lenient_dates=lenient, sunday_first=not lenient
    )
    cleaned_shape = write_table(cleaned, cleaned_path, table_format)
    summary_shapes = publish_summaries(
        read_stage(spark, cleaned_path, schemas.CLEANED), CURATED, curated_dir
    )
    return load_report | Report(
        {"raw": extract.shape, "cleaned": cleaned_shape} | summary_shapes
    )


def quarantine(
    spark: SparkSession, raw: str, output: str, lenient: bool = False
) -> Report:
    """Write the full rejected rows with their rejection reasons, and count rows per reason."""
    reasons = split("reasons", ",")
    reason_counts = Observation()
    raw_df, load_report = open_raw(spark, raw, output)
    rejected = get_rejected_rows(raw_df, lenient_dates=lenient).observe(
        reason_counts,
        *(count_if(array_contains(reasons, r)).alias(r) for r in validity_checks())
    )
    shape = write_parquet(rejected, OutputLayout(output).rejected_incidents)
    return load_report | Report({"rejected": shape}, {"reasons": reason_counts.get})
