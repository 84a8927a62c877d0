"""Entry points that run each streaming job on an input directory (``inbox``).

Without ``every``, a job processes the files that arrived since its last run and stops, which suits
scheduled runs. With a trigger interval such as ``"1 minute"``, it polls for files until stopped.
"""

from pyspark.sql import SparkSession

from beatwatch import schemas
from beatwatch.plans.common import Report
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.tables import read_stage
from beatwatch.streaming.bursts import IncidentBursts
from beatwatch.streaming.cleaning import CleanFeed, DownloadSummaries
from beatwatch.streaming.counts import HourlyDistrictCounts, LiveHotspots
from beatwatch.streaming.job import StreamJob
from beatwatch.streaming.scoring import ModelAlerts, RiskScores


def clean_feed(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Clean incoming deliveries and quarantine those that fail validation."""
    return _run_job(CleanFeed(spark, output, rules), inbox, every)


def download_summaries(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Update counts by offence and time of day as downloaded files arrive."""
    return _run_job(DownloadSummaries(spark, output, rules), inbox, every)


def hourly_counts(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Incrementally update counts by district and event-time hour."""
    return _run_job(HourlyDistrictCounts(spark, output, rules), inbox, every)


def live_hotspots(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Maintain the hotspot table as incidents are inserted, updated and deleted."""
    return _run_job(LiveHotspots(spark, output, rules), inbox, every)


def bursts(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> Report:
    """Incrementally update the table of incident bursts per beat."""
    return _run_job(IncidentBursts(spark, output), inbox, every)


def risk_scores(
    spark: SparkSession,
    inbox: str,
    cleaned: str,
    output: str,
    every: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Compute each delivery's risk score from the incident frequencies in a cleaned table."""
    history_df = read_stage(spark, cleaned, schemas.CLEANED)
    return _run_job(RiskScores(spark, output, history_df, rules), inbox, every)


def model_alerts(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    every: str | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Score each delivery with a saved model and emit each alert exactly once."""
    return _run_job(ModelAlerts(spark, output, model, rules), inbox, every)


def _run_job(job: StreamJob, inbox: str, every: str | None) -> Report:
    query = job.start(inbox, every)
    query.awaitTermination()
    row_counts = {
        progress.batchId: progress.numInputRows for progress in query.recentProgress
    }
    return Report(
        details={
            "rows_per_batch": {batch_id: n for batch_id, n in row_counts.items() if n}
        }
    )
