"""Named queries that run the streaming jobs against a data directory.

Each query replays a stored table through its job, restarting the job between batches, and
returns the final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from beatwatch import datasets
from beatwatch.model.forest import SeverityModel
from beatwatch.session import new_scratch_dir
from beatwatch.streaming.bursts import IncidentBursts
from beatwatch.streaming.cleaning import CleanFeed, DownloadSummaries
from beatwatch.streaming.counts import HourlyDistrictCounts, LiveHotspots
from beatwatch.streaming.job import StreamJob
from beatwatch.streaming.replay import replay
from beatwatch.streaming.scoring import ModelAlerts, RiskScores


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid deliveries, cleaned on ingestion and written exactly once."""
    return _replay_table(spark, data_dir, CleanFeed)


def stream_raw_file_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests by offence and time of day as raw files arrive."""
    return _replay_table(spark, data_dir, DownloadSummaries, table="raw_files")


def stream_hourly_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by district and event-time hour, including late arrivals."""
    return _replay_table(spark, data_dir, HourlyDistrictCounts)


def stream_live_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot table after applying all inserts, updates and deletes."""
    return _replay_table(spark, data_dir, LiveHotspots)


def stream_incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each beat's incidents into bursts with a maximum gap of one hour."""
    return _replay_table(spark, data_dir, IncidentBursts)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's risk score from historical incident frequencies."""
    return _replay_table(
        spark, data_dir, RiskScores, history=datasets.cleaned(spark, data_dir)
    )


def stream_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical incidents, save it and use it to score each delivery."""
    model_path = new_scratch_dir(spark, "model")
    SeverityModel.fit(datasets.incidents(spark, data_dir)).save(spark, model_path)
    return _replay_table(spark, data_dir, ModelAlerts, model=model_path)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    job_type: type[StreamJob],
    table: str = "incident_feed",
    **arguments: object,
) -> DataFrame:
    scratch_dir = new_scratch_dir(spark, "stream")
    job = job_type(spark, f"{scratch_dir}/output", **arguments)
    return replay(datasets.table(spark, data_dir, table), f"{scratch_dir}/inbox", job)
