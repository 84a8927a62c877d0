"""SparkSession setup for the CLI, and accessors for the library's configuration."""

import functools
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = "spark.beatwatch.maxBroadcastBytes"
ROWS_PER_TASK = "spark.beatwatch.rowsPerTask"
MAX_CATEGORIES = "spark.beatwatch.maxCategories"
MAX_CENTERS = "spark.beatwatch.maxCenters"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("beatwatch")
    return builder.config(map=_DEFAULTS | dict(settings or {})).getOrCreate()


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a table is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK, "2000000"))


def max_categories(spark: SparkSession) -> int:
    """Return the maximum number of categories in a fitted one-hot encoding."""
    return int(spark.conf.get(MAX_CATEGORIES, "100000"))


def max_centers(spark: SparkSession) -> int:
    """Return the maximum number of hotspot centres held by each task (16 MB per million)."""
    return int(spark.conf.get(MAX_CENTERS, "1000000"))


def skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is skewed: a tenth of ``rows_per_task``."""
    return max(1, rows_per_task(spark) // 10)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared and survive executor loss.

    Uses the cluster's ``spark.checkpoint.dir``. This may only be left unset in local mode, which
    falls back to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = f"file://{_local_temp_dir().name}"
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="beatwatch-", ignore_cleanup_errors=True)
