"""Backfill a streaming job's tables by replaying historical data."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from beatwatch.functions.timestamps import timestamp_ntz_literal
from beatwatch.session import cores
from beatwatch.streaming.job import SHUFFLE_PARTITIONS, StreamJob

# Every micro-batch opens and commits one state store per partition, even if it is nearly empty.
_ROWS_PER_STATE_PARTITION = 500_000


def replay(
    df: DataFrame, input_dir: str, job: StreamJob, num_periods: int = 3
) -> DataFrame:
    """Write ``df`` to ``input_dir`` one arrival-time period at a time and return the job's result.

    Periods are replayed in order. For each one, a new query resumes from the checkpoint, processes
    the available files and stops, as it would under a scheduler.
    """
    arrival_ts = col(job.arrival_column)
    min_ts, max_ts, row_count = df.agg(
        F.min(arrival_ts), F.max(arrival_ts), count("*")
    ).first()
    if min_ts is not None:
        partitions = _estimate_state_partitions(job.spark, row_count)
        cutoffs = {
            min_ts + (max_ts - min_ts) * i // num_periods for i in range(1, num_periods)
        }
        conditions = [
            arrival_ts >= timestamp_ntz_literal(ts) for ts in sorted(cutoffs - {min_ts})
        ]
        for started, ended in itertools.pairwise([lit(True), *conditions, lit(False)]):
            df.filter(started & ~ended).write.mode("append").parquet(input_dir)
            job.catch_up(input_dir, partitions)
    return job.result()


def _estimate_state_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a multiple of the core count sized for the rows, capped at the shuffle partitions."""
    num_waves = math.ceil(row_count / (cores(spark) * _ROWS_PER_STATE_PARTITION))
    return min(num_waves * cores(spark), int(spark.conf.get(SHUFFLE_PARTITIONS)))
