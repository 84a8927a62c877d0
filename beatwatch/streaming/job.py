"""Base class and shared configuration for Structured Streaming jobs."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatwatch import schemas
from beatwatch.operators.materialize import cached

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Late data is never dropped, so state is unbounded and must be stored on disk, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would look up every new key twice.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Jobs may share a session, and starting a query temporarily overrides the session config.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Streams Parquet files from an input directory and updates tables under ``output``.

    The checkpoint is also stored in ``output``. On restart, Spark replays any incomplete
    micro-batch with the same batch ID. Table writes are idempotent per batch ID, which gives
    exactly-once results. Each job needs its own ``output`` directory.
    """

    input_schema = schemas.FEED
    arrival_column = "received_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output).rstrip("/")

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int = 64 * 2**30,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval`` such as ``"1 minute"``, poll for new files at that interval.
        Otherwise, process all available files and stop.

        ``partitions`` sets the number of state partitions. It is fixed by the first run and
        defaults to the session's shuffle partition count.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        stream_df = reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
            input_dir
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._take)
        )
        with _QUERY_START_LOCK:
            settings = _get_unset_defaults(self.spark, _ROCKSDB_STATE_CONF)
            if partitions:
                settings[SHUFFLE_PARTITIONS] = str(partitions)
            with _temporary_conf(self.spark, settings):
                return writer.start()

    def catch_up(self, input_dir: str, partitions: int | None = None) -> None:
        """Process all files that arrived since the last run, then stop."""
        self.start(input_dir, partitions=partitions).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() runs the stateful operators exactly once, even if every table skips the batch.
            row_count = batch_df.count()
            self.store(batch_df, batch_id)
        log.info(
            "%s stored batch %d with %d rows", type(self).__name__, batch_id, row_count
        )


def _get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query retains the config it started with."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
