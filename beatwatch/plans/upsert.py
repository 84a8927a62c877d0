"""Upsert job: keep the raw table current by merging the feed into it.

The table is partitioned by id range. A merge appends changes to the affected partitions, which are
compacted once several changes accumulate, so cost scales with the feed rather than the table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatwatch import schemas
from beatwatch.operators.deliveries import monthly_batches, not_withdrawn
from beatwatch.operators.revisions import RevisionLog
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.sources.tables import read_parquet, write_parquet

CURRENT_SCHEMA = schemas.struct(schemas.RAW, delivery_id=schemas.LONG)


class IncidentStore:
    def __init__(self, spark: SparkSession, output: str):
        self._revisions = RevisionLog(spark, OutputLayout(output).store)

    def begin_with(self, incidents: DataFrame) -> None:
        """Write the initial snapshot if the store is empty."""
        self._revisions.begin_with(incidents)

    def merge(self, deliveries_df: DataFrame) -> None:
        """Insert, update and delete incidents. Replayed deliveries have no effect."""
        self._revisions.merge((self._revisions.last_batch() or 0) + 1, deliveries_df)

    def fold(self) -> int:
        """Compact changed partitions so reads are plain scans, and return the number compacted."""
        return self._revisions.fold()

    def current(self) -> DataFrame:
        """Return the table after all committed merges. Unrevised rows have null ``delivery_id``."""
        active_df = (
            self._revisions.winners()
            .filter(not_withdrawn())
            .select(*CURRENT_SCHEMA.names)
        )
        coordinate_exprs = {
            name: expr(f"nanvl({name}, NULL)") for name in ("latitude", "longitude")
        }
        return active_df.withColumns(coordinate_exprs)


def run(
    spark: SparkSession,
    incidents: str,
    feed: str,
    output: str,
    since: date | None = None,
) -> Report:
    """Merge a feed into ``store`` in monthly batches, seeding a new store from ``incidents``."""
    store = IncidentStore(spark, output)
    batches = monthly_batches(read_parquet(spark, feed, schemas.FEED), since)
    store.begin_with(read_parquet(spark, incidents, schemas.RAW))
    for batch_df in batches:
        store.merge(batch_df)
    return Report(details={"batches": len(batches)})


def fold(spark: SparkSession, output: str) -> Report:
    """Compact the changed partitions of ``store`` so that reads need no shuffle."""
    return Report(details={"folded_ranges": IncidentStore(spark, output).fold()})


def snapshot(spark: SparkSession, output: str) -> Report:
    """Write the store's current rows to the ``raw`` table for the cleaning job."""
    current_df = IncidentStore(spark, output).current()
    return Report({"raw": write_parquet(current_df, OutputLayout(output).raw)})
