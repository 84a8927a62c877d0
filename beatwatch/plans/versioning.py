"""Versioning job: keep an SCD Type 2 incident history so that past results can be reproduced."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from beatwatch import schemas
from beatwatch.functions.columns import null_as_false
from beatwatch.functions.timestamps import timestamp_ntz_literal
from beatwatch.operators.deliveries import monthly_batches
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.versions import (
    DELIVERY_SCHEMA,
    VERSIONED_SCHEMA,
    assign_versions,
)
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.sources.ranged_tables import FOLD_AFTER, RangePartitionedTable
from beatwatch.sources.tables import read_parquet, write_parquet


class VersionHistory:
    """Stores the version history of every delivered incident, partitioned by id range.

    Each batch rewrites the full history of the ids it contains. No-op deliveries are retained,
    because a late-arriving version ordered just before one turns it into a real change.
    """

    def __init__(self, spark: SparkSession, output: str):
        history_schema = schemas.struct(VERSIONED_SCHEMA, batch=schemas.LONG)
        self._table = RangePartitionedTable(
            spark,
            OutputLayout(output).history,
            history_schema,
            _resolve_latest_histories,
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge a batch into the history. Replayed deliveries have no effect."""
        id_range = self._table.id_range(deliveries_df)
        affected_ids = checkpoint_with_stats(
            deliveries_df.select("id").distinct(), ranges=collect_set(id_range)
        )
        stored_df = self._table.segments(affected_ids.stats["ranges"]).select(
            *DELIVERY_SCHEMA.names
        )
        matched_df = join_lookup(
            stored_df,
            affected_ids.frame,
            ["id"],
            "semi",
            size_bytes=affected_ids.size_bytes,
        )
        histories_df = assign_versions(
            matched_df.unionByName(deliveries_df.select(*DELIVERY_SCHEMA.names))
        )

        batch_id = (self._table.last_batch() or 0) + 1
        self._table.append(
            batch_id, histories_df.withColumn("batch", lit(batch_id)), id_range
        )
        self._table.fold(id_range, FOLD_AFTER)

    def versions(self) -> DataFrame:
        """Return all versions, each valid over the interval ``[valid_from, valid_to)``."""
        column_renames = {"updated_on": "valid_from", "withdrawn": "is_withdrawn"}
        versions_df = self._table.read().filter("version IS NOT NULL")
        return versions_df.withColumnsRenamed(column_renames).drop("batch")

    def as_of(self, time: datetime) -> DataFrame:
        """Return the raw incidents as of ``time``. A null ``valid_from`` means no lower bound."""
        starts_later = null_as_false(col("valid_from") > timestamp_ntz_literal(time))
        not_expired = col("is_current") | (
            col("valid_to") > timestamp_ntz_literal(time)
        )
        snapshot_df = self.versions().filter(
            ~starts_later & not_expired & ~col("is_withdrawn")
        )
        return snapshot_df.select(*schemas.RAW.names)


def run(
    spark: SparkSession, feed: str, output: str, since: date | None = None
) -> Report:
    """Merge a feed into ``history`` in monthly batches."""
    history = VersionHistory(spark, output)
    batches = monthly_batches(read_parquet(spark, feed, schemas.FEED), since)
    for batch_df in batches:
        history.merge(batch_df)
    return Report(details={"batches": len(batches)})


def restore(spark: SparkSession, time: datetime, output: str) -> Report:
    """Write a point-in-time snapshot of ``history`` to the ``raw`` table."""
    snapshot_df = VersionHistory(spark, output).as_of(time)
    return Report({"raw": write_parquet(snapshot_df, OutputLayout(output).raw)})


def _resolve_latest_histories(first: DataFrame, later: DataFrame) -> DataFrame:
    latest_batches = checkpoint_with_stats(
        later.groupBy("id").agg(F.max("batch").alias("batch"))
    )
    size_bytes = latest_batches.size_bytes
    unchanged_df = join_lookup(
        first, latest_batches.frame.select("id"), ["id"], "anti", size_bytes=size_bytes
    )
    updated_df = join_lookup(
        later, latest_batches.frame, ["id", "batch"], "semi", size_bytes=size_bytes
    )
    return unchanged_df.unionByName(updated_df)
