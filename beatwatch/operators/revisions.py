"""Apply a change feed of upserts and withdrawals to incidents.

Delivery is at-least-once and out of order. For each incident, the delivery with the latest
``updated_on`` takes precedence (null is oldest), with ties broken by the largest ``delivery_id``.
The result is therefore independent of delivery order, batching and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from beatwatch import schemas
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.sources.ranged_tables import FOLD_AFTER, RangePartitionedTable

_VERSION_SCHEMA = schemas.struct(
    id=schemas.LONG,
    delivery_id=schemas.LONG,
    updated_on=schemas.TIME,
    withdrawn=schemas.BOOLEAN,
)

# Columns that order versions from oldest to newest. Nulls sort first.
_PRECEDENCE = ("updated_on", "delivery_id")

# Estimated size of a row holding an id and its precedence columns.
_VERSION_KEY_BYTES = 40


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest row per id. Map-side pruning means a hot id shuffles few rows."""
    newest_first = Window.partitionBy("id").orderBy(*map(desc, _PRECEDENCE))
    ranked = deliveries.withColumn("_place", row_number().over(newest_first))
    return ranked.filter("_place = 1").drop("_place")


def apply_revisions(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply an entire change feed to the incidents in one batch, without persisted state."""
    unchanged = join_lookup(incidents, feed.select("id").distinct(), ["id"], "anti")
    upserts = get_latest_versions(feed).filter("withdrawn IS NOT TRUE")
    return unchanged.unionByName(upserts.select(*incidents.columns))


class RevisionLog:
    """The current version of every incident, range-partitioned by id.

    A merge reads only the id ranges in its deliveries and writes only the changes: each new
    version with ``sign`` 1, and a retraction of each superseded row with its negated row count.
    Totals can therefore be updated incrementally from the changes alone. Withdrawals are kept as
    tombstones so that a late-arriving older version cannot restore an incident.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        payload_schema: StructType = schemas.RAW,
        fold_after: int = FOLD_AFTER,
    ):
        record_schema = schemas.struct(_VERSION_SCHEMA, payload_schema)
        self._columns = record_schema.names
        self._table = RangePartitionedTable(
            spark,
            path,
            schemas.struct(record_schema, sign=schemas.LONG),
            _resolve_current_versions,
        )
        self._fold_after = fold_after

    def last_batch(self) -> int | None:
        return self._table.last_batch()

    def begin_with(self, incidents: DataFrame) -> None:
        """Load initial rows as batch 0, keeping duplicates. Any delivery of an id replaces its rows."""
        if self.last_batch() is None:
            null_metadata = {
                field.name: lit(None).cast(field.dataType)
                for field in _VERSION_SCHEMA[1:]
            }
            entries = incidents.withColumns(null_metadata | {"sign": lit(1)})
            self._table.append(0, entries, self._table.id_range(incidents))

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Upsert the deliveries that are newer than the versions from earlier batches."""
        if self._table.has(batch_id):
            return
        id_range = self._table.id_range(deliveries)
        latest = get_latest_versions(deliveries.select(*self._columns))
        incoming = checkpoint_with_stats(
            latest.withColumn("sign", lit(1)), ranges=collect_set(id_range)
        )
        entries = (
            incoming.frame if self.last_batch() is None else self._weighed(incoming)
        )
        self._table.append(batch_id, entries, id_range)
        self._table.fold(id_range, self._fold_after)

    def fold(self) -> int:
        """Compact each changed range to its current rows and return the number compacted."""
        return self._table.fold(self._table.id_range())

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changes written by a batch."""
        return self._table.added_by(batch_id)

    def winners(self) -> DataFrame:
        """Return the current version of every id, including withdrawals."""
        return self._table.read().drop("sign")

    def _weighed(self, incoming: CheckpointedFrame) -> DataFrame:
        """Return newer versions and retractions of the rows they supersede, ignoring redeliveries."""
        precedence = struct(*_PRECEDENCE)
        incoming_keys = incoming.frame.select("id", precedence.alias("bid"))
        stored = self._table.segments(incoming.stats["ranges"])
        existing = checkpoint_with_stats(
            join_lookup(
                stored,
                incoming_keys,
                ["id"],
                "inner",
                size_bytes=incoming.rows * _VERSION_KEY_BYTES,
            )
            .groupBy(*self._columns, (col("bid") > precedence).alias("beaten"))
            .agg((-F.sum("sign")).alias("sign"))
            .filter("sign < 0")
        )
        unchanged_ids = existing.frame.filter("NOT beaten").select("id")
        accepted = join_lookup(
            incoming.frame,
            unchanged_ids,
            ["id"],
            "anti",
            size_bytes=existing.rows * _VERSION_KEY_BYTES,
        )
        return accepted.unionByName(existing.frame.filter("beaten").drop("beaten"))


def _resolve_current_versions(first: DataFrame, later: DataFrame) -> DataFrame:
    accepted = later.filter("sign > 0")
    unchanged = join_lookup(first, accepted.select("id"), ["id"], "anti")
    return unchanged.unionByName(get_latest_versions(accepted))
