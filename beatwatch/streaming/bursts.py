"""Sessionize deliveries into bursts of activity per patrol beat.

Spark's session windows require a watermark, so they would drop a late delivery that bridges two
bursts. Instead, bursts are persisted in a table and each batch is merged into it as intervals.

Time is bucketed into slots the length of the maximum gap. Deliveries in one slot always share a
burst, so each slot is pre-aggregated to one interval, bounding the work per beat by the time range.

The tables are partitioned by event-time period. A batch reads only the affected periods and
shuffles only the bursts adjacent to its slots, so its cost does not grow with the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    sequence,
)

from beatwatch import schemas
from beatwatch.functions.columns import to_indicator
from beatwatch.functions.timestamps import hour_number
from beatwatch.operators.deliveries import get_valid_deliveries
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import run_concurrently, checkpoint_with_stats
from beatwatch.sources.ranged_tables import FOLD_AFTER, RangePartitionedTable
from beatwatch.streaming.job import StreamJob

_INTERVAL_SCHEMA = schemas.struct(
    beat=schemas.INT,
    burst_start=schemas.TIME,
    burst_end=schemas.TIME,
    delivery_count=schemas.LONG,
)
BURSTS_SCHEMA = schemas.struct(_INTERVAL_SCHEMA, incident_count=schemas.LONG)

# A burst is inserted with sign 1, and retracted with -1, in every period that it overlaps.
_CHANGELOG_SCHEMA = schemas.struct(
    BURSTS_SCHEMA, period=schemas.LONG, sign=schemas.LONG
)
_OCCURRENCES_SCHEMA = schemas.struct(
    beat=schemas.INT, slot=schemas.LONG, id=schemas.LONG
)
_BEAT_SLOT_KEYS = ["beat", "slot"]


class IncidentBursts(StreamJob):
    """Sessionizes each beat's deliveries by event time; a gap over the maximum starts a new burst.

    ``max_gap_minutes`` and ``period_slots`` must not change after the job's first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_gap_minutes: int = 60,
        period_slots: int = 2048,
    ):
        super().__init__(spark, output)
        self.max_gap_minutes = max_gap_minutes
        self.period_slots = period_slots
        self.bursts = RangePartitionedTable(
            spark, f"{self.output}/bursts", _CHANGELOG_SCHEMA, _get_active_bursts
        )

        # Distinct counts are not additive when bursts merge, so the ids are stored per slot.
        self.sightings = RangePartitionedTable(
            spark, f"{self.output}/sightings", _OCCURRENCES_SCHEMA, DataFrame.union
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_deliveries(
            stream.filter("beat IS NOT NULL"), ["id", "beat", "date_ts"]
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        if self.bursts.has(batch):
            return
        events = rows.withColumn("slot", self._slot("date_ts")).selectExpr(
            "*",
            "date_ts AS burst_start",
            "date_ts AS burst_end",
            "1L AS delivery_count",
        )
        tasks = {
            "sightings": lambda: self.sightings.append(
                batch, events, self._period(col("slot"))
            ),
            "touched": lambda: self._touched(
                events.groupBy(*_BEAT_SLOT_KEYS).agg(*_interval_bounds_aggs())
            ),
        }
        affected = run_concurrently(self.spark, tasks)["touched"]

        merged = self._counted(
            affected.groupBy("beat", "merged_start").agg(*_interval_bounds_aggs())
        )
        retractions = affected.filter("NOT is_fresh").select(
            *BURSTS_SCHEMA.names, lit(-1).alias("sign")
        )
        first_period, last_period = (
            self._period(self._slot(time)) for time in ("burst_start", "burst_end")
        )
        changes = retractions.unionByName(merged.withColumn("sign", lit(1)))
        changes_by_period = changes.withColumn(
            "period", explode(sequence(first_period, last_period))
        )
        self.bursts.append(batch, changes_by_period, col("period"))
        self.bursts.fold(col("period"), FOLD_AFTER)
        self.sightings.fold(self._period(col("slot")), FOLD_AFTER)

    def result(self) -> DataFrame:
        is_start_period = col("period") == self._period(self._slot("burst_start"))
        return self.bursts.read().filter(is_start_period).select(*BURSTS_SCHEMA.names)

    def _slot(self, time: str) -> Column:
        minute = hour_number(time).cast("long") * 60 + F.minute(time)
        return floor(minute / self.max_gap_minutes)

    def _period(self, slot: Column) -> Column:
        return floor(slot / self.period_slots)

    def _slots(self, margin: int = 0) -> Column:
        first_slot = self._slot("burst_start") - margin
        last_slot = self._slot("burst_end") + margin
        return explode(sequence(first_slot, last_slot)).alias("slot")

    def _touched(self, new_intervals: DataFrame) -> DataFrame:
        """Regroup the batch's intervals with stored bursts in the same or adjacent slots."""
        nearby_slots = checkpoint_with_stats(
            new_intervals.withColumnRenamed("slot", "own_slot").select(
                "*", self._slots(margin=1)
            ),
            periods=collect_set(self._period(col("slot"))),
        )
        changelog = self.bursts.segments(nearby_slots.stats["periods"]).select(
            "*", self._slots()
        )
        slot_keys = nearby_slots.frame.select(*_BEAT_SLOT_KEYS)
        candidates = join_lookup(
            changelog,
            slot_keys,
            _BEAT_SLOT_KEYS,
            "semi",
            size_bytes=nearby_slots.size_bytes,
        )
        intervals = nearby_slots.frame.filter("slot = own_slot")
        return checkpoint_with_stats(
            self._regroup(intervals, _drop_retracted(candidates, BURSTS_SCHEMA.names))
        ).compact

    def _regroup(self, new_intervals: DataFrame, stored_bursts: DataFrame) -> DataFrame:
        """Return the intervals of bursts affected by the batch, each with its ``merged_start``."""
        intervals = new_intervals.select(
            *_INTERVAL_SCHEMA.names, lit(True).alias("is_fresh")
        ).unionByName(
            stored_bursts.select(*BURSTS_SCHEMA.names, lit(False).alias("is_fresh")),
            allowMissingColumns=True,
        )
        beat_window = Window.partitionBy("beat").orderBy("burst_start", "is_fresh")
        max_previous_end = F.max("burst_end").over(
            beat_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_gap = expr(f"INTERVAL {self.max_gap_minutes} MINUTES")
        burst_window = Window.partitionBy("beat", "number")
        return (
            intervals.withColumn(
                "opens", to_indicator(col("burst_start") > max_previous_end + max_gap)
            )
            .withColumn("number", F.sum("opens").over(beat_window))
            .withColumn("merged_start", F.min("burst_start").over(burst_window))
            .withColumn("is_touched", F.max("is_fresh").over(burst_window))
            .filter("is_touched")
            .select(*intervals.columns, "merged_start")
        )

    def _counted(self, bursts: DataFrame) -> DataFrame:
        """Add the distinct incident count to each burst."""
        burst_slots = checkpoint_with_stats(
            bursts.select(*_INTERVAL_SCHEMA.names, self._slots()),
            periods=collect_set(self._period(col("slot"))),
        )
        occurrences = self.sightings.segments(burst_slots.stats["periods"])
        joined = join_lookup(
            occurrences,
            burst_slots.frame,
            _BEAT_SLOT_KEYS,
            "inner",
            size_bytes=burst_slots.size_bytes,
        )
        return joined.groupBy(*_INTERVAL_SCHEMA.names).agg(
            count_distinct("id").alias("incident_count")
        )


def _drop_retracted(changelog: DataFrame, columns: list[str]) -> DataFrame:
    """Return the changelog entries that have not been retracted."""
    return (
        changelog.groupBy(*columns).agg(F.sum("sign").alias("sign")).filter("sign > 0")
    )


def _get_active_bursts(first: DataFrame, later: DataFrame) -> DataFrame:
    return _drop_retracted(first.union(later), [*BURSTS_SCHEMA.names, "period"])


def _interval_bounds_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a group of intervals into one."""
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("delivery_count").alias("delivery_count"),
    ]
