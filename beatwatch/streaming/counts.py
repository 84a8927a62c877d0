"""Streaming count aggregations by event hour and by community area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.types import DecimalType

from beatwatch import schemas
from beatwatch.functions.timestamps import hour_start
from beatwatch.operators.cleaning import clean
from beatwatch.operators.deliveries import not_withdrawn, get_valid_deliveries
from beatwatch.operators.revisions import RevisionLog
from beatwatch.operators.totals import measures
from beatwatch.reports.summaries import CRIME_HOTSPOTS
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.batch_tables import BatchTable, KeyedTable
from beatwatch.streaming.job import StreamJob

HOURLY_COUNTS = schemas.struct(
    hour_start=schemas.TIME,
    district=schemas.LONG,
    delivery_count=schemas.LONG,
    severe_count=schemas.LONG,
    late_count=schemas.LONG,
)
LATE_AFTER_HOURS = 24

# Coordinates are summed as decimals so that retractions leave no floating-point error.
# Rare out-of-range values could overflow the decimal type, so they are summed separately.
_COORDINATES = ("latitude", "longitude")
_AREA_SUMS = {
    "crime_count": schemas.LONG,
    "severity_total": schemas.LONG,
    **{f"{name}_exact": DecimalType(38, 15) for name in _COORDINATES},
    **{f"{name}_stray": schemas.DOUBLE for name in _COORDINATES},
}


class HourlyDistrictCounts(StreamJob):
    """Counts deliveries by district and event hour. Late arrivals update their original hour."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, rules: RiskRules = DEFAULT_RULES
    ):
        super().__init__(spark, output)
        self.rules = rules
        key_columns = ["hour_start", "district"]
        self.counts = KeyedTable(
            spark, f"{self.output}/counts", HOURLY_COUNTS, key_columns
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_columns = [
            "received_at",
            "date_ts",
            "district",
            "high_severity_target",
        ]
        is_late = expr(f"received_at > date_ts + INTERVAL {LATE_AFTER_HOURS} HOURS")
        return (
            get_valid_deliveries(stream, required_columns, self.rules)
            .groupBy(hour_start("date_ts").alias("hour_start"), "district")
            .agg(
                count("*").alias("delivery_count"),
                F.sum("high_severity_target").alias("severe_count"),
                count_if(is_late).alias("late_count"),
            )
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, rows)

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveHotspots(StreamJob):
    """Incrementally maintains the hotspot table from the latest version of each incident."""

    def __init__(
        self, spark: SparkSession, output: str, rules: RiskRules = DEFAULT_RULES
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.revisions = RevisionLog(
            spark, f"{self.output}/revisions", schemas.ESSENTIALS
        )
        state_schema = schemas.struct(CRIME_HOTSPOTS.schema, **_AREA_SUMS)
        self.hotspots = BatchTable(spark, f"{self.output}/hotspots", state_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "delivery_id", "updated_on", "withdrawn", *schemas.ESSENTIALS.names
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.revisions.merge(batch_id, rows)
        deltas = self._contributions(self.revisions.changes(batch_id))
        coordinate_totals = {
            f"{c}_total": expr(f"double({c}_exact) + {c}_stray") for c in _COORDINATES
        }
        area_totals = (
            deltas.unionByName(
                self.hotspots.read(before=batch_id).select(*deltas.columns)
            )
            .groupBy("community_area")
            .agg(*(F.sum(name).alias(name) for name in _AREA_SUMS))
            .filter(col("crime_count") > 0)
            .withColumns(coordinate_totals)
        )
        self.hotspots.replace(
            batch_id, area_totals.select("*", *measures(*CRIME_HOTSPOTS.measures))
        )

    def result(self) -> DataFrame:
        return self.hotspots.read().select(*CRIME_HOTSPOTS.schema.names)

    def _contributions(self, changes: DataFrame) -> DataFrame:
        """Return signed deltas to the area sums: add new versions and retract superseded ones."""
        eligible_changes = changes.filter(
            not_withdrawn() & col("community_area").isNotNull()
        )
        return clean(eligible_changes, self.rules).selectExpr(
            "community_area",
            "sign AS crime_count",
            "sign * severity_score AS severity_total",
            *(
                f"cast(if(abs({c}) <= 360, sign * {c}, 0) AS decimal(18, 15)) AS {c}_exact"
                for c in _COORDINATES
            ),
            *(f"if(abs({c}) <= 360, 0, sign * {c}) AS {c}_stray" for c in _COORDINATES),
        )
