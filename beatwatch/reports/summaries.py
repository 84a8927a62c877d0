"""Published summary tables. Each groups incidents by one column and reports a few measures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, grouping, when
from pyspark.sql.types import StructType

from beatwatch import schemas
from beatwatch.operators import totals
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.rules import DEFAULT_RULES, RiskRules


@dataclass(frozen=True)
class Summary:
    """Definition of a summary table: ``crime_count`` and other measures grouped by ``key``.

    Rows are sorted by ``largest_first`` descending, if set, then by key ascending with nulls last.
    """

    name: str
    key: str
    measures: tuple[str, ...] = ()
    largest_first: str | None = None
    keeps_null_key: bool = True

    @property
    def schema(self) -> StructType:
        key_field = {self.key: schemas.FEATURES[self.key].dataType}
        measure_fields = dict.fromkeys(self.measures, schemas.DOUBLE)
        return schemas.struct(**key_field, crime_count=schemas.LONG, **measure_fields)

    def of(self, incidents: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
        """Aggregate flagged incidents in a single scan, reusing ``risk_score`` if present."""
        if "avg_risk_score" in self.measures and "risk_score" not in incidents.columns:
            return self.from_totals(
                totals.aggregate_risk_totals(incidents, self.key, rules=rules)
            )
        return self.from_totals(totals.aggregate_totals(incidents, self.key))

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        if not self.keeps_null_key:
            totals_df = totals_df.filter(col(self.key).isNotNull())
        sort_order = [desc(self.largest_first)] if self.largest_first else []
        summary_df = totals_df.select(
            self.key, "crime_count", *totals.measures(*self.measures)
        )
        return summary_df.orderBy(*sort_order, asc_nulls_last(self.key))


CRIME_BY_TYPE = Summary("crime_by_type", "primary_type", largest_first="crime_count")
CRIME_BY_HOUR = Summary("crime_by_hour", "crime_hour")
CRIME_BY_DISTRICT = Summary(
    "crime_by_district",
    "district",
    ("avg_severity", "arrest_rate"),
    largest_first="crime_count",
)
CRIME_BY_TIME_BUCKET = Summary(
    "crime_by_time_bucket", "time_bucket", largest_first="crime_count"
)
CRIME_HOTSPOTS = Summary(
    "crime_hotspots",
    "community_area",
    ("avg_severity", "center_latitude", "center_longitude"),
    largest_first="crime_count",
    keeps_null_key=False,
)
CURATED = (
    CRIME_BY_TYPE,
    CRIME_BY_HOUR,
    CRIME_BY_DISTRICT,
    CRIME_BY_TIME_BUCKET,
    CRIME_HOTSPOTS,
)

_RISK_AND_SEVERITY = ("avg_risk_score", "high_severity_rate")

RISK_BY_DISTRICT = Summary(
    "risk_summary_by_district",
    "district",
    _RISK_AND_SEVERITY,
    largest_first="avg_risk_score",
)
RISK_BY_HOUR = Summary("risk_summary_by_hour", "crime_hour", ("avg_risk_score",))
RISK_BY_TYPE = Summary(
    "risk_summary_by_type",
    "primary_type",
    ("avg_risk_score",),
    largest_first="crime_count",
)
RISK = (RISK_BY_DISTRICT, RISK_BY_HOUR, RISK_BY_TYPE)

DASHBOARD_DISTRICTS = Summary(
    "dashboard_district_summary",
    "district",
    (*_RISK_AND_SEVERITY, "avg_arrest_rate", "avg_domestic_rate"),
)
DASHBOARD_HOURS = Summary("dashboard_hour_summary", "crime_hour", _RISK_AND_SEVERITY)
DASHBOARD_TYPES = Summary(
    "dashboard_type_summary",
    "primary_type",
    _RISK_AND_SEVERITY,
    largest_first="crime_count",
)
DASHBOARD = (DASHBOARD_DISTRICTS, DASHBOARD_HOURS, DASHBOARD_TYPES)


def summarise_all(df: DataFrame, summaries: Sequence[Summary]) -> dict[str, DataFrame]:
    """Compute the summaries in one scan, keyed by name. Risk measures require scored rows."""
    keys = list(dict.fromkeys(summary.key for summary in summaries))
    measure_names = {name for summary in summaries for name in summary.measures}
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    totals_df = df.groupingSets([[key] for key in keys], *keys).agg(
        grouped_by.alias("grouped_by"), *totals.total_aggregates(df)
    )
    checkpointed_df = checkpoint_with_stats(
        totals_df.select("grouped_by", *keys, *totals.required_totals(measure_names))
    ).compact
    return {
        summary.name: summary.from_totals(
            checkpointed_df.filter(col("grouped_by") == summary.key)
        )
        for summary in summaries
    }
