"""Refresh job: incrementally update the district risk summary from the feed.

A new incident raises the score of every other incident in its district and area, so scores cannot
be updated incrementally. Totals per district and area can: each batch adds its new rows and
retracts the rows they replace. The summary is then recomputed from this small table of totals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from beatwatch import schemas
from beatwatch.operators.cleaning import clean
from beatwatch.operators.deliveries import monthly_batches, not_withdrawn
from beatwatch.operators.features import PLACE_COLUMNS, with_flags
from beatwatch.operators.revisions import RevisionLog
from beatwatch.operators.totals import (
    measures,
    total_aggregates,
    rollup_aggregates,
    with_risk_points,
)
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.reports.summaries import RISK_BY_DISTRICT
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.batch_tables import BatchTable
from beatwatch.sources.tables import read_parquet

SUMMARY_SCHEMA = schemas.struct(RISK_BY_DISTRICT.schema, count_change=schemas.LONG)

_TOTAL_COLUMNS = (
    "crime_count",
    "severity_total",
    "severe_count",
    "night_count",
    "count_change",
)
_TOTALS_SCHEMA = schemas.struct(
    **dict.fromkeys((*PLACE_COLUMNS, *_TOTAL_COLUMNS), schemas.LONG)
)


class IncrementalRiskSummary:
    """Maintains the risk summary over an initial snapshot and all deliveries merged since."""

    def __init__(
        self, spark: SparkSession, output: str, rules: RiskRules = DEFAULT_RULES
    ):
        base_dir = OutputLayout(output).live_risk
        self._rules = rules
        self._revisions = RevisionLog(
            spark, f"{base_dir}/revisions", schemas.ESSENTIALS
        )
        self._totals = BatchTable(spark, f"{base_dir}/totals", _TOTALS_SCHEMA)
        self._summary = BatchTable(spark, f"{base_dir}/summary", SUMMARY_SCHEMA)

    def begin_with(self, incidents: DataFrame) -> None:
        """Write the initial summary if none exists. Merges never reread ``incidents``."""
        self._revisions.begin_with(incidents)
        self._catch_up()

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge a batch into the summary. Replayed deliveries have no effect."""
        if self._revisions.last_batch() is None:
            raise RuntimeError(
                "The summary has no starting incidents yet; call begin_with first"
            )
        self._revisions.merge(self._catch_up() + 1, deliveries_df)
        self._catch_up()

    def read(self) -> DataFrame:
        return self._summary.read()

    def _catch_up(self) -> int:
        """Complete pending writes from the last merge or initial load and return its batch id."""
        batch_id = self._revisions.last_batch()
        if self._totals.last_batch() != batch_id:
            self._totals.replace(batch_id, self._totals_after(batch_id))
        if self._summary.last_batch() != batch_id:
            self._summary.replace(batch_id, self._summarise(self._totals.read()))
        return batch_id

    def _totals_after(self, batch_id: int) -> DataFrame:
        changes_df = self._revisions.changes(batch_id).filter(not_withdrawn())
        valid_df = with_flags(clean(changes_df, self._rules), self._rules)
        count_change = F.sum("sign") if batch_id else lit(0)
        deltas_df = valid_df.groupBy(*PLACE_COLUMNS).agg(
            *total_aggregates(valid_df, weight="sign"),
            count_change.alias("count_change"),
        )
        return (
            deltas_df.select(*_TOTALS_SCHEMA.names)
            .unionByName(self._totals.read(before=batch_id))
            .groupBy(*PLACE_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        )

    def _summarise(self, totals_df: DataFrame) -> DataFrame:
        scored_df = with_risk_points(totals_df, rules=self._rules)
        return (
            scored_df.groupBy("district")
            .agg(
                *rollup_aggregates(scored_df),
                F.sum("count_change").alias("count_change"),
            )
            .filter(col("crime_count") > 0)
            .select("*", *measures(*RISK_BY_DISTRICT.measures))
        )


def run(
    spark: SparkSession,
    incidents: str,
    feed: str,
    output: str,
    since: date | None = None,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Refresh ``live_risk`` from a feed, writing the summary after each monthly batch."""
    summary = IncrementalRiskSummary(spark, output, rules)
    batches = monthly_batches(read_parquet(spark, feed, schemas.FEED), since)
    summary.begin_with(read_parquet(spark, incidents, schemas.RAW))
    for batch_df in batches:
        summary.merge(batch_df)
    return Report(details={"batches": len(batches)})
