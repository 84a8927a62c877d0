"""Streaming jobs that clean incoming deliveries and downloads."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch import schemas
from beatwatch.operators.cleaning import clean, get_rejected_rows
from beatwatch.operators.deliveries import deduplicate_deliveries, not_withdrawn
from beatwatch.operators.materialize import run_concurrently
from beatwatch.operators.totals import roll_up, aggregate_totals
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources import downloads
from beatwatch.sources.batch_tables import BatchTable
from beatwatch.streaming.job import StreamJob

_RAW_DELIVERIES = schemas.struct(schemas.struct(delivery_id=schemas.LONG), schemas.RAW)
CLEANED_DELIVERIES = schemas.struct(_RAW_DELIVERIES, schemas.DERIVED)
REJECTED_DELIVERIES = schemas.struct(_RAW_DELIVERIES, reasons=schemas.TEXT)

OFFENCE_COUNTS = schemas.struct(
    primary_type=schemas.TEXT,
    time_bucket=schemas.TEXT,
    crime_count=schemas.LONG,
    arrest_count=schemas.LONG,
)


class CleanFeed(StreamJob):
    """Appends deduplicated deliveries to ``cleaned``, or to ``quarantine`` with rejection reasons."""

    def __init__(
        self, spark: SparkSession, output: str, rules: RiskRules = DEFAULT_RULES
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.cleaned = BatchTable(spark, f"{self.output}/cleaned", CLEANED_DELIVERIES)
        self.quarantine = BatchTable(
            spark, f"{self.output}/quarantine", REJECTED_DELIVERIES
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_deliveries(
            stream.filter(not_withdrawn()).select(*_RAW_DELIVERIES.names)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        writes = {
            "cleaned": lambda: self.cleaned.append(batch_id, clean(rows, self.rules)),
            "quarantine": lambda: self.quarantine.append(
                batch_id, get_rejected_rows(rows)
            ),
        }
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.cleaned.read()


class DownloadSummaries(StreamJob):
    """Counts the valid records in incoming files by offence type and time-of-day bucket."""

    input_schema = schemas.DOWNLOADS
    arrival_column = "pulled_at"

    def __init__(
        self, spark: SparkSession, output: str, rules: RiskRules = DEFAULT_RULES
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.counts = BatchTable(spark, f"{self.output}/counts", OFFENCE_COUNTS)
        self.refused = BatchTable(
            spark, f"{self.output}/quarantine/files", downloads.REJECTED_FILES_SCHEMA
        )
        self.bad = BatchTable(
            spark, f"{self.output}/quarantine/records", downloads.BAD_RECORDS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return downloads.parse_downloads(stream)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        keys = ("primary_type", "time_bucket")
        batch_counts = aggregate_totals(
            clean(downloads.get_valid_records(rows), self.rules), *keys
        )
        combined_counts = self.counts.read(before=batch_id).unionByName(
            batch_counts.select(*OFFENCE_COUNTS.names)
        )
        writes = {
            "counts": lambda: self.counts.replace(
                batch_id, roll_up(combined_counts, *keys)
            ),
            "files": lambda: self.refused.append(
                batch_id, downloads.refused_files(rows)
            ),
            "records": lambda: self.bad.append(batch_id, downloads.bad_records(rows)),
        }
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.counts.read()
