"""Batch jobs exposed as named queries over a data directory.

Each query runs its job in a new directory under the shared scratch root and returns the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatwatch import datasets, schemas
from beatwatch.operators import extracts
from beatwatch.operators.cleaning import clean
from beatwatch.operators.deliveries import monthly_batches
from beatwatch.plans import (
    chains,
    cleaning,
    export,
    features,
    harmonizing,
    ingestion,
    loading,
    refresh,
    training,
    upsert,
    versioning,
)
from beatwatch.plans.common import read_published
from beatwatch.plans.layout import OutputLayout
from beatwatch.reports.summaries import RISK_BY_DISTRICT
from beatwatch.session import new_scratch_dir
from beatwatch.sources import downloads, dumps
from beatwatch.sources.tables import read_parquet, read_raw, write_parquet


def ingest_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent, geolocated source incidents after a round trip through raw CSV."""
    layout = _create_scratch_layout(spark, "ingest")
    ingestion.run(
        spark, datasets.get_table_path(data_dir, "source_records"), layout.root
    )
    return read_raw(spark, layout.raw_csv)


def capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic extract of the 50,000 earliest recent, geolocated incidents."""
    source_df = datasets.table(spark, data_dir, "source_records")
    return extracts.take_earliest(extracts.filter_recent_geolocated(source_df))


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from accepted downloads and return the raw table."""
    layout = _create_scratch_layout(spark, "load")
    loading.run(spark, datasets.get_table_path(data_dir, "raw_files"), layout.root)
    return read_parquet(spark, layout.raw, downloads.LOADED_SCHEMA)


def load_csv_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV dumps from other tools, count unparseable values and return the raw table."""
    layout = _create_scratch_layout(spark, "dumps")
    loading.load_dumps(
        spark, datasets.get_table_path(data_dir, "west_dumps"), layout.root
    )
    return read_parquet(spark, layout.raw_from_dumps, dumps.LOADED)


def harmonize_city_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incidents from four cities with a common schema and standard offence names."""
    layout = _create_scratch_layout(spark, "cities")
    harmonizing.run(spark, data_dir, layout.root)
    return read_parquet(spark, layout.cities, harmonizing.HARMONIZED_SCHEMA)


def clean_and_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict cleaning, write the curated summaries and return the cleaned table."""
    layout = _create_scratch_layout(spark, "clean")
    cleaning.run(spark, datasets.get_table_path(data_dir, "incidents"), layout.root)
    return read_parquet(spark, layout.cleaned, schemas.CLEANED)


def clean_and_curate_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lenient cleaning, write its separate summaries and return the cleaned table."""
    layout = _create_scratch_layout(spark, "clean")
    cleaning.run(
        spark, datasets.get_table_path(data_dir, "incidents"), layout.root, lenient=True
    )
    return read_parquet(spark, layout.cleaned_lenient, schemas.CLEANED)


def clean_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed source table without a string round trip and return the derived columns."""
    typed_df = read_raw(spark, datasets.get_table_path(data_dir, "source_records"))
    return clean(typed_df).select("id", *schemas.DERIVED.names)


def build_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job, write the risk summaries and return the feature table."""
    layout = _create_scratch_layout(spark, "features")
    write_parquet(datasets.cleaned(spark, data_dir), layout.cleaned)
    features.run(spark, layout.cleaned, layout.root)
    return features.read_features(spark, layout.features)


def risk_summary_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district risk summary, using lenient cleaning and CSV intermediate tables."""
    layout = _create_scratch_layout(spark, "csv-chain")
    raw_path = datasets.get_table_path(data_dir, "incidents")
    cleaning.run(spark, raw_path, layout.root, lenient=True, table_format="csv")
    features.run(spark, layout.cleaned_lenient, layout.root, table_format="csv")
    return read_published(spark, layout.curated, RISK_BY_DISTRICT)


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the full train/test split, with predictions for holdout rows."""
    layout = _create_scratch_layout(spark, "train")
    write_parquet(datasets.features(spark, data_dir), layout.features)
    training.run(spark, layout.features, layout.root, keep_split=True)
    return spark.read.parquet(layout.split)


def export_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five dashboard tables using stored predictions and return their contents."""
    layout = _create_scratch_layout(spark, "export")
    write_parquet(datasets.features(spark, data_dir), layout.features)
    export.run(
        spark,
        layout.features,
        datasets.get_table_path(data_dir, "score_history"),
        layout.root,
    )
    return export.read_published_contents(spark, layout.root)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return metrics and alerts per district."""
    layout = _create_scratch_layout(spark, "chain")
    chains.run_all(
        spark, datasets.get_table_path(data_dir, "source_records"), layout.root
    )
    return export.district_overview(spark, layout.root)


def run_chain_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on CSV dumps in lenient mode and return district metrics and alerts."""
    layout = _create_scratch_layout(spark, "chain")
    chains.run_dumps(
        spark,
        datasets.get_table_path(data_dir, "west_dumps"),
        layout.root,
        lenient=True,
    )
    overview_df = export.district_overview(spark, layout.root)
    lenient_counts_df = export.count_lenient_only_dates(
        spark, layout.root
    ).withColumnRenamed("district", "dated_in")
    joined_df = overview_df.join(lenient_counts_df, expr("district <=> dated_in"))
    return joined_df.select(
        *overview_df.columns[:2], "lenient_rows", *overview_df.columns[2:]
    )


def upsert_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire feed and return the resulting raw table."""
    store = upsert.IncidentStore(spark, new_scratch_dir(spark, "upsert"))
    store.begin_with(datasets.table(spark, data_dir, "incidents"))
    for batch_df in _monthly_batches_with_replay(spark, data_dir):
        store.merge(batch_df)
    store.fold()
    return store.current()


def refresh_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district risk summary after applying the entire feed incrementally."""
    summary = refresh.IncrementalRiskSummary(spark, new_scratch_dir(spark, "refresh"))
    summary.begin_with(datasets.table(spark, data_dir, "incidents"))
    for batch_df in _monthly_batches_with_replay(spark, data_dir):
        summary.merge(batch_df)
    return summary.read()


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident version in the feed with its validity period and changed columns."""
    history = versioning.VersionHistory(spark, new_scratch_dir(spark, "history"))
    for batch_df in _monthly_batches_with_replay(spark, data_dir):
        history.merge(batch_df)
    validity_columns = ("valid_from", "valid_to", "is_current")
    return history.versions().select(
        "id",
        "version",
        "delivery_id",
        "is_withdrawn",
        *validity_columns,
        "changed_columns"
    )


def _create_scratch_layout(spark: SparkSession, label: str) -> OutputLayout:
    return OutputLayout(new_scratch_dir(spark, label))


def _monthly_batches_with_replay(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return monthly batches, replaying the last (still open) month as the next run would."""
    batches = monthly_batches(datasets.table(spark, data_dir, "incident_feed"))
    return batches + batches[-1:]
