"""Feature engineering: build the feature table and three risk summaries from the cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch import schemas
from beatwatch.operators.features import count_by_place, with_flags, with_risk
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.plans.common import Report, publish_summaries
from beatwatch.plans.layout import OutputLayout
from beatwatch.reports.summaries import RISK
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.tables import Shape, read_stage, write_table


def run(
    spark: SparkSession,
    cleaned: str,
    output: str,
    rules: RiskRules = DEFAULT_RULES,
    table_format: str = "parquet",
) -> Report:
    """Write the ``features`` table, then write the risk summaries to ``curated``."""
    build_report = build(spark, cleaned, output, rules, table_format)
    return Report(
        build_report.shapes
        | summarise(spark, OutputLayout(output).features, output).shapes
    )


def build(
    spark: SparkSession,
    cleaned: str,
    output: str,
    rules: RiskRules = DEFAULT_RULES,
    table_format: str = "parquet",
) -> Report:
    """Write ``features`` in two passes: count by place (a two-column scan), then add risk scores."""
    cleaned_df = read_stage(spark, cleaned, schemas.CLEANED)
    place_counts = checkpoint_with_stats(
        count_by_place(cleaned_df), incidents=F.sum("crime_count")
    )
    features = with_risk(with_flags(cleaned_df, rules), place_counts, rules)
    return Report(
        {
            "cleaned": Shape(
                place_counts.stats["incidents"] or 0, len(cleaned_df.columns)
            ),
            "features": write_table(
                features, OutputLayout(output).features, table_format
            ),
        }
    )


def summarise(spark: SparkSession, features: str, output: str) -> Report:
    """Write the three risk summaries to ``curated``."""
    return Report(
        publish_summaries(
            read_features(spark, features), RISK, OutputLayout(output).curated
        )
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_stage(spark, path, schemas.FEATURES)
