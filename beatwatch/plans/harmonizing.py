"""Harmonization job: merge four city-specific extracts into one cleaned incident table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get_json_object,
    struct,
    to_json,
)

from beatwatch import datasets, schemas
from beatwatch.operators.cleaning import clean, get_rejected_rows
from beatwatch.operators.materialize import run_concurrently
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.reports.cities import union_extracts
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.tables import write_csv, write_parquet

HARMONIZED_SCHEMA = schemas.struct(
    city=schemas.TEXT,
    id=schemas.LONG,
    date_ts=schemas.TIME,
    primary_type=schemas.TEXT,
    location_description=schemas.TEXT,
    district=schemas.LONG,
    community_area=schemas.LONG,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
    arrest_flag=schemas.INT,
    time_bucket=schemas.TEXT,
    severity_score=schemas.INT,
)


def run(
    spark: SparkSession, data: str, output: str, rules: RiskRules = DEFAULT_RULES
) -> Report:
    """Write ``cities``, quarantine rejected incidents and list unmapped offence codes."""
    layout = OutputLayout(output)
    extracts = datasets.cities(spark, data)
    valid_df = clean(union_extracts(extracts), rules).select(*HARMONIZED_SCHEMA.names)
    rejected_df = get_rejected_rows(
        union_extracts(extracts, to_json(struct("*")).alias("published"))
    ).selectExpr(
        "city",
        "id",
        "replace(reasons, 'date_missing', 'no_real_time') AS reasons",
        "published",
    )

    def write_with_city_counts(name: str, df: DataFrame, path: str) -> Report:
        observation = Observation()
        count_exprs = (
            count_if(col("city") == extract.city).alias(extract.city)
            for extract in extracts
        )
        shape = write_parquet(df.observe(observation, *count_exprs), path)
        return Report({name: shape}, {name: observation.get})

    write_tasks = {
        "kept": lambda: write_with_city_counts("kept", valid_df, layout.cities),
        "dropped": lambda: write_with_city_counts(
            "dropped", rejected_df, layout.dropped_from_cities
        ),
    }
    reports = run_concurrently(spark, write_tasks)
    unknown_codes_df = _unknown_codes(spark.read.parquet(layout.dropped_from_cities))
    codes_report = Report(
        {"unknown_codes": write_csv(unknown_codes_df, layout.unknown_codes)}
    )
    return reports["kept"] | reports["dropped"] | codes_report


def _unknown_codes(rejected_df: DataFrame) -> DataFrame:
    return (
        rejected_df.filter(col("reasons").contains("type_missing"))
        .groupBy("city", get_json_object("published", "$.code").alias("code"))
        .agg(count("*").alias("incidents"))
        .filter("code IS NOT NULL")
        .orderBy(desc("incidents"), "city", "code")
    )
