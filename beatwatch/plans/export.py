"""Export: publish the five dashboard tables as CSV."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from beatwatch import schemas
from beatwatch.functions.timestamps import parse_time
from beatwatch.operators.materialize import run_concurrently
from beatwatch.operators.totals import measures, aggregate_totals
from beatwatch.plans.common import Report, publish_summaries, read_published
from beatwatch.plans.features import read_features
from beatwatch.plans.layout import OutputLayout
from beatwatch.reports import summaries
from beatwatch.sources.tables import read_csv, read_all_columns, write_csv

_SUMMARIES = {
    "district": summaries.DASHBOARD_DISTRICTS,
    "hour": summaries.DASHBOARD_HOURS,
    "type": summaries.DASHBOARD_TYPES,
}


def run(spark: SparkSession, features: str, predictions: str, output: str) -> Report:
    """Write both inputs unchanged, plus three feature summaries, to ``dashboard``.

    The predictions may come from any model. Their extra columns are passed through.
    """
    dashboard_dir = OutputLayout(output).dashboard
    features_df = read_features(spark, features)
    predictions_df = read_all_columns(spark, predictions, schemas.PREDICTIONS)
    shapes = run_concurrently(
        spark,
        {
            "main": lambda: write_csv(features_df, f"{dashboard_dir}/main"),
            "predictions": lambda: write_csv(
                predictions_df, f"{dashboard_dir}/predictions"
            ),
            "summaries": lambda: publish_summaries(
                features_df, summaries.DASHBOARD, dashboard_dir
            ),
        },
    )
    summary_shapes = shapes.pop("summaries")
    return Report(shapes | summary_shapes)


def read_published_contents(spark: SparkSession, output: str) -> DataFrame:
    """Return every published summary row, plus one aggregate row per detail table."""
    dashboard_dir = OutputLayout(output).dashboard
    main_schema = schemas.struct(
        risk_score=schemas.DOUBLE, high_severity_target=schemas.INT
    )
    tables = {
        name: read_published(spark, dashboard_dir, summary).withColumn(
            "group_value", col(summary.key).cast("string")
        )
        for name, summary in _SUMMARIES.items()
    }
    tables["main"] = aggregate_totals(
        read_csv(spark, f"{dashboard_dir}/main", main_schema)
    ).select("crime_count", *measures("avg_risk_score", "high_severity_rate"))
    tables["predictions"] = aggregate_totals(
        read_csv(spark, f"{dashboard_dir}/predictions", schemas.PREDICTIONS)
    )
    combined = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True),
        (table.withColumn("table_name", lit(name)) for name, table in tables.items()),
    )
    return combined.select(
        "table_name",
        "group_value",
        col("crime_count").alias("row_count"),
        *summaries.DASHBOARD_DISTRICTS.measures,
    )


def count_lenient_only_dates(spark: SparkSession, output: str) -> DataFrame:
    """Count published incidents per district whose date parses only in lenient mode."""
    schema = schemas.struct(district=schemas.LONG, date=schemas.TEXT)
    incidents = read_csv(spark, f"{OutputLayout(output).dashboard}/main", schema)
    is_lenient_only = parse_time("date").isNull()
    return incidents.groupBy("district").agg(
        count_if(is_lenient_only).alias("lenient_rows")
    )


def district_overview(spark: SparkSession, output: str) -> DataFrame:
    """Return the published district summary with prediction and alert counts per district."""
    dashboard_dir = OutputLayout(output).dashboard
    districts = read_published(spark, dashboard_dir, summaries.DASHBOARD_DISTRICTS)
    prediction_schema = schemas.struct(
        district=schemas.LONG, predicted_target=schemas.INT
    )
    alerts = (
        read_csv(spark, f"{dashboard_dir}/predictions", prediction_schema)
        .groupBy(col("district").alias("scored_in"))
        .agg(
            count("*").alias("test_rows"), F.sum("predicted_target").alias("alert_rows")
        )
    )
    joined = districts.join(
        alerts, col("district").eqNullSafe(col("scored_in")), "left"
    )
    return joined.drop("scored_in").fillna(0, ["test_rows", "alert_rows"])
