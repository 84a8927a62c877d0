"""Batch scoring job: apply a saved model to feed deliveries."""

from pyspark.sql import SparkSession

from beatwatch import schemas
from beatwatch.model.forest import SeverityModel
from beatwatch.model.inputs import TARGET
from beatwatch.operators.deliveries import get_valid_deliveries
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.rules import DEFAULT_RULES, RiskRules
from beatwatch.sources.tables import read_parquet, write_parquet

SCORED_DELIVERIES_SCHEMA = schemas.struct(
    delivery_id=schemas.LONG,
    id=schemas.LONG,
    actual_target=schemas.INT,
    predicted_probability=schemas.DOUBLE,
    predicted_target=schemas.INT,
)


def run(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    rules: RiskRules = DEFAULT_RULES,
) -> Report:
    """Write ``scored_deliveries`` with one row per valid delivery."""
    feed_df = read_parquet(spark, feed, schemas.FEED)
    loaded_model = SeverityModel.load(spark, model)
    deliveries_df = get_valid_deliveries(
        feed_df, ["id", TARGET, *loaded_model.encoding.features], rules
    )
    scored_df = loaded_model.score(deliveries_df, expected_rows=feed_df.count())
    shape = write_parquet(
        scored_df.select(*SCORED_DELIVERIES_SCHEMA.names),
        OutputLayout(output).scored_deliveries,
    )
    return Report({"scored_deliveries": shape})
