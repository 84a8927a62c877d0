"""Calibration: adjust class-weighted probabilities so the dashboard reflects observed rates."""

from pyspark.sql import SparkSession

from beatwatch import schemas
from beatwatch.model.evaluation import PROBABILITY_COL, scored_rows
from beatwatch.model.isotonic import CALIBRATED, RUN, fit_isotonic_mapping
from beatwatch.operators.joins import join_lookup
from beatwatch.plans.common import Report
from beatwatch.plans.layout import OutputLayout
from beatwatch.sources.tables import read_parquet, write_parquet


def run(spark: SparkSession, scores: str, output: str) -> Report:
    """Write each run's isotonic mapping and calibrated predictions to ``calibration``."""
    layout = OutputLayout(output)
    score_history = read_parquet(spark, scores, schemas.SCORE_HISTORY)
    shapes = {
        "mapping": write_parquet(
            fit_isotonic_mapping(score_history), layout.calibration
        )
    }
    mapping = spark.read.parquet(layout.calibration)
    calibrated = join_lookup(
        scored_rows(score_history),
        mapping.select(RUN, PROBABILITY_COL, CALIBRATED),
        [RUN, PROBABILITY_COL],
        key_counts=mapping.withColumnRenamed("row_count", "count"),
    )
    predictions = calibrated.select(*score_history.columns, CALIBRATED)
    return Report(
        shapes | {"predictions": write_parquet(predictions, layout.calibrated)}
    )
