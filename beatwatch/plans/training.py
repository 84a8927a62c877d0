"""Training job: fit a model on the feature table and save it with its evaluation results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from beatwatch.model import evaluation
from beatwatch.model.forest import SeverityModel
from beatwatch.model.inputs import DEFAULT_SETTINGS, ModelSettings
from beatwatch.model.validation import (
    IMPORTANCE_SCHEMA,
    HoldoutResult,
    train_with_holdout,
)
from beatwatch.operators.materialize import run_concurrently
from beatwatch.plans.common import Report
from beatwatch.plans.features import read_features
from beatwatch.plans.layout import OutputLayout
from beatwatch.sources import files
from beatwatch.sources.tables import (
    Shape,
    create_small_frame,
    write_csv,
    write_parquet,
    write_table,
)

log = logging.getLogger(__name__)

SAMPLE_PROBABILITIES = 10


def run(
    spark: SparkSession,
    features: str,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    table_format: str = "parquet",
    keep_split: bool = False,
) -> Report:
    """Train with a holdout split and write ``model``, ``predictions`` and ``evaluation``."""
    layout = OutputLayout(output)
    holdout = train_with_holdout(read_features(spark, features), settings)
    confusion_row = holdout.matrix.first()
    predictions_df = holdout.predictions.drop("id")
    write_tasks = {
        "model": lambda: holdout.model.save(spark, layout.model),
        "predictions": lambda: write_table(
            predictions_df, layout.predictions, table_format
        ),
        "metrics": lambda: write_metrics(holdout, layout),
        "importances": lambda: _try_write_importances(holdout, layout),
    }
    if keep_split:
        write_tasks["split"] = lambda: write_parquet(holdout.all_rows(), layout.split)
    elif files.exists(spark, layout.split):
        # Truncate the stale split so it is not mistaken for this run's output.
        write_tasks["split"] = lambda: write_parquet(
            holdout.all_rows().limit(0), layout.split
        )
    write_results = run_concurrently(spark, write_tasks)
    importances = write_results.pop("importances")
    sample_rows = predictions_df.select(evaluation.PROBABILITY_COL).take(
        SAMPLE_PROBABILITIES
    )
    details = {
        "metrics": holdout.metrics().first().asDict(),
        "min_probability": confusion_row.min_probability,
        "max_probability": confusion_row.max_probability,
        "sample_probabilities": [probability for (probability,) in sample_rows],
    }
    shapes = {name: shape for name, shape in write_results.items() if shape}
    return Report(shapes, details) | importances


def fit_all(
    spark: SparkSession,
    features: str,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> Report:
    """Train on the full dataset and write ``model``. Use after a successful holdout evaluation."""
    model = SeverityModel.fit(read_features(spark, features), settings)
    model.save(spark, OutputLayout(output).model)
    return Report(details={"vector_size": len(model.encoding.slot_names)})


def write_metrics(holdout: HoldoutResult, layout: OutputLayout) -> Shape:
    write_csv(evaluation.class_report(holdout.matrix), layout.class_report)
    return write_csv(holdout.metrics(), layout.metrics)


def write_importances(importances: DataFrame, layout: OutputLayout) -> Shape:
    return write_csv(importances, layout.importances)


def _try_write_importances(holdout: HoldoutResult, layout: OutputLayout) -> Report:
    """Write feature importances. They are only diagnostic, so errors must not fail the run.

    Stale importances are truncated first so they are not mistaken for this model's.
    """
    spark = holdout.test.sparkSession
    try:
        if files.exists(spark, layout.importances):
            write_csv(
                create_small_frame(spark, [], IMPORTANCE_SCHEMA), layout.importances
            )
        return Report({"importances": write_importances(holdout.importances(), layout)})
    except Exception as error:
        log.exception("The feature importances were not written")
        return Report(details={"importances_failed": repr(error)})
