"""Named queries for model training and evaluation over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatwatch import datasets
from beatwatch.model import (
    audits,
    encoding,
    evaluation,
    forecast,
    sampling,
    unusual,
    validation,
)
from beatwatch.model.forest import SeverityModel
from beatwatch.model.inputs import DEFAULT_SETTINGS
from beatwatch.plans import calibrating, promotion, scoring, training
from beatwatch.plans.layout import OutputLayout
from beatwatch.session import new_scratch_dir
from beatwatch.sources.tables import read_parquet

_RUN_KEYS = ["model_run"]

# Retrained models are evaluated on the second half of the months covered by the feed.
_TEST_START_DATE = date(2026, 3, 1)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incidents to the train or test set, holding out a random 20% of each class."""
    return sampling.assign_train_test_split(datasets.incidents(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that balance the minority (severe) class against the majority class."""
    return sampling.compute_class_weights(datasets.incidents(spark, data_dir))


def numeric_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and standard deviation used to impute and scale numeric features."""
    numeric_cols = DEFAULT_SETTINGS.numeric
    counts_df = encoding.count_feature_values(
        datasets.incidents(spark, data_dir), numeric_cols
    )
    return encoding.compute_numeric_statistics(counts_df, numeric_cols)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector slot of each district, area and time bucket, flagging imputation values."""
    categorical_cols = DEFAULT_SETTINGS.categorical
    counts_df = encoding.count_feature_values(
        datasets.incidents(spark, data_dir), categorical_cols
    )
    return encoding.vocabulary(
        counts_df, categorical_cols, first_slot=len(DEFAULT_SETTINGS.numeric)
    )


def encode_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each new delivery's feature vector using an encoding fitted only on historical data."""
    fitted_encoding = encoding.Encoding.fit(datasets.incidents(spark, data_dir))
    return fitted_encoding.describe(
        datasets.load_deliveries(spark, data_dir), "delivery_id"
    )


def target_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns determine the target on their own and whether the model uses them."""
    return audits.audit_target_leakage(datasets.features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between historical incidents and new deliveries."""
    history_df = datasets.incidents(spark, data_dir)
    recent_df = datasets.load_deliveries(spark, data_dir)
    return audits.feature_drift(history_df, recent_df)


def threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert threshold to each stored probability and report whether the result is correct."""
    return evaluation.apply_threshold(_load_score_history(spark, data_dir))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and probability range for each stored run."""
    return evaluation.compute_confusion_metrics(
        _load_score_history(spark, data_dir), _RUN_KEYS
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each stored run."""
    confusion_df = evaluation.confusion(_load_score_history(spark, data_dir), _RUN_KEYS)
    return evaluation.class_report(confusion_df, _RUN_KEYS)


def precision_recall_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall tradeoff at every threshold for each stored run."""
    return evaluation.precision_recall_tradeoff(
        _load_score_history(spark, data_dir), _RUN_KEYS
    )


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold with at least 95% recall on severe incidents for each stored run."""
    return evaluation.threshold_for_recall(
        _load_score_history(spark, data_dir), _RUN_KEYS
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics for each stored run."""
    return evaluation.ranking_quality(_load_score_history(spark, data_dir), _RUN_KEYS)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates for each stored run."""
    return evaluation.calibration(_load_score_history(spark, data_dir), _RUN_KEYS)


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored run's predicted probabilities to calibrated probabilities."""
    layout = OutputLayout(new_scratch_dir(spark, "calibration"))
    calibrating.run(
        spark, datasets.get_table_path(data_dir, "score_history"), layout.root
    )
    return spark.read.parquet(layout.calibration)


def error_rates_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by district for each stored run."""
    return evaluation.compute_error_rates(
        _load_score_history(spark, data_dir), _RUN_KEYS, "district"
    )


def model_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the severity model, then write and return its holdout metrics."""
    holdout_result = validation.train_with_holdout(datasets.incidents(spark, data_dir))
    training.write_metrics(
        holdout_result, OutputLayout(new_scratch_dir(spark, "metrics"))
    )
    return holdout_result.metrics()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the severity model, then write and return the importance of each encoded feature."""
    importances_df = validation.train_with_holdout(
        datasets.incidents(spark, data_dir)
    ).importances()
    training.write_importances(
        importances_df, OutputLayout(new_scratch_dir(spark, "importance"))
    )
    return importances_df


def score_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole history, save the model, and score the feed with the saved copy."""
    layout = OutputLayout(new_scratch_dir(spark, "scoring"))
    SeverityModel.fit(datasets.incidents(spark, data_dir)).save(spark, layout.model)
    scoring.run(
        spark,
        datasets.get_table_path(data_dir, "incident_feed"),
        layout.model,
        layout.root,
    )
    return read_parquet(
        spark, layout.scored_deliveries, scoring.SCORED_DELIVERIES_SCHEMA
    )


def compare_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shallow and deep trees, with and without class weights, by 3-fold cross-validation."""
    return validation.compare_settings(datasets.incidents(spark, data_dir))


def backtest_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter of the latest year with a model trained as of the start of that year."""
    return validation.backtest_latest_year(datasets.incidents(spark, data_dir))


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on updated incidents, compare with the current model, and return the promotion decision."""
    output_dir = new_scratch_dir(spark, "promotion")
    incidents_path, feed_path = (
        datasets.get_table_path(data_dir, name)
        for name in ("incidents", "incident_feed")
    )
    promotion.run(spark, incidents_path, feed_path, _TEST_START_DATE, output_dir)
    return promotion.ModelRegistry(spark, output_dir).decision().drop("version")


def forecast_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's last four weeks, alongside actual counts and a naive baseline."""
    return forecast.forecast_district_counts(datasets.cleaned(spark, data_dir))


def unusual_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all incidents by the rarity of their offence, location and time combination."""
    return unusual.rank_incidents_by_surprisal(datasets.cleaned(spark, data_dir))


def _load_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.table(spark, data_dir, "score_history")
