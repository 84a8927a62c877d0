"""Out-of-sample evaluation of the severity model: holdout, cross-validation and backtesting."""

import dataclasses
import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, row_number

from beatwatch import schemas
from beatwatch.model import evaluation, sampling
from beatwatch.model.encoding import Encoding
from beatwatch.model.evaluation import (
    LABEL_COL,
    CONFUSION_MATRIX_COLS,
    PROBABILITY_COL,
    headline,
)
from beatwatch.model.forest import (
    SeverityModel,
    unpivot_class_counts,
    prepare_scoring_patterns,
    training_set,
)
from beatwatch.model.inputs import DEFAULT_SETTINGS, TARGET, ModelSettings
from beatwatch.operators.dealing import StratifiedSplit
from beatwatch.operators.materialize import run_concurrently, checkpoint_with_stats
from beatwatch.sources.tables import create_small_frame

IMPORTANCE_SCHEMA = schemas.struct(feature=schemas.TEXT, importance=schemas.DOUBLE)

_WEIGHTINGS = {"balanced": True, "none": False}
_CANDIDATE_SCHEMA = schemas.struct(max_depth=schemas.INT, weighting=schemas.TEXT)


@dataclass(frozen=True)
class HoldoutResult:
    """A fitted model with its training set and held-out test set."""

    settings: ModelSettings
    model: SeverityModel
    train: DataFrame
    train_rows: int
    test: DataFrame
    test_rows: int

    @functools.cached_property
    def predictions(self) -> DataFrame:
        return checkpoint_with_stats(self.model.score(self.test, self.test_rows)).frame

    @functools.cached_property
    def matrix(self) -> DataFrame:
        return checkpoint_with_stats(
            evaluation.confusion(self.predictions, threshold=self.settings.threshold)
        ).frame

    def all_rows(self) -> DataFrame:
        """Return the union of training and test rows. Predictions are null on training rows."""
        train = self.train.withColumnRenamed(TARGET, LABEL_COL).withColumn(
            "is_test", lit(False)
        )
        test = self.predictions.withColumn("is_test", lit(True))
        return train.unionByName(test, allowMissingColumns=True)

    def metrics(self) -> DataFrame:
        return self.matrix.select(
            lit(self.train_rows).cast("long").alias("train_rows"),
            expr("tn + fp + fn + tp AS test_rows"),
            expr("fn + tp AS test_positives"),
            *CONFUSION_MATRIX_COLS,
            *map(headline, ("accuracy", "precision", "recall", "f1")),
        )

    def importances(self) -> DataFrame:
        """Return feature importances, largest first. Categories seen only in the test set get 0."""
        test_feature_names = Encoding.fit(self.test, self.settings).slot_names
        importances = dict.fromkeys(test_feature_names, 0.0) | self.model.importances()
        importances_df = create_small_frame(
            self.test.sparkSession, list(importances.items()), IMPORTANCE_SCHEMA
        )
        return importances_df.coalesce(1).orderBy(desc("importance"), "feature")


def train_with_holdout(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> HoldoutResult:
    """Make a train/test split, and fit the encoding and the forest on the training set only."""
    split = sampling.split(features, settings)
    train, test = (
        split.part(part) for part in (sampling.TRAIN_PART, sampling.TEST_PART)
    )
    train_rows = split.size(sampling.TRAIN_PART)
    test_rows = split.size(sampling.TEST_PART)
    return HoldoutResult(
        settings, SeverityModel.fit(train, settings), train, train_rows, test, test_rows
    )


def compare_settings(
    features: DataFrame,
    depths: Sequence[int] = (6, 12),
    fold_count: int = 3,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate each depth with and without class weights, all on the same folds.

    ``is_best`` marks the highest mean AUC; ties go to the smaller depth, then to balanced weights.
    """
    folds = sampling.assign_stratified_folds(features, fold_count, settings)
    candidates = [(depth, weighting) for depth in depths for weighting in _WEIGHTINGS]
    fold_jobs = {
        fold: functools.partial(_score_cv_fold, folds, fold, candidates, settings)
        for fold in range(fold_count)
    }
    scores_by_fold = run_concurrently(features.sparkSession, fold_jobs, at_once=3)
    scores = functools.reduce(DataFrame.unionByName, scores_by_fold.values())

    trial_keys = [*_CANDIDATE_SCHEMA.names, "part"]
    precision_recall = evaluation.confusion(
        scores, trial_keys, settings.threshold, count="incidents"
    ).select(
        *trial_keys, headline("recall", digits=None), headline("precision", digits=None)
    )
    mean_metrics = (
        evaluation.ranking_quality(scores, trial_keys, count="incidents")
        .join(precision_recall, trial_keys)
        .groupBy(*_CANDIDATE_SCHEMA.names)
        .agg(
            expr("sum(positives + negatives) AS scored_rows"),
            F.sum("positives").alias("positives"),
            *(avg(name).alias(name) for name in ("roc_auc", "recall", "precision")),
        )
    )
    rank_window = Window.orderBy(desc("roc_auc"), "max_depth", "weighting")
    return (
        create_small_frame(features.sparkSession, candidates, _CANDIDATE_SCHEMA)
        .join(mean_metrics, _CANDIDATE_SCHEMA.names, "left")
        .fillna(0)
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def backtest_latest_year(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on all earlier years and evaluate on each quarter of the latest year.

    ``baseline_auc`` is the AUC of alerting only at night. The result is empty if there is no
    earlier year.
    """
    year = col("crime_year")
    counts_by_year = dict(features.groupBy(year).agg(count(TARGET)).collect())
    test_year = max(counts_by_year, default=0)
    test_rows = counts_by_year.get(test_year, 0)
    train_rows = sum(counts_by_year.values()) - test_rows

    model = SeverityModel.fit(features.filter(year < test_year), settings)
    predictions = model.score(
        features.filter((year == test_year) & lit(train_rows > 0)), test_rows
    )
    stack_expr = f"stack(2, true, {PROBABILITY_COL}, false, double(high_risk_time))"
    scores = checkpoint_with_stats(
        predictions.selectExpr(
            "quarter(date_ts) AS quarter",
            LABEL_COL,
            f"{stack_expr} AS (by_model, {PROBABILITY_COL})",
        )
    ).frame

    aucs = (
        evaluation.ranking_quality(scores, ["quarter", "by_model"])
        .groupBy("quarter")
        .agg(
            expr("max(if(by_model, roc_auc, NULL)) AS roc_auc"),
            expr("max(if(by_model, NULL, roc_auc)) AS baseline_auc"),
        )
    )
    matrix = evaluation.confusion(
        scores.filter("by_model"), ["quarter"], settings.threshold
    )
    return matrix.join(aucs, "quarter").selectExpr(
        "quarter",
        f"{test_year} AS test_year",
        f"{train_rows}L AS train_rows",
        "tn + fp + fn + tp AS test_rows",
        "fn + tp AS positives",
        "fp + tp AS alert_count",
        "tp AS true_alerts",
        "roc_auc",
        "baseline_auc",
    )


def _score_cv_fold(
    dealt: StratifiedSplit,
    fold: int,
    candidates: Sequence[tuple[int, str]],
    settings: ModelSettings,
) -> DataFrame:
    """Return every candidate's scores on one held-out fold, with incident counts.

    The candidates share the training passes over the other folds.
    """
    held_out = prepare_scoring_patterns(dealt.part(fold), settings)
    variants = [(depth, _WEIGHTINGS[weighting]) for depth, weighting in candidates]
    with training_set(dealt.rows.filter(col("part") != fold), settings) as train_data:
        scores = checkpoint_with_stats(
            train_data.try_out(settings, variants, held_out)
        ).frame
    param_columns = {
        name: lit(list(values))[col("variant").cast("int")]
        for name, values in zip(_CANDIDATE_SCHEMA.names, zip(*candidates))
    }
    return unpivot_class_counts(scores, "variant").withColumns(
        param_columns | {"part": lit(fold)}
    )
