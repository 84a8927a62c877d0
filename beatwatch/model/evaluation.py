"""Evaluation metrics for binary classification.

Functions take rows with ``actual_target`` and ``predicted_probability`` and evaluate each group
of the ``by`` columns separately. Rows without a valid label or probability are excluded.
An alert is a probability strictly above the threshold. Where supported, ``count`` names a
frequency weight column: the number of identical rows that each row represents.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    rint,
    struct,
    when,
)

from beatwatch.functions.columns import to_indicator
from beatwatch.functions.ratios import (
    ratio,
    ratio_or_zero,
    rounded_ratio,
    to_wide_decimal,
)
from beatwatch.model.inputs import ALERT_THRESHOLD, CLASSES
from beatwatch.operators.ordering import with_running_totals

LABEL_COL = "actual_target"
PROBABILITY_COL = "predicted_probability"

# Confusion matrix cells as (actual class, predicted class, outcome name).
_OUTCOMES = {
    "tn": (0, 0, "true_negative"),
    "fp": (0, 1, "false_positive"),
    "fn": (1, 0, "false_negative"),
    "tp": (1, 1, "true_positive"),
}
CONFUSION_MATRIX_COLS = tuple(_OUTCOMES)

# Each summary metric as (numerator, denominator) SQL expressions over the confusion matrix.
_METRIC_FORMULAS = {
    "accuracy": ("tn + tp", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def scored_rows(scores: DataFrame) -> DataFrame:
    return scores.filter(
        col(LABEL_COL).isin(*CLASSES) & col(PROBABILITY_COL).between(0.0, 1.0)
    )


def apply_threshold(scores: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return rows with valid probabilities, adding the prediction and, if labeled, ``outcome``."""
    outcome = coalesce(
        *(
            when(
                (col(LABEL_COL) == actual) & (col("predicted_target") == predicted),
                name,
            )
            for actual, predicted, name in _OUTCOMES.values()
        )
    )
    return (
        scores.filter(col(PROBABILITY_COL).between(0.0, 1.0))
        .withColumn("predicted_target", to_indicator(col(PROBABILITY_COL) > threshold))
        .withColumn("outcome", outcome)
    )


def confusion(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
    count: str | None = None,
) -> DataFrame:
    """Compute the confusion matrix and the minimum and maximum predicted probability."""
    prediction = to_indicator(col(PROBABILITY_COL) > threshold)
    cell_counts = (
        _count_where(
            (col(LABEL_COL) == actual) & (prediction == predicted), count
        ).alias(cell)
        for cell, (actual, predicted, _) in _OUTCOMES.items()
    )
    min_prob = F.min(PROBABILITY_COL)
    max_prob = F.max(PROBABILITY_COL)
    grouped = scored_rows(scores).groupBy(*by)
    return grouped.agg(
        *cell_counts,
        min_prob.alias("min_probability"),
        max_prob.alias("max_probability"),
    )


def headline(name: str, digits: int | None = 4) -> Column:
    """Compute accuracy, precision, recall or f1 from a confusion matrix, or 0 if undefined."""
    operands = [expr(expression) for expression in _METRIC_FORMULAS[name]]
    metric = ratio(*operands) if digits is None else rounded_ratio(*operands, digits)
    return coalesce(metric, lit(0.0)).alias(name)


def compute_confusion_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    return confusion(scores, by, threshold).select(
        *by,
        *CONFUSION_MATRIX_COLS,
        headline("accuracy"),
        headline("f1"),
        "min_probability",
        "max_probability",
    )


def class_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics and macro and weighted averages from a ``confusion`` matrix."""

    def compute_class_metrics(
        tp_col: str, fp_col: str, fn_col: str
    ) -> dict[str, Column]:
        tp = col(tp_col)
        fp = col(fp_col)
        fn = col(fn_col)
        return {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(tp * 2, tp * 2 + fp + fn),
            "support": tp + fn,
        }

    mild = compute_class_metrics("tn", "fn", "fp")
    severe = compute_class_metrics("tp", "fp", "fn")

    def average_metrics(
        mild_weight: Column, severe_weight: Column
    ) -> dict[str, Column]:
        total_weight = mild_weight + severe_weight
        return {
            name: ratio_or_zero(
                mild[name] * mild_weight + severe[name] * severe_weight, total_weight
            )
            for name in ("precision", "recall", "f1")
        } | {"support": mild["support"] + severe["support"]}

    metrics_by_label = {
        "0": mild,
        "1": severe,
        "macro avg": average_metrics(lit(1), lit(1)),
        "weighted avg": average_metrics(mild["support"], severe["support"]),
    }
    structs = (
        struct(
            lit(label).alias("label"), *(metrics[name].alias(name) for name in metrics)
        )
        for label, metrics in metrics_by_label.items()
    )
    return confusion_df.select(*by, inline(array(*structs)))


def compute_error_rates(
    scores: DataFrame, by: Sequence[str], part: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute alert, miss and false alarm rates segmented by the ``part`` column, e.g. district."""
    group_window = Window.partitionBy(*by)
    tn, fp, fn, tp = map(col, CONFUSION_MATRIX_COLS)
    false_alarm_rate = ratio(fp, fp + tn)
    overall_rate = ratio(
        F.sum(fp).over(group_window), F.sum(fp + tn).over(group_window)
    )
    return confusion(scores, [*by, part], threshold).select(
        *by,
        part,
        (tn + fp + fn + tp).alias("row_count"),
        ratio(fp + tp, tn + fp + fn + tp).alias("alert_rate"),
        ratio(fn, fn + tp).alias("miss_rate"),
        false_alarm_rate.alias("false_alarm_rate"),
        ratio(false_alarm_rate, overall_rate).alias("false_alarm_ratio"),
    )


def calibration(
    scores: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute predicted and observed rates and the Brier score per equal-width probability bin."""
    bin_index = least(floor(col(PROBABILITY_COL) * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
    return (
        scored_rows(scores)
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            avg(PROBABILITY_COL).alias("mean_probability"),
            avg(LABEL_COL).alias("observed_rate"),
            avg((col(PROBABILITY_COL) - col(LABEL_COL)) ** 2).alias("squared_error"),
        )
    )


def precision_recall_tradeoff(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute alert counts, precision and recall at thresholds from 0% to 100% in 1% steps.

    Rows are pre-aggregated by their lowest non-alerting threshold to avoid a 101x row explosion.
    """
    probability = col(PROBABILITY_COL)
    nearest_percent = rint(probability * 100).cast("int")
    ceiling_percent = nearest_percent + to_indicator(
        probability > nearest_percent / 100.0
    )
    counts_df = (
        scored_rows(scores)
        .groupBy(*by, ceiling_percent.alias("silent_from"))
        .agg(F.count("*").alias("rows"), F.sum(LABEL_COL).alias("positives"))
    )
    return (
        counts_df.withColumn("threshold_percent", expr("explode(sequence(0, 100))"))
        .withColumn("alerts", expr("threshold_percent < silent_from"))
        .groupBy(*by, "threshold_percent")
        .agg(
            expr("sum(if(alerts, positives, 0)) AS tp"),
            expr("sum(if(alerts, rows - positives, 0)) AS fp"),
            expr("sum(if(alerts, 0, positives)) AS fn"),
        )
        .select(
            *by,
            "threshold_percent",
            expr("tp + fp AS alert_count"),
            expr("tp AS true_alerts"),
            *(headline(name, digits=None) for name in ("precision", "recall", "f1")),
        )
    )


def threshold_for_recall(
    scores: DataFrame, by: Sequence[str] = (), recall: Fraction = Fraction(95, 100)
) -> DataFrame:
    """Find the highest inclusive probability cutoff that achieves the target recall."""
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1")

    def meets_recall(tp_col: str) -> Column:
        return (
            to_wide_decimal(tp_col) * recall.denominator
            >= to_wide_decimal("positives_total") * recall.numerator
        )

    cutoff_df = _build_threshold_curve(scores, by).filter(
        meets_recall("true_alerts") & ~meets_recall("positives_before")
    )
    return cutoff_df.select(
        *by,
        col(PROBABILITY_COL).alias("cutoff"),
        "alert_count",
        ratio("true_alerts", "positives_total").alias("recall"),
        ratio("true_alerts", "alert_count").alias("precision"),
        ratio("alert_count", "rows_total").alias("alert_rate"),
    )


def ranking_quality(
    scores: DataFrame, by: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Compute exact ROC AUC (tied pairs count as 0.5) and average precision."""
    positives = col("positives")
    negatives = col("rows") - positives
    concordant_pairs = negatives * (col("positives_before") + positives / 2)
    precision = ratio("true_alerts", "alert_count")
    totals_df = (
        _build_threshold_curve(scores, by, count)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(concordant_pairs).alias("pairs_won"),
            F.sum(positives * precision).alias("precisions"),
        )
    )
    return totals_df.select(
        *by,
        "positives",
        "negatives",
        ratio(
            "pairs_won", to_wide_decimal("positives") * to_wide_decimal("negatives")
        ).alias("roc_auc"),
        ratio("precisions", "positives").alias("average_precision"),
    )


def _count_where(condition: Column, count: str | None) -> Column:
    if count is None:
        return count_if(condition)
    return coalesce(F.sum(when(condition, col(count))), lit(0))


def _build_threshold_curve(
    scores: DataFrame, by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return one row per distinct probability, with cumulative alert counts at or above it."""
    counts_df = (
        scored_rows(scores)
        .groupBy(*by, PROBABILITY_COL)
        .agg(
            _count_where(lit(True), count).alias("rows"),
            _count_where(col(LABEL_COL) == 1, count).alias("positives"),
        )
    )
    return with_running_totals(
        counts_df, by, [desc(PROBABILITY_COL)], ["rows", "positives"]
    ).selectExpr(
        "*",
        "rows_before + rows AS alert_count",
        "positives_before + positives AS true_alerts",
    )
