"""Audit model inputs for target leakage and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from beatwatch.functions.ratios import ratio
from beatwatch.model.inputs import FEATURES, TARGET, validate_no_leakage
from beatwatch.operators.values import reindex_by_names, value_counts

# Columns excluded from the model. They are audited to justify the exclusion.
LEAKAGE_CANDIDATES = ("primary_type", "description", "severity_score", "risk_score")


def audit_target_leakage(
    features_df: DataFrame,
    inputs: Sequence[str] = FEATURES,
    candidate_cols: Sequence[str] = LEAKAGE_CANDIDATES,
) -> DataFrame:
    """Measure how well each column predicts the target on its own.

    ``purity`` is the accuracy of predicting the majority class for each value.
    ``determines_target`` is true if none of the column's values occurs with both classes.
    """
    validate_no_leakage(inputs)
    counts_df = value_counts(
        features_df,
        list(dict.fromkeys([*inputs, *candidate_cols])),
        count_if(col(TARGET) == 1).alias("severe"),
        count_if(col(TARGET) == 0).alias("mild"),
    )
    return (
        counts_df.groupBy(
            "column_name", col("column_name").isin(*inputs).alias("is_model_input")
        )
        .agg(
            count("*").alias("value_count"),
            expr("count_if(severe > 0 AND mild > 0) AS mixed_values"),
            expr(
                "try_divide(sum(greatest(severe, mild)), sum(severe + mild)) AS purity"
            ),
        )
        .withColumn("determines_target", col("mixed_values") == 0)
    )


def feature_drift(
    history_df: DataFrame, recent_df: DataFrame, inputs: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's total variation ``distance`` from history and count unseen values."""
    combined_df = history_df.select(*inputs, lit(False).alias("is_recent")).unionByName(
        recent_df.select(*inputs, lit(True).alias("is_recent"))
    )
    counts_df = value_counts(
        combined_df,
        inputs,
        expr("count_if(NOT is_recent) AS old"),
        expr("count_if(is_recent) AS new"),
    )
    feature_window = Window.partitionBy("column_name")
    frequency_diff = ratio("old", F.sum("old").over(feature_window)) - ratio(
        "new", F.sum("new").over(feature_window)
    )
    distance = F.sum("shift") / 2
    drift_df = (
        counts_df.withColumn("shift", F.abs(frequency_diff))
        .groupBy(col("column_name").alias("feature"))
        .agg(
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
            expr("count_if(old = 0) AS unseen_values"),
            expr("sum(if(old = 0, new, 0)) AS unseen_rows"),
        )
    )
    return reindex_by_names(drift_df, "feature", inputs, unseen_values=0, unseen_rows=0)
