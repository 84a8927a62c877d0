"""Stratified train/test splits, cross-validation folds and class weights."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from beatwatch import schemas
from beatwatch.model.inputs import (
    CLASSES,
    DEFAULT_SETTINGS,
    TARGET,
    ModelSettings,
    model_input,
)
from beatwatch.operators.dealing import StratifiedSplit, stratified_split
from beatwatch.sources.tables import create_small_frame

TEST_PART, TRAIN_PART = 0, 1

CLASS_WEIGHTS_SCHEMA = schemas.struct(
    high_severity_target=schemas.INT,
    row_count=schemas.LONG,
    class_weight=schemas.DOUBLE,
)


def compute_holdout_sizes(
    class_sizes: Mapping[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate ``test_fraction`` of all rows (rounded up) to classes by the largest remainder method."""
    quotas = {
        label: math.floor(size * test_fraction) for label, size in class_sizes.items()
    }
    unallocated = math.ceil(sum(class_sizes.values()) * test_fraction) - sum(
        quotas.values()
    )
    ranked_labels = sorted(
        quotas,
        key=lambda label: (quotas[label] - class_sizes[label] * test_fraction, label),
    )
    return {
        label: quota + (label in ranked_labels[:unallocated])
        for label, quota in quotas.items()
    }


def split(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> StratifiedSplit:
    """Split the model input into stratified test and training sets, keeping the ``id`` column."""

    def compute_split_sizes(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        test_sizes = compute_holdout_sizes(class_sizes, settings.test_share)
        return {
            label: [test_size, class_sizes[label] - test_size]
            for label, test_size in test_sizes.items()
        }

    return stratified_split(
        model_input(features, settings, carry=["id"]),
        TARGET,
        CLASSES,
        compute_split_sizes,
        settings.seed,
    )


def assign_stratified_folds(
    features: DataFrame, fold_count: int, settings: ModelSettings = DEFAULT_SETTINGS
) -> StratifiedSplit:
    """Split the model input into stratified folds whose per-class sizes differ by at most 1."""

    def compute_fold_sizes(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [len(range(fold, size, fold_count)) for fold in range(fold_count)]
            for label, size in class_sizes.items()
        }

    return stratified_split(
        model_input(features, settings, carry=["id"]),
        TARGET,
        CLASSES,
        compute_fold_sizes,
        settings.seed,
    )


def assign_train_test_split(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's train/test assignment and the number of test rows in its class."""
    split_result = split(features, settings)
    test_sizes = lit([split_result.sizes[label][TEST_PART] for label in CLASSES]).cast(
        "array<bigint>"
    )
    return split_result.rows.select(
        "id",
        TARGET,
        (col("part") == TEST_PART).alias("is_test"),
        test_sizes[col(TARGET)].alias("class_test_rows"),
    )


def compute_balanced_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give every non-empty class the same total weight."""
    nonzero_sizes = {label: size for label, size in class_sizes.items() if size}
    total = sum(nonzero_sizes.values())
    return {
        label: total / (len(nonzero_sizes) * size)
        for label, size in nonzero_sizes.items()
    }


def compute_class_weights(features: DataFrame) -> DataFrame:
    """Return the row count and balanced weight of each class."""
    class_sizes = dict(
        features.filter(col(TARGET).isin(*CLASSES)).groupBy(TARGET).count().collect()
    )
    rows = [
        (label, class_sizes[label], weight)
        for label, weight in compute_balanced_weights(class_sizes).items()
    ]
    return create_small_frame(features.sparkSession, sorted(rows), CLASS_WEIGHTS_SCHEMA)
