"""Tests for the severity model: splitting, encoding, holdout metrics, persistence, validation."""

import dataclasses
import math
from collections import Counter
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatwatch import datasets, schemas, session
from beatwatch.model import audits, evaluation, queries, sampling, validation
from beatwatch.model.encoding import VECTOR_COL, Encoding
from beatwatch.model.forest import SeverityModel, training_set
from beatwatch.model.inputs import LEAKAGE_COLUMNS, TARGET, LeakageError, ModelSettings
from beatwatch.plans import calibrating, promotion
from beatwatch.plans.layout import OutputLayout
from beatwatch.sources.batch_tables import BatchTable
from beatwatch.sources.tables import create_small_frame
from tests import made_up
from tests.compare import assert_same_rows, pairwise_auc
from tests.made_up import create_flagged_df, make_incident

# Use a small forest for fast training; test_full_models covers the full-size model.
FAST_SETTINGS = ModelSettings(trees=12, max_depth=5)
SCORE_COLUMNS = ["actual_target", "predicted_probability"]


@pytest.fixture(scope="module")
def learnable(spark):
    return create_flagged_df(spark, made_up.generate_learnable_incidents(3000))


@pytest.fixture(scope="module")
def tested(learnable):
    return validation.train_with_holdout(learnable, FAST_SETTINGS)


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ((41693, 8307), (8339, 1661)),
        ((7, 7), (2, 1)),
        ((4, 4), (1, 1)),
        ((0, 1), (0, 1)),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(sizes, quotas):
    holdout_sizes = sampling.compute_holdout_sizes(
        dict(enumerate(sizes)), Fraction(1, 5)
    )
    assert holdout_sizes == dict(enumerate(quotas))


@given(st.integers(0, 10**15), st.integers(0, 10**15))
def test_holdout_sizes_match_fraction_per_class_and_overall(mild, severe):
    holdout_sizes = sampling.compute_holdout_sizes({0: mild, 1: severe}, Fraction(1, 5))
    assert sum(holdout_sizes.values()) == -(-(mild + severe) // 5)
    assert (
        abs(5 * holdout_sizes[0] - mild) < 5 and abs(5 * holdout_sizes[1] - severe) < 5
    )


def test_stratified_split_preserves_rows_and_meets_holdout_sizes(
    spark, hostile_data, either_scale
):
    split_rows = queries.stratified_split(spark, hostile_data).collect()
    input_rows = datasets.incidents(spark, hostile_data).select("id", TARGET).collect()
    assert_same_rows((row[:2] for row in split_rows), input_rows)

    holdout_sizes = sampling.compute_holdout_sizes(
        Counter(row[TARGET] for row in input_rows), Fraction(1, 5)
    )
    assert Counter(row[TARGET] for row in split_rows if row.is_test) == holdout_sizes
    assert {(row[TARGET], row.class_test_rows) for row in split_rows} == set(
        holdout_sizes.items()
    )


def test_split_is_uniform_across_id_ranges(tested):
    range_counts = Counter(row.id // 500 for row in tested.test.select("id").collect())
    assert len(range_counts) == 6 and all(
        70 < count < 130 for count in range_counts.values()
    )


def test_fold_sizes_differ_by_at_most_one_per_class(learnable):
    counts = (
        sampling.assign_stratified_folds(learnable, 3)
        .rows.groupBy(TARGET, "part")
        .count()
        .collect()
    )
    for label in (0, 1):
        sizes = [row["count"] for row in counts if row[TARGET] == label]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_encoding_imputes_scales_and_ignores_unseen_categories(spark):
    schema = schemas.struct(
        size=schemas.INT, flat=schemas.INT, code=schemas.LONG, void=schemas.TEXT
    )
    train_rows = [(1, 5, 10, None), (2, 5, 9, None), (3, 5, 9, None), (10, 5, 10, None)]
    train_rows.append((None, 5, None, None))
    settings = ModelSettings(features=tuple(schema.names), categorical=("code", "void"))
    encoding = Encoding.fit(create_small_frame(spark, train_rows, schema), settings)
    assert encoding.slot_names == [
        "num__size",
        "num__flat",
        "cat__code_9",
        "cat__code_10",
    ]

    mean = 3.7
    stddev = math.sqrt(sum((size - 3.7) ** 2 for size in (1, 2, 3, 10, 2.5)) / 5)
    test_df = create_small_frame(
        spark, [(None, 7, None, "new"), (4, 5, 10, None), (4, 5, 8, None)], schema
    )
    assert_same_rows(
        (
            row[VECTOR_COL].toArray().tolist()
            for row in encoding.transform(test_df).collect()
        ),
        [
            ((2.5 - mean) / stddev, 2.0, 1.0, 0.0),
            ((4 - mean) / stddev, 0.0, 0.0, 1.0),
            ((4 - mean) / stddev, 0.0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("column", LEAKAGE_COLUMNS)
def test_rejects_features_with_target_leakage(learnable, column):
    with pytest.raises(LeakageError, match=column):
        ModelSettings(features=("crime_hour", column), categorical=())
    with pytest.raises(LeakageError, match=column):
        audits.audit_target_leakage(learnable, inputs=["crime_hour", column])


def test_model_detects_synthetic_signal_in_holdout_set(tested):
    assert (tested.train_rows, tested.test_rows) == (2400, 600)
    rows = tested.predictions.collect()
    assert pairwise_auc([row[name] for name in SCORE_COLUMNS] for row in rows) > 0.68
    assert all(
        row.predicted_target == (row.predicted_probability > 0.3) for row in rows
    )

    importances = tested.importances().collect()
    assert importances[0].feature == "cat__district_1"
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert importances == sorted(importances, key=lambda row: -row.importance)


def test_forest_treats_one_hot_features_as_categorical(tested):
    """Spark samples split points for continuous features, which would miss a rare category."""
    feature_index = tested.model.encoding.slot_names.index("cat__district_1")
    splits = tested.model.forest.toDebugString
    assert (
        f"feature {feature_index} in {{" in splits
        and f"feature {feature_index} <=" not in splits
    )


@pytest.mark.parametrize("others", [0, 50_000])
def test_training_examples_per_feature_combination_are_independent_of_table_size(
    spark, others
):
    df = spark.range(6 + others).selectExpr(
        "int(id < 6) AS crime_hour", f"int(id < 3) {TARGET}"
    )
    with training_set(
        df, ModelSettings(features=("crime_hour",), categorical=())
    ) as training_data:
        examples = (
            training_data.examples.filter("severe > 0")
            .select("mild", "severe")
            .collect()
        )
    assert_same_rows(examples, [(1.0, 1.0)] * 3)


def test_max_categories_is_configurable(learnable, configured):
    with configured({session.MAX_CATEGORIES: "3"}), pytest.raises(
        ValueError, match="categories"
    ):
        Encoding.fit(learnable)


def test_confusion_matrix_matches_holdout_predictions(tested):
    rows = tested.predictions.collect()
    confusion_counts = Counter(
        (row.actual_target, row.predicted_target) for row in rows
    )
    metrics = tested.metrics().first()
    assert [metrics[column] for column in evaluation.CONFUSION_MATRIX_COLS] == [
        confusion_counts[actual, predicted] for actual in (0, 1) for predicted in (0, 1)
    ]


def test_classification_metrics_for_known_confusion_matrix(spark):
    matrix_df = spark.range(1).selectExpr(
        "2678 AS tn", "5661 AS fp", "84 AS fn", "1577 AS tp"
    )
    metric_cols = map(evaluation.headline, ("accuracy", "precision", "recall", "f1"))
    assert tuple(matrix_df.select(*metric_cols).first()) == (
        0.4255,
        0.2179,
        0.9494,
        0.3544,
    )


def test_save_and_load_preserves_predictions(spark, tested, tmp_path):
    tested.model.save(spark, str(tmp_path))
    loaded = SeverityModel.load(spark, str(tmp_path))
    assert (loaded.encoding, loaded.threshold) == (tested.model.encoding, 0.3)
    assert_same_rows(loaded.score(tested.test).collect(), tested.predictions.collect())


def test_loading_partially_saved_model_raises(spark, tmp_path):
    (tmp_path / "model.json").write_text("")
    with pytest.raises(FileNotFoundError):
        SeverityModel.load(spark, str(tmp_path))


def test_deduplicated_scoring_matches_per_row_scoring(
    spark, tested, hostile_data, as_if_huge
):
    df = datasets.incidents(spark, hostile_data).select(
        "id", *FAST_SETTINGS.features, TARGET
    )
    scored_df = tested.model.score(df, expected_rows=10**9)
    assert_same_rows(scored_df.collect(), tested.model.score(df).collect())


def test_training_is_independent_of_row_order(spark, tested):
    reordered_df = create_flagged_df(
        spark, made_up.generate_learnable_incidents(3000)[::-1]
    ).repartition(3)
    assert_same_rows(
        validation.train_with_holdout(
            reordered_df, FAST_SETTINGS
        ).predictions.collect(),
        tested.predictions.collect(),
    )


@pytest.mark.parametrize("count, chance", [(0, 0.5), (1, 0.0), (30, 0.0)])
def test_model_trained_on_empty_or_single_class_data_can_score(spark, count, chance):
    train_df = create_flagged_df(
        spark, [make_incident(id, community_area=None) for id in range(count)]
    )
    model = SeverityModel.fit(train_df, FAST_SETTINGS)
    prediction = model.score(
        create_flagged_df(spark, [make_incident(district=99)])
    ).first()
    assert prediction.predicted_probability == chance
    assert sum(model.importances().values()) == 0


def test_category_unseen_in_training_has_zero_importance(spark, tested):
    unseen_df = create_flagged_df(spark, [make_incident(district=99)]).select(
        *tested.test.columns
    )
    importances_df = dataclasses.replace(tested, test=unseen_df).importances()
    assert dict(importances_df.collect())["cat__district_99"] == 0


def test_cross_validation_scores_each_row_once_and_class_weights_improve_recall(
    learnable,
):
    results = validation.compare_settings(
        learnable, depths=[1, 5], settings=FAST_SETTINGS
    ).collect()
    by_params = {(row.max_depth, row.weighting): row for row in results}
    positives = learnable.agg(F.sum(TARGET)).first()[0]
    assert {(row.scored_rows, row.positives) for row in results} == {(3000, positives)}
    assert all(
        by_params[depth, "balanced"].recall > by_params[depth, "none"].recall
        for depth in (1, 5)
    )
    assert [row for row in results if row.is_best] == [
        max(results, key=lambda row: row.roc_auc)
    ]
    assert len(by_params) == 4 and by_params[5, "balanced"].roc_auc > 0.68


def test_backtest_trains_on_prior_years_only(learnable):
    train_df = learnable.filter("crime_year < 2024")
    test_df = learnable.filter("crime_year = 2024")
    predictions = SeverityModel.fit(train_df, FAST_SETTINGS).score(test_df).collect()
    expected = []
    for quarter in (1, 2, 3, 4):
        rows = [row for row in predictions if (row.crime_month + 2) // 3 == quarter]
        expected.append(
            (
                *(quarter, 2024, 3000 - len(predictions), len(rows)),
                sum(row.actual_target for row in rows),
                sum(row.predicted_target for row in rows),
                sum(row.predicted_target * row.actual_target for row in rows),
                pairwise_auc(
                    (row.actual_target, row.predicted_probability) for row in rows
                ),
                pairwise_auc((row.actual_target, row.high_risk_time) for row in rows),
            )
        )
    assert_same_rows(
        validation.backtest_latest_year(learnable, FAST_SETTINGS).collect(), expected
    )
    assert validation.backtest_latest_year(test_df, FAST_SETTINGS).collect() == []


def test_interrupted_retraining_preserves_serving_model(spark, tmp_path, monkeypatch):
    def failing_replace(*_):
        raise OSError("Stopped")

    correct_rows = made_up.generate_learnable_incidents(900)
    incidents_path = made_up.write(
        tmp_path / "old.parquet", [row | {"district": 9} for row in correct_rows]
    )
    corrections = [made_up.make_delivery(row["id"], **row) for row in correct_rows]
    feed_path = made_up.write(tmp_path / "feed.parquet", corrections, schemas.FEED)
    args = spark, incidents_path, feed_path, date(2024, 6, 1), str(tmp_path)
    assert (
        promotion.run(*args, settings=FAST_SETTINGS).details["serving"] == "candidate"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "replace", failing_replace)
        promotion.run(*args, settings=ModelSettings(trees=1, max_depth=1))

    registry = promotion.ModelRegistry(spark, str(tmp_path))
    serving = registry.serving()
    assert (
        serving.forest.getNumTrees == 12
        and "cat__district_1" in serving.encoding.slot_names
    )
    assert "cat__district_9" in registry.load("1-incumbent").encoding.slot_names


def test_retraining_deduplicates_evaluation_rows_and_preserves_counts(
    spark, tmp_path, monkeypatch
):
    evaluated_counts = []
    original_ranking_quality = evaluation.ranking_quality

    def spy_ranking_quality(scores_df, *args, **kwargs):
        evaluated_counts.append(scores_df.count())
        return original_ranking_quality(scores_df, *args, **kwargs)

    monkeypatch.setattr(evaluation, "ranking_quality", spy_ranking_quality)
    holdout_rows = [
        make_incident(1000 + id, date="2030-01-01T10:00:00.000") for id in range(200)
    ]
    incidents_path = made_up.write(
        tmp_path / "old.parquet",
        made_up.generate_learnable_incidents(100) + holdout_rows,
    )
    feed_path = made_up.write(tmp_path / "feed.parquet", [], schemas.FEED)
    stump_settings = ModelSettings(trees=1, max_depth=1)
    promotion.run(
        spark,
        incidents_path,
        feed_path,
        date(2030, 1, 1),
        str(tmp_path),
        settings=stump_settings,
    )
    decision = promotion.ModelRegistry(spark, str(tmp_path)).decision().collect()
    assert [(row.train_rows, row.test_rows) for row in decision] == [(100, 200)] * 2
    assert evaluated_counts == [3]


def test_calibration_matches_isotonic_regression(
    spark, hostile_data, tmp_path, either_scale
):
    report = calibrating.run(
        spark, datasets.get_table_path(hostile_data, "score_history"), str(tmp_path)
    )
    mapping = spark.read.parquet(OutputLayout(tmp_path).calibration).collect()
    for run in {row.model_run for row in mapping}:
        steps = sorted(row for row in mapping if row.model_run == run)
        cum_rows, cum_positives = (
            np.cumsum([0, *(step[i] for step in steps)]) for i in (2, 3)
        )
        for i, step in enumerate(steps):
            range_sums = [
                cumsum[i + 1 :] - cumsum[: i + 1, None]
                for cumsum in (cum_positives, cum_rows)
            ]
            assert step.calibrated_probability == pytest.approx(
                np.divide(*range_sums).min(axis=1).max()
            )

    predictions = spark.read.parquet(OutputLayout(tmp_path).calibrated).collect()
    assert (
        len(predictions)
        == report.shapes["predictions"].rows
        == sum(row.row_count for row in mapping)
    )
    positives = sum(row.actual_target for row in predictions)
    assert sum(row.calibrated_probability for row in predictions) == pytest.approx(
        positives
    )
