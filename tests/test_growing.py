"""Tests for forest training: split selection, conversion to a Spark ML model and shared computation."""

import dataclasses

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from beatwatch.model import evaluation, growing, trees, validation
from beatwatch.model.encoding import VECTOR_COL
from beatwatch.model.forest import (
    SeverityModel,
    unpivot_class_counts,
    count_feature_patterns,
    training_set,
)
from beatwatch.model.inputs import TARGET, ModelSettings
from beatwatch.model.trees import LEAF
from tests import made_up
from tests.compare import assert_same_rows

SMALL_MODEL_SETTINGS = ModelSettings(trees=4, max_depth=3)


@pytest.fixture(scope="module")
def learnable(spark):
    return made_up.create_flagged_df(
        spark, made_up.generate_learnable_incidents(1500)
    ).checkpoint()


def test_each_node_uses_best_gini_split_across_blocks(spark, learnable, monkeypatch):
    class StubRng:
        def poisson(self, mean, shape):
            return np.broadcast_to(mean, shape)

    monkeypatch.setattr(growing, "_ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(growing, "_random", lambda *_: StubRng())
    monkeypatch.setattr(
        growing,
        "_candidates",
        lambda n, num_features, *_: np.tile(range(num_features), (n, 1)),
    )
    with training_set(learnable, SMALL_MODEL_SETTINGS) as train_set:
        [forest] = growing.grow_forests(
            train_set.examples, train_set.encoding, [(1.0, 3.0)], 1, 4, 0
        )
    spark_model = forest.to_model(spark, 4, featuresCol=VECTOR_COL)
    rows = spark_model.transform(train_set.encoding.transform(learnable)).collect()
    vectors = np.array([row[VECTOR_COL].toArray() for row in rows])
    labels, predictions = (
        np.array([row[name] for row in rows]) for name in (TARGET, "prediction")
    )
    weights = 1 + 2 * labels

    def positive_rate(mask):
        return np.average(labels[mask], weights=weights[mask])

    def gini(mask):
        return 2 * positive_rate(mask) * (1 - positive_rate(mask)) * weights[mask].sum()

    node_masks = {0: np.ones(len(rows), bool)}
    gains = np.zeros(forest.slots)
    for node_id, node in enumerate(forest.nodes[0]):
        mask = node_masks[node_id]
        splits = [
            feature <= value
            for feature in vectors.T
            for value in np.unique(feature[mask])[:-1]
        ]
        min_impurity = min(
            [
                gini(mask),
                *(gini(mask & split) + gini(mask & ~split) for split in splits),
            ]
        )
        if node["split"] == LEAF:
            assert node["depth"] == 4 or min_impurity == pytest.approx(gini(mask))
            assert predictions[mask] == pytest.approx(positive_rate(mask))
            continue
        _, feature_idx, _, _, threshold = forest.splits[node["split"]]
        split = (
            vectors[:, feature_idx] == 1
            if np.isnan(threshold)
            else vectors[:, feature_idx] <= threshold
        )
        node_masks[node["left"]], node_masks[node["left"] + 1] = (
            mask & split,
            mask & ~split,
        )
        assert gini(mask & split) + gini(mask & ~split) == pytest.approx(min_impurity)
        gains[feature_idx] += gini(mask) - min_impurity
    assert len(node_masks) > 15
    assert spark_model.featureImportances.toArray() == pytest.approx(
        gains / gains.sum()
    )


def test_jointly_trained_variants_match_separately_fitted_models(learnable):
    variants = [(3, True), (2, False)]
    patterns_df = count_feature_patterns(learnable, SMALL_MODEL_SETTINGS)
    with training_set(
        learnable.filter("district != 2"), SMALL_MODEL_SETTINGS
    ) as train_set:
        all_scores = unpivot_class_counts(
            train_set.try_out(SMALL_MODEL_SETTINGS, variants, patterns_df), "variant"
        ).collect()
        for variant_idx, (depth, balanced) in enumerate(variants):
            model = train_set.fit(
                dataclasses.replace(
                    SMALL_MODEL_SETTINGS, max_depth=depth, balanced=balanced
                )
            )
            variant_scores = (
                row[1:] for row in all_scores if row.variant == variant_idx
            )
            assert_same_rows(variant_scores, model.score_counted(patterns_df).collect())


def test_cross_validation_scans_each_fold_once_per_tree_level(learnable, monkeypatch):
    calls, best_splits = [], growing._best_splits
    monkeypatch.setattr(
        growing, "_best_splits", lambda *args: calls.append(1) or best_splits(*args)
    )
    comparison_df = validation.compare_settings(
        learnable, depths=[1, 2], fold_count=2, settings=SMALL_MODEL_SETTINGS
    )
    assert [row.scored_rows for row in comparison_df.collect()] == [1500] * 4
    assert len(calls) == 2 * 2


def test_aggregated_pattern_metrics_match_row_level_metrics(learnable):
    df = learnable.unionByName(learnable.filter("id % 3 = 0"))
    model = SeverityModel.fit(df, SMALL_MODEL_SETTINGS)
    aggregated_df = model.score_counted(
        count_feature_patterns(df, SMALL_MODEL_SETTINGS)
    )
    row_level_df = model.score(df)
    for metric_fn in (evaluation.confusion, evaluation.ranking_quality):
        assert_same_rows(
            metric_fn(aggregated_df, count="incidents").collect(),
            metric_fn(row_level_df).collect(),
        )


def test_high_cardinality_numeric_feature_is_split_at_quantiles(spark):
    df = spark.range(5000).selectExpr("id AS size", f"int(id >= 4000) AS {TARGET}")
    model = SeverityModel.fit(df, ModelSettings(("size",), (), trees=3, max_depth=1))

    # A tree that samples no rows from the bin next to the class boundary may split on either side of that bin.
    assert (
        model.score(df)
        .filter("int(predicted_probability > 0.5) != actual_target")
        .count()
        == 0
    )


def test_training_aggregates_duplicate_feature_patterns(spark, monkeypatch):
    captured = []
    possible_splits = growing._possible_splits
    monkeypatch.setattr(
        growing,
        "_possible_splits",
        lambda patterns, *args: captured.append(patterns)
        or possible_splits(patterns, *args),
    )
    for size in (24, 24_000):
        df = spark.range(size).selectExpr(
            "int(id % 24) crime_hour", f"int(id % 24 < 6) {TARGET}"
        )
        SeverityModel.fit(df, ModelSettings(("crime_hour",), (), trees=2, max_depth=1))
    assert [(patterns.rows, patterns.stats["examples"]) for patterns in captured] == [
        (24, 24),
        (24, 240),
    ]


def test_core_count_bounds_shuffled_sums_without_changing_forest(
    learnable, monkeypatch
):
    partial_sum_counts = []
    best_splits = growing._best_splits

    def spy_best_splits(sums_df, *args):
        counts_df = sums_df.groupBy("tree", "node", "split").count()
        partial_sum_counts.append(max(row["count"] for row in counts_df.collect()))
        return best_splits(sums_df, *args)

    monkeypatch.setattr(growing, "_best_splits", spy_best_splits)
    monkeypatch.setattr(growing, "_ROWS_PER_BLOCK", 200)
    forests = []
    with training_set(learnable, SMALL_MODEL_SETTINGS) as train_set:
        for cores in (1, 3):
            monkeypatch.setattr(growing, "cores", lambda _, cores=cores: cores)
            [forest] = growing.grow_forests(
                train_set.examples, train_set.encoding, [(1.0, 3.0)], 4, 2, 0
            )
            forests.append([tree.tolist() for tree in forest.nodes])
    assert partial_sum_counts == [1, 1, 3, 3] and forests[0] == forests[1]


@pytest.mark.parametrize("narrow_level", [0, 4, 1024])
def test_traversal_finds_correct_leaves_at_any_width_and_depth(
    monkeypatch, narrow_level
):
    monkeypatch.setattr(trees, "_NARROW_LEVEL", narrow_level)
    rng = np.random.default_rng(0)
    goes_right = rng.random((40, 1003)) < 0.5
    goes_right[LEAF] = False
    nodes = [[0, LEAF, 0]]
    for node_id, node in enumerate(nodes):
        if node[0] < 19 and node_id % 4 != 3:
            node[1:] = rng.integers(1, len(goes_right)), len(nodes)
            nodes.extend([[node[0] + 1, LEAF, len(nodes) + side] for side in (0, 1)])
    tree = np.rec.fromrecords(nodes, names=["depth", "split", "left"])

    def find_leaf(decisions):
        current = 0
        while nodes[current][1] != LEAF:
            current = nodes[current][2] + decisions[nodes[current][1]]
        return current

    leaf_ids = trees.traverse_tree(
        tree, np.packbits(goes_right, axis=1), goes_right.shape[1]
    )
    assert leaf_ids.tolist() == list(map(find_leaf, goes_right.T))
    assert tree["depth"][leaf_ids].min() < tree["depth"][leaf_ids].max() == 19


@pytest.mark.parametrize("fitted_by_spark", [False, True])
def test_batch_scoring_matches_spark_ml_transform(
    spark, learnable, tmp_path, monkeypatch, fitted_by_spark
):
    model = SeverityModel.fit(learnable.filter("district != 2"), SMALL_MODEL_SETTINGS)
    if fitted_by_spark:
        column_params = {
            "featuresCol": VECTOR_COL,
            "labelCol": TARGET,
            "predictionCol": "_votes",
        }
        regressor = RandomForestRegressor(
            numTrees=4, maxDepth=5, seed=1, **column_params
        )
        forest = regressor.fit(model.encoding.transform(learnable))
        model = dataclasses.replace(model, forest=forest)
    model.save(spark, str(tmp_path))
    df = learnable.unionByName(
        made_up.create_flagged_df(spark, [made_up.make_incident(-1, district=None)])
    )
    expected = (
        model.forest.transform(model.encoding.transform(df))
        .select("id", "_votes")
        .collect()
    )

    monkeypatch.setattr(RandomForestRegressionModel, "transform", None)
    loaded_model = SeverityModel.load(spark, str(tmp_path))
    for scorer in [loaded_model] if fitted_by_spark else [loaded_model, model]:
        actual = scorer.score(df).select("id", evaluation.PROBABILITY_COL).collect()
        assert sorted(actual) == sorted(expected)
