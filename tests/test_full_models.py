"""End-to-end tests on the sample data for the named queries that train the full random forest."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas
import pytest

from beatwatch import catalog, datasets, sql
from beatwatch.model.inputs import DEFAULT_SETTINGS, TARGET
from tests.compare import assert_same_rows, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def rows(request, spark, small_data):
    """Run the queries concurrently and yield futures keyed by name. Tests must be named test_<query>."""
    query_names = [item.name.removeprefix("test_") for item in request.session.items]
    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, small_data).collect(), catalog.QUERIES[name]
            )
            for name in query_names
            if name in catalog.QUERIES
        }


@pytest.fixture
def result(request, rows):
    return rows[request.node.name.removeprefix("test_")].result()


def assert_beats_baseline(scored_rows, baseline_pairs):
    model_auc = pairwise_auc(
        (row.actual_target, row.predicted_probability) for row in scored_rows
    )
    assert model_auc > pairwise_auc(baseline_pairs) + 0.05


def assert_delivery_scores_beat_baseline(scored_rows, spark, data_dir):
    deliveries = datasets.load_deliveries(spark, data_dir).collect()
    assert_same_rows(
        ((row.delivery_id, row.id, row.actual_target) for row in scored_rows),
        ((row.delivery_id, row.id, row[TARGET]) for row in deliveries),
    )
    assert_beats_baseline(
        scored_rows, ((row[TARGET], row.high_risk_time) for row in deliveries)
    )


def assert_holdout_size(district_rows):
    assert all(
        row.alert_rows <= row.test_rows <= row.crime_count for row in district_rows
    )
    total = sum(row.crime_count for row in district_rows)
    assert sum(row.test_rows for row in district_rows) == -(-total // 5) > 0


def test_compare_forest_settings(result, spark, small_data):
    incidents_df = datasets.incidents(spark, small_data)
    night_rates = dict(incidents_df.groupBy(TARGET).avg("high_risk_time").collect())
    assert {row.scored_rows for row in result} == {incidents_df.count()}
    assert all(
        row.roc_auc > (1 + night_rates[1] - night_rates[0]) / 2 for row in result
    )
    recall = {(row.max_depth, row.weighting): row.recall for row in result}
    assert all(recall[depth, "balanced"] >= recall[depth, "none"] for depth in (6, 12))
    assert [row for row in result if row.is_best] == [
        max(result, key=lambda row: row.roc_auc)
    ]


def test_train_severity_model(result):
    holdout_rows = [row for row in result if row.is_test]
    assert len(holdout_rows) == -(-len(result) // 5)
    assert all((row.predicted_probability is None) != row.is_test for row in result)
    assert_beats_baseline(
        holdout_rows, ((row.actual_target, row.high_risk_time) for row in holdout_rows)
    )


def test_model_metrics_report(result):
    [metrics] = result
    assert (
        metrics.recall >= 0.85
        and metrics.precision > metrics.test_positives / metrics.test_rows
    )


def test_feature_importance(result, spark, small_data):
    assert sum(row.importance for row in result) == pytest.approx(1)
    assert (
        result == sorted(result, key=lambda row: -row.importance)
        and result[-1].importance >= 0
    )
    cat_exprs = (
        f"string({name}) AS cat__{name}" for name in DEFAULT_SETTINGS.categorical
    )
    num_exprs = (f"{name} AS num__{name}" for name in DEFAULT_SETTINGS.numeric)
    inputs_pdf = (
        datasets.incidents(spark, small_data)
        .selectExpr(TARGET, *cat_exprs, *num_exprs)
        .toPandas()
    )
    encoded_pdf = pandas.get_dummies(inputs_pdf.drop(columns=TARGET), dtype=float)
    assert set(encoded_pdf.columns) == set(dict(result))
    assert (
        dict(result)[np.abs(encoded_pdf.corrwith(inputs_pdf[TARGET])).idxmax()]
        > result[9].importance
    )


def test_backtest_latest_year(result):
    assert sorted(row.quarter for row in result) == [1, 2, 3, 4]
    assert all(
        row.test_rows >= 1000 and row.roc_auc >= row.baseline_auc + 0.05
        for row in result
    )


def test_score_new_incidents(result, spark, small_data):
    assert_delivery_scores_beat_baseline(result, spark, small_data)


def test_stream_model_alerts(result, spark, small_data):
    assert_delivery_scores_beat_baseline(result, spark, small_data)
    assert all(row.is_alert == (row.predicted_probability > 0.3) for row in result)


def test_retrain_and_promote_model(result):
    candidate, incumbent = sorted(result)
    assert (
        candidate.is_serving
        == (candidate.roc_auc > incumbent.roc_auc)
        != incumbent.is_serving
    )
    assert candidate.train_rows > incumbent.train_rows
    assert all(row.roc_auc >= row.baseline_auc + 0.05 for row in result)


def test_run_all_stages(result, small_data):
    assert_holdout_size(result)
    counts_sql = """SELECT district, count(*) AS n FROM {{ recent_located }}
        WHERE date IS NOT NULL AND primary_type != '' GROUP BY district"""
    expected = run_sql(sql.expand_placeholders(counts_sql), small_data).to_pylist()
    assert_same_rows((row[:2] for row in result), (row.values() for row in expected))


def test_run_chain_from_dumps(result, small_data):
    assert_holdout_size(result)
    metrics_sql = """
        SELECT district, count(*) AS n, count(*) FILTER (date NOT LIKE '%T__:__:__.___') AS loose,
               (2 * sum(risk_points) + n) // (2 * n) / 1000 AS risk
        FROM {{ dumped | leniently_timed | cleaned | flagged | with_risk }} GROUP BY district"""
    expected = run_sql(sql.expand_placeholders(metrics_sql), small_data).to_pylist()
    assert_same_rows((row[:4] for row in result), (row.values() for row in expected))
