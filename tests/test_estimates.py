"""Test statistical and approximate results: forecasts, outliers, sketches and samples."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from beatwatch import catalog, datasets, schemas
from beatwatch.model.forecast import forecast_district_counts
from beatwatch.model.unusual import rank_incidents_by_surprisal
from beatwatch.sources.tables import create_small_frame
from beatwatch.spatial import addresses
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import create_flagged_df, make_incident

FIRST_DAY = date(2023, 1, 2)


def create_incidents_from_counts(spark, counts):
    """Expand counts keyed by (district, day offset) into a DataFrame with one row per incident."""
    schema = schemas.struct(
        district=schemas.LONG, date_ts=schemas.TIME, count=schemas.INT
    )
    noon = datetime(FIRST_DAY.year, FIRST_DAY.month, FIRST_DAY.day, 12)
    rows = [
        (district, noon + timedelta(day), count)
        for (district, day), count in counts.items()
    ]
    return create_small_frame(spark, rows, schema).selectExpr(
        "*", "explode(array_repeat(0, count))"
    )


def generate_noisy_daily_counts(days):
    """Sample Poisson counts for low-volume, high-volume (2x on Saturdays) and null districts."""
    rng = np.random.default_rng(1)
    rates = {1: [2] * 7, 2: [20, 20, 20, 20, 20, 40, 20], None: [1] * 7}
    return {
        (district, day): int(rng.poisson(weekday_rates[day % 7]))
        for district, weekday_rates in rates.items()
        for day in range(days)
    }


def sum_squared_errors(rows, column):
    return sum((row[column] - row.actual_count) ** 2 for row in rows)


@pytest.mark.parametrize("days", [70, 800])
def test_forecast_outperforms_seasonal_naive_baseline(spark, days):
    counts = generate_noisy_daily_counts(days) | {(2, days - 31): 300, (3, days - 1): 5}
    rows = forecast_district_counts(
        create_incidents_from_counts(spark, counts)
    ).collect()

    origin = days - 28
    assert_same_rows(
        (row[:4] for row in rows),
        (
            (
                district,
                FIRST_DAY + timedelta(day),
                counts[district, day],
                counts[district, origin - 7 + (day - origin) % 7],
            )
            for district in (1, 2)
            for day in range(origin, days)
        ),
    )
    inlier_rows = [row for row in rows if row.naive_count != 300]
    assert sum_squared_errors(inlier_rows, "forecast_count") < sum_squared_errors(
        inlier_rows, "naive_count"
    )
    peak_row = max(rows, key=lambda row: row.forecast_count)
    assert peak_row.crime_date.isoweekday() == 6 and 30 < peak_row.forecast_count < 50


def test_forecast_does_not_leak_holdout_data(spark):
    counts = generate_noisy_daily_counts(120)
    perturbed_counts = {
        key: count + 9 * (key[1] >= 120 - 28) for key, count in counts.items()
    }
    original_forecast, perturbed_forecast = (
        forecast_district_counts(create_incidents_from_counts(spark, input_counts))
        .drop("actual_count")
        .collect()
        for input_counts in (counts, perturbed_counts)
    )
    assert_same_rows(original_forecast, perturbed_forecast)


def test_forecast_outperforms_seasonal_naive_baseline_on_sample_data(spark, small_data):
    rows = catalog.QUERIES["forecast_district_counts"](spark, small_data).collect()
    assert sum_squared_errors(rows, "forecast_count") < 0.8 * sum_squared_errors(
        rows, "naive_count"
    )


def test_injected_outlier_ranks_first_due_to_hour_surprisal(spark):
    inliers = [
        make_incident(id, date=f"2024-01-03T{9 + id % 8:02}:00:00.000")
        for id in range(400)
    ]
    outlier = make_incident(999, date="2024-01-03T03:00:00.000")
    top_row = (
        rank_incidents_by_surprisal(create_flagged_df(spark, [*inliers, outlier]))
        .orderBy("unusual_rank")
        .first()
    )
    assert (top_row.id, top_row.unusual_rank) == (999, 1)
    assert (
        top_row.hour_bits
        > 9
        > top_row.place_bits + top_row.offence_bits + top_row.weekday_bits
    )


def test_surprisal_and_rank_match_brute_force(spark, hostile_data, either_scale):
    cleaned_rows = datasets.cleaned(spark, hostile_data).collect()

    def compute_surprisal(row, column, peers):
        match_count = sum(peer[column] == row[column] for peer in peers) - 1
        cardinality = len({other[column] for other in cleaned_rows})
        return -math.log2((match_count + 0.5) / (len(peers) - 1 + 0.5 * cardinality))

    expected = {}
    for row in set(cleaned_rows):
        peers = [peer for peer in cleaned_rows if peer.primary_type == row.primary_type]
        features = ("community_area", "crime_hour", "crime_dayofweek")
        surprisal = compute_surprisal(row, "primary_type", cleaned_rows) + sum(
            compute_surprisal(row, name, peers) for name in features
        )
        expected[row.id, row.date_ts, row.primary_type, row.community_area] = surprisal

    actual = catalog.QUERIES["unusual_incident_detection"](
        spark, hostile_data
    ).collect()
    assert len(actual) == len(cleaned_rows)
    for row in actual:
        assert row.surprise_bits == pytest.approx(expected[row[:4]], abs=0.0021)
        higher_surprisal_count = sum(
            other.surprise_bits > row.surprise_bits for other in actual
        )
        assert row.unusual_rank == 1 + higher_surprisal_count


@pytest.mark.parametrize("data", ["hostile_data", "small_data"])
def test_approx_distinct_location_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = defaultdict(list)
    for row in (
        datasets.cleaned(spark, data_dir).filter("district IS NOT NULL").collect()
    ):
        for period in (str(row.crime_year), "all"):
            points[row.district, period].append((row.latitude, row.longitude))

    actual = catalog.QUERIES["approx_distinct_locations"](spark, data_dir).collect()
    assert {row[:2]: row.crime_count for row in actual} == {
        k: len(v) for k, v in points.items()
    }
    for row in actual:
        assert row.location_count == pytest.approx(
            len(set(points[row[:2]])), rel=0.05, abs=2
        )


def test_frequent_locations_finds_heavy_hitters_in_long_tailed_data(spark):
    repeated_points = [(1.0, 1.0)] * 10_000 + [(2.0, 2.0)] * 30 + [(3.0, 3.0)] * 29
    tail_points = [(4.0, step / 7) for step in range(30_000 - len(repeated_points))]
    schema = schemas.struct(latitude=schemas.DOUBLE, longitude=schemas.DOUBLE)
    actual = addresses.frequent_locations(
        create_small_frame(spark, repeated_points + tail_points, schema)
    ).collect()
    assert_same_rows(actual, [(1.0, 1.0, 10_000, 30_000), (2.0, 2.0, 30, 30_000)])


def test_map_sample_is_deterministic_and_samples_duplicates_proportionally(
    spark, tmp_path, configured
):
    rows = [make_incident(-1, primary_type="ROBBERY")] * 1000 + [
        make_incident(id) for id in range(2000)
    ]
    rows += [make_incident(5000 + id, community_area=None) for id in range(30)]
    random.Random(1).shuffle(rows)
    data_dir = made_up.write_data_dir(tmp_path, {"incidents": rows})

    sample = catalog.QUERIES["map_point_sample"](spark, data_dir).collect()
    weights = Counter((row.community_area, row.weight) for row in sample)
    assert weights == {(7, 15): 200, (None, 1): 30}
    assert sorted(row.position for row in sample) == sorted(
        [*range(1, 201), *range(1, 31)]
    )
    assert (
        len({row.id for row in sample}) == sum(not row.is_severe for row in sample) + 1
    )
    assert 45 < sum(row.is_severe for row in sample) < 90
    with configured({"spark.sql.files.maxPartitionBytes": "8k"}):
        assert_same_rows(
            catalog.QUERIES["map_point_sample"](spark, data_dir).collect(), sample
        )


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_locations",
        "backtest_latest_year",
        "forecast_district_counts",
        "map_point_sample",
        "recalibrate_probabilities",
        "retrain_and_promote_model",
        "run_all_stages",
        "run_chain_from_dumps",
        "score_new_incidents",
        "stratified_split",
        "stream_model_alerts",
        "train_severity_model",
        "unusual_incident_detection",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert catalog.QUERIES[name](spark, empty_data).collect() == []
