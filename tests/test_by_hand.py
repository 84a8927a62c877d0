"""Test each report's trickiest rule on small synthetic inputs with hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from beatwatch import catalog, session
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import NAN, make_delivery, make_download, make_incident

ROBBERY = {"primary_type": "ROBBERY"}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, **tables):
        return catalog.QUERIES[query_name](
            spark, made_up.write_data_dir(tmp_path, tables)
        )

    return run_query


def make_incidents_on_day(day, count=1, hour=12, **overrides):
    return [make_incident(date=f"{day}T{hour:02}:00:00.000", **overrides)] * count


def scores(*groups):
    """Build score history rows from ``(count, label, probability[, district])`` tuples."""
    columns = ("actual_target", "predicted_probability", "district")
    return [
        dict(zip(columns, values), model_run="a")
        for count, *values in groups
        for _ in range(count)
    ]


def test_monthly_trend_includes_empty_months_in_deltas(ask):
    rows = (
        make_incidents_on_day("2023-12-31", 3)
        + make_incidents_on_day("2024-02-01")
        + make_incidents_on_day("2024-12-01")
    )
    actual = ask("monthly_risk_trend", incidents=rows).orderBy("month_start").collect()
    assert len(actual) == 13
    assert [row[2:] for row in (*actual[:3], actual[-1])] == [
        (3, 0.51, None, None),
        (0, None, -3, None),
        (1, 0.51, 1, None),
        (1, 0.51, 1, -2),
    ]


def test_z_score_of_exactly_three_is_not_an_anomaly(ask):
    start_date = date(2024, 1, 1)
    rows = make_incidents_on_day("2024-01-29", 8, district=1) + make_incidents_on_day(
        "2024-01-29", 9, district=2
    )
    for day in range(0, 28, 2):
        rows += [
            row
            for code in (1, 2)
            for row in make_incidents_on_day(
                start_date + timedelta(day), 4, district=code
            )
        ]
    result_df = ask(
        "daily_count_anomalies",
        incidents=rows + make_incidents_on_day("2024-01-29", 3, district=3),
    )
    assert_same_rows(
        result_df.drop("crime_date").collect(),
        [(1, 8, 2.0, 2.0, False), (2, 9, 2.0, 2.0, True), (3, 3, 0.0, 1.0, False)],
    )


def test_streak_spans_year_boundary_and_ends_at_gap(ask):
    months = ["2023-11", "2023-12", "2024-01", "2024-03", "2024-04"]
    rows = [row for month in months for row in make_incidents_on_day(f"{month}-05")]
    rows += [
        row
        for code in range(2, 7)
        for row in make_incidents_on_day("2024-04-05", district=code, **ROBBERY)
    ]
    assert_same_rows(
        ask("persistent_risk_districts", incidents=rows).collect(),
        [(1, 5, 1, 4, 3), *((code, 1, 1, 1, 1) for code in range(2, 7))],
    )


def test_peak_hours_keeps_ties_and_excludes_next_rank(ask):
    counts = {1: 3, 2: 2, 3: 2, 4: 2, 5: 1}
    rows = [
        row
        for hour, n in counts.items()
        for row in make_incidents_on_day("2024-01-03", n, hour, district=None)
    ]
    assert_same_rows(
        ask("peak_hours", incidents=rows).collect(),
        [("city", None, 1, 3, 1), *(("city", None, hour, 2, 2) for hour in (2, 3, 4))],
    )


def test_districts_tie_on_rounded_risk_score(ask):
    rows = [
        make_incident(district=code, community_area=None, **ROBBERY)
        for code in (1, 2, 3, 4, None)
    ]
    rows += [
        make_incident(district=code, community_area=None) for code in (5, 5, 5, 6, 6, 7)
    ]
    result_df = ask("top_risk_districts", incidents=[*rows, make_incident(district=6)])
    assert_same_rows(
        result_df.collect(),
        [
            *((code, 1, 1.501, 1) for code in (1, 2, 3, 4)),
            (5, 3, 0.503, 5),
            (6, 3, 0.503, 5),
        ],
    )


def test_citywide_share_includes_rows_with_null_area(ask):
    rows = [make_incident(primary_type=name) for name in "AAABBCCDDE"]
    rows += [make_incident(primary_type="A", community_area=None)] * 10
    assert_same_rows(
        ask("top_types_per_area", incidents=rows).collect(),
        [
            (7, "A", 3, 1, 0.3, 0.3 / 0.65),
            *((7, name, 2, 2, 0.2, 2.0) for name in "BCD"),
        ],
    )


def test_executive_kpi_means_round_half_up(ask):
    rows = [
        make_incident(district=None, community_area=None),
        make_incident(community_area=None, **ROBBERY),
    ]
    assert_same_rows(ask("executive_kpis", incidents=rows).collect(), [(2, 1.001, 0.5)])


def test_area_rates_keep_areas_without_incidents_residents_or_name(ask):
    areas = [
        {"community_area": code, "residents": n}
        for code, n in [(1, 400), (2, 0), (3, 50)]
    ]
    rows = [make_incident(community_area=code) for code in (1, 2, 9, None)]
    rows.append(make_incident(community_area=1, **ROBBERY))
    result_df = ask(
        "area_rates_per_resident", incidents=rows, community_areas=areas
    ).drop("area_name")
    assert_same_rows(
        result_df.collect(),
        [
            (1, 400, 2, 1, 5.0),
            (2, 0, 1, 0, None),
            (3, 50, 0, 0, 0.0),
            (9, None, 1, 0, None),
        ],
    )


def test_risk_quantiles_are_observed_values(ask):
    result_df = ask(
        "approx_risk_quantiles",
        incidents=make_incidents_on_day("2024-01-03", 8)
        + make_incidents_on_day("2024-01-03", 2, 22),
    )
    expected = {25: 0.52, 50: 0.52, 75: 0.52, 90: 1.52, 99: 1.52}
    assert dict(result_df.select("percent", "risk_score").collect()) == expected


def test_risk_components_sum_to_risk_score(ask):
    rows = (
        make_incidents_on_day("2024-01-03", 1, 22, **ROBBERY)
        + make_incidents_on_day("2024-01-03") * 3
    )
    result_df = ask(
        "risk_score_breakdown",
        incidents=rows + make_incidents_on_day("2024-01-03", 496, district=2),
    )
    expected = (1, 4, 1.504, 0.75, 0.25, 0.004, 0.5, 0.335)
    assert_same_rows(result_df.filter("district = 1").collect(), [expected])


def test_chi_square_includes_empty_contingency_cells(ask):
    rows = (
        [make_incident(**ROBBERY)] * 2
        + [make_incident()] * 2
        + [make_incident(district=2)] * 4
    )
    result_df = ask(
        "severity_association",
        incidents=[*rows, make_incident(district=None, **ROBBERY)],
    )
    assert_same_rows(
        result_df.filter("factor IN ('district', 'crime_hour')").collect(),
        [("district", 8, 2, 8 / 3, math.sqrt(1 / 3)), ("crime_hour", 9, 1, 0.0, 0.0)],
    )


def test_scheme_comparison_uses_highest_valid_tier_and_handles_many_schemes(ask):
    schemes = [
        {"scheme": "harsh", "primary_type": "THEFT", "tier": tier}
        for tier in (1, 2, 2, 4)
    ]
    schemes += [{"scheme": f"blank {index}"} for index in range(10_000)]
    rows = [make_incident()] * 3 + [make_incident(**ROBBERY)]
    actual = ask(
        "severity_scheme_comparison", incidents=rows, severity_schemes=schemes
    ).collect()
    assert len(actual) == 10_001
    assert {(row.scheme[:5], *row[1:]) for row in actual} == {
        ("harsh", 1, 4, 1.75, 0.75, 4),
        ("blank", 1, 4, 1.0, 0.0, 1),
    }


def test_diagonally_adjacent_cells_at_exactly_twice_the_mean_form_a_cluster(ask):
    counts = {
        (0, 0): 4,
        (-1, 1): 4,
        (0, 3): 4,
        **{(0, column): 1 for column in (2, 4, 5, 6, 7, 8)},
    }
    rows = [
        make_incident(latitude=(row + 0.5) / 500, longitude=(column + 0.5) / 500)
        for (row, column), count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        ask("hotspot_clusters", incidents=rows).collect(),
        [(0, 0, 4, -1, 1, 2, 8), (-1, 1, 4, -1, 1, 2, 8), (0, 3, 4, 0, 3, 1, 4)],
    )


def test_empty_cluster_keeps_its_centroid(ask, configured):
    locations = [(1, 0), (2, 10), (3, 1), (3, 9), (None, 2)]
    rows = [
        make_incident(community_area=area, latitude=lat, longitude=0)
        for area, lat in locations
    ]
    assert_same_rows(
        ask("hotspot_centers", incidents=rows).collect(),
        [(1, 1.0, 0.0, 3), (2, 9.5, 0.0, 2), (3, 5.0, 0.0, 0)],
    )
    with configured({session.MAX_CENTERS: "2"}), pytest.raises(
        ValueError, match="centres"
    ):
        ask("hotspot_centers", incidents=rows)


def test_density_grid_floors_negative_coordinates(ask):
    rows = [make_incident(latitude=lat, longitude=0) for lat in (0.0005, 0.0015)]
    rows.append(make_incident(latitude=-0.0005, longitude=-0.0005, **ROBBERY))
    result_df = ask("hotspot_density_grid", incidents=rows).filter(
        "cells_per_degree = 1000"
    )
    assert_same_rows(
        result_df.collect(),
        [(1000, -1, -1, 1, 1, 2), (1000, 0, 0, 1, 0, 3), (1000, 1, 0, 1, 0, 2)],
    )


def test_probability_equal_to_threshold_does_not_alert(ask):
    result_df = ask(
        "precision_recall_tradeoff", score_history=scores((1, 1, 0.29), (3, 0, 0.57))
    )
    assert_same_rows(
        result_df.filter("threshold_percent IN (28, 29, 57)")
        .drop("model_run")
        .collect(),
        [
            (28, 4, 1, 0.25, 1.0, 0.4),
            (29, 3, 0, 0.0, 0.0, 0.0),
            (57, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_recall_target_is_inclusive_and_tied_scores_all_alert(ask):
    history = scores((18, 1, 0.9), (1, 1, 0.5), (6, 0, 0.5), (24, 0, 0.4), (1, 1, 0.1))
    result_df = ask("threshold_for_recall", score_history=history)
    assert_same_rows(result_df.collect(), [("a", 0.5, 25, 0.95, 0.76, 0.5)])


def test_probability_of_one_falls_in_last_calibration_bin(ask):
    history = scores((1, 1, 1.0), (1, 0, 0.9), (2, 0, 0.0), (1, 1, NAN), (1, 2, 0.5))
    assert_same_rows(
        ask("probability_calibration", score_history=history).collect(),
        [("a", 0, 2, 0.0, 0.0, 0.0), ("a", 9, 2, 0.95, 0.5, 0.405)],
    )


def test_error_rate_with_zero_denominator_is_null(ask):
    history = scores((1, 0, 0.9, 1), (1, 0, 0.3, 1), (2, 0, 0.1, 2), (1, 1, 0.3, None))
    assert_same_rows(
        ask("error_rates_by_district", score_history=history)
        .drop("model_run")
        .collect(),
        [
            (1, 2, 0.5, None, 0.5, 2.0),
            (2, 2, 0.0, None, 0.0, 0.0),
            (None, 1, 0.0, 1.0, None, None),
        ],
    )


def test_feature_drift_counts_null_as_new_value_and_deduplicates_feed(ask):
    feed = [make_delivery(1, 1), *[make_delivery(2, 2, district=None)] * 5]
    history = [make_incident()] + [make_incident(district=2)] * 3
    result_df = ask("feature_drift", incidents=history, incident_feed=feed)
    assert_same_rows(
        result_df.filter("distance > 0").collect(), [("district", 0.75, 1, 1)]
    )


def test_column_profile_handles_nan_empty_strings_and_signed_zero(ask):
    values = zip(
        [0.0, -0.0, NAN, math.inf, -2], ["", "café", "café", "\U0001f6a8" * 4, None]
    )
    rows = [
        make_incident(latitude=latitude, description=text) for latitude, text in values
    ]
    profile_df = ask("column_profile", incidents=rows)
    result_df = profile_df.filter("column_name IN ('latitude', 'description')")
    assert_same_rows(
        result_df.collect(),
        [
            ("latitude", 5, 2, 2, -2.0, 0.0, None),
            ("description", 5, 1, 4, None, None, 5),
        ],
    )


def test_duplicate_id_audit_matches_nan_with_nan_but_not_null(ask):
    rows = [make_incident(1, latitude=NAN)] * 2 + [make_incident(3)]
    rows += [make_incident(2, latitude=NAN, arrest="")] * 2 + [
        make_incident(2, latitude=None, arrest=None)
    ]
    result_df = ask("repeated_id_audit", incidents=rows)
    assert_same_rows(result_df.collect(), [(1, 2, 1, ""), (2, 3, 2, "arrest,latitude")])


def test_type_inference_selects_first_type_matching_all_values(ask):
    wards = [["7", "9" * 30], ["7", "NaN"], ["TRUE", ""], ["7", "true"], [" 7"], [""]]
    bodies = (
        made_up.to_csv_text(make_incident(ward=ward) for ward in values)
        for values in wards
    )
    result_df = ask(
        "infer_raw_column_types",
        raw_files=[make_download(*file) for file in enumerate(bodies)],
    )
    assert_same_rows(
        result_df.filter("column_name = 'ward'").drop("column_name").collect(),
        [
            ("integer", 1, 2),
            ("double", 1, 2),
            ("boolean", 1, 1),
            ("string", 2, 3),
            ("empty", 1, 0),
        ],
    )
