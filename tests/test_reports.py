"""Tests that reports detect known patterns in synthetic data without false positives."""

from datetime import date, datetime, timedelta

import pytest

from beatwatch import schemas
from beatwatch.quality.feed import severity_revisions
from beatwatch.reports.panels import adjusted_arrest_rates
from beatwatch.spatial import hotspots
from tests.compare import assert_same_rows
from tests.made_up import (
    make_delivery,
    create_flagged_df,
    frame,
    make_incident,
    format_timestamp,
    make_withdrawal,
)


def test_adjusted_arrest_rates_control_for_offence_mix(spark):
    def make_incidents(district, offence, arrests, non_arrests):
        flags = ["true"] * arrests + ["false"] * non_arrests
        return [
            make_incident(district=district, primary_type=offence, arrest=flag)
            for flag in flags
        ]

    rows = make_incidents(1, "DRUGS", 9, 3) + make_incidents(1, "THEFT", 1, 3)
    rows += (
        make_incidents(None, "DRUGS", 3, 1)
        + make_incidents(None, "THEFT", 3, 9)
        + make_incidents(3, "ARSON", 0, 2)
    )
    assert_same_rows(
        adjusted_arrest_rates(create_flagged_df(spark, rows)).collect(),
        [
            (1, 16, 0.625, 0.625, 1.0),
            (None, 16, 0.375, 0.375, 1.0),
            (3, 2, 0.0, 0.0, None),
        ],
    )


@pytest.mark.parametrize(
    "strays", [[], ["0001-01-01T00:00:00.000", "9999-01-01T00:00:00.000"]]
)
def test_cell_matching_citywide_trend_is_steady(spark, strays):
    baseline_days = [day for day in range(40) for _ in range(1 + day // 4)]
    days_by_latitude = {
        1: baseline_days * 3,
        2: baseline_days,
        3: [37, 38, 39] * 8,
        4: [0, 1, 2] * 4,
    }
    rows = [
        make_incident(
            latitude=latitude,
            date=format_timestamp(datetime(2024, 1, 1) + timedelta(day)),
        )
        for latitude, days in days_by_latitude.items()
        for day in days
    ]
    rows += [make_incident(latitude=1, date=outlier_date) for outlier_date in strays]
    trends_df = hotspots.trends(
        create_flagged_df(spark, rows), cells_per_degree=1
    ).select("cell_row", "trend")
    assert dict(trends_df.collect()) == {
        1: "steady",
        2: "steady",
        3: "rising",
        4: "falling",
    }


def test_dense_cluster_is_significant_but_isolated_dense_cell_is_not(spark):
    dense_cells = {
        (3, 3),
        *((row, column) for row in (9, 10, 11) for column in (9, 10, 11)),
    }
    rows = [
        make_incident(latitude=row, longitude=column)
        for row in range(15)
        for column in range(15)
        for _ in range(20 if (row, column) in dense_cells else 1)
    ]
    cells = hotspots.significant_hotspots(
        create_flagged_df(spark, rows), cells_per_degree=1
    ).collect()
    significant_cells = {
        (cell.cell_row, cell.cell_col) for cell in cells if cell.is_hotspot
    }
    assert dense_cells - significant_cells == {(3, 3)}

    rows_without_neighbours = [
        row
        for row in rows
        if max(abs(row["latitude"] - 3), abs(row["longitude"] - 3)) != 1
    ]
    rescored_cells = hotspots.significant_hotspots(
        create_flagged_df(spark, rows_without_neighbours), cells_per_degree=1
    ).collect()
    before, after = (
        {cell[:2]: cell.z_score for cell in result}
        for result in (cells, rescored_cells)
    )
    assert after[3, 3] < before[3, 3]


def test_outlier_year_is_counted_without_affecting_hit_rate(spark):
    def make_incidents(day, *latitudes):
        return [
            make_incident(latitude=latitude, date=f"{day}T12:00:00.000")
            for latitude in latitudes
        ]

    def compute_hit_rates(incidents, **options):
        options |= {"percents": [25], "cells_per_degree": 1}
        rates_df = hotspots.hit_rates(create_flagged_df(spark, incidents), **options)
        return tuple(rates_df.first())

    rows = (
        make_incidents("2024-01-01", *[1, 2] * 60, 3, 4)
        + make_incidents("2024-01-02", 1, 2, 2)
        + make_incidents("2024-03-31", 9)
    )
    expected = (25, 60, 2, 3, 4, 0.75, 1.5, date(2024, 1, 2), date(2024, 3, 31))
    assert compute_hit_rates(rows, as_of=date(2024, 3, 31)) == (*expected, 0)
    rows += make_incidents("2024-03-31", 1, 1, 1, 9)
    assert compute_hit_rates(rows + make_incidents("2052-01-01", 3)) == (
        25,
        60,
        2,
        6,
        8,
        *expected[5:],
        1,
    )


def test_severity_revisions_use_version_order_not_arrival_order(spark):
    feed = [
        make_delivery(1, 1, version=2, primary_type="ROBBERY"),
        make_delivery(2, 1, version=None),
        *[make_delivery(3, 2)] * 5,
        make_delivery(4, 3, primary_type=None),
        make_withdrawal(5, 3),
    ]
    assert_same_rows(
        severity_revisions(frame(spark, feed, schemas.FEED)).collect(),
        [
            ("mild", "severe", 1, 0.5),
            ("mild", "mild", 1, 0.5),
            ("unknown", "withdrawn", 1, 1.0),
        ],
    )
