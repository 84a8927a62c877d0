"""Test spatial analyses against brute-force results, with incidents on tile and cell boundaries."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from beatwatch import schemas
from beatwatch.sources.tables import create_small_frame
from beatwatch.spatial.boundaries import with_located_area
from beatwatch.spatial.repeats import linked_series, near_repeat_counts
from tests.compare import assert_same_rows
from tests.made_up import create_flagged_df, frame, make_incident, format_timestamp

EPOCH = datetime(1970, 1, 1, 12)


def generate_tile_boundary_rows(count):
    """Generate (id, offence, cell row, cell column, day) rows near corners where eight tiles meet."""
    rng = random.Random(count)

    def sample_near(boundaries, spread):
        return rng.choice(boundaries) + rng.randrange(-spread, spread)

    rows = [
        (
            id,
            rng.randrange(2),
            sample_near([0, 32], 3),
            sample_near([-32, 0], 3),
            sample_near([0, 256], 20),
        )
        for id in rng.choices(range(count), k=count)
    ]
    chain_rows = [(count + step, 0, 40 + step, step, 3 * step) for step in range(100)]
    return np.array(
        rows
        + chain_rows
        + [(-1, 1, 31, 0, 255)] * (count // 2)
        + [(-2, 1, 9, 9, 99)] * 9
    )


def create_incidents_df(spark, rows):
    return create_flagged_df(
        spark,
        (
            make_incident(
                id,
                primary_type=["THEFT", ""][offence],
                latitude=(row + 0.5) / 1000,
                longitude=(column + 0.5) / 1000,
                date=format_timestamp(EPOCH + timedelta(day)),
            )
            for id, offence, row, column, day in rows.tolist()
        ),
    )


def compute_neighbours_and_time_gaps(rows):
    """Return a pairwise mask (same offence, same or adjacent cell) and signed gaps in days."""
    _, offence_diff, row_diff, column_diff, day_diff = (
        values[:, None] - values for values in rows.T
    )
    return (offence_diff == 0) & (abs(row_diff) <= 1) & (
        abs(column_diff) <= 1
    ), day_diff


@pytest.fixture
def small_batches(configured):
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.mark.parametrize("days", [14, 300])
def test_near_repeat_counts_match_brute_force(spark, either_scale, small_batches, days):
    rows = generate_tile_boundary_rows(900)
    is_neighbour, gaps = compute_neighbours_and_time_gaps(rows)
    is_preceding = is_neighbour & (gaps >= 1) & (gaps <= days)
    expected = [
        (int(id), int(mask.sum()), int(row_gaps[mask].min()) if mask.any() else None)
        for id, mask, row_gaps in zip(rows[:, 0], is_preceding, gaps)
    ]
    counts_df = near_repeat_counts(create_incidents_df(spark, rows), days)
    assert_same_rows(counts_df.drop("date_ts").collect(), expected)


def test_linked_series_match_brute_force(spark, either_scale, small_batches):
    rows = generate_tile_boundary_rows(900)
    is_neighbour, gaps = compute_neighbours_and_time_gaps(rows)
    is_linked = is_neighbour & (abs(gaps) <= 3)
    labels = np.arange(len(rows))
    while not np.array_equal(
        next_labels := np.where(is_linked, labels, len(rows)).min(axis=1), labels
    ):
        labels = next_labels

    def to_dates(*days):
        return [date(1970, 1, 1) + timedelta(int(day)) for day in days]

    expected = []
    for (id, *_), label in zip(rows.tolist(), labels):
        ids, *_, days = rows[labels == label].T
        expected.append(
            (id, int(ids.min()), len(ids), *to_dates(days.min(), days.max()))
        )
    actual = (
        linked_series(create_incidents_df(spark, rows)).drop("crime_date").collect()
    )
    assert_same_rows(actual, expected)
    assert {1, 9, 100} < {row.series_size for row in actual}


def test_area_lookup_matches_ray_casting_for_irregular_overlapping_polygons(spark):
    rng = np.random.default_rng(2)
    rings = {code: rng.integers(-8, 9, (7, 2)).tolist() for code in range(5)}
    points = [tuple(point) for point in (rng.integers(-72, 73, (4000, 2)) / 8).tolist()]

    def contains(ring, y, x):
        edges = zip(ring, [*ring[1:], ring[0]])
        crossings = (
            (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay)
            for (ay, ax), (by, bx) in edges
        )
        return sum(crossings) % 2 == 1

    def find_area(point):
        return min(
            (code for code, ring in rings.items() if contains(ring, *point)),
            default=None,
        )

    areas = [
        {"community_area": code, "boundary": [tuple(vertex) for vertex in ring]}
        for code, ring in rings.items()
    ]
    schema = schemas.struct(latitude=schemas.DOUBLE, longitude=schemas.DOUBLE)
    actual_df = with_located_area(
        create_small_frame(spark, points, schema),
        frame(spark, areas, schemas.COMMUNITY_AREAS),
    )
    assert_same_rows(
        actual_df.collect(), [(*point, find_area(point)) for point in points]
    )
