"""Fit each community area's map marker to incident locations with Lloyd's k-means.

``pyspark.ml.KMeans`` cannot take initial centres or preserve their ids, so the algorithm is
implemented here: tasks assign points to centres, and Spark aggregates the sums per centre.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from beatwatch import schemas
from beatwatch.operators.batches import Batches
from beatwatch.operators.materialize import cached, collect_bounded
from beatwatch.session import max_centers
from beatwatch.sources.tables import create_small_frame
from beatwatch.spatial.grid import LOCATION_COLUMNS, filter_valid_coordinates

CENTERS_SCHEMA = schemas.struct(
    center_id=schemas.LONG,
    center_latitude=schemas.DOUBLE,
    center_longitude=schemas.DOUBLE,
    crime_count=schemas.LONG,
)

# Number of point-to-centre distances computed at a time, sized to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 2**16


def hotspot_centers(incidents: DataFrame, iterations: int = 10) -> DataFrame:
    """Run ``iterations`` k-means steps, starting from the centroid of each community area.

    Distance is Euclidean in degrees, ties go to the lower area code, and an empty cluster keeps its
    centre. Incidents at the same location are pre-aggregated into one weighted point.
    """
    weighted_points = (
        filter_valid_coordinates(incidents)
        .groupBy(*LOCATION_COLUMNS, "community_area")
        .count()
    )
    with cached(weighted_points) as points:
        area_centroids = (
            points.filter(col("community_area").isNotNull())
            .groupBy("community_area")
            .agg(
                *(
                    expr(f"sum({name} * count) / sum(count)")
                    for name in LOCATION_COLUMNS
                )
            )
        )
        seeds = sorted(
            collect_bounded(
                area_centroids,
                max_centers(area_centroids.sparkSession),
                "hotspot centres",
            )
        )
        centers = np.array([row[1:] for row in seeds], dtype=float).reshape(-1, 2)
        cluster_sizes = np.zeros(len(seeds), dtype=np.int64)
        for _ in range(iterations if seeds else 0):
            centers, cluster_sizes = _update_centers(points, centers)

    rows = [
        (seed.community_area, *center, size)
        for seed, center, size in zip(seeds, centers.tolist(), cluster_sizes.tolist())
    ]
    return create_small_frame(incidents.sparkSession, rows, CENTERS_SCHEMA)


def _update_centers(
    points: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means step and return the updated centres and their incident counts."""
    aggregate_partition = functools.partial(_totals_per_center, centers)
    totals = (
        points.select(*LOCATION_COLUMNS, "count")
        .mapInArrow(
            aggregate_partition,
            "center long, latitude double, longitude double, count long",
        )
        .groupBy("center")
        .sum(*LOCATION_COLUMNS, "count")
    )
    new_centers = centers.copy()
    cluster_sizes = np.zeros(len(centers), dtype=np.int64)
    for center, latitude_sum, longitude_sum, count in totals.collect():
        new_centers[center] = latitude_sum / count, longitude_sum / count
        cluster_sizes[center] = count
    return new_centers, cluster_sizes


def _totals_per_center(centers: np.ndarray, batches: Batches) -> Batches:
    """Assign a partition's points to their nearest centres and yield weighted partial sums."""
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // len(centers))
    center_latitudes, center_longitudes = centers.T.copy()
    totals = np.zeros((3, len(centers)))
    for batch in batches:
        latitude, longitude, count = (column.to_numpy() for column in batch.columns)
        nearest = np.empty(len(count), dtype=np.intp)
        for start in range(0, len(count), chunk_size):
            chunk = slice(start, start + chunk_size)
            distances = np.square(latitude[chunk, None] - center_latitudes)
            distances += np.square(longitude[chunk, None] - center_longitudes)
            nearest[chunk] = distances.argmin(axis=1)
        for total, weights in zip(totals, (latitude * count, longitude * count, count)):
            total += np.bincount(nearest, weights, len(total))
    non_empty = np.flatnonzero(totals[2])
    yield pa.record_batch(
        [
            non_empty,
            totals[0, non_empty],
            totals[1, non_empty],
            totals[2, non_empty].astype(np.int64),
        ],
        names=["center", *LOCATION_COLUMNS, "count"],
    )
