"""Point-in-polygon lookup of community areas.

Boundaries are indexed on a grid. Most cells lie entirely inside an area. Border cells store, for
each nearby area, only the edges that intersect their latitude band. Each point is joined to a
single cell, so incidents are never duplicated or re-aggregated.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from beatwatch.functions.columns import (
    as_column,
    null_as_false,
    is_finite,
    evaluate_once,
)
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.session import cores
from beatwatch.spatial.grid import CELL_COLUMNS

# Grid resolution: the approximate number of cells across an average-sized area.
_CELLS_ACROSS_AREA = 24
_MAX_CELLS_ACROSS_MAP = 4096


def locate_incidents(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Compare each incident's recorded area with the area that contains its coordinates."""
    recorded = col("community_area")
    located = col("located_area")
    status = (
        when(located.isNull(), "outside")
        .when(recorded.isNull(), "filled")
        .when(recorded == located, "confirmed")
        .otherwise("conflict")
    )
    located_df = with_located_area(incidents, areas)
    return located_df.select("id", recorded, located, status.alias("status"))


def with_located_area(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``located_area``: the lowest area code whose polygon contains the point, or null.

    Coordinates are treated as planar. Containment uses eastward ray casting (the even-odd rule).
    Boundaries with fewer than three vertices, or with a missing coordinate, are ignored.
    """
    polygons = _get_valid_boundaries(areas)
    grid_size = min(
        _CELLS_ACROSS_AREA * math.isqrt(polygons.rows) + 1, _MAX_CELLS_ACROSS_MAP
    )
    lat_axis = _Axis.over(polygons.stats["south"], polygons.stats["north"], grid_size)
    lon_axis = _Axis.over(polygons.stats["west"], polygons.stats["east"], grid_size)

    indexed = points.withColumns(
        {"cell_row": lat_axis.cell("latitude"), "cell_col": lon_axis.cell("longitude")}
    )
    matches = F.filter(
        "candidates", lambda area: area.edges.isNull() | _contains_point(area.edges)
    )
    return (
        join_lookup(
            indexed,
            _candidates_per_cell(polygons.frame, lat_axis, lon_axis),
            CELL_COLUMNS,
        )
        .withColumn("located_area", array_min(matches.community_area))
        .select(*points.columns, "located_area")
    )


@dataclass(frozen=True)
class _Axis:
    """A uniform grid axis. Out-of-range values are clamped to an overflow cell at either end."""

    start: float
    step: float
    cells: int

    @classmethod
    def over(cls, low: float | None, high: float | None, num_cells: int) -> "_Axis":
        if low is None:
            return cls(0.0, 1.0, num_cells)
        return cls(low, high / num_cells - low / num_cells or 1.0, num_cells)

    def cell(self, value: Column | str) -> Column:
        offset = (as_column(value) - self.start) / self.step
        return floor(greatest(least(offset, lit(self.cells)), lit(-1))).cast("int")

    def middle(self, cell: str) -> Column:
        return (col(cell) + 0.5) * self.step + self.start


def _get_valid_boundaries(areas: DataFrame) -> CheckpointedFrame:
    """Return valid polygons with their ``west`` and ``east`` bounds, and the overall extent."""
    all_finite = forall(
        "boundary",
        lambda point: null_as_false(
            is_finite(point.latitude) & is_finite(point.longitude)
        ),
    )
    polygons = areas.filter((size("boundary") >= 3) & all_finite).select(
        "community_area",
        "boundary",
        array_min("boundary.longitude").alias("west"),
        array_max("boundary.longitude").alias("east"),
    )
    return checkpoint_with_stats(
        polygons,
        south=F.min(array_min("boundary.latitude")),
        north=F.max(array_max("boundary.latitude")),
        west=F.min("west"),
        east=F.max("east"),
    )


def _candidates_per_cell(
    polygons: DataFrame, lat_axis: _Axis, lon_axis: _Axis
) -> DataFrame:
    """Return the candidate areas for each cell. ``edges`` is null if the area covers the cell."""

    def edge_bbox_overlaps_cell(edge: Column) -> Column:
        endpoint_cells = lon_axis.cell(edge.a.longitude), lon_axis.cell(
            edge.b.longitude
        )
        return col("cell_col").between(
            least(*endpoint_cells), greatest(*endpoint_cells)
        )

    # A cell that no edge overlaps is entirely inside or outside, so testing its centre is enough.
    centroid = {
        "latitude": lat_axis.middle("cell_row"),
        "longitude": lon_axis.middle("cell_col"),
    }
    return (
        _edges_per_band(polygons, lat_axis)
        .withColumn(
            "cell_col", explode(sequence(lon_axis.cell("west"), lon_axis.cell("east")))
        )
        .withColumn(
            "is_border", evaluate_once(exists("edges", edge_bbox_overlaps_cell))
        )
        .withColumns(centroid)
        .filter(col("is_border") | _contains_point(col("edges")))
        .withColumn("edges", when(col("is_border"), col("edges")))
        .groupBy(*CELL_COLUMNS)
        .agg(collect_list(struct("community_area", "edges")).alias("candidates"))
    )


def _edges_per_band(polygons: DataFrame, lat_axis: _Axis) -> DataFrame:
    ring = col("boundary")
    edges = transform(
        ring,
        lambda point, i: struct(
            point.alias("a"), ring[(i + 1) % size(ring)].alias("b")
        ),
    )
    spanned_rows = sequence(
        lat_axis.cell("edge.a.latitude"), lat_axis.cell("edge.b.latitude")
    )
    return (
        polygons.select("community_area", "west", "east", explode(edges).alias("edge"))
        .withColumn("cell_row", explode(spanned_rows))
        .repartition(cores(polygons.sparkSession), "cell_row")
        .groupBy("community_area", "west", "east", "cell_row")
        .agg(collect_list("edge").alias("edges"))
    )


def _contains_point(edges: Column) -> Column:
    return size(F.filter(edges, _ray_crosses_edge)) % 2 == 1


def _ray_crosses_edge(edge: Column) -> Column:
    """Return whether a ray cast eastward from the row's point crosses the edge."""
    latitude, a, b = col("latitude"), edge.a, edge.b
    straddles = (a.latitude > latitude) != (b.latitude > latitude)
    lon_offset = (
        (b.longitude - a.longitude)
        * (latitude - a.latitude)
        / (b.latitude - a.latitude)
    )
    return when(straddles, col("longitude") < a.longitude + lon_offset).otherwise(False)
