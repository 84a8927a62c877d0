"""Cell indexing and neighbourhood operations on a square latitude/longitude grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, floor, lag

LOCATION_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_row", "cell_col")


def filter_valid_coordinates(incidents: DataFrame) -> DataFrame:
    """Keep incidents whose latitude and longitude are non-null and in range."""
    return incidents.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )


def cell_indices(cells_per_degree: int) -> list[Column]:
    return [
        floor(col(coordinate) * float(cells_per_degree)).cast("int").alias(name)
        for coordinate, name in zip(LOCATION_COLUMNS, CELL_COLUMNS)
    ]


def explode_to_neighbours(cells: DataFrame) -> DataFrame:
    """Replicate each row to its own cell, flagged ``is_own``, and to the eight adjacent cells.

    Grouping by cell then aggregates a 3 x 3 neighbourhood without a join. The input should already
    be aggregated per cell.
    """
    offsets = [
        (row_offset, col_offset)
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    ]
    exploded = _explode_cell_offsets(cells, offsets).withColumn(
        "is_own", expr("_down = 0 AND _across = 0")
    )
    return exploded.drop("_down", "_across")


def build_adjacency_edges(nodes: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) that connect the ``node`` ids of adjacent cells.

    Two cells are adjacent if and only if they share a corner, so the cells at a corner (at most
    four) are mutually adjacent. Chaining them is enough to preserve connectivity.
    """
    corners = _explode_cell_offsets(nodes, [(0, 0), (0, 1), (1, 0), (1, 1)])
    previous_node = lag("node").over(Window.partitionBy(*CELL_COLUMNS).orderBy("node"))
    return corners.select(previous_node.alias("a"), col("node").alias("b")).filter(
        "a IS NOT NULL"
    )


def _explode_cell_offsets(
    cells: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    stack_args = ", ".join(
        f"{row_offset}, {col_offset}" for row_offset, col_offset in offsets
    )
    exploded = cells.selectExpr(
        "*", f"stack({len(offsets)}, {stack_args}) AS (_down, _across)"
    )
    return exploded.withColumns(
        {"cell_row": expr("cell_row + _down"), "cell_col": expr("cell_col + _across")}
    )
