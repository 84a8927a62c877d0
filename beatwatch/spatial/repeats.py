"""Near-repeat analysis of same-type offences that are close in space and time.

Both analyses first aggregate incidents to cell-days: one row per offence type, cell and day. This
limits skew, as an address's row count is bounded by the date range rather than its incident count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from beatwatch import schemas
from beatwatch.functions.timestamps import day_number
from beatwatch.operators.components import connected_components, min_connected_indices
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.spatial.grid import cell_indices, filter_valid_coordinates
from beatwatch.spatial.tiles import CELL_DAY_SCHEMA, TileNeighbourhood, map_tiles

# A cell is about 110 metres from north to south.
CELLS_PER_DEGREE = 1000

_NEAR_REPEATS_SCHEMA = schemas.struct(
    CELL_DAY_SCHEMA,
    count=schemas.LONG,
    near_repeat_count=schemas.LONG,
    days_since_last=schemas.INT,
)
_LOCAL_COMPONENTS_SCHEMA = schemas.struct(
    CELL_DAY_SCHEMA,
    count=schemas.LONG,
    first_id=schemas.LONG,
    is_shared=schemas.BOOLEAN,
    is_own=schemas.BOOLEAN,
    piece=schemas.LONG,
)


def near_repeat_counts(
    incidents: DataFrame,
    lookback_days: int = 14,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Count same-type offences in each incident's 3 x 3 cell block over the preceding days."""
    keyed_incidents = _assign_cell_days(incidents, cells_per_degree)
    cell_days = keyed_incidents.groupBy(*CELL_DAY_SCHEMA.names).count()
    repeat_counts = checkpoint_with_stats(
        map_tiles(
            cell_days,
            range(1, lookback_days + 1),
            _count_prior_incidents,
            _NEAR_REPEATS_SCHEMA,
        )
    )
    joined = join_lookup(
        keyed_incidents,
        repeat_counts.frame,
        CELL_DAY_SCHEMA.names,
        size_bytes=repeat_counts.size_bytes,
        key_counts=repeat_counts.frame,
    )
    return joined.selectExpr(
        "id",
        "date_ts",
        "coalesce(near_repeat_count, 0) AS near_repeat_count",
        "days_since_last",
    )


def linked_series(
    incidents: DataFrame,
    max_days_apart: int = 3,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Assign each incident to a series: a connected component of nearby same-type offences.

    The series id is its minimum incident id. An unlinked incident forms a singleton series.
    Components are computed per tile, then merged across tiles where they share a cell-day.
    """
    keyed_incidents = _assign_cell_days(incidents, cells_per_degree)
    cell_days = keyed_incidents.groupBy(*CELL_DAY_SCHEMA.names).agg(
        F.count("*").alias("count"), F.min("id").alias("first_id")
    )
    local_components = checkpoint_with_stats(
        map_tiles(
            cell_days,
            range(max_days_apart + 1),
            _find_local_components,
            _LOCAL_COMPONENTS_SCHEMA,
        )
    ).frame
    owned_rows = local_components.filter("is_own")

    global_components = connected_components(
        _build_overlap_edges(local_components)
    ).withColumnRenamed("node", "piece")
    members = join_lookup(owned_rows, global_components, ["piece"]).withColumn(
        "component", coalesce("component", "piece")
    )
    series = members.groupBy("component").agg(
        F.min("first_id").alias("series_id"),
        F.sum("count").alias("series_size"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    series_lookup = join_lookup(
        members.select(*CELL_DAY_SCHEMA.names, "component"), series, ["component"]
    )
    return join_lookup(
        keyed_incidents,
        series_lookup.drop("component"),
        CELL_DAY_SCHEMA.names,
        key_counts=owned_rows,
    ).selectExpr(
        "id",
        "date_from_unix_date(day) AS crime_date",
        "coalesce(series_id, id) AS series_id",
        "coalesce(series_size, 1) AS series_size",
        "date_from_unix_date(coalesce(first_day, day)) AS series_start",
        "date_from_unix_date(coalesce(last_day, day)) AS series_end",
    )


def _assign_cell_days(incidents: DataFrame, cells_per_degree: int) -> DataFrame:
    cell_day_keys = [
        "primary_type",
        *cell_indices(cells_per_degree),
        day_number("date_ts").alias("day"),
    ]
    return filter_valid_coordinates(incidents).select("id", "date_ts", *cell_day_keys)


def _count_prior_incidents(around: TileNeighbourhood) -> pa.Table:
    """Count prior nearby incidents per cell-day, omitting single-incident rows that have none."""
    cell_days, owned_indices, starts, ends = around
    count = cell_days["count"].to_numpy()
    day = cell_days["day"].to_numpy()
    prefix_sums = np.append(0, np.cumsum(count))
    prior_counts = (prefix_sums[ends] - prefix_sums[starts]).sum(axis=0)
    last_prior_day = day[ends - 1].max(axis=0, where=starts < ends, initial=day.min())
    return (
        cell_days.take(owned_indices)
        .append_column("near_repeat_count", pa.array(prior_counts))
        .append_column(
            "days_since_last",
            pa.array(day[owned_indices] - last_prior_day, mask=prior_counts == 0),
        )
        .filter((prior_counts > 0) | (count[owned_indices] > 1))
    )


def _find_local_components(around: TileNeighbourhood) -> pa.Table:
    """Label each cell-day with its tile-local component id, ``piece``.

    Single incidents that no tile can link are omitted. Neighbours within one cell are already
    connected to each other, so one edge per cell is enough.
    """
    cell_days, owned_indices, starts, ends = around
    has_neighbour = starts < ends
    roots = min_connected_indices(
        len(cell_days),
        np.broadcast_to(owned_indices, starts.shape)[has_neighbour],
        starts[has_neighbour],
    )
    is_own = np.isin(np.arange(len(cell_days)), owned_indices)
    keep_singleton = (cell_days["count"].to_numpy() > 1) | cell_days[
        "is_shared"
    ].to_numpy()
    return (
        cell_days.append_column("is_own", pa.array(is_own))
        .append_column("piece", cell_days["row_id"].take(roots))
        .filter((np.bincount(roots)[roots] > 1) | (is_own & keep_singleton))
    )


def _build_overlap_edges(local_components: DataFrame) -> DataFrame:
    """Build edges between local components that share a cell-day (at most a few per cell-day)."""
    min_component = F.min("piece").over(Window.partitionBy(*CELL_DAY_SCHEMA.names))
    edges = local_components.filter("is_shared").select(
        min_component.alias("a"), col("piece").alias("b")
    )
    return edges.filter("a != b")
