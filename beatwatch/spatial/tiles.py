"""Neighbour search over cell-days (one row per offence type, cell and day) without a self-join.

Space and time are partitioned into tiles. Each tile holds the rows it owns plus a halo of their
neighbours, so it can be processed independently. Its size is bounded by the tile dimensions
regardless of incident volume, and only boundary rows are replicated in the shuffle.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
)
from pyspark.sql.types import StructType

from beatwatch import schemas
from beatwatch.operators.batches import Batches, iter_chunks
from beatwatch.session import skew_threshold

CELL_DAY_SCHEMA = schemas.struct(
    primary_type=schemas.TEXT,
    cell_row=schemas.INT,
    cell_col=schemas.INT,
    day=schemas.INT,
)

# The extent of a tile along each axis.
_TILE_DIMENSIONS = {"cell_row": 32, "cell_col": 32, "day": 256}


class TileNeighbourhood(NamedTuple):
    """A chunk of complete tiles within a task, with neighbour index ranges.

    Attributes:
        spots: Cell-day rows sorted by tile, cell and day. Each has a globally unique ``row_id``,
            and ``is_shared`` is true if the same cell-day also appears in another tile.
        own: Indices of the owned (non-halo) rows.
        first: Start index of the neighbour range in each cell of each owned row's 3 x 3 block.
        end: Exclusive end index of each of those ranges.
    """

    spots: pa.Table
    own: np.ndarray
    first: np.ndarray
    end: np.ndarray


TileFunction = Callable[[TileNeighbourhood], pa.Table]


def map_tiles(
    cell_days: DataFrame, days_back: range, work: TileFunction, schema: StructType
) -> DataFrame:
    """Apply ``work`` to all tiles and select the columns of ``schema`` from its output.

    A row's neighbours have the same offence type, lie in the same or an adjacent cell, and
    precede it by a number of days in ``days_back``.
    """
    chunk_size = skew_threshold(cell_days.sparkSession)
    process_partition = functools.partial(
        _process_tile_batches, work, schema.names, days_back, chunk_size
    )
    return (
        _replicate_to_tiles(cell_days, days_back)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("row_id", monotonically_increasing_id())
        .mapInArrow(process_partition, schema)
    )


def _replicate_to_tiles(cell_days: DataFrame, days_back: range) -> DataFrame:
    """Replicate each row to every tile that needs it. The hash only co-locates a tile's rows."""
    halo_offsets = {
        "cell_row": (-1, 1),
        "cell_col": (-1, 1),
        "day": (0, days_back.stop - 1),
    }
    tiled = cell_days.withColumn("is_shared", lit(False))
    for axis, size in _TILE_DIMENSIONS.items():
        min_tile, max_tile = (
            floor((col(axis) + offset) / size).cast("int")
            for offset in halo_offsets[axis]
        )
        tiled = tiled.withColumn("is_shared", col("is_shared") | (min_tile < max_tile))
        tiled = tiled.withColumn(f"tile_{axis}", explode(sequence(min_tile, max_tile)))
    return tiled.withColumn(
        "tile", F.hash("primary_type", *(f"tile_{axis}" for axis in _TILE_DIMENSIONS))
    )


def _process_tile_batches(
    work: TileFunction,
    columns: list[str],
    days_back: range,
    rows: int,
    batches: Batches,
) -> Batches:
    for chunk in iter_chunks(batches, rows, sorted_by="tile"):
        yield from work(_build_neighbourhood(chunk, days_back)).select(
            columns
        ).to_batches()


def _build_neighbourhood(cell_days: pa.Table, days_back: range) -> TileNeighbourhood:
    """Binary search for neighbours on a linear key with a constant stride per cell and day."""
    tile_sizes = np.array([[size] for size in _TILE_DIMENSIONS.values()])
    tile_coords = np.stack(
        [cell_days[f"tile_{axis}"].to_numpy() for axis in _TILE_DIMENSIONS]
    )
    local_coords = (
        np.stack([cell_days[axis].to_numpy() for axis in _TILE_DIMENSIONS])
        - tile_coords * tile_sizes
    )

    padded_width = _TILE_DIMENSIONS["cell_col"] + 2
    padded_days = _TILE_DIMENSIONS["day"] + days_back.stop
    local_keys = (
        local_coords[0] * padded_width + local_coords[1]
    ) * padded_days + local_coords[2]
    offence_codes = (
        cell_days["primary_type"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort([local_keys, *tile_coords, offence_codes])
    is_tile_start = np.diff(
        np.vstack([tile_coords, offence_codes])[:, order], prepend=0
    ).any(axis=0)
    sorted_keys = (
        np.cumsum(is_tile_start)
        * (_TILE_DIMENSIONS["cell_row"] + 2)
        * padded_width
        * padded_days
        + local_keys[order]
    )

    owned_indices = np.flatnonzero(
        ((local_coords >= 0) & (local_coords < tile_sizes)).all(axis=0)[order]
    )
    key_offsets = [
        [(row_offset * padded_width + col_offset) * padded_days]
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    ]
    neighbour_keys = sorted_keys[owned_indices] + key_offsets
    starts = np.searchsorted(sorted_keys, neighbour_keys - days_back.stop, side="right")
    ends = np.searchsorted(sorted_keys, neighbour_keys - days_back.start, side="right")
    return TileNeighbourhood(cell_days.take(order), owned_indices, starts, ends)
