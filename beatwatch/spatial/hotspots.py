"""Grid-based hotspot detection and evaluation, independent of administrative boundaries."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    sqrt,
    struct,
    when,
)

from beatwatch.functions.columns import to_indicator, null_as_false
from beatwatch.functions.ratios import ratio, to_wide_decimal
from beatwatch.functions.timestamps import day_number
from beatwatch.operators.components import connected_components
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.spatial.grid import (
    CELL_COLUMNS,
    cell_indices,
    filter_valid_coordinates,
    explode_to_neighbours,
    build_adjacency_edges,
)

ZOOM_LEVELS = (50, 200, 1000)
COVERAGE_PERCENTS = (1, 2, 5, 10, 20)

# Critical value for a one-tailed significance level of 0.001.
_Z_SCORE_THRESHOLD = 3.09

_BLOCK_CELLS = 9


def density_grid(
    incidents: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count incidents per occupied cell and zoom level; ``nearby_count`` covers the 3 x 3 block."""
    tiles = (
        struct(lit(level).alias("cells_per_degree"), *cell_indices(level))
        for level in zoom_levels
    )
    tile_keys = ["cells_per_degree", *CELL_COLUMNS]
    counts = (
        filter_valid_coordinates(incidents)
        .select(inline(array(*tiles)), "high_severity_target")
        .groupBy(*tile_keys)
        .agg(
            F.count("*").alias("incidents"),
            F.sum("high_severity_target").alias("severe"),
        )
    )
    return (
        explode_to_neighbours(counts)
        .groupBy(*tile_keys)
        .agg(
            expr("sum(if(is_own, incidents, 0)) AS crime_count"),
            expr("sum(if(is_own, severe, 0)) AS severe_count"),
            F.sum("incidents").alias("nearby_count"),
        )
        .filter(col("crime_count") > 0)
    )


def dense_clusters(
    incidents: DataFrame, cells_per_degree: int = 500, mean_multiplier: int = 2
) -> DataFrame:
    """Cluster adjacent dense cells by connected components, returning one row per dense cell.

    A cell is dense if its count is at least ``mean_multiplier`` times the mean of occupied cells.
    Each cluster is identified by its first cell in row-major order.
    """
    cells = checkpoint_with_stats(
        _cell_counts(incidents, cells_per_degree), total=F.sum("crime_count")
    )
    density_threshold = (
        -(-mean_multiplier * cells.stats["total"] // cells.rows) if cells.rows else 0
    )

    # Node ids are row-major, so a cluster's minimum id is its first cell.
    row_offset = 90 * cells_per_degree
    col_offset = 180 * cells_per_degree
    width = 2 * col_offset + 1
    node_id = expr(f"(cell_row + {row_offset}L) * {width} + cell_col + {col_offset}")
    dense_cells = cells.frame.filter(
        col("crime_count") >= density_threshold
    ).withColumn("node", node_id)

    labelled = dense_cells.join(
        connected_components(build_adjacency_edges(dense_cells)), "node", "left"
    )
    members = checkpoint_with_stats(
        labelled.withColumn("component", coalesce("component", "node"))
    ).frame
    clusters = members.groupBy("component").agg(
        expr(f"int(min(node) div {width} - {row_offset}) AS cluster_row"),
        expr(f"int(min(node) % {width} - {col_offset}) AS cluster_col"),
        F.count("*").alias("cluster_cells"),
        F.sum("crime_count").alias("cluster_crime_count"),
    )
    return join_lookup(members, clusters, ["component"]).drop("node", "component")


def significant_hotspots(
    incidents: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Compute the Getis-Ord Gi* ``z_score`` of each occupied cell's 3 x 3 block.

    The study area is the occupied cells and their neighbours; empty cells count as 0. The score
    measures how far the block's count exceeds that of nine randomly sampled cells, so a single
    high-count address scores lower than a high-count neighbourhood. It is null if the study area
    is a single block.
    """
    count = col("crime_count")
    cells = checkpoint_with_stats(
        _cell_counts(incidents, cells_per_degree),
        total=F.sum(count),
        squares=F.sum(to_wide_decimal(count) * count),
    )
    study_area = checkpoint_with_stats(
        explode_to_neighbours(cells.compact)
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("sum(if(is_own, crime_count, 0)) AS crime_count"),
            F.count("*").cast("int").alias("occupied_nearby"),
            F.sum(count).alias("nearby_count"),
        )
    )
    total, sum_of_squares = (int(stat or 0) for stat in cells.stats.values())
    num_cells = max(study_area.rows, _BLOCK_CELLS)
    cell_variance = (num_cells * sum_of_squares - total**2) / num_cells**2
    block_variance = (
        cell_variance * _BLOCK_CELLS * (num_cells - _BLOCK_CELLS) / (num_cells - 1)
    )
    deviation = col("nearby_count") - _BLOCK_CELLS * total / num_cells
    return (
        study_area.frame.filter(count > 0)
        .withColumn("z_score", ratio(deviation, lit(math.sqrt(block_variance))))
        .withColumn(
            "is_hotspot", coalesce(col("z_score") > _Z_SCORE_THRESHOLD, lit(False))
        )
    )


def trends(incidents: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Classify each occupied cell's share of incidents as ``rising``, ``falling`` or ``steady``.

    ``lateness`` is the mean percentile rank (0 to 1) by date of the cell's incidents among all
    incidents, with same-day ties counting half. ``z_score`` is the rank-sum test of it against 0.5.
    Citywide seasonality and growth cancel out, and an outlier date merely ranks first or last.
    """
    count = col("crime_count")
    grouped = filter_valid_coordinates(incidents).groupBy(
        *cell_indices(cells_per_degree), _day()
    )
    cell_days = checkpoint_with_stats(
        grouped.agg(F.count("*").alias("crime_count")), total=F.sum(count)
    )
    total = cell_days.stats["total"] or 0

    # "lead" is a day's mid-rank, centred and doubled: incidents before it minus incidents after it.
    rank_score = 2 * F.sum(count).over(Window.orderBy("day")) - count - total
    daily_counts = cell_days.compact.groupBy("day").agg(
        F.sum(count).alias("crime_count")
    )
    ranked_days = checkpoint_with_stats(
        daily_counts.withColumn("lead", rank_score),
        squares=F.sum(count * F.pow("lead", 2)),
    )
    rank_lookup = ranked_days.frame.select("day", "lead")
    cells = (
        join_lookup(
            cell_days.compact, rank_lookup, ["day"], size_bytes=ranked_days.size_bytes
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(count).alias("crime_count"),
            F.sum(to_wide_decimal(count) * col("lead")).alias("leads"),
        )
    )

    variance_factor = ratio(
        to_wide_decimal(count) * (total - count), lit(float(total * (total - 1)))
    )
    z_score = ratio(
        "leads", sqrt(variance_factor * (ranked_days.stats["squares"] or 0.0))
    )
    trend = (
        when(z_score > _Z_SCORE_THRESHOLD, "rising")
        .when(z_score < -_Z_SCORE_THRESHOLD, "falling")
        .otherwise("steady")
    )
    mean_percentile = 0.5 + ratio("leads", to_wide_decimal(count) * (2 * total))
    metrics = {"lateness": mean_percentile, "z_score": z_score, "trend": trend}
    return cells.withColumns(metrics).drop("leads")


def hit_rates(
    incidents: DataFrame,
    as_of: date | None = None,
    recent_days: int = 90,
    percents: Sequence[int] = COVERAGE_PERCENTS,
    cells_per_degree: int = 500,
) -> DataFrame:
    """Backtest historical hotspots against incidents in the ``recent_days`` ending on ``as_of``.

    For each percent, the hotspots are that top share of previously occupied cells, ties included.
    ``lift`` is their share of recent incidents divided by their share of cells: the predictive
    accuracy index of Chainey, Tompson and Uhlig (2008). A lift of 1 is no better than random.

    By default the window ends on the first day that reaches 99% of all incidents and is followed by
    a week without any. ``later_count`` counts incidents after the window, such as mistyped years.
    """
    cell_days = checkpoint_with_stats(
        filter_valid_coordinates(incidents)
        .groupBy(*cell_indices(cells_per_degree), _day())
        .count()
    ).compact
    last_day = (
        day_number(lit(as_of))
        if as_of
        else lit(_find_last_data_day(cell_days)).cast("int")
    )
    age_days = last_day - col("day")
    is_recent = age_days.between(0, recent_days - 1)
    period_filters = {
        "earlier": age_days >= recent_days,
        "recent": is_recent,
        "later": age_days < 0,
    }
    cells = cell_days.groupBy(*CELL_COLUMNS).agg(
        *(
            F.sum(col("count") * to_indicator(condition)).alias(name)
            for name, condition in period_filters.items()
        )
    )

    # The histogram stays small: a trillion incidents yield under 1.5 million distinct counts.
    histogram = cells.groupBy("earlier").agg(
        count_if(col("earlier") > 0).alias("cells"),
        *(F.sum(name).alias(name) for name in ("recent", "later")),
    )
    running_window = Window.orderBy(desc("earlier"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.select(
        col("earlier").alias("least_count"),
        F.sum("cells").over(running_window).alias("hotspot_cells"),
        F.sum("recent").over(running_window).alias("hits"),
        (F.sum("cells").over(running_window) - col("cells")).alias("busier_cells"),
        F.sum("cells").over(full_window).alias("all_cells"),
        F.sum("recent").over(full_window).alias("recent_count"),
        F.sum("later").over(full_window).alias("later_count"),
    )
    target_cells_x100 = col("all_cells") * col("percent")
    hit_rate = ratio("hits", "recent_count")
    return (
        cumulative.withColumn("percent", explode(lit(list(percents))))
        .filter(
            (col("busier_cells") * 100 < target_cells_x100)
            & (target_cells_x100 <= col("hotspot_cells") * 100)
        )
        .select(
            "percent",
            "least_count",
            "hotspot_cells",
            "hits",
            "recent_count",
            hit_rate.alias("hit_rate"),
            ratio(hit_rate, ratio("hotspot_cells", "all_cells")).alias("lift"),
            date_from_unix_date(last_day - (recent_days - 1)).alias("window_start"),
            date_from_unix_date(last_day).alias("window_end"),
            "later_count",
        )
    )


def _find_last_data_day(counts: DataFrame) -> int | None:
    day_window = Window.orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reached_p99 = (
        F.sum("count").over(day_window) * 100 >= F.sum("count").over(full_window) * 99
    )
    has_next_within_week = null_as_false(lead("day").over(day_window) - col("day") <= 7)
    daily_counts = counts.groupBy("day").agg(F.sum("count").alias("count"))
    return (
        daily_counts.withColumn("ends", reached_p99 & ~has_next_within_week)
        .filter("ends")
        .agg(F.min("day"))
        .first()[0]
    )


def _day() -> Column:
    return day_number("date_ts").alias("day")


def _cell_counts(incidents: DataFrame, cells_per_degree: int) -> DataFrame:
    grouped = filter_valid_coordinates(incidents).groupBy(
        *cell_indices(cells_per_degree)
    )
    return grouped.agg(F.count("*").alias("crime_count"))
