"""Named queries that run the spatial analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch import datasets
from beatwatch.operators.cleaning import clean
from beatwatch.operators.features import with_flags
from beatwatch.sources.tables import row_position
from beatwatch.spatial import addresses, boundaries, centers, hotspots, repeats


def hotspot_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident density per grid cell at each zoom level."""
    return hotspots.density_grid(datasets.incidents(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense grid cells into clusters that may cross area boundaries."""
    return hotspots.dense_clusters(datasets.cleaned(spark, data_dir))


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag grid cells whose neighbourhoods have significantly high incident counts."""
    return hotspots.significant_hotspots(datasets.cleaned(spark, data_dir))


def hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify grid cells whose share of citywide incidents is rising or falling."""
    return hotspots.trends(datasets.cleaned(spark, data_dir))


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of the last 90 days' incidents that occurred in historical hotspots."""
    return hotspots.hit_rates(datasets.cleaned(spark, data_dir))


def hotspot_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's map marker after ten k-means iterations."""
    return centers.hotspot_centers(datasets.cleaned(spark, data_dir))


def locate_incidents_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the area containing each incident's coordinates with its recorded area."""
    areas = datasets.table(spark, data_dir, "community_areas")
    return boundaries.locate_incidents(datasets.cleaned(spark, data_dir), areas)


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nearby offences of the same type in the two weeks before each incident."""
    return repeats.near_repeat_counts(datasets.cleaned(spark, data_dir))


def linked_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to a series of same-type offences close in space and time."""
    return repeats.linked_series(datasets.cleaned(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incident locations per district."""
    return addresses.distinct_locations(datasets.cleaned(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least 0.1% of all incidents."""
    return addresses.frequent_locations(datasets.cleaned(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 weighted points per area for plotting."""
    raw = datasets.table(spark, data_dir, "incidents").withColumn(
        "stored_at", row_position()
    )
    return addresses.sample_points(with_flags(clean(raw)), identity="stored_at")
