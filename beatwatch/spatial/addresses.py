"""Location-level analysis: distinct counts, heavy hitters and stratified samples for mapping."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    col,
    grouping,
    least,
    lit,
    lpad,
    pmod,
    struct,
    when,
    xxhash64,
)

from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.operators.ordering import top_n_per_group
from beatwatch.spatial.grid import LOCATION_COLUMNS

# Multiplier on the bucket count that keeps typical buckets well below the frequency threshold.
_BUCKETS_PER_SHARE = 16


def distinct_locations(incidents: DataFrame, standard_error: float = 0.01) -> DataFrame:
    """Estimate the number of distinct locations per district, for each year and for ``all``.

    HyperLogLog++ uses 13 KB per group in each task. Its estimate depends only on the set of
    locations, not on row order or duplicates.
    """
    period = when(grouping("crime_year") == 1, "all").otherwise(
        lpad(col("crime_year").cast("string"), 4, "0")
    )
    return (
        incidents.filter(col("district").isNotNull())
        .withColumn("location", xxhash64(*LOCATION_COLUMNS))
        .groupingSets(
            [["district", "crime_year"], ["district"]], "district", "crime_year"
        )
        .agg(
            period.alias("period"),
            F.count("*").alias("crime_count"),
            approx_count_distinct("location", standard_error).alias("location_count"),
        )
        .drop("crime_year")
    )


def frequent_locations(
    incidents: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the locations that account for at least ``min_share`` of all incidents.

    The first pass counts incidents in a fixed number of hash buckets. Only buckets that reach the
    threshold can contain a heavy hitter, and there are at most ``1 / min_share`` of them. The
    second pass counts locations in those buckets only, so the long tail is never shuffled and the
    counts are exact.
    """
    num_buckets = math.ceil(_BUCKETS_PER_SHARE / min_share)
    bucket = pmod(xxhash64(*LOCATION_COLUMNS), lit(num_buckets))
    points = incidents.select(*LOCATION_COLUMNS, bucket.alias("bucket"))
    bucket_counts = checkpoint_with_stats(
        points.groupBy("bucket").count(), total=F.sum("count")
    )
    total = bucket_counts.stats["total"] or 0
    min_count = math.ceil(total * min_share)

    candidates_df = bucket_counts.frame.filter(col("count") >= min_count).select(
        "bucket"
    )
    return (
        join_lookup(
            points,
            candidates_df,
            ["bucket"],
            "semi",
            size_bytes=bucket_counts.size_bytes,
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("estimated_count"))
        .filter(col("estimated_count") >= min_count)
        .withColumn("total_rows", lit(total).cast("long"))
    )


def sample_points(
    incidents: DataFrame, identity: str, per_area: int = 200, seed: int = 42
) -> DataFrame:
    """Sample incidents, stratified by area. ``weight`` is how many incidents a point represents.

    Args:
        identity: A column that uniquely identifies each row, including exact duplicates. Rows are
            ranked by its hash, so sampling is deterministic and only each task's candidates are
            shuffled.
    """
    area = "community_area"
    points = incidents.select(
        area,
        "id",
        *LOCATION_COLUMNS,
        (col("high_severity_target") == 1).alias("is_severe"),
        xxhash64(lit(seed), identity).alias("draw"),
    )
    sampled = top_n_per_group(points, [area], [asc("draw"), asc("id")], per_area)

    # Wrap the area in a struct to make the join null-safe.
    join_key = struct(area).alias("group")
    count = F.count("*")
    weights = incidents.groupBy(area).agg(
        (count / least(count, lit(per_area))).alias("weight")
    )
    weighted = join_lookup(
        sampled.select("*", join_key), weights.select(join_key, "weight"), ["group"]
    )
    return weighted.select(
        area, "position", "id", *LOCATION_COLUMNS, "is_severe", "weight"
    )
