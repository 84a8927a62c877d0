"""Running totals and top-N rows for groups that are too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from beatwatch.operators.materialize import checkpoint_with_stats

# Number of salt buckets per group for the partial top-N that precedes the final ranking.
_TOP_N_SALT_BUCKETS = 1024


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total``.

    Each group is split into contiguous slices that are summed in parallel; only one subtotal per
    slice is shuffled to a single task. Keys must not be null. Ties in ``order_by`` are ordered
    arbitrarily, so aggregate tied rows first if they must not count each other.

    Args:
        slice_by: A bucketing expression that is non-decreasing in ``order_by``, such as the hour
            of a timestamp. If omitted, rows are range-partitioned into equal-sized slices, which
            costs a shuffle but works for any distribution.
    """
    if slice_by is None:
        partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = checkpoint_with_stats(
            partitioned.withColumn("_slice", spark_partition_id())
        ).frame
    else:
        sliced = df.withColumn("_slice", slice_by)

    slice_key = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = sliced.groupBy(*slice_key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        *slice_key,
        *(
            _sum_preceding(name, group_window).alias(f"{name}_before")
            for name in value_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    totals = {
        f"{name}_before": col(f"{name}_before") + _sum_preceding(name, slice_window)
        for name in value_cols
    }
    return sliced.join(offsets, slice_key).withColumns(totals).drop("_slice")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``position``.

    For ``n`` up to 1,000, Spark already limits each input partition to ``n`` rows per group
    before the shuffle. A salted first pass keeps those rows from all landing in one task when
    there are hundreds of thousands of partitions.
    """

    def take_top_n(candidates: DataFrame, *group_cols: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return candidates.withColumn("position", position).filter(col("position") <= n)

    salted = df.withColumn("_heat", spark_partition_id() % _TOP_N_SALT_BUCKETS)
    return take_top_n(take_top_n(salted, *keys, "_heat").drop("_heat"), *keys)


def _sum_preceding(name: str, window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(name).over(running_window) - col(name)
