"""Time series reports on incidents.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date
range rather than the number of incidents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    sqrt,
)

from beatwatch.functions.ratios import ratio, to_wide_decimal
from beatwatch.functions.risk import risk_score
from beatwatch.functions.timestamps import day_number, month_number, month_start
from beatwatch.operators.history import with_prior_counts
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.operators.totals import measures, aggregate_risk_totals
from beatwatch.rules import DEFAULT_RULES, RiskRules

# Maps each place column to the output column that counts prior incidents in the same place.
_PRIOR_COLUMNS = {
    "district": "district_prior_count",
    "community_area": "community_prior_count",
}


def monthly_risk_trend(
    incidents: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return volume and mean risk per district and month, with MoM and YoY volume changes."""
    dated_df = incidents.withColumn("month", month_number("date_ts"))
    monthly_df = aggregate_risk_totals(dated_df, "district", "month", rules=rules)
    checkpoint = checkpoint_with_stats(
        monthly_df.select("district", "month", "crime_count", "risk_points"),
        first=F.min("month"),
        last=F.max("month"),
    )
    district_totals_df = checkpoint.compact.filter(col("district").isNotNull())
    months = sequence(
        lit(checkpoint.stats["first"] or 0), lit(checkpoint.stats["last"] or 0)
    )
    month_spine_df = (
        district_totals_df.select("district")
        .distinct()
        .withColumn("month", explode(months))
    )

    district_window = Window.partitionBy("district").orderBy("month")
    count = col("crime_count")
    return (
        month_spine_df.join(district_totals_df, ["district", "month"], "left")
        .fillna(0, ["crime_count"])
        .select(
            "district",
            month_start("month").alias("month_start"),
            count,
            *measures("avg_risk_score"),
            (count - lag(count, 1).over(district_window)).alias("change_on_month"),
            (count - lag(count, 12).over(district_window)).alias("change_on_year"),
        )
    )


def daily_counts(incidents: DataFrame) -> CheckpointedFrame:
    """Checkpoint ``crime_count`` per district and ``day`` number, with ``first``/``last`` stats."""
    counts_df = incidents.groupBy("district", day_number("date_ts").alias("day")).agg(
        F.count("*").alias("crime_count")
    )
    return checkpoint_with_stats(
        counts_df,
        first=coalesce(F.min("day"), lit(0)),
        last=coalesce(F.max("day"), lit(0)),
    )


def daily_count_anomalies(
    incidents: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Flag daily counts more than ``z_threshold`` standard deviations above the trailing mean.

    Days without incidents count as 0 in the baseline. The standard deviation is floored at 1, so
    a second incident in a low-volume district is not flagged as an anomaly.
    """
    daily = daily_counts(incidents)
    baseline_window = (
        Window.partitionBy("district").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    count = to_wide_decimal("crime_count")
    rolling_sums_df = daily.compact.filter(col("district").isNotNull()).withColumns(
        {
            "total": coalesce(F.sum("crime_count").over(baseline_window), lit(0)),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )

    # Scale both sides by baseline_days and square them so the comparison uses exact integers.
    total = to_wide_decimal("total")
    scaled_variance = greatest(
        col("squares") * baseline_days - total * total, lit(baseline_days**2)
    )
    scaled_excess = count * baseline_days - total
    return rolling_sums_df.filter(
        col("day") >= daily.stats["first"] + baseline_days
    ).select(
        "district",
        date_from_unix_date("day").alias("crime_date"),
        "crime_count",
        ratio("total", lit(baseline_days)).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_spread"),
        (
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
        ).alias("is_anomaly"),
    )


def point_in_time_risk(
    incidents: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Score each incident using frequencies from strictly earlier incidents only.

    This avoids look-ahead bias, so the score is suitable for training and backtesting.
    """
    projected_df = incidents.select(
        "id", "date_ts", "severity_score", "high_risk_time", *_PRIOR_COLUMNS
    )
    prior_counts_df = with_prior_counts(projected_df, "date_ts", _PRIOR_COLUMNS)
    prior_count_cols = list(_PRIOR_COLUMNS.values())
    score = risk_score(sum(map(col, prior_count_cols)), rules)
    return prior_counts_df.select(
        "id", "date_ts", *prior_count_cols, score.alias("risk_score")
    )
