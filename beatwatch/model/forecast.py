"""Forecast daily incidents per district as level x weekday factor x seasonal factor.

The level is an exponentially weighted mean of recent days. Weekday factors are estimated per
district and shrunk toward the citywide factors when data is sparse. The seasonal factor compares
the same weeks in prior years with the level that preceded them. Isolated outliers are capped
before estimation. All computation runs on one row per district and day.

``age`` is the number of days before the first forecast day, so ``age % 7`` identifies the weekday.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    expr,
    floor,
    least,
    lit,
    nth_value,
    pmod,
    sqrt,
)

from beatwatch.reports.trends import daily_counts

# Exponential decay of daily weights in the level, with a half-life of three weeks.
_DAILY_DECAY = 0.5 ** (1 / 21)

# A whole number of weeks, so that weekdays align across years.
_SEASONAL_PERIOD_DAYS = 364
_LOOKBACK_YEARS = 5

# A prior year is used only if it is preceded by at least this many days of history.
_WARMUP_DAYS = 28

# Weight of the citywide prior in a district's weekday factors, as an incident pseudocount.
_CITY_PRIOR = 2000

# Weight of the no-effect prior in citywide weekday and seasonal factors, as an incident pseudocount.
_FLAT_PRIOR = 200


def forecast_district_counts(incidents_df: DataFrame, horizon: int = 28) -> DataFrame:
    """Backtest on the last ``horizon`` days, returning forecasts alongside actual counts.

    ``naive_count`` is a seasonal naive baseline that repeats the last week of history.
    """
    daily = daily_counts(incidents_df)
    origin = daily.stats["last"] - horizon + 1
    history_days = max(origin - daily.stats["first"], 1)
    counts_df = daily.compact.filter(col("district").isNotNull())
    history_df = _cap_outliers(
        counts_df.withColumn("age", origin - col("day")).filter("age >= 1")
    )

    days_per_weekday = [
        len(range(remainder or 7, history_days + 1, 7)) for remainder in range(7)
    ]
    city_totals, seasonal_factor = history_df.agg(
        _sum_by_weekday("usual"), _estimate_seasonal_factor(history_days, horizon)
    ).first()
    city_factors = _estimate_city_weekday_factors(city_totals, days_per_weekday)
    district_stats_df = history_df.groupBy("district").agg(
        _estimate_level(0, history_days).alias("level"),
        (F.sum("usual") / history_days).alias("daily_mean"),
        _sum_by_weekday("usual").alias("weekday_totals"),
        _sum_by_weekday("if(age <= 7, crime_count, 0)").alias("last_week"),
    )

    weekday = pmod(origin - col("day"), lit(7))
    observed = (
        col("weekday_totals")[weekday] + lit(city_factors)[weekday] * _CITY_PRIOR / 7
    )
    expected = col("daily_mean") * lit(days_per_weekday)[weekday] + _CITY_PRIOR / 7
    return (
        district_stats_df.withColumn(
            "day", expr(f"explode(sequence({origin}, {origin + horizon - 1}))")
        )
        .join(counts_df, ["district", "day"], "left")
        .select(
            "district",
            date_from_unix_date("day").alias("crime_date"),
            coalesce("crime_count", lit(0)).alias("actual_count"),
            col("last_week")[weekday].alias("naive_count"),
            (col("level") * observed / expected * seasonal_factor).alias(
                "forecast_count"
            ),
        )
    )


def _cap_outliers(history_df: DataFrame) -> DataFrame:
    """Add ``usual``: the count, capped slightly above the fourth highest in its four-week block.

    This preserves weekly recurring peaks while capping one-off spikes.
    """
    four_week_window = (
        Window.partitionBy("district", floor((col("age") - 1) / 28))
        .orderBy(desc("crime_count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    fourth_highest = nth_value("crime_count", 4)
    min_count = F.min("crime_count")
    typical_peak = coalesce(
        fourth_highest.over(four_week_window), min_count.over(four_week_window)
    )
    return history_df.withColumn(
        "usual", least("crime_count", typical_peak + 3 * sqrt(typical_peak))
    )


def _total(value_expr: str, condition: str) -> Column:
    return expr(f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)")


def _sum_by_weekday(value_expr: str) -> Column:
    return array(*(_total(value_expr, f"age % 7 = {weekday}") for weekday in range(7)))


def _estimate_level(lag_days: int, history_days: int) -> Column:
    """Build an aggregate expression for the level ``lag_days`` days before the forecast origin."""
    weighted_sum = _total(
        f"usual * pow({_DAILY_DECAY}D, age - {lag_days + 1})", f"age > {lag_days}"
    )
    return weighted_sum * (
        (1 - _DAILY_DECAY) / (1 - _DAILY_DECAY ** (history_days - lag_days))
    )


def _estimate_seasonal_factor(history_days: int, horizon: int) -> Column:
    """Build the aggregate ratio of observed to level-based counts over prior years' horizons."""
    observed = expected = lit(float(_FLAT_PRIOR))
    for lag_days in range(
        _SEASONAL_PERIOD_DAYS,
        _SEASONAL_PERIOD_DAYS * _LOOKBACK_YEARS + 1,
        _SEASONAL_PERIOD_DAYS,
    ):
        if horizon <= lag_days <= history_days - _WARMUP_DAYS:
            observed += _total(
                "usual", f"age BETWEEN {lag_days - horizon + 1} AND {lag_days}"
            )
            expected += _estimate_level(lag_days, history_days) * horizon
    return observed / expected


def _estimate_city_weekday_factors(
    totals: list[float], days_per_weekday: list[int]
) -> list[float]:
    """Return each weekday's rate relative to the daily mean, shrunk toward 1 for sparse data."""
    daily_mean = sum(totals) / sum(days_per_weekday)
    prior = _FLAT_PRIOR / 7
    return [
        (total + prior) / (daily_mean * num_days + prior)
        for total, num_days in zip(totals, days_per_weekday)
    ]
