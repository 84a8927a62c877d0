"""Cleaning: keep reports with a valid date, offence type and location, and add derived columns."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    dayofweek,
    hour,
    month,
    when,
    year,
)

from beatwatch import schemas
from beatwatch.functions.columns import (
    to_indicator,
    null_as_false,
    is_finite,
    evaluate_once,
    reused,
)
from beatwatch.functions.risk import severity_tier, time_bucket
from beatwatch.functions.timestamps import iso_weekday, parse_time
from beatwatch.rules import DEFAULT_RULES, RiskRules

_FLAG_COLUMNS = ("arrest", "domestic")
_REQUIRED_COLUMNS = ("date", "primary_type", *_FLAG_COLUMNS, "latitude", "longitude")


def clean(
    raw_df: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    *,
    lenient_dates: bool = False,
    sunday_first: bool = False,
) -> DataFrame:
    """Return the valid rows, unchanged, with the ``schemas.DERIVED`` columns appended.

    A row is valid if it has a parseable date, an offence type and finite coordinates. The date
    and the two flags may be strings or typed. Nothing is trimmed, case-folded or deduplicated, and
    malformed values never raise an error. Also supports streaming DataFrames.

    Args:
        lenient_dates: Also accept the lenient date formats of ``parse_time``.
        sunday_first: Number weekdays from Sunday = 1 instead of Monday = 1.
    """
    valid_df = _with_timestamp(raw_df, lenient_dates).filter(_is_valid())
    typed_flags = tuple(
        name
        for name in _FLAG_COLUMNS
        if raw_df.schema[name].dataType == schemas.BOOLEAN
    )
    return valid_df.withColumns(_derived_columns(rules, sunday_first, typed_flags))


def get_rejected_rows(raw_df: DataFrame, *, lenient_dates: bool = False) -> DataFrame:
    """Return the rows that ``clean`` drops, with all failed checks comma-separated in ``reasons``."""
    reasons = (
        when(~null_as_false(check), reason)
        for reason, check in validity_checks().items()
    )
    invalid_df = _with_timestamp(raw_df, lenient_dates).filter(
        ~null_as_false(_is_valid())
    )
    return invalid_df.withColumn("reasons", concat_ws(",", *reasons)).drop("date_ts")


def validity_checks() -> dict[str, Column]:
    """Return the conditions that a valid row must satisfy, keyed by rejection reason."""
    date = col("date")
    return {
        "date_missing": date.isNotNull(),
        "date_unreadable": date.isNull() | col("date_ts").isNotNull(),
        "type_missing": col("primary_type").isNotNull(),
        "latitude_missing": is_finite("latitude"),
        "longitude_missing": is_finite("longitude"),
    }


def _with_timestamp(raw_df: DataFrame, lenient: bool) -> DataFrame:
    schemas.require_columns(raw_df, _REQUIRED_COLUMNS, "The raw extract")
    if raw_df.schema["date"].dataType == schemas.TEXT:
        return raw_df.withColumn("date_ts", _parsed_date(lenient))
    return raw_df.withColumn("date_ts", col("date").cast("timestamp_ntz"))


@reused
def _parsed_date(lenient: bool) -> Column:
    return evaluate_once(parse_time("date", lenient))


@reused
def _is_valid() -> Column:
    return functools.reduce(operator.and_, validity_checks().values())


@reused
def _derived_columns(
    rules: RiskRules, sunday_first: bool, typed_flags: tuple[str, ...]
) -> dict[str, Column]:
    def parse_flag(name: str) -> Column:
        return to_indicator(
            col(name) if name in typed_flags else col(name).isin(*rules.true_words)
        )

    timestamp = col("date_ts")
    return {
        "crime_year": year(timestamp),
        "crime_month": month(timestamp),
        "crime_day": dayofmonth(timestamp),
        "crime_hour": hour(timestamp),
        "crime_dayofweek": (
            dayofweek(timestamp) if sunday_first else iso_weekday(timestamp)
        ),
        "time_bucket": time_bucket(hour(timestamp), rules),
        "arrest_flag": parse_flag("arrest"),
        "domestic_flag": parse_flag("domestic"),
        "severity_score": severity_tier("primary_type", rules),
    }
