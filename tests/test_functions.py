"""Tests for the column expressions, using Python's datetime and Fraction as the reference."""

import math
import random
import re
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from beatwatch import schemas
from beatwatch.functions import ratios, timestamps
from beatwatch.functions.columns import to_indicator, is_finite
from tests import made_up

STRICT_TIMESTAMP_REGEX = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
LENIENT_TIMESTAMP_REGEX = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?"


def evaluate_expressions(spark, values, data_type, *expressions):
    df = made_up.frame(
        spark, ({"value": value} for value in values), schemas.struct(value=data_type)
    )
    columns = [
        column.to_pylist() for column in df.select(*expressions).toArrow().columns
    ]
    return columns[0] if len(columns) == 1 else list(zip(*columns))


def parse_timestamp_in_python(text, pattern):
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def generate_corrupted_dates():
    """Fuzz valid timestamp strings with up to three random replacements, insertions or deletions."""
    rng = random.Random(3)
    valid_dates = [
        "2024-02-29T23:59:59.999",
        "0001-01-01T00:00:00.000",
        "2023-10-10 10:10:10.010101",
    ]
    replacements = [*"0011223456789--::..TT  ZZ++\t\n٣z", "UTC", "GMT", "+01", ""]
    for _ in range(60_000):
        characters = list(rng.choice(valid_dates))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.choice([0, 1, 1, 1, 3])] = rng.choice(
                replacements
            )
        yield "".join(characters)


@pytest.mark.parametrize("lenient", [False, True])
def test_timestamp_parsing_matches_python_reference(spark, lenient):
    pattern = LENIENT_TIMESTAMP_REGEX if lenient else STRICT_TIMESTAMP_REGEX
    inputs = [
        *made_up.INVALID_DATES,
        *made_up.LENIENT_DATES,
        *generate_corrupted_dates(),
    ]
    parsed = evaluate_expressions(
        spark, inputs, schemas.TEXT, timestamps.parse_time("value", lenient)
    )
    mismatches = [
        text
        for text, time in zip(inputs, parsed)
        if time != parse_timestamp_in_python(text, pattern)
    ]
    assert mismatches == []
    assert sum(time is not None for time in parsed) > 1000


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, configured, zone):
    times = [
        datetime(2024, 3, 10, 2, 30, 5, 999999),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500),
        datetime(1, 1, 1, 0, 0, 0, 120000),
    ]
    with configured({"spark.sql.session.timeZone": zone}):
        results = evaluate_expressions(
            spark,
            times,
            schemas.TIME,
            timestamps.format_time("value"),
            timestamps.hour_start("value"),
            timestamps.day_number("value"),
            timestamps.iso_weekday("value"),
            timestamps.month_start(timestamps.month_number("value")),
        )
    assert results == [
        (
            made_up.format_timestamp(time),
            time.replace(minute=0, second=0, microsecond=0),
            (time.date() - date(1970, 1, 1)).days,
            time.isoweekday(),
            time.date().replace(day=1),
        )
        for time in times
    ]


def test_hour_numbers_are_consecutive_across_midnight(spark):
    times = [
        datetime(1969, 12, 31, 20, 59) + timedelta(hours=offset) for offset in range(8)
    ]
    assert evaluate_expressions(
        spark, times, schemas.TIME, timestamps.hour_number("value")
    ) == [*range(-4, 4)]


@pytest.mark.parametrize("digits", [2, 3, 4])
def test_ratios_round_half_up_without_floating_point_error(spark, digits):
    rng = random.Random(digits)
    pairs = [(1005, 1000), (1, 8), (1, 16), (1, 32), (0, 5), (2**62 + 1, 2**62 - 1)]
    pairs += [
        (rng.randrange(4000), rng.choice([16, 200, 2000, 20000])) for _ in range(2000)
    ]
    data_type = schemas.struct(top=schemas.LONG, bottom=schemas.LONG)
    ratio_expr = ratios.rounded_ratio("value.top", "value.bottom", digits)
    rounded = evaluate_expressions(spark, pairs, data_type, ratio_expr)
    scale = 10**digits
    exact = (Fraction(*pair) * scale for pair in pairs)
    assert rounded == [math.floor(value + Fraction(1, 2)) / scale for value in exact]


def test_ratios_handle_zero_and_null_denominators(spark):
    numerator = lit(1)
    ratio_exprs = [
        ratios.ratio(numerator, "value"),
        ratios.rounded_ratio(numerator, "value", 2),
    ]
    ratio_or_zero_expr = ratios.ratio_or_zero(numerator, "value")
    results = evaluate_expressions(
        spark, [0, None], schemas.LONG, *ratio_exprs, ratio_or_zero_expr
    )
    assert results == [(None, None, 0.0)] * 2


def test_is_finite_rejects_nan_infinity_and_null(spark):
    values = [0.0, -1.7e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expressions(
        spark, values, schemas.DOUBLE, to_indicator(is_finite("value"))
    ) == [1, 1, 0, 0, 0, 0]
