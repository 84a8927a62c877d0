"""Column expressions for timezone-naive timestamps.

Reports use local times with no time zone. These helpers stay in ``timestamp_ntz`` and avoid
``date_format`` and ``date_trunc``, which convert through the session time zone and would shift
timestamps that fall in a daylight-saving gap.
"""

import functools
import operator
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    octet_length,
    replace,
    rpad,
    substring,
    substring_index,
    unix_date,
    weekday,
    when,
    year,
)

from beatwatch.functions.columns import as_column

_STRICT_FORMAT = "yyyy-MM-ddTHH:mm:ss.SSS"
_LENIENT_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def parse_time(text: Column | str, lenient: bool = False) -> Column:
    """Read text such as ``2024-03-09T21:15:00.000``; anything else, or no real time, is null.

    ``lenient`` also takes a day alone, a space for the ``T``, and a fraction of 0 to 6 digits.
    """
    text = as_column(text)
    is_valid_format = _matches_strict_format(text)
    if lenient:
        is_valid_format |= text.rlike(_LENIENT_PATTERN)
    return when(
        is_valid_format & ~text.startswith("0000"), text.try_cast("timestamp_ntz")
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``parse_time`` expects it, truncated to milliseconds."""
    text = as_column(timestamp).cast("string")
    date_time_part = substring_index(text, ".", 1)
    millis = rpad(substring(text, F.length(date_time_part) + 2, 3), 3, "0")
    return concat(replace(date_time_part, lit(" "), lit("T")), lit("."), millis)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def hour_start(timestamp: Column | str) -> Column:
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def day_number(timestamp: Column | str) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return unix_date(as_column(timestamp).cast("date"))


def day_start(epoch_day: int) -> Column:
    """Return the start of a ``day_number`` as a constant, which allows predicate pushdown."""
    return date_from_unix_date(lit(epoch_day)).cast("timestamp_ntz")


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of wall-clock hours since the Unix epoch."""
    return day_number(timestamp) * 24 + hour(timestamp)


def month_number(timestamp: Column | str) -> Column:
    """Return a sequential index of the calendar month."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a ``month_number``."""
    month_index = as_column(month_index)
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def _matches_strict_format(text: Column) -> Column:
    """Reject the short fields, padding and time zones that a cast would accept.

    The cast itself validates the remaining digits and the date. Checking six bytes is almost free,
    whereas a regular expression costs as much as the scan and the parse combined.
    """

    def byte_at(index: int) -> Column:
        return substring(text.cast("binary"), index + 1, 1)

    length = len(_STRICT_FORMAT)
    separator_checks = (
        byte_at(_STRICT_FORMAT.index(sep)) == sep.encode() for sep in "-T."
    )
    millis_checks = (
        byte_at(i).between(b"0", b"9") for i in range(_STRICT_FORMAT.index("S"), length)
    )
    return functools.reduce(
        operator.and_, (*separator_checks, *millis_checks), octet_length(text) == length
    )
