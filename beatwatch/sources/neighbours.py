"""Normalise extracts from two neighbouring cities with their own schemas, codes and time formats.

Each extract is mapped to the typed raw columns that the city publishes, plus its offence ``code``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, make_dt_interval, when, year

from beatwatch.functions.timestamps import timestamp_ntz_literal
from beatwatch.operators.joins import join_lookup

# The Unix epoch in the southern city's local time (UTC-3, no daylight saving time).
_SOUTH_EPOCH = datetime(1970, 1, 1) - timedelta(hours=3)


def north_incidents(reports: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Return one incident per report. Invalid HHMM times such as 2400 or 1275 give a null date."""
    hhmm = col("occurred_hhmm")
    is_valid = (
        hhmm.between(0, 2359) & (hhmm % 100 < 60) & year("occurred_on").between(1, 9999)
    )
    time_of_day = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    incidents = reports.select(
        col("report_no").alias("id"),
        when(is_valid, col("occurred_on").cast("timestamp_ntz") + time_of_day).alias(
            "date"
        ),
        col("premises").alias("location_description"),
        (col("outcome") == "ARREST").alias("arrest"),
        col("precinct").alias("district"),
        col("neighbourhood").alias("community_area"),
        col("position.lat").alias("latitude"),
        col("position.lon").alias("longitude"),
        *("code", "occurred_on", "occurred_hhmm"),
    )
    return _with_offence_type(incidents, offence_codes, "north")


def south_incidents(cases: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Return one incident per charge, dropping cases without charges.

    This city has no community areas.
    """
    datetime_range = datetime.min, datetime.max
    bounds_ms = (
        (bound - _SOUTH_EPOCH) // timedelta(milliseconds=1) for bound in datetime_range
    )
    local_time = timestamp_ntz_literal(_SOUTH_EPOCH) + expr(
        "occurred_ms * INTERVAL 0.001 SECOND"
    )
    incidents = cases.withColumn("charge", explode("charges")).select(
        col("case_id").alias("id"),
        when(col("occurred_ms").between(*bounds_ms), local_time).alias("date"),
        col("setting").alias("location_description"),
        col("charge.arrested").alias("arrest"),
        col("sector").alias("district"),
        (col("lat_e6") / 1e6).alias("latitude"),
        (col("lon_e6") / 1e6).alias("longitude"),
        *("charge.code", "occurred_ms"),
    )
    return _with_offence_type(incidents, offence_codes, "south")


def _with_offence_type(
    incidents: DataFrame, offence_codes: DataFrame, city: str
) -> DataFrame:
    """Look up ``primary_type`` by offence code.

    The lookup table is maintained by hand and may have conflicting entries, in which case the
    first name in code point order is used.
    """
    by_code = offence_codes.filter(col("city") == city).groupBy("code")
    return join_lookup(
        incidents, by_code.agg(F.min("primary_type").alias("primary_type")), ["code"]
    )
