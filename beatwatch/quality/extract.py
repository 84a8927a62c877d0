"""Data quality checks for the raw extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    length,
    lit,
    map_from_arrays,
    when,
)

from beatwatch.functions.columns import is_finite, evaluate_once
from beatwatch.functions.timestamps import parse_time
from beatwatch.operators.cleaning import clean
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.values import reindex_by_names, value_counts
from beatwatch.reports.summaries import CURATED
from beatwatch.rules import DEFAULT_RULES, RiskRules


def column_profile(df: DataFrame) -> DataFrame:
    """Profile null counts, exact distinct counts and extremes for every column in one scan.

    NaN and infinity count as null. Numeric columns report min and max; strings report max length.
    """
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    finite_df = df.withColumns(
        {name: when(is_finite(name), col(name)) for name in float_columns}
    )
    numeric_value = coalesce("real", col("whole").cast("double"))
    profile_df = (
        value_counts(finite_df, df.columns, count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("is_null"), col("rows"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )
    return reindex_by_names(
        profile_df,
        "column_name",
        df.columns,
        row_count=0,
        null_count=0,
        distinct_count=0,
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, distinct version count and differing columns.

    Duplicates are detected by id first, so only those rows are compared across all columns.
    """
    duplicate_ids_df = (
        raw_df.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    versions_df = (
        join_lookup(raw_df, duplicate_ids_df, ["id"], "semi")
        .groupBy(*raw_df.columns)
        .count()
    )
    differing_columns = (
        when(_has_multiple_values(name), name)
        for name in sorted(set(raw_df.columns) - {"id"})
    )
    return versions_df.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def reconcile_cleaning(
    raw_df: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the curated summaries' group counts under strict and lenient date parsing.

    Lenient cleaning keeps every row that strict cleaning keeps and parses it identically, so one
    lenient pass that flags the strictly parseable rows yields both counts.
    """
    flagged_df = clean(raw_df, rules, lenient_dates=True).withColumn(
        "is_strict", evaluate_once(parse_time("date").isNotNull())
    )
    group_keys = [summary.key for summary in CURATED]
    counts_df = value_counts(
        flagged_df,
        group_keys,
        count_if("is_strict").alias("strict_count"),
        count("*").alias("lenient_count"),
    )
    table_name_by_key = map_from_arrays(
        lit(group_keys), lit([summary.name for summary in CURATED])
    )
    nullable_keys = [summary.key for summary in CURATED if summary.keeps_null_key]
    return counts_df.filter(
        ~col("is_null") | col("column_name").isin(nullable_keys)
    ).select(
        table_name_by_key[col("column_name")].alias("table_name"),
        coalesce("text", col("whole").cast("string")).alias("group_value"),
        "strict_count",
        "lenient_count",
        (col("strict_count") == col("lenient_count")).alias("agrees"),
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that tests for multiple distinct values, counting null as a value."""
    return expr(
        f"min(`{name}`) != max(`{name}`) OR count(`{name}`) NOT IN (0, count(1))"
    )
