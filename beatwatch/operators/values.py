"""Compute value counts for multiple columns in one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.types import DataType, FractionalType, IntegralType

_VALUE_COLUMN_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def value_counts(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per ``column_name`` and value, including null, with the given aggregates.

    The value is stored in ``whole``, ``real`` or ``text``, depending on its type, and the other
    two are null; ``is_null`` flags null values. Typed columns keep 64-bit ids exact and avoid
    casting every number to a string.
    """
    stack_args = []
    for index, name in enumerate(columns):
        target_col = _slot(df.schema[name].dataType)
        casts = (
            f"cast({f'`{name}`' if value_col == target_col else 'NULL'} AS {sql_type})"
            for value_col, sql_type in _VALUE_COLUMN_TYPES.items()
        )
        stack_args.append(f"{index}, {', '.join(casts)}")
    stack_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (_column, {', '.join(_VALUE_COLUMN_TYPES)})"
    counts = (
        df.selectExpr("*", stack_expr)
        .groupBy("_column", *_VALUE_COLUMN_TYPES)
        .agg(*aggregates)
    )
    labels = {
        "column_name": lit(list(columns))[col("_column")],
        "is_null": expr("whole IS NULL AND real IS NULL AND text IS NULL"),
    }
    return counts.withColumns(labels).drop("_column")


def reindex_by_names(
    df: DataFrame, label_col: str, names: Sequence[str], **fill_values: object
) -> DataFrame:
    """Reindex to one row per name, in the given order, even if the input is empty."""
    exploded_names = posexplode(lit(list(names))).alias("_place", label_col)
    index_df = df.sparkSession.range(1, numPartitions=1).select(exploded_names)
    return (
        index_df.join(df, label_col, "left")
        .fillna(fill_values)
        .orderBy("_place")
        .drop("_place")
    )


def _slot(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, FractionalType) else "text"
