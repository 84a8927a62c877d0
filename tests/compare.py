"""Helpers for comparing results with SQL and brute-force reference implementations."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatwatch import datasets

_RELATIVE_TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in datasets.TABLES:
            path = datasets.get_table_path(data_dir, name)
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    assert_same_rows(_to_rows(actual.toArrow()), _to_rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def pairwise_auc(labeled_scores: Iterable[Sequence]) -> float:
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    labels, scores = map(np.array, zip(*labeled_scores))
    differences = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean(np.sign(differences)) + 1) / 2


def _to_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=_RELATIVE_TOLERANCE, abs_tol=1e-12
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(exact_values), rounded_floats
