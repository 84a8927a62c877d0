"""General-purpose column expression helpers."""

import functools
import sys
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

Built = TypeVar("Built")


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinity, null for null. Uses a range check for Parquet pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return null_as_false(condition).cast("int")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how often it is referenced downstream.

    Spark inlines a projected expression into every filter that uses it, but does not inline
    generator output, so exploding a single-element array avoids repeating an expensive parse. It
    also splits the generated method, which the JVM only JIT-compiles up to 8 KB. Can be used at
    most once per ``select``.
    """
    return explode(array(expr))


def reused(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, since a large expression takes hundreds of JVM calls to build.

    Expressions are JVM objects, so cache entries are scoped to the SparkContext.
    """

    @functools.lru_cache(maxsize=64)
    def cached_build(sc: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @functools.wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
