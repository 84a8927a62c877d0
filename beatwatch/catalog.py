"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatwatch.model import queries as model
from beatwatch.plans import queries as plans
from beatwatch.quality import queries as quality
from beatwatch.reports import queries as reports
from beatwatch.spatial import queries as spatial
from beatwatch.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, quality, reports, spatial, model, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring as plain text."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
