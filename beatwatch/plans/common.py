"""Shared job utilities: run reports and summary publishing."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from beatwatch.operators.materialize import run_concurrently
from beatwatch.reports.summaries import Summary, summarise_all
from beatwatch.sources.tables import Shape, read_csv, write_csv


@dataclass(frozen=True)
class Report:
    """The shapes of a job's input and output tables, plus any job-specific details."""

    shapes: dict[str, Shape] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)

    def __or__(self, other: "Report") -> "Report":
        return Report(self.shapes | other.shapes, self.details | other.details)

    def to_dict(self) -> dict[str, Any]:
        shapes = {name: shape._asdict() for name, shape in self.shapes.items()}
        return ({"shapes": shapes} if shapes else {}) | self.details


def publish_summaries(
    df: DataFrame, summaries: Sequence[Summary], output_dir: str
) -> dict[str, Shape]:
    """Compute all summaries in one scan and write each as sorted CSV under its name."""
    writes = {
        name: functools.partial(write_csv, table, f"{output_dir}/{name}")
        for name, table in summarise_all(df, summaries).items()
    }
    return run_concurrently(df.sparkSession, writes)


def read_published(spark: SparkSession, output_dir: str, summary: Summary) -> DataFrame:
    return read_csv(spark, f"{output_dir}/{summary.name}", summary.schema)
