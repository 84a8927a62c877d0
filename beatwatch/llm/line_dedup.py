"""Cross-document line deduplication with an incrementally built index.

The index is an LSM-style stack of sorted runs, each a bucketed Parquet table of line hashes. Each
batch is anti-joined against the runs with a sort-merge join, without shuffling or rewriting them,
and the entries that can still affect the result become a new run. When a level has ``fan_in`` runs,
they are compacted into one run at the next level, so an entry is rewritten only a logarithmic
number of times.
"""

import dataclasses
import functools
import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    percentile_approx,
    size,
    split,
)

from beatwatch.llm import frames
from beatwatch.llm import words as W
from beatwatch.operators.joins import join_lookup
from beatwatch.session import new_scratch_dir
from beatwatch.sources import files

_INDEX_ENTRY_SCHEMA = "line binary, documents bigint, owner bigint"


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased.

    Attributes:
        min_chars: Keys with fewer code points are never dropped.
        min_documents: A key in at least this many documents is kept only in the one with the
            largest id.
        fan_in: The number of runs at one level that triggers compaction.
    """

    min_chars: int = 20
    min_documents: int = 3
    fan_in: int = 4

    def __post_init__(self):
        if self.fan_in < 2 or self.min_documents < 1:
            raise ValueError(
                "It takes two runs to merge, and a document to hold a line"
            )


class LineIndex:
    """Index of each line's largest document id and whether the line reaches ``min_documents``.

    Every update commits by writing a new manifest, so an interruption leaves the previous state
    intact, and re-adding a batch with the same name is a no-op. Cleanup of compacted runs is left
    to the storage retention policy. Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: LineSettings = LineSettings()
    ):
        """Open an existing index, or create one with a bucket per shuffle partition."""
        self._spark = spark
        self._path = files.qualify_path(spark, path)
        self._settings = settings
        self._manifests = f"{self._path}/_manifests"
        self._state = json.loads(
            files.read_latest_version(spark, self._manifests) or "{}"
        ) or {
            "settings": dataclasses.asdict(settings),
            "buckets": frames.get_shuffle_partitions(spark),
            "batches": [],
            "runs": [],
        }
        if self._state["settings"] != dataclasses.asdict(settings):
            raise ValueError(f"{path} was built with {self._state['settings']}")

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return [run["level"] for run in self._state["runs"]]

    def add(self, batch_name: str, docs: DataFrame) -> None:
        """Index a batch of documents. Batches may arrive in any order but must not share ids."""
        if batch_name in self._state["batches"]:
            return
        occurrences = self._lines(docs.select(frames.doc_id(), "text")).select(
            "line", "doc_id"
        )
        new_entries = (
            occurrences.distinct()
            .groupBy("line")
            .agg(count("*").alias("documents"), F.max("doc_id").alias("owner"))
        )
        for run in self._state["runs"]:
            frequent_lines = (
                self._frequent(self._open(run))
                .toDF("known", "known_owner")
                .hint("merge")
            )
            is_redundant = expr(
                "line = known AND greatest(owner, known_owner) <=> known_owner"
            )
            new_entries = new_entries.join(frequent_lines, is_redundant, "anti")
        runs = [*self._state["runs"], self._write(new_entries, level=0)]
        fan_in = self._settings.fan_in
        while len(runs) >= fan_in and runs[-fan_in]["level"] == runs[-1]["level"]:
            runs[-fan_in:] = [
                self._write(self._merge(runs[-fan_in:]), runs[-1]["level"] + 1)
            ]
        state = self._state | {
            "runs": runs,
            "batches": [*self._state["batches"], batch_name],
        }
        files.write_version(self._spark, self._manifests, json.dumps(state))
        self._state = state

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Drop frequent lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

        Texts of any length are split on line feeds, and the remaining lines are rejoined with them.
        Null or empty text counts as one empty line and is left unchanged. Rows that share an id
        count as one document, and each is cleaned. Null is treated as the smallest id.
        """
        doc_key = frames.digest(col("doc_id"))
        lines = self._lines(docs.select(doc_key, frames.doc_id(), "text"))
        frequent_lines = self._frequent(self._merge(self._state["runs"]))
        positions_to_drop = (
            join_lookup(
                frames.store(lines, "line-hashes"), frequent_lines, ["line"], "inner"
            )
            .filter("NOT doc_id <=> owner")
            .groupBy("digest")
            .agg(collect_set("position").alias("doomed"))
        )
        nested_docs = frames.nest_columns(
            docs, doc_key, split(frames.text_or_empty(), "\n").alias("lines")
        )
        retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), doomed), at -> lines[at])"
        return frames.unnest_columns(
            join_lookup(nested_docs, positions_to_drop, ["digest"]),
            text=expr(
                f"if(doomed IS NULL, row.text, array_join({retained_lines_sql}, '\\n'))"
            ),
            n_lines=size("lines").cast("long"),
            n_dropped=coalesce(array_size("doomed"), lit(0)).cast("long"),
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        hash_lines = functools.partial(_hash_lines, self._settings.min_chars)
        return frames.scan_texts(docs, hash_lines, "position int, line binary")

    def _frequent(self, entries: DataFrame) -> DataFrame:
        is_frequent = col("documents") >= self._settings.min_documents
        return entries.filter(is_frequent).select("line", "owner")

    def _merge(self, runs: list[dict]) -> DataFrame:
        """Merge runs bucket by bucket, without a shuffle."""

        def aggregate_by_line(entries: DataFrame) -> DataFrame:
            aggregations = F.sum("documents").alias("documents"), F.max("owner").alias(
                "owner"
            )
            return entries.groupBy("line").agg(*aggregations)

        if not runs:
            return self._spark.createDataFrame([], _INDEX_ENTRY_SCHEMA)
        # Aggregate each run first: Spark 4.1 plans a union of plain bucketed scans as bucketed,
        # but does not execute it that way.
        return aggregate_by_line(
            functools.reduce(
                DataFrame.union, (aggregate_by_line(self._open(run)) for run in runs)
            )
        )

    def _write(self, entries: DataFrame, level: int) -> dict:
        folder = f"level-{level}-{uuid.uuid4().hex}"
        num_buckets = self._state["buckets"]
        writer = (
            entries.repartition(num_buckets, "line")
            .write.bucketBy(num_buckets, "line")
            .sortBy("line")
        )
        with self._passing_table() as table:
            writer.saveAsTable(table, "parquet", path=f"{self._path}/{folder}")
        return {"level": level, "folder": folder}

    def _open(self, run: dict) -> DataFrame:
        location = f"{self._path}/{run['folder']}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_INDEX_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line) "
                f"SORTED BY (line) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping the external table keeps
        its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def remove_repeated_lines(
    docs: DataFrame, settings: LineSettings = LineSettings(), batches: int = 4
) -> DataFrame:
    """Index a corpus in the shared scratch directory, then apply ``LineIndex.remove_repeats``.

    Batches are id ranges processed in descending order, so a frequent line is resolved early and
    stored once. The batch count affects performance, not the result. Empty input produces empty
    output.
    """
    index = LineIndex(
        docs.sparkSession, new_scratch_dir(docs.sparkSession, "line-index"), settings
    )
    probabilities = [i / batches for i in range(batches)]
    quantiles = (
        docs.agg(percentile_approx(frames.doc_id(), probabilities)).first()[0] or []
    )
    boundaries = [None, *sorted(set(quantiles[1:]), reverse=True), None]
    for upper, lower in itertools.pairwise(boundaries):
        batch = docs if lower is None else docs.filter(col("doc_id") > lower)
        if upper is not None:
            batch = batch.filter((col("doc_id") <= upper) | isnull("doc_id"))
        index.add(f"ids above {lower}", batch)
    return index.remove_repeats(docs)


def _hash_lines(min_chars: int, texts: pa.Array) -> frames.ScanResult:
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), W.WHITESPACE))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    hashes = map(
        xxhash.xxh3_128_digest,
        keys.take(eligible_indices).cast(pa.binary()).to_pylist(),
    )
    columns = {
        "position": W.positions_in_group(line_counts)[eligible_indices],
        "line": pa.array(hashes, pa.binary()),
    }
    return W.group_indices(line_counts)[eligible_indices], columns
