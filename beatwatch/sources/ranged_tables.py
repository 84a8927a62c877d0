"""Range-partitioned Parquet tables with batch appends and per-range reads and compaction.

A batch adds one segment to each range that it touches, so a query on a few keys reads only a few
directories, regardless of history length. A manifest lists the active segments. It is written
after them and committed with a marker, so an interrupted write leaves the previous snapshot
readable. As with other batch tables, there is a single writer, and superseded directories are
left in place.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from beatwatch import schemas
from beatwatch.session import rows_per_task
from beatwatch.sources import files
from beatwatch.sources.tables import create_small_frame

RANGE_COLUMN = "key_range"

# Compaction threshold: the number of segments that a range accumulates before they are merged.
FOLD_AFTER = 8

# Id ranges beyond this limit wrap around and share partitions, which bounds the manifest size.
_MAX_ID_RANGES = 2**20

_ID_QUARTILES_SQL = "percentile_approx(id, array(0.25, 0.75), 100)"

# Merges the base (first) and delta (later) segments of a set of ranges into their current rows.
Resolver = Callable[[DataFrame, DataFrame], DataFrame]


class RangePartitionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, resolve: Resolver
    ):
        """``resolve`` must return a base segment unchanged when there are no delta segments."""
        self._spark = spark
        self._path = path
        self._schema = schema
        self._resolve = resolve

    def last_batch(self) -> int | None:
        return self._listing()["batch"]

    def has(self, batch: int) -> bool:
        last = self.last_batch()
        return last is not None and batch <= last

    def append(self, batch: int, df: DataFrame, key_range: Column) -> None:
        """Append a batch partitioned by ``key_range``, unless it is already committed."""
        if not self.has(batch):
            self._write(
                f"batch-{batch:08d}", df, key_range, self._listing() | {"batch": batch}
            )

    def fold(self, key_range: Column, min_segments: int = 2) -> int:
        """Compact ranges with at least ``min_segments`` segments; return the number compacted."""
        manifest = self._listing()
        eligible = {
            key: dirs
            for key, dirs in manifest["ranges"].items()
            if len(dirs) >= min_segments
        }
        if eligible:
            unchanged = {
                key: dirs
                for key, dirs in manifest["ranges"].items()
                if key not in eligible
            }
            folder = f"fold-{manifest['version']:08d}"
            self._write(
                folder,
                self._resolved(eligible),
                key_range,
                manifest | {"ranges": unchanged},
            )
        return len(eligible)

    def added_by(self, batch: int) -> DataFrame:
        return self._read([f"{self._path}/batch-{batch:08d}"])

    def segments(self, ranges: Iterable[int]) -> DataFrame:
        """Read all segments of the given ranges without merging them."""
        segments = self._listing()["ranges"]
        return self._open(
            {key: segments[key] for key in map(str, ranges) if key in segments}
        )

    def read(self) -> DataFrame:
        """Read the full table. Single-segment ranges are scanned without a merge."""
        segments = self._listing()["ranges"]
        compacted_df = self._open(
            {key: dirs for key, dirs in segments.items() if len(dirs) == 1}
        )
        to_merge = {key: dirs for key, dirs in segments.items() if len(dirs) > 1}
        return (
            compacted_df.unionByName(self._resolved(to_merge))
            if to_merge
            else compacted_df
        )

    def id_range(self, df: DataFrame | None = None) -> Column:
        """Return an expression that buckets ``id`` into ranges of about ``rows_per_task`` rows.

        The range width is estimated from the first non-empty ``df`` and stored for later calls.
        """
        location = f"{self._path}/_ids_per_range"
        width = files.read_text(self._spark, location)
        if not width and df is not None:
            count, quartiles = df.selectExpr("count(id)", _ID_QUARTILES_SQL).first()
            if count:
                ids_per_row = max(1, 2 * (quartiles[1] - quartiles[0]) // count)
                width = str(min(ids_per_row * rows_per_task(self._spark), 2**62))
                files.write_text(self._spark, location, width)
        return expr(f"pmod(id div {width or 1}, {_MAX_ID_RANGES})")

    def _resolved(self, segments: dict[str, list[str]]) -> DataFrame:
        base_df = self._open({key: dirs[:1] for key, dirs in segments.items()})
        delta_df = self._open({key: dirs[1:] for key, dirs in segments.items()})
        return self._resolve(base_df, delta_df).select(*self._schema.names)

    def _open(self, segments: dict[str, list[str]]) -> DataFrame:
        return self._read(
            [
                f"{self._path}/{folder}/{RANGE_COLUMN}={key}"
                for key in segments
                for folder in segments[key]
            ]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_frame(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, folder: str, df: DataFrame, key_range: Column, manifest: dict
    ) -> None:
        location = f"{self._path}/{folder}"
        output_df = schemas.conform(df, self._schema, location).withColumn(
            RANGE_COLUMN, key_range
        )
        output_df.hint("rebalance", RANGE_COLUMN).write.mode("overwrite").partitionBy(
            RANGE_COLUMN
        ).parquet(location)
        for name in files.list_names(self._spark, location):
            if name.startswith(RANGE_COLUMN):
                manifest["ranges"].setdefault(name.partition("=")[2], []).append(folder)
        manifest["version"] += 1
        files.write_version(
            self._spark, f"{self._path}/_listings", json.dumps(manifest)
        )

    def _listing(self) -> dict:
        text = files.read_latest_version(self._spark, f"{self._path}/_listings")
        return json.loads(text) if text else {"version": 0, "batch": None, "ranges": {}}
