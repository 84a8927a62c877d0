"""Parquet tables with idempotent batch writes.

Each batch is written to its own directory and committed with a marker file. An interrupted write
therefore leaves the previous snapshot readable, and a replayed batch is detected by its batch id.
Concurrent writers are not supported. Superseded directories are left in place for in-flight
readers; cleanup is left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from beatwatch import schemas
from beatwatch.sources import files
from beatwatch.sources.tables import create_small_frame

# Compaction threshold: the maximum number of batches that a reader has to merge.
FOLD_AFTER = 32


class BatchTable:
    """A table in which each numbered batch either appends rows or overwrites all of them."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, batch: int, rows: DataFrame) -> None:
        self._write(batch, rows, "append")

    def replace(self, batch: int, rows: DataFrame) -> None:
        self._write(batch, rows, "replace")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the ids of the committed batches in the snapshot, oldest first."""
        active_batches: list[int] = []
        for batch, mode in sorted(self._markers().items()):
            if before is not None and batch >= before:
                break
            if mode == "replace":
                active_batches.clear()
            active_batches.append(batch)
        return active_batches

    def last_batch(self) -> int | None:
        return max(self._markers(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the start of batch ``before``."""
        return self.read_batches(self.batches(before))

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        if not batches:
            return create_small_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))

    def _write(self, batch: int, rows: DataFrame, mode: str) -> None:
        marker = f"{self.path}/_complete/{batch}"
        if any(
            files.exists(self.spark, f"{marker}.{suffix}")
            for suffix in ("append", "replace")
        ):
            return
        conformed_df = schemas.conform(
            rows, self.schema, f"batch {batch} of {self.path}"
        )
        conformed_df.write.mode("overwrite").parquet(self._folder(batch))
        files.write_text(self.spark, f"{marker}.{mode}", "")

    def _markers(self) -> dict[int, str]:
        names = files.list_names(self.spark, f"{self.path}/_complete")
        parts = (name.partition(".") for name in names)
        return {int(batch): mode for batch, _, mode in parts if batch.isdigit()}

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch:08d}"


class KeyedTable:
    """A merge-on-read table with one row per key. Each batch writes only the changed keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = FOLD_AFTER,
    ):
        log_schema = schemas.struct(schema, batch=schemas.LONG, removed=schemas.BOOLEAN)
        self._log = BatchTable(spark, path, log_schema)
        self._columns = schema.names
        self._key = list(key)
        self._fold_after = fold_after

    def upsert(self, batch: int, changes: DataFrame) -> None:
        """Upsert by key. A row whose optional ``removed`` column is true deletes its key."""
        removed = col("removed") if "removed" in changes.columns else lit(False)
        changelog_df = changes.select(
            *self._columns,
            lit(batch).cast("long").alias("batch"),
            removed.alias("removed"),
        )
        previous_batches = self._log.batches(before=batch)
        if len(previous_batches) < self._fold_after:
            self._log.append(batch, changelog_df)
        else:
            combined_df = self._log.read_batches(previous_batches).unionByName(
                changelog_df
            )
            self._log.replace(batch, self._latest(combined_df))

    def read(self, before: int | None = None) -> DataFrame:
        return self._latest(self._log.read(before)).select(*self._columns)

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        """Return the latest entry for each key, excluding deleted keys.

        A key has at most one entry per batch, so ``fold_after`` bounds the window size.
        """
        latest_first = Window.partitionBy(*self._key).orderBy(desc("batch"))
        ranked_df = changelog_df.withColumn("_age", row_number().over(latest_first))
        return ranked_df.filter("_age = 1 AND NOT removed").drop("_age")
