"""Calibrate model probabilities to observed positive rates with exact isotonic regression.

The pool adjacent violators algorithm (PAVA) merges neighbouring probabilities until their rates
are strictly increasing. Merge order does not matter, so each task pools its own range partition
first, and only the resulting pools are merged. Their rates are distinct fractions, so n rows yield
at most about n ** (2/3) pools. ``pyspark.ml`` would fit one model at a time and run the final pass
on a single machine.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch import schemas
from beatwatch.model.evaluation import LABEL_COL, PROBABILITY_COL, scored_rows
from beatwatch.operators.batches import Batches, iter_chunks
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats
from beatwatch.session import skew_threshold

RUN = "model_run"
CALIBRATED = "calibrated_probability"


def fit_isotonic_mapping(scores_df: DataFrame) -> DataFrame:
    """Return the row count, positive count and fitted rate per run and distinct probability."""
    counts_df = (
        scored_rows(scores_df)
        .groupBy(RUN, PROBABILITY_COL)
        .agg(F.count("*").alias("row_count"), F.sum(LABEL_COL).alias("positives"))
    )
    pool_ranges = functools.partial(
        _pool_ranges, skew_threshold(scores_df.sparkSession)
    )
    pooled_df = checkpoint_with_stats(
        counts_df.repartitionByRange(RUN, PROBABILITY_COL)
        .sortWithinPartitions(RUN, PROBABILITY_COL)
        .mapInArrow(pool_ranges, schemas.struct(counts_df.schema, pool=schemas.DOUBLE))
    ).frame
    rates_df = (
        pooled_df.groupBy(RUN, "pool")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "positives")))
        .groupBy(RUN)
        .applyInArrow(_fit_run, f"{RUN} string, pool double, {CALIBRATED} double")
    )
    return join_lookup(pooled_df, rates_df, [RUN, "pool"]).select(
        *counts_df.columns, CALIBRATED
    )


def _pool_ranges(steps_at_once: int, batches: Batches) -> Batches:
    """Run PAVA per chunk and add a ``pool`` column holding each pool's minimum probability."""
    for chunk in iter_chunks(batches, steps_at_once):
        starts = _find_pool_starts(chunk)
        indices = np.repeat(starts, np.diff(starts, append=len(chunk)))
        yield from chunk.append_column(
            "pool", chunk[PROBABILITY_COL].take(indices)
        ).to_batches()


def _fit_run(pools: pa.Table) -> pa.Table:
    pools = pools.sort_by("pool")
    starts = _find_pool_starts(pools)
    counts, positives = (
        np.add.reduceat(pools[c].to_numpy(), starts) for c in ("row_count", "positives")
    )
    rates = np.repeat(positives / counts, np.diff(starts, append=len(pools)))
    return pools.select([RUN, "pool"]).append_column(CALIBRATED, [rates])


def _find_pool_starts(table: pa.Table) -> Sequence[int]:
    """Run PAVA on sorted rows with exact integer comparisons and return the pool start indices."""
    pools = []
    columns = (table[name].to_pylist() for name in (RUN, "row_count", "positives"))
    for start, (run, count, positives) in enumerate(zip(*columns)):
        while (
            pools
            and pools[-1][1] == run
            and pools[-1][3] * count >= positives * pools[-1][2]
        ):
            start, _, prev_count, prev_positives = pools.pop()
            count = count + prev_count
            positives = positives + prev_positives
        pools.append((start, run, count, positives))
    return [start for start, *_ in pools]
