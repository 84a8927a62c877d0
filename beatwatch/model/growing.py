"""Random forest training for low-cardinality features, with one Spark job per tree level.

Examples are partitioned into blocks of bounded size. At each level, every task computes partial
left-child sums for each candidate split over its blocks, a shuffle merges the partial sums, and only
each node's best split is collected. Identical examples follow the same path through every tree, so
they are collapsed into one row, and categorical features use a single index instead of one-hot slots.
``RandomForestRegressor`` supports neither optimization, so its passes are many times slower.
"""

import functools
import io
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    lead,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from beatwatch.model.encoding import Encoding
from beatwatch.model.trees import (
    LEAF,
    LEAF_SPLIT,
    SPLIT_DECISIONS_PER_BATCH,
    SPLIT_DTYPE,
    ClassWeights,
    Trees,
    bin_features,
    branched,
    traverse_tree,
    forks,
    root,
    sides,
)
from beatwatch.operators.batches import Batches
from beatwatch.operators.materialize import (
    CheckpointedFrame,
    cached,
    checkpoint_with_stats,
)
from beatwatch.session import cores

# Blocks depend only on the data, so a given seed produces the same forest on any cluster.
_ROWS_PER_BLOCK = 25_000

# A task holds all its blocks in memory, at 5 to 15 MB per block for 150 trees.
_BLOCKS_PER_TASK = 8

# Maximum number of distinct value combinations for features that are aggregated as one bundle.
_MAX_COMBINATIONS = 512

# Numeric features with up to this many distinct values get a split point between each adjacent pair.
_MIN_BINS = 1024

# Fixed-point scale for incident counts, which makes their sums independent of summation order.
_PARTS = 2**16

_BLOCK_COLUMNS = ("codes", "amounts", "draws")
_SPLIT_SUM_COLUMNS = ("tree", "node", "split", "mild", "severe")


class _FeatureBundle(NamedTuple):
    """A feature group, with each row's combination ID and each feature's code per combination."""

    size: int
    combination: np.ndarray
    codes: dict[int, np.ndarray]


def grow_forests(
    examples: DataFrame,
    encoding: Encoding,
    weightings: Sequence[ClassWeights],
    tree_count: int,
    max_depth: int,
    seed: int,
) -> list[Trees]:
    """Train one forest per class weighting on examples with ``mild`` and ``severe`` incident counts.

    Each tree uses a Poisson(1) bootstrap of the examples. Each node considers a random subset of
    sqrt(n) of the n feature slots. The forests share passes over the data, and each is identical
    to the result of training it separately.
    """
    if tree_count < 1 or max_depth < 0:
        raise ValueError("A forest needs at least one tree and a depth of at least 0")
    encoded_df = encoding.codes(examples, "mild", "severe")
    merged = checkpoint_with_stats(
        encoded_df.groupBy(*encoded_df.columns).count(), examples=F.sum("count")
    )
    splits = _possible_splits(merged, encoding)
    slot_count = len(encoding.slot_names)

    block_count = math.ceil(
        merged.rows / min(_ROWS_PER_BLOCK, SPLIT_DECISIONS_PER_BATCH / len(splits))
    )
    parallelism = min(block_count, cores(examples.sparkSession))
    task_count = min(
        block_count,
        parallelism * math.ceil(block_count / (parallelism * _BLOCKS_PER_TASK)),
    )
    block_id = pmod(xxhash64(*encoded_df.columns), lit(block_count)).cast("int")
    bootstrap = functools.partial(_bootstrap_blocks, splits, tree_count, seed)
    blocks_df = (
        merged.frame.withColumn("block", block_id)
        .repartitionById(task_count, col("block") % task_count)
        .mapInArrow(bootstrap, ", ".join(f"{name} binary" for name in _BLOCK_COLUMNS))
    )
    trees = [root() for _ in range(len(weightings) * tree_count)]
    with cached(blocks_df):
        for depth in range(max(max_depth, 1)):
            candidates = [
                _candidates(
                    np.sum(tree["depth"] == depth),
                    slot_count,
                    seed,
                    depth,
                    i % tree_count,
                )
                for i, tree in enumerate(trees)
            ]
            if not any(map(len, candidates)):
                break
            compute_sums = functools.partial(
                _compute_left_sums, splits, list(map(forks, trees)), candidates
            )
            sums_df = blocks_df.mapInArrow(
                compute_sums, ", ".join(f"{name} long" for name in _SPLIT_SUM_COLUMNS)
            )
            partitioned_df = sums_df.repartition(parallelism, "tree", "node")
            best_splits = (
                _best_splits(partitioned_df, weightings, tree_count)
                .toArrow()
                .to_pandas()
            )
            best_splits = (
                best_splits.sort_values(["tree", "node"])
                .to_records(index=False)
                .view(np.ndarray)
            )
            splits_by_tree = np.split(
                best_splits, np.searchsorted(best_splits["tree"], range(1, len(trees)))
            )
            trees = list(map(branched, trees, splits_by_tree))
    return [
        Trees(trees[i * tree_count : (i + 1) * tree_count], splits, slot_count, weights)
        for i, weights in enumerate(weightings)
    ]


def _possible_splits(merged: CheckpointedFrame, encoding: Encoding) -> np.ndarray:
    """Return the leaf sentinel, followed by one split per numeric threshold and per category."""
    numeric_cols = merged.frame.columns[: len(encoding.numeric)]
    split_points = _compute_split_points(merged, numeric_cols) if numeric_cols else {}
    splits = [LEAF_SPLIT]
    for slot, name in enumerate(numeric_cols):
        splits += [
            (slot, slot, 0, code, point)
            for code, point in enumerate(split_points.get(name, []))
        ]
    slot = len(numeric_cols)
    for feature_idx, encoder in enumerate(
        encoding.categorical, start=len(numeric_cols)
    ):
        splits += [
            (feature_idx, slot + code, code, code, math.nan)
            for code in range(len(encoder.values))
        ]
        slot += len(encoder.values)
    return np.array(splits, SPLIT_DTYPE)


def _compute_split_points(
    merged: CheckpointedFrame, numeric_cols: Sequence[str]
) -> dict[str, list[float]]:
    """Return midpoints between adjacent values, using quantile bins for high-cardinality features."""
    bin_count = max(_MIN_BINS, math.isqrt(merged.stats["examples"]) + 1)
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    cum_weight = F.sum("weight").over(ordered_window)
    bin_weight = F.sum("weight").over(feature_window) / bin_count
    is_bin_boundary = floor(cum_weight / bin_weight) > floor(
        (cum_weight - col("weight")) / bin_weight
    )
    return dict(
        merged.frame.withColumn("weight", expr("ceil(count * (mild + severe))"))
        .unpivot("weight", list(numeric_cols), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("point", (col("value") + lead("value").over(ordered_window)) / 2)
        .withColumn(
            "taken", (count("*").over(feature_window) <= bin_count) | is_bin_boundary
        )
        .where("taken")
        .groupBy("feature")
        .agg(sort_array(collect_list("point")))
        .collect()
    )


def _random(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


def _candidates(
    node_count: int, slot_count: int, seed: int, depth: int, tree: int
) -> np.ndarray:
    """Sample the candidate feature slots for each node at one level of a tree."""
    shuffled_slots = (
        _random(seed, depth, tree).random((node_count, slot_count)).argsort(axis=1)
    )
    return shuffled_slots[:, : math.ceil(math.sqrt(slot_count))].astype(
        np.min_scalar_type(slot_count)
    )


def _bootstrap_blocks(
    splits: np.ndarray, tree_count: int, seed: int, batches: Batches
) -> Batches:
    """Serialize each block into one row, including per-tree bootstrap counts for its examples."""
    non_empty_batches = list(filter(len, batches))
    if not non_empty_batches:
        return
    table = pa.Table.from_batches(non_empty_batches)
    block_ids = table["block"].to_numpy()
    for block_id in np.unique(block_ids).tolist():
        block = table.filter(block_ids == block_id).drop_columns("block")
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        *features, mild, severe, example_counts = (
            column.to_numpy() for column in block.columns
        )

        # The sum of n Poisson draws with mean 1 is one Poisson draw with mean n.
        bootstrap_counts = _random(seed, block_id).poisson(
            example_counts, (tree_count, len(example_counts))
        )
        codes = bin_features(splits, features)
        arrays = (
            codes.astype(np.min_scalar_type(codes.max())),
            np.rint(np.array([mild, severe]) * _PARTS),
            bootstrap_counts.astype(np.min_scalar_type(bootstrap_counts.max())),
        )
        buffers = [io.BytesIO() for _ in arrays]
        for buffer, array in zip(buffers, arrays):
            np.save(buffer, array)
        yield pa.record_batch(
            [[buffer.getvalue()] for buffer in buffers], names=_BLOCK_COLUMNS
        )


def _compute_left_sums(
    splits: np.ndarray,
    trees: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    batches: Batches,
) -> Batches:
    """Yield bootstrapped left-child class counts for each candidate split of each frontier node."""
    blocks = [
        [np.load(io.BytesIO(block[name])) for name in _BLOCK_COLUMNS]
        for batch in batches
        for block in batch.to_pylist()
    ]
    if not blocks:
        return
    codes, class_counts, bootstrap_counts = (
        np.concatenate(arrays, axis=1) for arrays in zip(*blocks)
    )
    blocks.clear()
    goes_right = sides(splits, codes)
    bundles = _bundle_features(codes)

    # Pack the two classes into the real and imaginary parts to sum both in one operation.
    packed_counts = class_counts[0] + 1j * class_counts[1]
    results = []
    for tree_idx, (tree, candidate_slots) in enumerate(zip(trees, candidates)):
        if len(candidate_slots):
            node_offset = len(tree) - len(candidate_slots)
            node_ids = traverse_tree(tree, goes_right, len(packed_counts))
            np.maximum(node_ids, node_offset - 1, out=node_ids)
            node_ids -= node_offset
            sampled_counts = (
                packed_counts * bootstrap_counts[tree_idx % len(bootstrap_counts)]
            )
            node, split, sums = _compute_node_sums(
                splits, candidate_slots, node_ids, bundles, sampled_counts
            )
            columns = (
                np.full_like(node, tree_idx),
                node_offset + node,
                split,
                sums.real,
                sums.imag,
            )
            results.append(np.array(columns, np.int64))
    yield pa.record_batch(
        list(np.concatenate(results, axis=1)), names=_SPLIT_SUM_COLUMNS
    )


def _bundle_features(codes: np.ndarray) -> list[_FeatureBundle]:
    """Bundle features by first-fit packing, so each tree aggregates the rows once per bundle."""
    bundles = []
    for feature_idx, values in enumerate(codes.astype(np.intp)):
        cardinality = int(values.max()) + 1
        for i, bundle in enumerate(bundles):
            if max(bundle.size, cardinality) <= _MAX_COMBINATIONS:
                pair_ids = bundle.combination * cardinality + values
                is_observed = np.bincount(pair_ids) > 0
                prev_ids, new_codes = np.divmod(
                    np.flatnonzero(is_observed), cardinality
                )
                if len(new_codes) <= _MAX_COMBINATIONS:
                    prev_codes = {
                        idx: lookup[prev_ids] for idx, lookup in bundle.codes.items()
                    }
                    dense_ids = np.cumsum(is_observed) - 1
                    bundles[i] = _FeatureBundle(
                        len(new_codes),
                        dense_ids[pair_ids],
                        prev_codes | {feature_idx: new_codes},
                    )
                    break
        else:
            bundles.append(
                _FeatureBundle(
                    cardinality, values, {feature_idx: np.arange(cardinality)}
                )
            )
    return bundles


def _compute_node_sums(
    splits: np.ndarray,
    candidate_slots: np.ndarray,
    node_ids: np.ndarray,
    bundles: Sequence[_FeatureBundle],
    drawn: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (nodes, splits, sums) for one tree's nonzero left sums. ``LEAF`` holds node totals.

    The accumulator has one row per split and one column per node. A padding row after each feature
    absorbs the code that never goes left, and a padding column absorbs node -1 (earlier leaves).
    """
    width = len(candidate_slots) + 1
    slot_mask = np.zeros(
        (max(int(splits["slot"].max()), int(candidate_slots.max())) + 1, width), bool
    )
    slot_mask[candidate_slots.T, np.arange(len(candidate_slots))] = True
    split_mask = slot_mask[splits["slot"]]
    split_mask[LEAF, :-1] = True

    split_rows = np.arange(len(splits)) + np.maximum(splits["feature"], 0)
    sums = np.zeros((split_rows[-1] + 2, width), complex)
    for bundle in bundles:
        histogram = np.zeros((bundle.size, width), complex)
        flat_indices = bundle.combination * width
        np.add.at(
            histogram.ravel(), np.add(flat_indices, node_ids, out=flat_indices), drawn
        )
        sums[LEAF] = histogram.sum(axis=0)
        nonzero_cells = np.flatnonzero(histogram != 0)
        (combination, node), counts = np.divmod(nonzero_cells, width), histogram.take(
            nonzero_cells
        )
        for feature_idx, codes in bundle.codes.items():
            start, end = np.searchsorted(
                splits["feature"], [feature_idx, feature_idx + 1]
            )
            if split_mask[start:end].any():
                feature_sums = sums[split_rows[start] : split_rows[end - 1] + 2]
                np.add.at(
                    feature_sums.ravel(), codes[combination] * width + node, counts
                )
                if not math.isnan(splits["point"][start]):
                    np.cumsum(feature_sums, axis=0, out=feature_sums)
    split, node = np.divmod(np.flatnonzero(split_mask), width)
    left_sums = sums[split_rows[split], node]
    nonzero_indices = np.flatnonzero(left_sums)
    return node[nonzero_indices], split[nonzero_indices], left_sums[nonzero_indices]


def _best_splits(
    sums: DataFrame, weightings: Sequence[ClassWeights], tree_count: int
) -> DataFrame:
    """Select the split with the largest class-weighted variance reduction for each node.

    The gain is exactly 0 if a child is empty or both have the same severe rate. A hash breaks ties.
    """

    def build_weight_expr(label: int) -> str:
        literals = ", ".join(f"{weights[label]!r}D" for weights in weightings)
        return f"array({literals})[int(tree div {tree_count})]"

    count_exprs = (
        f"{scaled_count} / {_PARTS} AS {side}_{name}"
        for name in ("mild", "severe")
        for side, scaled_count in (
            ("left", name),
            ("right", f"(max({name}) OVER (PARTITION BY tree, node) - {name})"),
        )
    )
    left, right = (
        f"({side}_mild * mild_weight + {side}_severe * severe_weight)"
        for side in ("left", "right")
    )
    contrast = "(left_severe * right_mild - right_severe * left_mild) * mild_weight * severe_weight"
    gain = f"coalesce(try_divide(pow({contrast} / ({left} + {right}), 2), {left} * {right}), 0D)"
    split_struct = (
        "struct(split, gain, left_mild, left_severe, right_mild, right_severe)"
    )
    return (
        sums.groupBy("tree", "node", "split")
        .agg(expr("sum(mild) AS mild"), expr("sum(severe) AS severe"))
        .selectExpr(
            "*",
            *count_exprs,
            f"{build_weight_expr(0)} mild_weight",
            f"{build_weight_expr(1)} severe_weight",
        )
        .selectExpr(
            "*", f"{gain} AS gain", f"xxhash64(tree % {tree_count}, node, split) AS lot"
        )
        .groupBy("tree", "node")
        .agg(expr(f"max_by({split_struct}, struct(gain, lot)) AS best"))
        .selectExpr("tree", "node", "best.*")
    )
