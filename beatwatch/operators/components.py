"""Connected components for graphs of any size and diameter.

Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018). Each task merges its edges into
local components and picks one root per component. Roots whose components share a node form the
next, smaller graph. With roots chosen by a reseeded hash in every iteration, the graph shrinks by
a constant factor in expectation, and far faster when neighbours have nearby IDs. Iteration stops
once the remaining edges fit in a single task.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, min_by, xxhash64

from beatwatch.operators.batches import Batches, iter_chunks
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import CheckpointedFrame, checkpoint_with_stats
from beatwatch.session import rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between 64-bit IDs ``a`` and ``b``.

    A component is labelled by an arbitrary one of its nodes.
    """
    remaining_edges = checkpoint_with_stats(edges.select("a", "b"))
    levels = []
    while not remaining_edges.has_few_rows:
        roots = _contract_graph(remaining_edges.packed, seed=len(levels)).packed
        levels.append(
            roots.filter("root = leader").selectExpr("node", "leader AS component")
        )
        overlaps = roots.filter("root != leader")
        remaining_edges = checkpoint_with_stats(
            overlaps.selectExpr("leader AS a", "root AS b").distinct()
        )

    labels = _roots_by_task(remaining_edges.compact, seed=len(levels)).toDF(
        "node", "component"
    )
    for level in reversed(levels):
        label_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = join_lookup(level, label_mapping, ["component"]).selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def min_connected_indices(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component. Runs locally within a task."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract_graph(edges: DataFrame, seed: int) -> CheckpointedFrame:
    """Find each node's ``root`` in every task that has it, and pick the lowest-ranked as ``leader``.

    Range partitioning on both endpoints colocates neighbourhoods while still spreading the edges
    of a high-degree node across partitions.
    """
    partitioned_edges = edges.repartitionByRange("a", "b").sortWithinPartitions("a")
    roots = _roots_by_task(partitioned_edges, seed).repartition("node").distinct()
    leader = min_by("root", _rank("root", seed)).over(Window.partitionBy("node"))
    return checkpoint_with_stats(roots.withColumn("leader", leader))


def _rank(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _roots_by_task(edges: DataFrame, seed: int) -> DataFrame:
    find_roots = functools.partial(_find_local_roots, rows_per_task(edges.sparkSession))
    ranked_edges = edges.select("a", "b", _rank("a", seed), _rank("b", seed))
    return ranked_edges.mapInArrow(find_roots, "node long, root long")


def _find_local_roots(edges_at_once: int, batches: Batches) -> Batches:
    for edges in iter_chunks(batches, edges_at_once):
        a, b, a_rank, b_rank = (column.to_numpy() for column in edges)
        nodes, first_indices, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.append(a_rank, b_rank)[first_indices], kind="stable")
        nodes = nodes[rank_order]
        roots = min_connected_indices(
            len(nodes), *np.split(np.argsort(rank_order)[endpoints], 2)
        )
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "root"])
