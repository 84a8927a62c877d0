"""Decision trees as node arrays for training and scoring, saved as a ``pyspark.ml`` model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from beatwatch import schemas
from beatwatch.model.encoding import Encoding
from beatwatch.operators.batches import Batches
from beatwatch.session import new_scratch_dir
from beatwatch.sources import files
from beatwatch.sources.tables import create_small_frame

# Class weights in the order (mild, severe).
ClassWeights = tuple[float, float]

# A split sends feature codes in [``low``, ``high``] to the left child. In the feature vector, these
# are the values at index ``slot`` up to the threshold ``point``. A categorical split has no
# threshold and sends a row left if its one-hot slot is set.
SPLIT_DTYPE = np.dtype(
    [("feature", "i8"), ("slot", "i4"), ("low", "i4"), ("high", "i4"), ("point", "f8")]
)

# Nodes are stored in level order. A right child immediately follows its left sibling.
_BRANCH_DTYPE = np.dtype([(name, "i4") for name in ("depth", "split", "left")])
_NODE_DTYPE = np.dtype(
    _BRANCH_DTYPE.descr + [(name, "f8") for name in ("mild", "severe", "gain")]
)

# Split 0 is a sentinel that sends every row left. A leaf uses it and is its own left child.
LEAF = 0
LEAF_SPLIT = (-1, -1, 0, np.iinfo(np.int32).max, np.nan)

# A task stores one bit per (row, split) pair, so more splits mean fewer rows per batch.
SPLIT_DECISIONS_PER_BATCH = 2**26

# Above this many nodes per level, per-row traversal is faster than splitting each node's bitset.
_NARROW_LEVEL = 1024


def root() -> np.ndarray:
    return np.zeros(1, _NODE_DTYPE)


def branched(tree: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Return the tree grown by one level, splitting nodes whose ``best`` split has positive gain."""
    tree = tree.copy()
    accepted = best[best["gain"] > 0]
    children = np.zeros(2 * len(accepted), _NODE_DTYPE)
    children["depth"] = tree["depth"][-1] + 1
    children["left"] = len(tree) + np.arange(len(children))
    for name in ("mild", "severe"):
        tree[name][best["node"]] = best[f"left_{name}"] + best[f"right_{name}"]
        children[name][::2], children[name][1::2] = (
            accepted[f"left_{name}"],
            accepted[f"right_{name}"],
        )
    tree["left"][accepted["node"]] = children["left"][::2]
    for name in ("split", "gain"):
        tree[name][accepted["node"]] = accepted[name]
    return np.concatenate([tree, children])


def forks(tree: np.ndarray) -> np.ndarray:
    """Return only the node fields that a task needs to traverse the tree."""
    return tree[list(_BRANCH_DTYPE.names)].astype(_BRANCH_DTYPE)


def bin_features(splits: np.ndarray, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin codes per feature. A numeric value's code is the number of thresholds below it."""
    codes = np.zeros((len(features), len(features[0])), np.int32)
    for feature, values in enumerate(features):
        thresholds = splits["point"][splits["feature"] == feature]
        codes[feature] = (
            values
            if np.isnan(thresholds).any()
            else np.searchsorted(thresholds, values)
        )
    return codes


def sides(splits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return one packed bitset per split, with a bit set for each row that goes right."""
    return np.array(
        [
            np.packbits((codes[feature] < low) | (codes[feature] > high))
            for feature, _, low, high, _ in splits.tolist()
        ]
    )


def traverse_tree(tree: np.ndarray, goes_right: np.ndarray, rows: int) -> np.ndarray:
    """Return each row's final node index: a leaf, or a node in the deepest level of ``tree``.

    In the upper levels, each node's rows are a bitset that is split in one vectorized step. A row's
    left/right decisions are encoded as an integer path, which maps to the node it has reached.
    """
    split = tree["split"].astype(np.intp)
    left = tree["left"].astype(np.intp)
    bitsets = np.full_like(goes_right[:1], 0xFF)
    paths = np.zeros(rows, np.uint16)
    path_to_node = np.zeros(1, np.intp)
    level_start = 0
    remaining_levels = int(tree["depth"][-1])
    while (
        remaining_levels and len(bitsets) <= _NARROW_LEVEL and len(path_to_node) < 2**16
    ):
        level_splits = split[level_start : level_start + len(bitsets)]
        parents = np.flatnonzero(level_splits != LEAF)
        parent_bitsets = bitsets[parents]
        bitsets = np.empty((2 * len(parents), goes_right.shape[1]), np.uint8)
        right = np.bitwise_and(
            parent_bitsets, goes_right[level_splits[parents]], out=bitsets[1::2]
        )
        np.bitwise_xor(parent_bitsets, right, out=bitsets[::2])
        paths += paths
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=rows)

        # No row goes right at a leaf, so the entries for those paths are never used.
        path_to_node = left.take(path_to_node, mode="clip").repeat(2)
        path_to_node[1::2] += 1
        level_start = level_start + len(level_splits)
        remaining_levels = remaining_levels - 1
    nodes = path_to_node.take(paths)
    for _ in range(remaining_levels):
        row = np.arange(rows)
        nodes = left[nodes] + (
            goes_right[split[nodes], row >> 3] >> (7 - (row & 7)) & 1
        )
    return nodes


@dataclass(frozen=True)
class Voters:
    """A forest prepared for scoring in tasks: its trees and each node's severe-class probability.

    Traversal is vectorized over a batch of rows. Spark's model gives the same predictions, but
    traverses row by row and searches a sparse vector at every node.
    """

    splits: np.ndarray
    trees: Sequence[np.ndarray]
    shares: Sequence[np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str, encoding: Encoding) -> "Voters":
        """Load the nodes of a saved ``RandomForestRegressionModel`` trained with ``encoding``."""
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        split_value = "get(split.leftCategoriesOrThreshold, 0)"
        is_one_hot = f"split.featureIndex >= {len(encoding.numeric)}"

        # Spark may send a category to either child. Normalize so that it always goes left.
        swap_children = f"{is_one_hot} AND {split_value} < 1"
        table = nodes_df.selectExpr(
            *("treeID", "id", "prediction", "split.featureIndex"),
            f"if({is_one_hot}, 0D, coalesce({split_value}, 0D)) AS point",
            f"if({swap_children}, rightChild, leftChild) AS leftChild",
            f"if({swap_children}, leftChild, rightChild) AS rightChild",
        ).toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, ids, shares, slots, thresholds, *children = (
            column.to_numpy() for column in table.columns
        )

        # Complex numbers sort by their real part first, so a leaf's slot of -1 maps to ``LEAF``.
        unique_splits, split = np.unique(slots + 1j * thresholds, return_inverse=True)
        columns = split, np.column_stack(children), shares
        per_tree = (
            np.split(column, np.flatnonzero(ids == 0)[1:]) for column in columns
        )
        splits = _build_splits(
            unique_splits.real.astype(int), unique_splits.imag, encoding
        )
        return cls(splits, *zip(*map(_to_level_order, *per_tree)))

    def mean_shares(self, codes: Sequence[pa.Array]) -> np.ndarray:
        """Return the severe-class probability per row of ``Encoding.codes``, averaged over trees."""
        features = [column.to_numpy() for column in codes]
        total = np.zeros(len(features[0]))
        batch_size = max(1, SPLIT_DECISIONS_PER_BATCH // len(self.splits))
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(total), batch_size)
        ):
            goes_right = sides(
                self.splits,
                bin_features(self.splits, [values[rows] for values in features]),
            )
            batch_total = total[rows]
            for tree, shares in zip(self.trees, self.shares):
                batch_total += shares.take(
                    traverse_tree(tree, goes_right, len(batch_total))
                )
        return total / len(self.trees)


def votes(forests: Sequence[Voters], carry: Sequence[str], batches: Batches) -> Batches:
    """Score each encoded row with every forest.

    Yields the ``carry`` columns, the ``forest`` index and the severe-class probability as ``share``.
    """
    for batch in batches:
        for forest_index, forest in enumerate(forests):
            shares = forest.mean_shares(batch.drop_columns(carry).columns)
            columns = [
                *batch.select(carry).columns,
                np.full(len(batch), forest_index),
                shares,
            ]
            yield pa.record_batch(columns, names=[*carry, "forest", "share"])


@dataclass(frozen=True)
class Trees:
    """A trained forest. Truncating it is equivalent to training with a smaller maximum depth."""

    nodes: Sequence[np.ndarray]
    splits: np.ndarray
    slots: int
    weights: ClassWeights

    def down_to(self, max_depth: int) -> list[np.ndarray]:
        return [tree[tree["depth"] <= max_depth] for tree in self.nodes]

    def to_voters(self, max_depth: int) -> Voters:
        def node_probabilities(tree: np.ndarray) -> np.ndarray:
            severe_weight = tree["severe"] * self.weights[1]
            total_weight = tree["mild"] * self.weights[0] + severe_weight
            return severe_weight / np.where(total_weight > 0, total_weight, 1)

        truncated = self.down_to(max_depth)
        return Voters(
            self.splits,
            list(map(forks, truncated)),
            list(map(node_probabilities, truncated)),
        )

    def to_model(
        self, spark: SparkSession, max_depth: int, **params: object
    ) -> RandomForestRegressionModel:
        """Convert the forest to a Spark model, truncated to ``max_depth``.

        Spark only accepts prebuilt trees as a saved model, so they are written out and loaded back.
        """
        num_trees = len(self.nodes)
        tree_params = {"impurity": "variance", "maxDepth": max_depth, **params}

        def build_metadata(model_type: str, param_map: dict[str, object]) -> str:
            class_name = f"org.apache.spark.ml.regression.{model_type}RegressionModel"
            header = {
                "class": class_name,
                "uid": model_type,
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            sizes = {"numFeatures": self.slots, "numTrees": num_trees}
            return json.dumps(
                header | sizes | {"paramMap": param_map, "defaultParamMap": {}}
            )

        path = new_scratch_dir(spark, "forest")
        forest_params = tree_params | {
            "numTrees": num_trees,
            "featureSubsetStrategy": "sqrt",
        }
        files.write_text(
            spark,
            f"{path}/metadata/forest.json",
            build_metadata("RandomForest", forest_params),
        )
        tree_metadata = [
            (tree_id, build_metadata("DecisionTree", tree_params), 1.0)
            for tree_id in range(num_trees)
        ]
        schema = schemas.struct(
            treeID=schemas.INT, metadata=schemas.TEXT, weights=schemas.DOUBLE
        )
        create_small_frame(spark, tree_metadata, schema).coalesce(1).write.parquet(
            f"{path}/treesMetadata"
        )
        self._node_table(spark, max_depth).coalesce(1).write.parquet(f"{path}/data")
        return RandomForestRegressionModel.load(path)

    def _node_table(self, spark: SparkSession, max_depth: int) -> DataFrame:
        truncated = self.down_to(max_depth)
        nodes = np.concatenate(truncated)
        node_splits = self.splits[nodes["split"]]
        severe_weight = nodes["severe"] * self.weights[1]
        columns = {
            "tree": np.repeat(np.arange(len(truncated)), list(map(len, truncated))),
            "id": np.concatenate([np.arange(len(tree)) for tree in truncated]),
            "is_leaf": (nodes["split"] == LEAF) | (nodes["depth"] == max_depth),
            "incidents": nodes["mild"] + nodes["severe"],
            "weight": nodes["mild"] * self.weights[0] + severe_weight,
            "severe": severe_weight,
            "gain": nodes["gain"].copy(),
            "child": nodes["left"].copy(),
            "slot": node_splits["slot"].copy(),
            "point": node_splits["point"].copy(),
        }
        probability = "coalesce(try_divide(severe, weight), 0D)"
        return spark.createDataFrame(pa.table(columns)).selectExpr(
            "int(tree) AS treeID",
            f"""struct(
                int(id) AS id, {probability} AS prediction, {probability} * (1 - {probability}) AS impurity,
                array(weight, severe, severe) AS impurityStats, ceil(incidents) AS rawCount,
                if(is_leaf, -1D, gain) AS gain,
                if(is_leaf, -1, child) AS leftChild, if(is_leaf, -1, child + 1) AS rightChild,
                struct(
                    if(is_leaf, -1, slot) AS featureIndex,
                    if(is_leaf, array(), array(nanvl(point, 1D))) AS leftCategoriesOrThreshold,
                    if(is_leaf OR NOT isnan(point), -1, 2) AS numCategories
                ) AS split
            ) AS nodeData""",
        )


def _build_splits(
    slots: np.ndarray, thresholds: np.ndarray, encoding: Encoding
) -> np.ndarray:
    """Build splits from sorted (slot, threshold) pairs. The first pair is the leaf sentinel."""
    num_numeric = len(encoding.numeric)
    categories = [
        (feature, code)
        for feature, categorical in enumerate(encoding.categorical, start=num_numeric)
        for code in range(len(categorical.values))
    ]
    splits = [LEAF_SPLIT]
    for index, (slot, threshold) in enumerate(zip(slots[1:], thresholds[1:]), start=1):
        if slot < num_numeric:
            splits.append(
                (slot, slot, 0, index - np.searchsorted(slots, slot), threshold)
            )
        else:
            feature, code = categories[slot - num_numeric]
            splits.append((feature, slot, code, code, np.nan))
    return np.array(splits, SPLIT_DTYPE)


def _to_level_order(
    split: np.ndarray, children: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree and its node probabilities in level order. The input must start at the root."""
    levels = [np.zeros(1, int)]
    while len(parents := levels[-1][split[levels[-1]] != LEAF]):
        levels.append(children[parents].ravel())
    order = np.concatenate(levels)
    tree = np.zeros(len(order), _BRANCH_DTYPE)
    tree["depth"] = np.repeat(np.arange(len(levels)), list(map(len, levels)))
    tree["split"] = split[order]
    is_parent = tree["split"] != LEAF
    tree["left"] = np.where(
        is_parent, 2 * np.cumsum(is_parent) - 1, np.arange(len(order))
    )
    return tree, shares[order]
