"""Array-based decision trees, and serialization of tree ensembles to and from a table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.operators.frames import collect_bounded, create_small_df
from holdfast.sources.tables import SCHEMAS

# Every task gets a copy of the model, so its size is limited to about 160 MB at load time.
MAX_MODEL_NODES = 4_000_000
# Up to this size, evaluating every split on all rows is faster than traversing the tree per row.
_SMALL_TREE_NODES = 127
# In larger trees, the same holds for the splits that lead to the top nodes.
_TOP_NODES = 63


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel arrays with one entry per node, parents before children.

    A row goes to ``left`` if its value is missing or at most the threshold, and otherwise to ``left + 1``.
    A leaf is its own left child and has an infinite threshold. ``cover`` is each node's training row count.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray | None = None

    @property
    def splits(self) -> np.ndarray:
        """The indices of the internal (non-leaf) nodes."""
        return np.flatnonzero(self.left != np.arange(len(self.left)))

    def route(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``columns`` has shape (features, rows), with NaN for null."""
        return self.leaves_of(columns).astype(np.intp, copy=False)

    def leaves_of(self, columns: np.ndarray) -> np.ndarray:
        """Return the same leaf indices as ``route``, but as uint8 for small trees."""
        row_count = columns.shape[1]
        is_small = len(self.left) <= _SMALL_TREE_NODES
        current = self._marks_of(
            columns, range(len(self.left) if is_small else _TOP_NODES)
        )
        if is_small:
            return current
        leaves = np.empty(row_count, np.intp)
        rows = np.arange(row_count)
        feature_offsets = self.feature * row_count
        current = current.astype(np.intp)
        while rows.size:
            left = self.left.take(current)
            is_active = left != current
            # Leaves point to themselves, so finished rows are removed only when the saving outweighs the cost.
            if 2 * np.count_nonzero(is_active) < len(rows):
                leaves[rows], active = current, np.flatnonzero(is_active)
                rows = rows.take(active)
                current = current.take(active)
                left = left.take(active)
            flat_indices = feature_offsets.take(current)
            flat_indices += rows
            left += columns.take(flat_indices) > self.threshold.take(current)
            current = left
        return leaves

    def values_of(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a lookup table of leaf values, deduplicated for small trees, and each row's index into it."""
        if len(self.left) > _SMALL_TREE_NODES:
            return self.value, self.leaves_of(columns)
        value_to_index, codes = {}, [0] * len(self.left)
        for node, (left, value) in enumerate(
            zip(self.left.tolist(), self.value.tolist())
        ):
            if left == node:
                codes[node] = value_to_index.setdefault(value, len(value_to_index))
        return np.array(list(value_to_index), self.value.dtype), self._marks_of(
            columns, codes
        )

    def _marks_of(self, columns: np.ndarray, codes: Sequence[int]) -> np.ndarray:
        """Return the uint8 code of the deepest coded node each row reaches, skipping splits between equal codes."""
        subtree_codes = dict(enumerate(codes))
        for node, left in reversed(list(enumerate(self.left[: len(codes)].tolist()))):
            if node < left < len(codes):
                subtree_codes[node] = left_code = subtree_codes.pop(left)
                delta = subtree_codes.pop(left + 1) - left_code
                if isinstance(delta, np.ndarray) or delta:
                    row_codes = (
                        columns[self.feature[node]] > self.threshold[node]
                    ).view(np.uint8)
                    if isinstance(delta, np.ndarray) or (delta := delta % 256) != 1:
                        row_codes *= delta
                    row_codes += left_code
                    subtree_codes[node] = row_codes
        return (
            subtree_codes[0]
            if isinstance(subtree_codes[0], np.ndarray)
            else np.full(columns.shape[1], subtree_codes[0], np.uint8)
        )

    def subtree_sums(self, leaf_values: np.ndarray) -> np.ndarray:
        """Sum ``leaf_values`` over the leaves of each node's subtree."""
        sums = leaf_values.astype(float)
        for split in self.splits[::-1]:
            sums[split] = sums[self.left[split]] + sums[self.left[split] + 1]
        return sums


@dataclass(frozen=True)
class Ensemble:
    """Trees whose leaf values add up to a row's margin, the log-odds of churn."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Compute each row's margin."""
        return sum(
            (tree.value[tree.route(columns)] for tree in self.trees),
            np.zeros(columns.shape[1]),
        )

    def base_log_odds(self) -> float:
        """Return the mean margin of the training rows."""
        return float(
            sum(tree.value @ tree.cover / tree.cover[0] for tree in self.trees)
        )

    def with_covers(self, leaf_counts: Sequence[np.ndarray]) -> "Ensemble":
        """Return a copy with node covers computed from the training row count of each leaf."""
        updated_trees = (
            replace(tree, cover=tree.subtree_sums(np.maximum(counts, 1)))
            for tree, counts in zip(self.trees, leaf_counts)
        )
        return replace(self, trees=tuple(updated_trees))


def _parse_tree(node_rows: Sequence[Row], features: Sequence[str]) -> Tree:
    nodes, left_children = [node_rows[0]], []
    for position, node in enumerate(nodes):
        left_children.append(position if node.feature is None else len(nodes))
        if node.feature is not None:
            nodes += node_rows[node.left_node], node_rows[node.right_node]
        if len(nodes) > len(node_rows):
            raise ValueError(f"the nodes of tree {node.tree_id} do not form a tree")
    return Tree(
        feature=np.array(
            [
                0 if node.feature is None else features.index(node.feature)
                for node in nodes
            ]
        ),
        threshold=np.array(
            [np.inf if node.feature is None else node.threshold for node in nodes]
        ),
        left=np.array(left_children),
        value=np.array([node.leaf_value or 0.0 for node in nodes]),
        cover=np.array([node.cover for node in nodes]),
    )


def ensemble_from_table(df: DataFrame) -> Ensemble:
    """Load an ensemble from a ``model_trees`` table. Only features used in a split are included."""
    nodes_df = df.selectExpr("tree_id", "posexplode(nodes) AS (position, node)")
    rows = collect_bounded(
        nodes_df.selectExpr("tree_id", "position", "node.*"),
        MAX_MODEL_NODES,
        "tree nodes",
    )
    features = tuple(sorted({row.feature for row in rows} - {None}))
    nodes_by_tree = {}
    for row in sorted(rows, key=lambda row: row[:2]):
        nodes_by_tree.setdefault(row.tree_id, []).append(row)
    return Ensemble(
        features,
        tuple(_parse_tree(nodes, features) for nodes in nodes_by_tree.values()),
    )


def ensemble_to_table(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Serialize an ensemble to a ``model_trees`` table."""

    def serialize_node(tree: Tree, node: int) -> dict:
        left = int(tree.left[node])
        if left == node:
            return {"cover": tree.cover[node], "leaf_value": tree.value[node]}
        split = {
            "feature": ensemble.features[tree.feature[node]],
            "threshold": tree.threshold[node],
        }
        return {
            **split,
            "left_node": left,
            "right_node": left + 1,
            "cover": tree.cover[node],
        }

    records = (
        {
            "tree_id": tree_id,
            "nodes": [serialize_node(tree, node) for node in range(len(tree.left))],
        }
        for tree_id, tree in enumerate(ensemble.trees, start=1)
    )
    return create_small_df(spark, records, SCHEMAS["model_trees"])
