"""Exact Shapley values for a tree ensemble, computed per batch of rows within a task.

In path-dependent TreeSHAP (Lundberg et al., 2020), a leaf contributes its value times one factor per feature
on its path. For a known feature, the factor is 1 if the row satisfies the path's conditions on it and 0 if not.
For an unknown feature, it is the path's cover fraction. The Shapley values of such a product are integrals of
polynomials, and they depend on a row only through its mismatch mask: the set of features whose conditions it
fails. Each leaf therefore needs only one small lookup table.
"""

from collections.abc import Iterator

import numpy as np

from holdfast.models.trees import Ensemble, Tree

# Leaves with more features on their path are not precomputed; only the masks present in a batch are evaluated.
_MAX_PRECOMPUTED_FEATURES = 8


def _compute_unit_leaf_shap(
    fractions: np.ndarray, masks: np.ndarray, quadrature: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the Shapley values for a leaf of value 1, indexed by feature and mismatch mask."""
    points = (quadrature[0] + 1) / 2
    weights = quadrature[1] / 2
    delta = 1 - (masks >> np.arange(len(fractions))[:, None] & 1) - fractions[:, None]
    factors = fractions[:, None, None] + delta[:, :, None] * points
    return delta * (factors.prod(axis=0) / factors * weights).sum(axis=2)


def _iter_leaf_paths(
    tree: Tree,
    columns: np.ndarray,
    node: int,
    fractions: dict[int, float],
    row_masks: np.ndarray,
) -> Iterator[tuple[int, dict[int, float], np.ndarray]]:
    """Yield each leaf under ``node`` with its cover fraction per feature and every row's mismatch mask."""
    left = tree.left[node]
    feature = tree.feature[node]
    if left == node:
        yield node, fractions, row_masks
        return
    feature_bit = row_masks.dtype.type(1 << [*fractions, feature].index(feature))
    left_mismatches = (columns[feature] > tree.threshold[node]) * feature_bit
    for child, mismatches in (
        (left, left_mismatches),
        (left + 1, left_mismatches ^ feature_bit),
    ):
        fraction = fractions.get(feature, 1.0) * tree.cover[child] / tree.cover[node]
        yield from _iter_leaf_paths(
            tree,
            columns,
            child,
            {**fractions, feature: fraction},
            row_masks | mismatches,
        )


class TreeShapExplainer:
    """Decomposes margins into feature contributions, caching the leaf lookup tables across batches."""

    def __init__(self, ensemble: Ensemble):
        self._ensemble = ensemble
        self._rule = np.polynomial.legendre.leggauss(len(ensemble.features) // 2 + 1)
        self._tables = {}

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return log-odds contributions with the same shape as ``columns``: (features, rows)."""
        shap_values = np.zeros(columns.shape)
        root_masks = np.zeros(
            columns.shape[1], np.min_scalar_type(2 ** min(len(columns), 32) - 1)
        )
        for tree_index, tree in enumerate(self._ensemble.trees):
            for leaf, fractions, row_masks in _iter_leaf_paths(
                tree, columns, 0, {}, root_masks
            ):
                table = self._tables.get((tree_index, leaf))
                if len(fractions) > _MAX_PRECOMPUTED_FEATURES:
                    masks, row_masks = np.unique(row_masks, return_inverse=True)
                    table = self._leaf_table(tree.value[leaf], fractions, masks)
                elif table is None:
                    masks = np.arange(2 ** len(fractions))
                    table = self._tables[tree_index, leaf] = self._leaf_table(
                        tree.value[leaf], fractions, masks
                    )
                indices = row_masks.astype(np.intp)
                for feature, shap_by_mask in zip(fractions, table):
                    shap_values[feature] += shap_by_mask.take(indices)
        return shap_values

    def _leaf_table(
        self, value: float, fractions: dict[int, float], masks: np.ndarray
    ) -> np.ndarray:
        return value * _compute_unit_leaf_shap(
            np.array(list(fractions.values())), masks.astype(np.int64), self._rule
        )
