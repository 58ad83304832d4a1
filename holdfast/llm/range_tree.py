"""Geometric near-neighbour access tree (GNAT; Brin, 1995) for top-k inner product search within score windows.

An extra coordinate lifts all points onto a sphere, so a higher inner product with a query means a smaller distance,
and a score window maps to an annulus around the query. Each node assigns its points to the nearest of several split
points and stores the min and max distance from every split point to each subtree. A query computes distances only
to the split points. The triangle inequality then bounds its distance to each subtree, and the subtree is pruned if
those bounds overlap none of the annuli. Leaves are scored exactly.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from holdfast.llm.arrays import concat_ranges, run_offsets
from holdfast.llm.vectors import inner_products, squared_norms

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
_NO_POINT_SENTINEL = 2**62
_CANDIDATES_PER_SPLIT = 3
# Relative tolerance for widening the distance bounds, set well above the floating-point rounding error.
_TOLERANCE = 1e-6


class ScoreWindows:
    """Track the top ``size`` points in each score window of each query, by descending score and then point index.

    ``low`` and ``high`` are inclusive bounds with one row per query. Once a window is full, its lower bound is
    raised to its lowest retained score.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low = low.copy()
        self.high = high
        self.size = size
        self._scores = np.full((low.size, size), LOWEST)
        self._points = np.full((low.size, size), _NO_POINT_SENTINEL)

    def offer(
        self, query_idx: np.ndarray, point_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into their queries' matching windows, keeping the top ``size`` in each."""
        pair_idx, col_idx = np.nonzero(
            (self.low[query_idx] <= scores[:, None])
            & (scores[:, None] <= self.high[query_idx])
        )
        window_idx = query_idx[pair_idx] * self.low.shape[1] + col_idx
        point_idx = point_idx[pair_idx]
        scores = scores[pair_idx]
        is_better = (scores > self._scores[window_idx, -1]) | (
            point_idx < self._points[window_idx, -1]
        )
        updated_windows = np.unique(window_idx[is_better])
        window_idx = np.append(
            window_idx[is_better], np.repeat(updated_windows, self.size)
        )
        point_idx = np.append(point_idx[is_better], self._points[updated_windows])
        scores = np.append(scores[is_better], self._scores[updated_windows])
        order = np.lexsort((point_idx, -scores, window_idx))
        top_k = order[
            concat_ranges(0, np.diff(run_offsets(window_idx[order]))) < self.size
        ].reshape(-1, self.size)
        self._points[updated_windows], self._scores[updated_windows] = (
            point_idx[top_k],
            scores[top_k],
        )
        self.low.flat[updated_windows] = np.maximum(
            self.low.flat[updated_windows], self._scores[updated_windows, -1]
        )

    def found(self) -> tuple[np.ndarray, ...]:
        """Return the query index, window index, point index and score of each result."""
        window_idx, rank = np.nonzero(self._points != _NO_POINT_SENTINEL)
        return (
            *np.divmod(window_idx, self.low.shape[1]),
            self._points[window_idx, rank],
            self._scores[window_idx, rank],
        )


@dataclass
class _Node:
    """Tree node. ``nearest`` and ``farthest`` have shape (split points, children). Leaves only set ``members``."""

    members: np.ndarray
    children: list["_Node"] = field(default_factory=list)
    splits: np.ndarray | None = None
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


class RangeTree:
    """GNAT index over the rows of an integer matrix. ``degree`` and ``leaf_size`` affect speed, not results."""

    def __init__(self, points: np.ndarray, degree: int = 16, leaf_size: int = 512):
        self._points, self._leaf_size = points, leaf_size
        sq_norms = squared_norms(points)
        self._radius = np.sqrt(sq_norms.max(initial=0))
        lifted = np.column_stack([points, np.sqrt(sq_norms.max(initial=0) - sq_norms)])
        self._root = _Node(np.arange(len(points)))
        rng = np.random.default_rng(0)
        stack = [self._root]
        while stack:
            node = stack.pop()
            if len(node.members) > leaf_size:
                _split_node(
                    node,
                    lifted[node.members],
                    min(degree, 2 * len(node.members) // leaf_size),
                    rng,
                )
                stack += node.children

    def search(
        self,
        queries: np.ndarray,
        windows: ScoreWindows,
        is_allowed: Callable[..., np.ndarray],
    ) -> int:
        """Fill ``windows`` with points passing ``is_allowed(query, point)``; return the number of scores computed."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        sq_norm_sums = squared_norms(lifted)[:, None] + self._radius**2
        slack = _TOLERANCE * np.sqrt(sq_norm_sums)
        n_scored = 0
        stack = [
            (
                self._root,
                np.arange(len(queries)),
                np.zeros(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while stack:
            node, query_idx, min_dist, max_dist = stack.pop()
            # Prune on pop rather than on push, because the annuli may have shrunk in the meantime.
            low, high = windows.low[query_idx], windows.high[query_idx]
            inner_radius, outer_radius = (
                np.sqrt(np.maximum(sq_norm_sums[query_idx] - 2.0 * bound, 0))
                for bound in (high, low)
            )
            overlaps = (min_dist[:, None] <= outer_radius + slack[query_idx]) & (
                inner_radius <= max_dist[:, None] + slack[query_idx]
            )
            query_idx = query_idx[(overlaps & (low <= high)).any(axis=1)]
            if not len(query_idx):
                continue
            if node.children:
                stack += _child_distance_bounds(node, query_idx, lifted[query_idx])
                continue
            for start in range(0, len(node.members), self._leaf_size):
                members = node.members[start : start + self._leaf_size]
                scores = inner_products(queries[query_idx], self._points[members])
                rows, cols = np.nonzero(
                    scores >= windows.low[query_idx].min(axis=1, keepdims=True)
                )
                allowed = is_allowed(query_idx[rows], members[cols])
                windows.offer(
                    query_idx[rows[allowed]],
                    members[cols[allowed]],
                    scores[rows[allowed], cols[allowed]],
                )
                n_scored += scores.size
        return n_scored


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T, 0
        )
    )


def _split_node(
    node: _Node, points: np.ndarray, degree: int, rng: np.random.Generator
) -> None:
    """Split a node in place using farthest-first split points. A node of identical points remains a leaf."""
    sample_idx = rng.integers(len(points), size=_CANDIDATES_PER_SPLIT * degree)
    # Include the point farthest from the first sample so that duplicates of one point cannot be the only candidates.
    candidates = points[
        np.append(sample_idx, squared_norms(points - points[sample_idx[0]]).argmax())
    ]
    selected = []
    min_sq_dists = np.full(len(candidates), np.inf)
    while len(selected) < degree and min_sq_dists.max() > 0:
        selected.append(min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, squared_norms(candidates - candidates[selected[-1]])
        )
    distances = _pairwise_distances(candidates[selected], points)
    assignments = distances.argmin(axis=0)
    order = np.argsort(assignments, kind="stable")
    starts = run_offsets(assignments[order])[:-1]
    if len(starts) > 1:
        node.splits = candidates[selected]
        node.nearest = np.minimum.reduceat(distances[:, order], starts, axis=1)
        node.farthest = np.maximum.reduceat(distances[:, order], starts, axis=1)
        node.children = [
            _Node(members) for members in np.split(node.members[order], starts[1:])
        ]


def _child_distance_bounds(
    node: _Node, query_idx: np.ndarray, queries: np.ndarray
) -> list[tuple]:
    """Return each child with lower and upper bounds on its points' distance to each query, nearest child last."""
    shape = (len(query_idx), len(node.children))
    min_dist, max_dist = np.zeros(shape), np.full(shape, np.inf)
    for split_dist, nearest, farthest in zip(
        _pairwise_distances(node.splits, queries)[..., None],
        node.nearest,
        node.farthest,
    ):
        min_dist = np.maximum(
            min_dist, np.maximum(nearest - split_dist, split_dist - farthest)
        )
        max_dist = np.minimum(max_dist, split_dist + farthest)
    return [
        (node.children[i], query_idx, min_dist[:, i], max_dist[:, i])
        for i in np.argsort(-min_dist.mean(axis=0))
    ]
