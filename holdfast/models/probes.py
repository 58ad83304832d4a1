"""Task-level computations for tree fitting: gradient histograms, and split finding on the merged histograms.

Gradients are quantized to fixed point before they are summed. The sums are therefore exact, so a fit does
not depend on partitioning, row order or task retries. Each pair of sums (gradient and hessian, or negative
and positive counts) is stored as one complex number so that a single pass accumulates both.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from holdfast.models.trees import Tree

# A row's role in a dataset split. Any dataset other than 'train' and 'validation' is treated as a test set.
TRAIN, VALIDATION, TEST = range(3)
GRADIENT_SCALE = 2.0**18
# Small partial trees share a joint histogram over their leaf combinations, up to this many entries.
_MAX_JOINT_CELLS = 2**15
# Features with few bins are bundled into a joint histogram if there are at least this many rows per entry.
_ROWS_PER_BUNDLE_CELL = 4
# Small trees share a lookup table of summed leaf values, up to this many entries.
_MAX_JOINT_STEPS = 2**12
# Approximate number of histogram bins per chunk during split finding.
_MAX_SEARCH_CELLS = 2**16


@dataclass(frozen=True)
class TrainingBlock:
    """A block of binned training rows. ``codes[feature, row]`` is the number of thresholds below the value."""

    lane: int
    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    roles: dict[str, np.ndarray]
    steps: dict[int, np.ndarray] = field(default_factory=dict)


class PartialTree(NamedTuple):
    """A tree being grown, with its active leaves (split candidates), its features and its row sampling salt."""

    tree: Tree
    leaves: list[int]
    features: list[int]
    salt: int | None

    def slot_count(self) -> int:
        """Return the number of histogram slots: one per active leaf, plus a final one for any inactive leaves."""
        return len(self.leaves) + (2 * len(self.leaves) <= len(self.tree.left))

    def slots(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Map each row's leaf ID to its histogram slot."""
        slot_by_node = np.full(len(self.tree.left), len(self.leaves))
        slot_by_node[self.leaves] = np.arange(len(self.leaves))
        return (
            _translate_bytes(leaf_ids, slot_by_node)
            if leaf_ids.dtype == np.uint8
            else slot_by_node.take(leaf_ids)
        )


class Regularization(NamedTuple):
    """Regularization parameters for leaf values and splits, in the same units as the gradient sums."""

    l1: float
    l2: float
    min_leaf_weight: float

    def _gradient(self, sums: np.ndarray) -> np.ndarray:
        return (
            sums.real - np.clip(sums.real, -self.l1, self.l1) if self.l1 else sums.real
        )

    def newton_step(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal leaf value for the given gradient and hessian sums."""
        return -self._gradient(sums) / (sums.imag + self.l2)

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction of a leaf with the given gradient and hessian sums."""
        return self._gradient(sums) ** 2 / (sums.imag + self.l2)


class ProbeResult(NamedTuple):
    """The result of a scan for one model.

    ``predictions`` counts rows by role, predicted class and label. ``by_node`` holds the per-node sums of the
    oldest partial tree. ``splits`` lists the best (gain, bin, left sums, right sums) per partial tree and leaf.
    """

    predictions: np.ndarray
    validation_auc: float | None
    by_node: np.ndarray
    splits: list[list[tuple[float, int, complex, complex]]]


@dataclass(frozen=True)
class Probe:
    """One model's request for statistics from a scan.

    Leaf values are integer multiples of ``unit``, so a row's margin is ``base + unit * steps``, and counting
    rows per value of ``step_range`` gives the exact AUC. An empty range skips both the AUC and the prediction
    counts. ``trees`` are the finished trees not yet included in the blocks' stored steps, and ``saplings`` are
    the partial trees. A leaf's histogram concatenates the bins of its features: ``cells`` maps each feature's
    codes to bins, and ``first_cells`` maps each bin to the first bin of its feature.
    """

    model: int
    split: str
    churn_weight: float
    row_share: float
    boosted: bool
    penalties: Regularization
    base: float
    unit: float
    step_range: range
    trees: list[Tree]
    saplings: list[PartialTree]
    cells: dict[int, np.ndarray]
    first_cells: np.ndarray

    def packed(self) -> bytes:
        """Serialize the probe as plain data, since this package's classes may not be importable on executors."""
        partial_trees = [
            (vars(partial_tree.tree), *partial_tree[1:])
            for partial_tree in self.saplings
        ]
        state = {
            "penalties": tuple(self.penalties),
            "trees": list(map(vars, self.trees)),
            "saplings": partial_trees,
        }
        return pickle.dumps(vars(self) | state)

    @classmethod
    def unpacked(cls, data: bytes) -> "Probe":
        """Deserialize a probe from the output of ``packed``."""
        state = pickle.loads(data)
        state["saplings"] = [
            PartialTree(Tree(**tree), *rest) for tree, *rest in state["saplings"]
        ]
        state["trees"], state["penalties"] = [
            Tree(**tree) for tree in state["trees"]
        ], Regularization(*state["penalties"])
        return cls(**state)

    def sizes(self) -> list[int]:
        """Return the segment lengths of the sums array: predictions, steps, nodes, and a histogram per partial tree."""
        node_count = len(self.saplings[0].tree.left) if self.saplings else 0
        histogram_sizes = (
            len(partial_tree.leaves) * len(self.first_cells)
            for partial_tree in self.saplings
        )
        return [6, len(self.step_range), node_count, *histogram_sizes]

    def parts(self, sums: np.ndarray) -> list[np.ndarray]:
        """Split the sums array into views of its segments."""
        return np.split(sums, np.cumsum(self.sizes())[:-1])

    def steps(self, block: TrainingBlock) -> np.ndarray:
        """Return each row's sum of quantized leaf values over the trees fitted so far."""
        steps = block.steps.get(self.model, np.zeros_like(block.labels)).astype(
            np.int32
        )
        values = np.zeros(1, np.int32)
        indices = np.zeros_like(block.labels)
        for tree in self.trees:
            if tree.value.any():
                tree_values, tree_indices = tree.values_of(block.codes)
                if len(values) * len(tree_values) > _MAX_JOINT_STEPS:
                    steps += values.take(indices)
                    values, indices = tree_values, tree_indices
                else:
                    values = np.add.outer(values, tree_values).ravel()
                    indices = indices * np.uint16(len(tree_values)) + tree_indices
        steps += values.take(indices)
        return steps

    def answer(self, sums: np.ndarray) -> ProbeResult:
        """Compute the metrics and best splits from the sums merged over all rows."""
        predictions, class_counts, node_sums, *histograms = self.parts(sums)
        negatives = class_counts.real
        positives = class_counts.imag
        pair_count = negatives.sum() * positives.sum()
        return ProbeResult(
            predictions.view(float).reshape(3, 2, 2).astype(np.int64),
            (
                float(
                    np.sum(positives * (np.cumsum(negatives) - negatives / 2))
                    / pair_count
                )
                if pair_count
                else None
            ),
            node_sums.copy(),
            [
                list(self._best_splits(partial_tree, sums))
                for partial_tree, sums in zip(self.saplings, histograms)
            ],
        )

    def _best_splits(
        self, partial_tree: PartialTree, histogram: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the best split for each active leaf.

        Empty bins are skipped: they cannot change a split, and most bins are empty in a deep tree's small leaves.
        """
        bin_count = len(self.first_cells)
        chunk_size = max(1, _MAX_SEARCH_CELLS // bin_count) * bin_count
        for start in range(0, len(histogram), chunk_size):
            sums = histogram[start : start + chunk_size]
            is_candidate = filled(sums)
            is_candidate[::bin_count] = True
            indices = np.flatnonzero(is_candidate)
            slots = indices // bin_count
            bins = indices - slots * bin_count
            prefix_sums = np.concatenate([[0], np.cumsum(sums.take(indices))])
            leaf_starts = np.flatnonzero(bins == 0)
            total = np.rint(
                np.diff(prefix_sums[[*leaf_starts, -1]]) / len(partial_tree.features)
            )
            feature_starts = np.flatnonzero(
                np.diff(indices - bins + self.first_cells.take(bins), prepend=-1)
            )
            left = prefix_sums[1:] - prefix_sums[feature_starts].repeat(
                np.diff(feature_starts, append=len(indices))
            )
            right = total.take(slots) - left
            is_valid = (
                np.minimum(left.imag, right.imag) >= self.penalties.min_leaf_weight
            )
            scores = (
                self.penalties.merit(left) + self.penalties.merit(right)
            ) * is_valid
            max_indices = np.flatnonzero(
                scores == np.maximum.reduceat(scores, leaf_starts).take(slots)
            )
            best = max_indices[np.searchsorted(max_indices, leaf_starts)]
            gains = (scores[best] - self.penalties.merit(total)) / GRADIENT_SCALE
            yield from zip(
                gains.tolist(),
                bins[best].tolist(),
                left[best].tolist(),
                right[best].tolist(),
            )


def filled(sums: np.ndarray) -> np.ndarray:
    """Return a mask of the nonzero sums. Comparing as floats is several times faster than comparing as complex."""
    return (sums.view(float) != 0).view(np.uint16) != 0


class SplitBlock:
    """A block's rows grouped by role in one dataset split, shared by all models that use the split.

    If ``features`` is given, only the codes of those features are copied.
    """

    def __init__(
        self, block: TrainingBlock, split: str, features: list[int] | None = None
    ):
        self.block = block
        roles = block.roles[split]
        self.outcomes = roles * np.uint8(4) + block.labels
        self.validation = _mask_to_indexer(roles == VALIDATION)
        self.train = _mask_to_indexer(roles == TRAIN)
        self.validation_classes = np.array([1, 1j]).take(block.labels[self.validation])
        self.labels, self.draws = block.labels[self.train], block.draws[self.train]
        self.codes = np.zeros((len(block.codes), len(self.labels)), np.uint8)
        for feature in features or range(len(block.codes)):
            self.codes[feature] = block.codes[feature][self.train]
        self._cells = {}

    def add_to(self, sums: np.ndarray, probe: Probe) -> None:
        """Accumulate this block's statistics into a probe's sums, in place."""
        predictions, class_counts, node_sums, *histograms = probe.parts(sums)
        steps = probe.steps(
            self.block if probe.step_range else self._training_block(probe.model)
        )
        if not len(steps):
            return
        min_step = int(steps.min())
        margins = probe.base + probe.unit * np.arange(min_step, steps.max() + 1)
        steps = steps - min_step
        if probe.step_range:
            predicted = (
                steps >= int(np.searchsorted(margins, 0, side="right"))
            ) * np.uint8(2)
            predictions += (
                np.bincount(self.outcomes + predicted, minlength=12)
                .astype(float)
                .view(complex)
            )
            np.add.at(
                class_counts[min_step - probe.step_range.start :],
                steps[self.validation],
                self.validation_classes,
            )
            steps = steps[self.train]

        gradient_margins = (
            margins if probe.boosted else np.full(len(margins), probe.base)
        )
        gradients = _build_gradient_table(gradient_margins, probe.churn_weight).take(
            steps * 2 + self.labels
        )
        bins_by_feature = {
            feature: self._cells_of(feature, bin_by_code)
            for feature, bin_by_code in probe.cells.items()
        }
        for group in _group_partial_trees(probe):
            partial_trees = probe.saplings[group]
            if group.start and not any(
                partial_tree.leaves for partial_tree in partial_trees
            ):
                continue
            weights, salt = gradients, partial_trees[0].salt
            if salt:
                weights = gradients * (
                    self.draws * np.uint32(salt) < int(probe.row_share * 2**32)
                )
            leaf_ids = [
                partial_tree.tree.leaves_of(self.codes)
                for partial_tree in partial_trees
            ]
            if group.start == 0:
                np.add.at(node_sums, leaf_ids[0].astype(np.intp, copy=False), weights)
            feature_bins = [
                bins_by_feature[feature] for feature in partial_trees[0].features
            ]
            _add_histograms(
                histograms[group],
                partial_trees,
                leaf_ids,
                weights,
                feature_bins,
                len(probe.first_cells),
            )

    def _training_block(self, model_id: int) -> TrainingBlock:
        steps = (
            {model_id: self.block.steps[model_id][self.train]}
            if model_id in self.block.steps
            else {}
        )
        return TrainingBlock(
            self.block.lane, self.codes, self.labels, self.draws, {}, steps
        )

    def _cells_of(self, feature: int, bin_by_code: np.ndarray) -> "_Cells":
        offset = int(bin_by_code[0])
        cache_key = (feature, (bin_by_code - bin_by_code[0]).tobytes())
        size = int(bin_by_code[-1]) - offset + 1
        if cache_key not in self._cells:
            codes = self.codes[feature]
            self._cells[cache_key] = (
                codes
                if size == len(bin_by_code)
                else _translate_bytes(codes, bin_by_code - offset)
            )
        return _Cells(offset, size, self._cells[cache_key])


class _Cells(NamedTuple):
    """One feature's histogram bins: the offset of its first bin, the bin count, and each row's relative bin index."""

    first: int
    size: int
    by_row: np.ndarray


def _mask_to_indexer(mask: np.ndarray) -> np.ndarray | slice:
    """Convert a boolean mask to indices, or to a slice if the rows are contiguous, which avoids a copy."""
    start = int(mask.argmax())
    count = np.count_nonzero(mask)
    return (
        slice(start, start + count)
        if mask[start : start + count].all()
        else np.flatnonzero(mask)
    )


def _translate_bytes(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map uint8 codes through a lookup table. Unlike ``take``, this does not upcast the indices to 64 bits."""
    return np.frombuffer(
        codes.tobytes().translate(table.astype(np.uint8).tobytes().ljust(256)), np.uint8
    )


def _build_gradient_table(margins: np.ndarray, churn_weight: float) -> np.ndarray:
    """Return the quantized log loss gradient and hessian, indexed by margin and label. Churn rows have weight 1."""
    probability = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))[:, None]
    scale = GRADIENT_SCALE * np.array([1 / churn_weight, 1])
    return np.rint((probability - [0, 1]) * scale) + 1j * np.ceil(
        probability * (1 - probability) * scale
    )


def _group_partial_trees(probe: Probe) -> Iterator[slice]:
    """Yield slices of consecutive partial trees that use the same rows and features and fit in a joint histogram."""
    partial_trees, start = probe.saplings, 0
    for end in range(1, len(partial_trees) + 1):
        run = partial_trees[start : end + 1]
        too_large = (
            math.prod(tree.slot_count() for tree in run) * len(probe.first_cells)
            > _MAX_JOINT_CELLS
        )
        if (
            end == len(partial_trees)
            or too_large
            or (run[0].features, run[0].salt) != (run[-1].features, run[-1].salt)
        ):
            yield slice(start, end)
            start = end


def _add_histograms(
    histograms: list[np.ndarray],
    partial_trees: list[PartialTree],
    leaf_ids_by_tree: list[np.ndarray],
    weights: np.ndarray,
    features: list[_Cells],
    bin_count: int,
) -> None:
    """Build a joint histogram with a slot axis per partial tree, and add its marginal sums to ``histograms``.

    A single partial tree is accumulated directly, without a joint histogram.
    """
    if not any(partial_tree.leaves for partial_tree in partial_trees):
        return
    shape = [tree.slot_count() for tree in partial_trees]
    slots = partial_trees[0].slots(leaf_ids_by_tree[0])
    for partial_tree, leaf_ids in zip(partial_trees[1:], leaf_ids_by_tree[1:]):
        slots = slots * np.uint16(partial_tree.slot_count()) + partial_tree.slots(
            leaf_ids
        )
    if all(
        len(partial_tree.leaves) < partial_tree.slot_count()
        for partial_tree in partial_trees
    ):
        is_active = slots < math.prod(shape) - 1
        if 4 * np.count_nonzero(is_active) < 3 * len(is_active):
            active_rows = np.flatnonzero(is_active)
            slots = slots.take(active_rows)
            weights = weights.take(active_rows)
            features = [
                bins._replace(by_row=bins.by_row.take(active_rows)) for bins in features
            ]
        elif len(partial_trees) == 1:
            slots = slots * is_active
            weights = weights * is_active
    if len(partial_trees) == 1:
        _accumulate_rows(histograms[0].reshape(-1, bin_count), slots, weights, features)
        return
    joint = np.zeros([*shape, bin_count], complex)
    _accumulate_rows(joint.reshape(-1, bin_count), slots, weights, features)
    for partial_tree, histogram in zip(partial_trees, histograms):
        histogram += (
            joint[: len(partial_tree.leaves)]
            .sum(axis=tuple(range(1, joint.ndim - 1)))
            .reshape(-1)
        )
        joint = joint.sum(axis=0)


def _bundle_features(features: list[_Cells], max_bins: int) -> list[list[_Cells]]:
    """Greedily bundle features, up to ``max_bins`` joint bins per bundle. A larger feature gets its own bundle."""
    bundles = []
    for bins in sorted(features, key=lambda bins: -bins.size):
        candidates = (
            group
            for group in bundles
            if math.prod(other.size for other in group) * bins.size <= max_bins
        )
        if bundle := next(candidates, None):
            bundle.insert(0, bins)
        else:
            bundles.append([bins])
    return bundles


def _accumulate_rows(
    histogram: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    features: list[_Cells],
) -> None:
    """Add each row's weight to ``histogram[slot, bin]`` for every feature, using one pass per feature bundle."""
    offsets = slots * np.intp(histogram.shape[1])
    indices = np.empty(len(slots), np.intp)
    for bundle in _bundle_features(
        features,
        min(len(slots) // _ROWS_PER_BUNDLE_CELL, _MAX_JOINT_CELLS) // len(histogram),
    ):
        if len(bundle) == 1:
            np.add.at(
                histogram.reshape(-1)[bundle[0].first :],
                np.add(offsets, bundle[0].by_row, out=indices),
                weights,
            )
            continue
        joint_bins = slots.astype(np.uint16)
        for bins in bundle:
            joint_bins *= bins.size
            joint_bins += bins.by_row
        indices[:] = joint_bins
        joint = np.zeros(
            len(histogram) * math.prod(bins.size for bins in bundle), complex
        )
        np.add.at(joint, indices, weights)
        for bins in bundle:
            joint = joint.reshape(len(histogram), bins.size, -1)
            histogram[:, bins.first : bins.first + bins.size] += joint.sum(axis=2)
            joint = joint.sum(axis=1)
