"""Gradient-boosted trees, trained with repeated Spark scans shared across many models.

Feature selection and hyperparameter search need hundreds of fits with L2 regularization and truncation at the
best validation AUC. MLlib's boosting supports neither, and runs one Spark job per level, tree and model.
Here one job advances every active model by a full tree: each model grows its next few trees concurrently,
one level per scan, and a tree's leaf values are computed from the latest gradients when it is finalized.
"""

import math
import time
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np

from holdfast.models.probes import (
    GRADIENT_SCALE,
    ProbeResult,
    Regularization,
    Probe,
    PartialTree,
)
from holdfast.models.training_rows import MAX_THRESHOLDS, TrainingRows
from holdfast.models.trees import Ensemble, Tree
from holdfast.settings import CHURN_WEIGHT

# Limits on memory use per scan. Work that does not fit is deferred to a later scan, never dropped.
MAX_CONCURRENT_MODELS = 200
MAX_SCAN_SUMS = 2**23
MAX_PARTIAL_TREE_SUMS = 2**21
# Completed trees are folded into the stored rows once re-evaluating them exceeds this many splits per model, and scans
# since the last fold have taken at least this multiple of that fold's duration. Folding does not affect results.
FOLD_AFTER_SPLITS = 200
SCAN_TIME_PER_FOLD = 8
# Leaf values are clipped to MAX_STEP times the learning rate and quantized to about 1/32 of the learning rate.
MAX_STEP = 4.0
UNITS_PER_RATE = 32
_MIN_RATE = 1e-6


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for tree training.

    By default all ``max_trees`` are trained, and the model is truncated at its best validation AUC. A lower
    ``patience`` stops early once that many trees have improved the AUC by no more than ``min_progress``; None disables
    early stopping and truncation. If ``boosted`` is False, trees are trained independently and averaged, giving a
    random forest. A split must reduce the loss by more than half of ``min_gain``. Training ends once further trees
    could not change any score. A ``churn_weight`` of None balances the total class weights. Regularization parameters
    are on a scale where a churn row has weight 1.
    """

    learning_rate: float = 0.2
    max_depth: int = 3
    max_trees: int = 500
    l2_penalty: float = 3.0
    max_thresholds: int = 63
    churn_weight: float | None = CHURN_WEIGHT
    patience: int | None = 500
    min_progress: float = 0.0
    l1_penalty: float = 0.0
    min_gain: float = 1.0
    min_leaf_weight: float = 1.0
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    boosted: bool = True
    seed: int = 0


@dataclass(frozen=True)
class FitRequest:
    """Specification of a model to fit on the rows whose ``split`` column is 'train'."""

    features: tuple[str, ...]
    settings: BoostingParams = BoostingParams()
    split: str = "dataset"


@dataclass(frozen=True)
class FitResult:
    """A fitted model. ``predictions`` holds confusion matrices, indexed by dataset role, predicted class and label."""

    request: FitRequest
    ensemble: Ensemble
    validation_auc: float | None
    predictions: np.ndarray
    seconds: float

    def class_auc(self, role: int) -> float | None:
        """Return the balanced accuracy (mean of TPR and TNR) at threshold 0.5, or None if a class is absent."""
        label_counts = self.predictions[role].sum(axis=0)
        return (
            float(np.mean(np.diag(self.predictions[role]) / label_counts))
            if label_counts.all()
            else None
        )


class _GrowingTree:
    """A tree under construction, with bin codes as thresholds. ``found`` holds the best splits of ``open`` leaves."""

    def __init__(self, features: list[int], salt: int | None, num_prior_trees: int):
        self.features = features
        self.salt = salt
        self.earlier_trees = num_prior_trees
        self.nodes = [(0, MAX_THRESHOLDS, 0)]
        self.depths = [0]
        self.open, self.found = deque([0]), []

    def split(self, leaf: int, feature: int, bin_code: int, max_depth: int) -> None:
        children = range(len(self.nodes), len(self.nodes) + 2)
        depth = self.depths[leaf] + 1
        self.nodes[leaf] = (feature, bin_code, children[0])
        self.nodes += [(0, MAX_THRESHOLDS, node) for node in children]
        self.depths += depth, depth
        if depth < max_depth:
            self.open += children

    def tree(self, value: np.ndarray | None = None) -> Tree:
        feature, bin_code, left = np.array(self.nodes).T.copy()
        return Tree(feature, bin_code.astype(np.uint8), left, value)

    def sapling(self, leaf_count: int) -> PartialTree:
        leaves = islice(self.open, len(self.found), len(self.found) + leaf_count)
        return PartialTree(self.tree(), list(leaves), self.features, self.salt)


class _Learner:
    """Training state for one model. ``probe`` builds the next scan request and ``learn`` applies its result."""

    _numbers = count()

    def __init__(self, rows: TrainingRows, request: FitRequest):
        self.rows = rows
        self.request = request
        self.settings = request.settings
        self.number = next(self._numbers)
        self.started = time.monotonic()
        self.random = np.random.default_rng(self.settings.seed)
        self.features = [rows.features.index(name) for name in request.features]
        self.penalties = Regularization(
            l1=self.settings.l1_penalty * GRADIENT_SCALE,
            l2=max(self.settings.l2_penalty * GRADIENT_SCALE, 1.0),
            min_leaf_weight=max(self.settings.min_leaf_weight * GRADIENT_SCALE, 1.0),
        )

        churn_rate = min(
            max(rows.churn_rates[request.split] or 0.0, _MIN_RATE), 1 - _MIN_RATE
        )
        self.churn_weight = self.settings.churn_weight or (1 - churn_rate) / churn_rate
        self.unit = 2.0 ** math.floor(
            math.log2(self.settings.learning_rate / UNITS_PER_RATE)
        )
        self.base = self.unit * round(
            math.log(self.churn_weight * churn_rate / (1 - churn_rate)) / self.unit
        )

        # Cells are histogram bins. A split at a bin sends it and the feature's lower bins to the left child.
        self.cells, bin_layout = {}, []
        for feature in self.features:
            num_thresholds = len(rows.thresholds[feature])
            num_selected = min(num_thresholds, self.settings.max_thresholds)
            bin_codes = (
                np.arange(1, num_selected + 1)
                * (num_thresholds + 1)
                // (num_selected + 1)
                - 1
            )
            self.cells[feature] = len(bin_layout) + np.searchsorted(
                bin_codes, np.arange(num_thresholds + 1)
            )
            bin_layout += [
                (feature, bin_code, len(bin_layout))
                for bin_code in (*bin_codes, MAX_THRESHOLDS)
            ]
        self.cell_feature, self.cell_code, self.first_cells = np.array(bin_layout).T

        self.trees = []
        self.drafts = []
        self.converged = False
        self.folded, self.step_range = 0, range(1)
        self.aucs = []
        self.best_size = 0
        self.best_predictions = None
        self._start_draft()

    def _draw_features(self) -> list[int]:
        sample_size = max(1, round(self.settings.feature_share * len(self.features)))
        return sorted(
            self.random.choice(self.features, sample_size, replace=False).tolist()
        )

    def _start_draft(self) -> None:
        settings = self.settings
        if len(self.drafts) < min(
            settings.max_depth, settings.max_trees - len(self.trees)
        ):
            salt = (
                int(self.random.integers(2**32)) | 1 if settings.row_share < 1 else None
            )
            self.drafts.append(
                _GrowingTree(self._draw_features(), salt, len(self.trees))
            )

    def _unit(self, num_trees: int) -> float:
        return self.unit if self.settings.boosted else self.unit / max(num_trees, 1)

    def _complete(self) -> bool:
        return len(self.trees) >= self.settings.max_trees or self.converged

    def probe(self, max_sums: int = 0) -> Probe:
        """Build the next scan request, with as many leaves as fit in ``max_sums`` histogram sums, but at least one."""
        settings, partial_trees = self.settings, []
        leaf_budget, max_per_tree = (
            max(1, limit // len(self.first_cells))
            for limit in (max_sums, MAX_PARTIAL_TREE_SUMS)
        )
        for growing_tree in self.drafts:
            partial_trees.append(growing_tree.sapling(min(leaf_budget, max_per_tree)))
            leaf_budget -= len(partial_trees[-1].leaves)
        # Without truncation, the model only needs to be evaluated once training is complete.
        should_evaluate = settings.patience is not None or self._complete()
        return Probe(
            model=self.number,
            split=self.request.split,
            churn_weight=self.churn_weight,
            row_share=settings.row_share,
            boosted=settings.boosted,
            penalties=self.penalties,
            base=self.base,
            unit=self._unit(len(self.trees)),
            step_range=self.step_range if should_evaluate else range(0),
            trees=self.trees[self.folded :],
            saplings=partial_trees,
            cells=self.cells,
            first_cells=self.first_cells,
        )

    def learn(self, result: ProbeResult) -> FitResult | None:
        """Advance training with a scan result. Return the fitted model when training ends, otherwise None."""
        if len(self.trees) > len(self.aucs) and self._judge(
            result.validation_auc, result.predictions
        ):
            return self._result()
        for growing_tree, splits in zip(self.drafts, result.splits):
            growing_tree.found += splits
        # Grow a level only after all its leaves are evaluated, so trees do not depend on how many scans that takes.
        if any(
            len(growing_tree.found) < len(growing_tree.open)
            for growing_tree in self.drafts
        ):
            return None
        child_sums = [self._grow(growing_tree) for growing_tree in self.drafts]
        if not self.drafts[0].open:
            self._finish(
                self.drafts.pop(0), np.concatenate([result.by_node, child_sums[0]])
            )
        self._start_draft()
        return None

    def _judge(self, auc: float | None, predictions: np.ndarray) -> bool:
        """Track the best tree count and return whether to stop. An undefined AUC counts as no improvement."""
        self.aucs.append(auc)
        num_trees = len(self.trees)
        patience = self.settings.patience
        if (
            num_trees == 1
            or patience is None
            or auc is None
            or auc > self.aucs[self.best_size - 1]
        ):
            self.best_size, self.best_predictions = num_trees, predictions
        if self._complete():
            return True
        # The first trees grow concurrently from the same gradients, so little improvement is expected from them.
        if patience is None or num_trees <= patience + len(self.drafts):
            return False
        return (
            auc is None
            or max(self.aucs[-patience:])
            <= max(self.aucs[:-patience]) + self.settings.min_progress
        )

    def _grow(self, growing_tree: _GrowingTree) -> list[complex]:
        """Split leaves whose gain exceeds ``min_gain``, best first. Return the new nodes' gradient statistics."""
        candidates = [
            (*split, growing_tree.open.popleft()) for split in growing_tree.found
        ]
        child_sums, growing_tree.found = [], []
        for gain, bin_idx, left_sum, right_sum, leaf in sorted(
            candidates, key=lambda split: -split[0]
        ):
            if gain <= self.settings.min_gain:
                break
            growing_tree.split(
                leaf,
                int(self.cell_feature[bin_idx]),
                int(self.cell_code[bin_idx]),
                self.settings.max_depth,
            )
            child_sums += left_sum, right_sum
            if (len(growing_tree.nodes) + 1) // 2 == self.settings.max_leaves:
                growing_tree.open.clear()
                break
        if not self.settings.boosted:
            # Resample features per level: a tree that never sees the strong features only dilutes the forest average.
            growing_tree.features = self._draw_features()
        return child_sums

    def _finish(self, growing_tree: _GrowingTree, node_sums: np.ndarray) -> None:
        step = self.penalties.newton_step(node_sums)
        if not self.settings.boosted:
            # In a forest, later trees do not correct a partial step, so step all the way to the leaf's churn rate.
            base_rate = 1 / (1 + math.exp(-self.base))
            leaf_rate = np.clip(
                base_rate + step * base_rate * (1 - base_rate), _MIN_RATE, 1 - _MIN_RATE
            )
            step = np.log(leaf_rate / (1 - leaf_rate)) - self.base
        step = np.clip(step, -MAX_STEP, MAX_STEP) * self.settings.learning_rate
        tree = growing_tree.tree(np.rint(step / self.unit).astype(np.int32))
        tree.value[tree.splits] = 0
        self.trees.append(tree)
        # If no score changed while this tree grew, then without subsampling every later tree would be identical.
        subsampled = min(self.settings.row_share, self.settings.feature_share) < 1
        self.converged = not subsampled and not any(
            t.value.any() for t in self.trees[growing_tree.earlier_trees :]
        )
        self.step_range = range(
            self.step_range.start + tree.value.min(),
            self.step_range.stop + tree.value.max(),
        )

    def _result(self) -> FitResult:
        """Build the best ensemble, converting bin codes to feature thresholds and quantized leaf values to log-odds."""
        trees = []
        for tree in self.trees[: self.best_size]:
            feature = np.zeros(len(tree.left), int)
            threshold = np.full(len(tree.left), np.inf)
            value = tree.value * self._unit(self.best_size) + (
                0.0 if trees else self.base
            )
            for split in tree.splits:
                feature[split] = self.features.index(tree.feature[split])
                threshold[split] = self.rows.thresholds[tree.feature[split]][
                    tree.threshold[split]
                ]
                value[split] = 0.0
            trees.append(Tree(feature, threshold, tree.left, value))
        ensemble = Ensemble(self.request.features, tuple(trees))
        seconds = time.monotonic() - self.started
        return FitResult(
            self.request,
            ensemble,
            self.aucs[self.best_size - 1],
            self.best_predictions,
            seconds,
        )

    def repeated_splits(self) -> int:
        """Estimate the per-scan cost of trees not yet folded. Capped per tree, as a row visits only part of a large one."""
        return sum(
            min(len(tree.left) // 2, 100) + 1 for tree in self.trees[self.folded :]
        )


def fit_as_completed(
    rows: TrainingRows, requests: Iterable[FitRequest]
) -> Iterator[FitResult]:
    """Fit models with shared scans, yielding each as it completes. Concurrent fits do not affect each other's results."""
    pending, running, next_fold_time = iter(requests), [], 0.0
    while running := running + [
        _Learner(rows, req)
        for req in islice(pending, MAX_CONCURRENT_MODELS - len(running))
    ]:
        now = time.monotonic()
        total_splits = sum(learner.repeated_splits() for learner in running)
        if now >= next_fold_time and total_splits > FOLD_AFTER_SPLITS * len(running):
            rows.fold([learner.probe() for learner in running])
            next_fold_time = now + (1 + SCAN_TIME_PER_FOLD) * (time.monotonic() - now)
            for learner in running:
                learner.folded = len(learner.trees)
        probes, num_sums = [], 0
        for learner in running:
            probes.append(learner.probe(MAX_SCAN_SUMS - num_sums))
            num_sums += sum(probes[-1].sizes())
            if num_sums > MAX_SCAN_SUMS:
                break
        for learner, result in zip(running.copy(), rows.scan(probes)):
            if fit := learner.learn(result):
                running.remove(learner)
                yield fit


def fit_all(
    rows: TrainingRows, requests: Iterable[FitRequest]
) -> dict[FitRequest, FitResult]:
    """Deduplicate the requests, fit them with shared scans and return the results keyed by request."""
    return {fit.request: fit for fit in fit_as_completed(rows, dict.fromkeys(requests))}
