import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from holdfast.models import probes
from holdfast.models.probes import (
    GRADIENT_SCALE,
    TRAIN,
    TrainingBlock,
    Regularization,
    Probe,
    PartialTree,
    SplitBlock,
)
from holdfast.models.trees import Tree

CODE_COUNTS = (2, 3, 5, 256, 256, 256)


def full_tree(depth: int, seed: int = 0) -> Tree:
    rng = np.random.default_rng(seed)
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_internal = nodes < 2**depth - 1
    threshold = np.where(is_internal, rng.integers(64, 192, len(nodes)), 255).astype(
        np.uint8
    )
    value = (rng.integers(-99, 99, len(nodes)) * ~is_internal).astype(np.int32)
    return Tree(
        rng.integers(3, 6, len(nodes)) * is_internal,
        threshold,
        np.where(is_internal, 2 * nodes + 1, nodes),
        value,
    )


def find_leaf(tree: Tree, row: np.ndarray, node: int = 0) -> int:
    left = tree.left[node]
    return (
        node
        if left == node
        else find_leaf(
            tree, row, left + int(row[tree.feature[node]] > tree.threshold[node])
        )
    )


def make_block(num_rows: int) -> TrainingBlock:
    rng = np.random.default_rng(num_rows)
    codes = np.array(
        [rng.integers(count, size=num_rows) for count in CODE_COUNTS], np.uint8
    )
    labels = rng.integers(2, size=num_rows, dtype=np.uint8)
    roles = np.uint8(rng.random(num_rows) < 0.2)
    return TrainingBlock(
        0, codes, labels, np.zeros(num_rows, np.uint32), {"dataset": roles}
    )


def make_probe(*depths: int, skipped_leaves: int = 0) -> Probe:
    bins_by_feature, bin_offsets = {}, []
    for feature, count in enumerate(CODE_COUNTS):
        code_to_bin = np.arange(count) // (4 if feature == 4 else 1)
        bins_by_feature[feature] = len(bin_offsets) + code_to_bin
        bin_offsets += [len(bin_offsets)] * (code_to_bin[-1] + 1)
    leaf_ranges = (
        range(2**depth - 1 + skipped_leaves, 2 ** (depth + 1) - 1) for depth in depths
    )
    partial_trees = [
        PartialTree(full_tree(depth), list(leaves), list(bins_by_feature), None)
        for depth, leaves in zip(depths, leaf_ranges)
    ]
    regularization = Regularization(0.0, GRADIENT_SCALE, 1.0)
    bin_layout = (bins_by_feature, np.array(bin_offsets))
    return Probe(
        0,
        "dataset",
        1.0,
        1.0,
        True,
        regularization,
        0.0,
        1 / 64,
        range(1),
        [],
        partial_trees,
        *bin_layout
    )


def compute_probe_sums(block: TrainingBlock, probe: Probe) -> np.ndarray:
    sums = np.zeros(sum(probe.sizes()), complex)
    SplitBlock(block, "dataset").add_to(sums, probe)
    return sums


def test_split_search_skips_empty_bins(monkeypatch):
    def merit_spy(
        regularization: Regularization, sums: np.ndarray, original=Regularization.merit
    ) -> np.ndarray:
        evaluated_sizes.append(sums.size)
        return original(regularization, sums)

    probe, evaluated_sizes = make_probe(8), []
    sums = compute_probe_sums(make_block(500), probe)
    score_fn = probe.penalties.merit
    leaf_histograms = probe.parts(sums)[3].reshape(256, -1)
    left = np.hstack(
        [
            leaf_histograms[:, np.unique(bins)].cumsum(axis=1)
            for bins in probe.cells.values()
        ]
    )
    right = left[:, -1:] - left
    split_scores = (score_fn(left) + score_fn(right)) * (
        np.minimum(left.imag, right.imag) >= 1
    )
    monkeypatch.setattr(Regularization, "merit", merit_spy)
    gains, bins, *_ = zip(*probe.answer(sums).splits[0])
    assert list(bins) == split_scores.argmax(axis=1).tolist()
    assert (
        list(gains)
        == (
            (split_scores.max(axis=1) - score_fn(left[:, -1])) / GRADIENT_SCALE
        ).tolist()
    )
    assert sum(evaluated_sizes) < leaf_histograms.size / 10


def test_routing_avoids_per_row_lookups_in_top_levels_of_deep_tree():
    class SpyArray(np.ndarray):
        def take(self, indices: np.ndarray) -> np.ndarray:
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices)

    tree = full_tree(8)
    codes = make_block(300).codes
    lookup_sizes = []
    assert tree.route(codes.view(SpyArray)).tolist() == [
        find_leaf(tree, row) for row in codes.T
    ]
    assert sum(lookup_sizes) == 3 * 300


@pytest.mark.parametrize(
    ("depths", "skipped"),
    [((2, 1, 0), 0), ((2, 1, 0), 1), ((3,), 7), ((7, 2), 3), ((7,), 99)],
)
def test_histograms_include_each_training_row_once_per_feature(depths, skipped):
    block = make_block(3000)
    probe = make_probe(*depths, skipped_leaves=skipped)
    train_mask = block.roles["dataset"] == TRAIN
    for partial_tree, histogram in zip(
        probe.saplings, probe.parts(compute_probe_sums(block, probe))[3:]
    ):
        expected = np.zeros(
            (len(partial_tree.tree.left), len(probe.first_cells)), complex
        )
        for row, label in zip(block.codes.T[train_mask], block.labels[train_mask]):
            bins = [
                code_to_bin[code]
                for code_to_bin, code in zip(probe.cells.values(), row)
            ]
            expected[find_leaf(partial_tree.tree, row), bins] += (
                complex(0.5 - label, 0.25) * GRADIENT_SCALE
            )
        assert np.array_equal(histogram, expected[partial_tree.leaves].ravel())


def test_accumulating_block_does_not_copy_large_histogram():
    split_block = SplitBlock(make_block(2000), "dataset")
    probe = make_probe(9)
    sums = np.zeros(sum(probe.sizes()), complex)
    tracemalloc.start()
    split_block.add_to(sums, probe)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < sums.nbytes / 4


def test_features_with_few_bins_are_bundled():
    features = [probes._Cells(0, size, None) for size in (2, 41, 10, 41, 2, 256)]
    sizes = [
        [feature.size for feature in bundle]
        for bundle in probes._bundle_features(features, 500)
    ]
    assert sizes == [[256], [10, 41], [2, 2, 41]]


def test_steps_sum_leaf_values_and_skip_all_zero_trees():
    block = make_block(200)
    trees = [
        full_tree(depth, seed) for seed, depth in enumerate([3, 3, 3, 3, 0, 7, 2, 1])
    ]
    unroutable_tree = replace(
        trees[0], feature=None, value=np.zeros_like(trees[0].value)
    )
    expected = [
        sum(tree.value[find_leaf(tree, row)] for tree in trees) for row in block.codes.T
    ]
    assert (
        replace(make_probe(), trees=[*trees, unroutable_tree]).steps(block).tolist()
        == expected
    )


def test_steps_skip_splits_with_equal_child_values():
    class SpyArray(np.ndarray):
        def __gt__(self, threshold: int) -> np.ndarray:
            compared_thresholds.append(threshold)
            return np.asarray(self) > threshold

    block, compared_thresholds = make_block(200), []
    tree = replace(
        full_tree(3), value=np.array([0] * 7 + [-4] * 4 + [9, 9, 2, 5], np.int32)
    )
    steps = replace(make_probe(), trees=[tree]).steps(
        replace(block, codes=block.codes.view(SpyArray))
    )
    assert steps.tolist() == [tree.value[find_leaf(tree, row)] for row in block.codes.T]
    assert sorted(compared_thresholds) == sorted(tree.threshold[[0, 2, 6]])


@pytest.mark.parametrize("scale", [1, 3, 1000])
def test_steps_add_to_accumulated_steps_without_overflow(scale):
    block = make_block(200)
    accumulated_steps = np.arange(-100, 100, dtype=np.int8)
    trees = [
        replace(tree, value=tree.value * scale) for tree in map(full_tree, [0, 2, 6, 8])
    ]
    expected = accumulated_steps + np.array(
        [
            sum(tree.value[find_leaf(tree, row)] for tree in trees)
            for row in block.codes.T
        ]
    )
    assert np.array_equal(
        replace(make_probe(), trees=trees).steps(
            replace(block, steps={0: accumulated_steps})
        ),
        expected,
    )
