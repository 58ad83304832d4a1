"""Row-by-row reference implementation of stored tree evaluation, used to verify the jobs."""

import math
from itertools import combinations

import numpy as np


def leaf(value: float, cover: float = 1.0) -> dict:
    return {"feature": None, "cover": cover, "leaf_value": value}


def split(feature: str, threshold: float, left: int, right: int, cover: float) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "left_node": left,
        "right_node": right,
        "cover": cover,
    }


def make_stump(
    feature: str,
    threshold: float,
    left_value: float,
    right_value: float,
    tree_id: int = 1,
) -> dict:
    return {
        "tree_id": tree_id,
        "nodes": [
            split(feature, threshold, 1, 2, 4.0),
            leaf(left_value, 3.0),
            leaf(right_value, 1.0),
        ],
    }


def compute_expected_tree_value(
    nodes: list[dict], known_features: dict, node_index: int = 0
) -> float:
    """Return the expected tree output, following splits on known features and weighting other splits by cover."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_node"], node["right_node"]
    if node["feature"] in known_features:
        value = known_features[node["feature"]]
        return compute_expected_tree_value(
            nodes,
            known_features,
            children[bool(value is not None and value > node["threshold"])],
        )
    return (
        sum(
            nodes[child]["cover"]
            * compute_expected_tree_value(nodes, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def margin(trees: list[dict], known_features: dict) -> float:
    return sum(
        compute_expected_tree_value(tree["nodes"], known_features) for tree in trees
    )


def compute_shapley_values(trees: list[dict], row: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    shapley_values = dict.fromkeys(row, 0.0)
    for tree in trees:
        tree_features = {node["feature"] for node in tree["nodes"]} - {None}
        subsets = (
            frozenset(subset)
            for size in range(len(tree_features) + 1)
            for subset in combinations(tree_features, size)
        )
        subset_values = {
            subset: compute_expected_tree_value(
                tree["nodes"], {feature: row[feature] for feature in subset}
            )
            for subset in subsets
        }
        for subset in subset_values:
            for feature in tree_features - subset:
                shapley_values[feature] += (
                    (subset_values[subset | {feature}] - subset_values[subset])
                    / len(tree_features)
                    / math.comb(len(tree_features) - 1, len(subset))
                )
    return shapley_values


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def calibrated(points: list[dict], raw_score: float) -> float:
    return np.interp(
        raw_score,
        *zip(
            *sorted((point["raw_score"], point["calibrated_score"]) for point in points)
        )
    )
