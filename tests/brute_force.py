"""Brute-force reference implementations of the model computations, written directly from their definitions."""

from itertools import combinations
from math import comb

import numpy as np


def pinball_loss(labels, predictions, level: float) -> float:
    errors = np.asarray(labels) - np.asarray(predictions)
    return float(np.mean(np.where(errors >= 0, level * errors, (level - 1) * errors)))


def expected_value(nodes: list[dict], row: dict, known_features) -> float:
    """Return a tree's expected output, following splits on ``known_features`` and weighting other branches by cover."""
    nodes_by_id = {node["node_no"]: node for node in nodes}

    def evaluate_subtree(node: dict) -> float:
        if node.get("feature") is None:
            return node["leaf_value"]
        left = nodes_by_id[node["left_node"]]
        right = nodes_by_id[node["right_node"]]
        if node["feature"] in known_features:
            return evaluate_subtree(
                left if row[node["feature"]] <= node["threshold"] else right
            )
        return (
            left["cover"] * evaluate_subtree(left)
            + right["cover"] * evaluate_subtree(right)
        ) / node["cover"]

    return evaluate_subtree(nodes_by_id[0])


def prediction(trees: list[list[dict]], row: dict) -> float:
    return sum(expected_value(nodes, row, row) for nodes in trees)


def exact_shapley_values(trees: list[list[dict]], row: dict) -> dict[str, float]:
    """Compute each feature's Shapley value by enumerating all subsets of the features that each tree uses."""
    shapley_values = dict.fromkeys([*row, "bias"], 0.0)
    for nodes in trees:
        split_features = {node["feature"] for node in nodes if node.get("feature")}
        subsets = (
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        )
        subset_values = {
            subset: expected_value(nodes, row, subset) for subset in subsets
        }
        shapley_values["bias"] += subset_values[frozenset()]
        for subset in subset_values:
            for feature in split_features - subset:
                weight = 1 / (
                    len(split_features) * comb(len(split_features) - 1, len(subset))
                )
                shapley_values[feature] += weight * (
                    subset_values[subset | {feature}] - subset_values[subset]
                )
    return shapley_values
