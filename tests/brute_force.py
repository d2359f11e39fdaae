"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from typing import Any

import numpy as np


def encode_features(model: dict, features: dict[str, Any]) -> dict[str, float]:
    values = {}
    for spec in model["inputs"]:
        value = features.get(spec["feature"])
        if spec["category"] is None:
            values[spec["input_name"]] = (
                spec["fill_value"] if value is None else float(value)
            )
        else:
            category = (
                "missing"
                if value is None or (spec["feature"] == "gender" and not value)
                else str(value)
            )
            values[spec["input_name"]] = float(category == spec["category"])
    return values


def compute_shapley_values(
    nodes: list[dict], values: dict[str, float]
) -> tuple[float, dict[str, float]]:
    """Return the sum of the tree predictions and each input's Shapley value, enumerating all coalitions."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree"]][node["node"]] = node
    leaf_sum = 0.0
    contributions = dict.fromkeys(values, 0.0)
    for tree in trees.values():
        features = sorted({node["input_name"] for node in tree.values()} - {None})
        coalitions = np.arange(2 ** len(features))
        coalition_values = _compute_coalition_values(
            tree,
            0,
            values,
            {feature: coalitions >> i & 1 == 1 for i, feature in enumerate(features)},
        )
        leaf_sum += float(np.ravel(coalition_values)[-1])
        weights = np.array(
            [
                1 / (len(features) * math.comb(len(features) - 1, k))
                for k in range(len(features))
            ]
        )
        for i, feature in enumerate(features):
            without_feature = coalitions[coalitions >> i & 1 == 0]
            sizes = sum(without_feature >> j & 1 for j in range(len(features)))
            contributions[feature] += float(
                weights[sizes]
                @ (
                    coalition_values[without_feature | 1 << i]
                    - coalition_values[without_feature]
                )
            )
    return leaf_sum, contributions


def _compute_coalition_values(
    tree: dict,
    node_id: int,
    values: dict[str, float],
    in_coalition: dict[str, np.ndarray],
):
    node = tree[node_id]
    if node["input_name"] is None:
        return node["leaf_value"]
    yes, no = (
        _compute_coalition_values(tree, node[child], values, in_coalition)
        for child in ("yes_node", "no_node")
    )
    weighted_mean = (
        yes * tree[node["yes_node"]]["cover"] + no * tree[node["no_node"]]["cover"]
    ) / node["cover"]
    return np.where(
        in_coalition[node["input_name"]],
        yes if values[node["input_name"]] < node["threshold"] else no,
        weighted_mean,
    )


def compute_score(model: dict, features: dict[str, Any]) -> dict[str, Any]:
    leaf_sum, contributions = compute_shapley_values(
        model["nodes"], encode_features(model, features)
    )
    log_odds = (
        model["calibration_slope"] * (model["base_margin"] + leaf_sum)
        + model["calibration_intercept"]
    )
    top_features = sorted(
        contributions, key=lambda name: (-round(abs(contributions[name]), 12), name)
    )[:3]
    return {
        "calibrated_churn_probability": 1 / (1 + math.exp(-log_odds)),
        "model_version": model["model_version"],
        "top_contributing_features": ", ".join(
            f"{name}:{contributions[name]:+.3f}" for name in top_features
        ),
    }


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_logistic(inputs: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the summed log loss by damped Newton steps; the last weight is the unpenalised intercept."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalties = np.diag([penalty] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - targets) + penalties @ weights
        weights -= 0.5 * np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalties, gradient
        )
    return weights


def fit_isotonic(labels, scores) -> tuple[np.ndarray, list[float]]:
    """Fit an isotonic regression using the max-min formula.

    Each fitted value is the mean label of an interval containing the score, minimised over
    interval ends and then maximised over interval starts.
    """
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    cum_positives = np.concatenate([[0], np.cumsum(np.bincount(score_indices, labels))])
    cum_counts = np.concatenate([[0], np.cumsum(np.bincount(score_indices))])

    def compute_fitted_value(i: int) -> float:
        means = (cum_positives[i + 1 :] - cum_positives[: i + 1, None]) / (
            cum_counts[i + 1 :] - cum_counts[: i + 1, None]
        )
        return float(means.min(axis=1).max())

    return unique_scores, [compute_fitted_value(i) for i in range(len(unique_scores))]
