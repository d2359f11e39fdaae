"""Tests that rows with the same split decisions along a branch share one Shapley value computation."""

from __future__ import annotations

import numpy as np
import pytest

from lapsewise.ml import trees
from lapsewise.ml.saved_model import ModelInput, SavedModel
from lapsewise.ml.trees import Ensemble, Node, top_contributions
from lapsewise.scoring import scorer
from tests import brute_force

FEATURE_NAMES = list("abcde")


def make_full_tree(depth: int) -> list[Node]:
    rng = np.random.default_rng(depth)
    first_leaf = 2**depth - 1
    nodes = {
        n: Node(0, n, n % 7 + 1, leaf_value=rng.normal())
        for n in range(first_leaf, 2 * first_leaf + 1)
    }
    for n in reversed(range(first_leaf)):
        yes_child = nodes[2 * n + 1]
        no_child = nodes[2 * n + 2]
        nodes[n] = Node(
            0,
            n,
            yes_child.cover + no_child.cover,
            FEATURE_NAMES[rng.integers(5)],
            rng.random(),
            yes_child.node,
            no_child.node,
        )
    return sorted(nodes.values())


def test_leaf_contributions_are_computed_per_decision_pattern_not_per_row(monkeypatch):
    pattern_counts = []
    original_shapley_values = trees._shapley_values

    def spy_on_shapley_values(leaf, *args):
        pattern_counts.append(len(leaf.misses))
        return original_shapley_values(leaf, *args)

    monkeypatch.setattr(trees, "_shapley_values", spy_on_shapley_values)
    nodes = make_full_tree(8)
    inputs = np.random.default_rng(0).random((5, 50_000))
    contributions = Ensemble(FEATURE_NAMES, nodes, 0.0).contributions(inputs)
    assert len(pattern_counts) == 256 and max(pattern_counts) < 5_000
    for row in range(0, 50_000, 2_500):
        _, expected = brute_force.compute_shapley_values(
            [node._asdict() for node in nodes], dict(zip(FEATURE_NAMES, inputs[:, row]))
        )
        assert contributions[:, row] == pytest.approx(
            list(expected.values()), abs=1e-12
        )


def test_explanations_stay_aligned_with_rows_in_combined_batches(spark, monkeypatch):
    monkeypatch.setattr(scorer, "VALUES_PER_STEP", 15_000 * len(FEATURE_NAMES))
    model = SavedModel(
        "deep",
        [ModelInput(name, name, None, 0.0) for name in FEATURE_NAMES],
        make_full_tree(6),
        0.0,
    )
    features_df = spark.range(45_000, numPartitions=1).selectExpr(
        *(f"rand({seed}) AS {name}" for seed, name in enumerate(FEATURE_NAMES))
    )
    actual = (
        scorer.with_prediction(features_df, model, 2)
        .select(*FEATURE_NAMES, "margin", "drivers.contribution")
        .toPandas()
    )
    ensemble = Ensemble(FEATURE_NAMES, model.nodes, 0.0)
    inputs = actual[FEATURE_NAMES].to_numpy().T
    np.testing.assert_array_equal(actual.margin, ensemble.margins(inputs))
    np.testing.assert_allclose(
        np.stack(actual.contribution),
        top_contributions(ensemble.contributions(inputs), 2)[1],
        0,
        1e-12,
    )
