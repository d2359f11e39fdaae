"""Tree ensemble margins and exact Shapley contributions, computed per batch on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

# Bitmasks wider than this are stored as Python integers.
NATIVE_BITS = 62

# If a branch's decision patterns fit in this many bits, contributions are computed per pattern instead of per row.
SHARED_BITS = 18


class Node(NamedTuple):
    """A leaf with its value, or a split that routes rows whose input is below the threshold to ``yes_node``."""

    tree: int
    node: int
    cover: int
    input_name: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    leaf_value: float | None = None


class Branch(NamedTuple):
    """A node and its traversal state for a batch of rows.

    ``shares`` maps each distinct input on the path from the root to the fraction of cover that passes its
    splits. ``misses`` is a per-row bitmask: bit i is set if the row fails a path condition on the i-th such input.
    """

    node: Node
    shares: dict[int, float]
    misses: np.ndarray


class Ensemble:
    """A tree ensemble over indexed inputs. Batches are matrices of shape (n_inputs, n_rows)."""

    def __init__(
        self, input_names: Sequence[str], nodes: Sequence[Node], base_margin: float
    ):
        self._positions = {
            name: input_idx for input_idx, name in enumerate(input_names)
        }
        self._nodes = {(node.tree, node.node): node for node in nodes}
        self._trees = sorted({node.tree for node in nodes})
        self._base_margin = base_margin
        # Flatten the nodes into arrays. Leaves use input index -1 and point to themselves.
        node_idx = {(node.tree, node.node): index for index, node in enumerate(nodes)}
        self._roots = [node_idx[tree, 0] for tree in self._trees]
        self._tested = np.array(
            [
                -1 if node.input_name is None else self._positions[node.input_name]
                for node in nodes
            ]
        )
        self._no_and_yes = np.array(
            [
                node_idx[n.tree, n.node if n.input_name is None else child]
                for n in nodes
                for child in (n.no_node, n.yes_node)
            ]
        )
        self._thresholds = np.array([node.threshold for node in nodes], float)
        self._values = np.array([node.leaf_value for node in nodes], float)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's margin using a vectorised, level-by-level traversal of each tree."""
        row_idx = np.arange(inputs.shape[1])
        inputs = inputs.ravel()
        margins = np.full(len(row_idx), self._base_margin)
        for root in self._roots:
            node_idx = np.full(len(row_idx), root)
            while (input_idx := self._tested.take(node_idx)).max(initial=-1) >= 0:
                is_below = inputs.take(
                    input_idx * len(row_idx) + row_idx
                ) < self._thresholds.take(node_idx)
                node_idx = self._no_and_yes.take(node_idx + node_idx + is_below)
            margins += self._values.take(node_idx)
        return margins

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return each input's Shapley contribution to each row's margin, summed over all leaves.

        Rows with the same ``misses`` bitmask and split decisions in a branch get identical contributions from it.
        These are computed once per pattern, so large batches cost much less per row.
        """
        contributions = np.zeros_like(inputs)
        quadrature_rules = {}
        n_rows = inputs.shape[1]

        def is_below(node: Node) -> np.ndarray:
            return inputs[self._positions[node.input_name]] < node.threshold

        def is_small_subtree(branch: Branch) -> bool:
            return (
                next(
                    islice(
                        self._tests(branch.node),
                        max(SHARED_BITS - len(branch.shares), 0),
                        None,
                    ),
                    None,
                )
                is None
            )

        for tree in self._trees:
            for branch in self._walk(
                Branch(self._nodes[tree, 0], {}, np.zeros(n_rows, np.int64)),
                is_below,
                is_small_subtree,
            ):
                path_branch, decisions, row_to_path = _enumerate_branch_paths(
                    branch, list(self._tests(branch.node)), is_below
                )
                path_contributions = {}
                for leaf in self._walk(
                    path_branch,
                    decisions.get,
                    lambda current: current.node.input_name is None,
                ):
                    if depth := len(leaf.shares):
                        if depth not in quadrature_rules:
                            quadrature_rules[depth] = np.polynomial.legendre.leggauss(
                                (depth + 1) // 2
                            )
                        values, pattern_idx = _shapley_values(
                            leaf, *quadrature_rules[depth]
                        )
                        for input_idx, contribution in zip(
                            leaf.shares, values.take(pattern_idx, axis=1)
                        ):
                            path_contributions[input_idx] = (
                                path_contributions.get(input_idx, 0) + contribution
                            )
                for input_idx, contribution in path_contributions.items():
                    contributions[input_idx] += contribution.take(
                        row_to_path, mode="wrap"
                    )
        return contributions

    def _tests(self, root: Node) -> Iterator[Node]:
        stack = [root]
        while stack:
            if (node := stack.pop()).input_name is not None:
                yield node
                stack += (
                    self._nodes[node.tree, node.no_node],
                    self._nodes[node.tree, node.yes_node],
                )

    def _walk(
        self,
        root: Branch,
        evaluate_split: Callable[[Node], np.ndarray],
        is_terminal: Callable[[Branch], bool],
    ) -> Iterator[Branch]:
        stack = [root]
        while stack:
            node, shares, misses = branch = stack.pop()
            if is_terminal(branch):
                yield branch
                continue
            input_idx = self._positions[node.input_name]
            bit = [*shares, input_idx].index(input_idx)
            is_below = evaluate_split(node).astype(np.int64)
            no_child_mask = (
                is_below if bit < NATIVE_BITS else is_below.astype(object)
            ) << bit
            for child_id, child_mask in (
                (node.no_node, no_child_mask),
                (node.yes_node, no_child_mask ^ (1 << bit)),
            ):
                child = self._nodes[node.tree, child_id]
                share = shares.get(input_idx, 1.0) * child.cover / node.cover
                stack.append(
                    Branch(child, {**shares, input_idx: share}, misses | child_mask)
                )


def _enumerate_branch_paths(
    branch: Branch, splits: list[Node], evaluate_split: Callable[[Node], np.ndarray]
) -> tuple[Branch, dict[Node, np.ndarray], np.ndarray]:
    """Return the branch deduplicated by decision path, the split decisions per path, and each row's path index."""
    n_bits = len(branch.shares) + len(splits)
    if n_bits > SHARED_BITS:
        return (
            branch,
            {split: evaluate_split(split) for split in splits},
            np.arange(len(branch.misses)),
        )
    patterns = branch.misses.astype(np.uint32)
    for split in reversed(splits):
        patterns += patterns
        patterns += evaluate_split(split)
    patterns = patterns.astype(np.intp)
    is_present = np.zeros(2**n_bits, bool)
    path_idx = np.empty(2**n_bits, np.intp)
    is_present[patterns] = True
    paths = np.flatnonzero(is_present)
    path_idx[paths] = np.arange(len(paths))
    decisions = {split: paths >> bit & 1 for bit, split in enumerate(splits)}
    return (
        branch._replace(misses=paths >> len(splits)),
        decisions,
        path_idx.take(patterns, mode="wrap"),
    )


def _shapley_values(
    leaf: Branch, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf's Shapley values by input and ``misses`` pattern, and each row's pattern index.

    The leaf's expected output is its value times one factor per input: 1 (pass) or 0 (fail) if the input is
    known, otherwise its cover fraction. An input's Shapley value in this product is the change in its own factor
    times the integral of the other factors' product as all are interpolated linearly from unknown to known
    (Owen, 1972). The integrand is a polynomial, so the given Gauss-Legendre quadrature rule is exact.
    """
    depth = len(leaf.shares)
    if 2**depth <= len(leaf.misses):
        patterns = np.arange(2**depth)
        pattern_idx = leaf.misses
    else:
        patterns, pattern_idx = np.unique(leaf.misses, return_inverse=True)
    cover_fractions = np.fromiter(leaf.shares.values(), float)[:, None]
    delta = (
        1 - (patterns >> np.arange(depth)[:, None] & 1).astype(float) - cover_fractions
    )
    factors = cover_fractions + delta * (points[:, None, None] + 1) / 2
    quadrature_terms = (
        factors.prod(axis=1, keepdims=True) * weights[:, None, None] / factors
    )
    return leaf.node.leaf_value / 2 * delta * quadrature_terms.sum(axis=0), pattern_idx


def top_contributions(
    contributions: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``top_k`` contributions by magnitude; ties go to the lower index."""
    by_row = np.ascontiguousarray(contributions.T)
    # Round so that floating-point error does not break ties between equal contributions.
    magnitudes = np.abs(by_row).round(12)
    top_indices = np.empty((len(by_row), top_k), np.int32)
    for rank in range(top_k):
        top_indices[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[np.arange(len(by_row)), top_indices[:, rank]] = -1
    return top_indices, np.take_along_axis(by_row, top_indices, axis=1)
