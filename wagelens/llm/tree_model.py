"""A tree-structured conditional random field with binary node states and exact sum-product inference.

A node's features define three log-potentials: a unary one for state 1, and pairwise ones for the 0-to-1 and 1-to-0
transitions from its parent. Messages are log-odds, and are passed one level at a time, vectorized across many trees.
"""

from functools import cached_property

import numpy as np

from wagelens.llm.linear import sigmoid

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.15


class Forest:
    """Trees stored as arrays of each node's parent index and depth. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth in top-down order, excluding the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags


def compute_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Return each node's marginal probabilities of state 1 and of a 0-to-1 and a 1-to-0 transition from its parent."""
    unary, edge_01, edge_10 = potentials.T
    # Upward pass: compute each node's log-odds given its subtree.
    logits = unary.copy()
    for level in reversed(forest.levels):
        message = np.logaddexp(edge_10[level], logits[level]) - np.logaddexp(
            0, edge_01[level] + logits[level]
        )
        np.add.at(logits, forest.parents[level], message)
    # Downward pass: given its parent's state, a node depends only on its subtree.
    p_given_0 = sigmoid(logits + edge_01)
    p_given_1 = sigmoid(logits - edge_10)
    p_node = sigmoid(logits)
    for level in forest.levels:
        p_parent = p_node[forest.parents[level]]
        p_node[level] = p_parent * p_given_1[level] + (1 - p_parent) * p_given_0[level]
    p_parent = p_node[forest.parents]
    has_parent = forest.depths > 0
    return np.column_stack(
        [
            p_node,
            has_parent * (1 - p_parent) * p_given_0,
            has_parent * p_parent * (1 - p_given_1),
        ]
    )


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    prior: np.ndarray,
    precision: float,
) -> np.ndarray:
    """Fit MAP weights for the observed states with Adam, under a Gaussian prior centered on ``prior``.

    The log-likelihood gradient is the observed feature sums minus their expectation under the marginals.
    """
    parent_states = states[forest.parents]
    observed = np.column_stack(
        [states, states & ~parent_states, ~states & parent_states]
    )
    weights = prior.copy()
    moment1 = np.zeros_like(prior)
    moment2 = np.zeros_like(prior)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = features.T @ (
            observed - compute_marginals(forest, features @ weights)
        ) - precision * (weights - prior)
        moment1 += 0.2 * (gradient - moment1)
        moment2 += 0.1 * (gradient**2 - moment2)
        weights += (
            _LEARNING_RATE
            * (1 - step / (_TRAINING_STEPS + 1))
            * moment1
            / (np.sqrt(moment2) + 1e-9)
        )
    return weights
