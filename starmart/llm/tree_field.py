"""Exact inference in a binary Markov random field on a forest, by sum-product message passing.

A labelling y has the weight exp(sum of unary[v] * y[v] + coupling[v] * y[v] * y[parent[v]]). Messages are passed one
depth level at a time, vectorized across all trees.
"""

from typing import NamedTuple

import numpy as np

from starmart.llm.fitting import sigmoid, softplus


class Marginals(NamedTuple):
    """Per-node marginals `on` = P(node = 1) and `both` = P(node = 1, parent = 1), and the log partition function."""

    on: np.ndarray
    both: np.ndarray
    log_partition: float


class TreeMarkovField:
    """A Markov random field on a forest, defined by each node's `parent` and `depth` (0 for a root)."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self._parent = parent
        self._roots, *self._levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def infer(self, unary: np.ndarray, coupling: np.ndarray) -> Marginals:
        # Upward pass, in log-odds: marginalize out each subtree's labels to get its message to the parent.
        subtree_belief = unary.astype(float)
        upward_messages = np.zeros(len(unary))
        for nodes in reversed(self._levels):
            upward_messages[nodes] = _compute_message(
                subtree_belief[nodes], coupling[nodes]
            )
            np.add.at(subtree_belief, self._parent[nodes], upward_messages[nodes])

        # Downward pass: compute the message to each node from its parent's belief minus its own upward message.
        belief = subtree_belief.copy()
        pair_marginals = np.zeros(len(unary))
        for nodes in self._levels:
            parent_belief = belief[self._parent[nodes]]
            belief[nodes] += _compute_message(
                parent_belief - upward_messages[nodes], coupling[nodes]
            )
            pair_marginals[nodes] = sigmoid(parent_belief) * sigmoid(
                subtree_belief[nodes] + coupling[nodes]
            )
        return Marginals(
            sigmoid(belief), pair_marginals, softplus(subtree_belief).sum()
        )


def _compute_message(log_odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    return softplus(log_odds + coupling) - softplus(log_odds)
