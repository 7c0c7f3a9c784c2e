"""Sum-product inference and training for a conditional random field on a forest."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from keelbook.llm.training import Adam

_STEPS = 300
_LEARNING_RATE = 0.25
_WEIGHT_DECAY = 0.3


@dataclass(frozen=True)
class Forest:
    """Trees with one `features` column per node. A root has depth 0, and its parent is ignored."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])


@dataclass(frozen=True)
class TreeCrf:
    """CRF with log potentials `weights @ features` (unary) and `pairs[parent, child]` (pairwise)."""

    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(cls, forest: Forest, states: np.ndarray, n_states: int) -> TreeCrf:
        """Maximise the conditional likelihood of the nodes' `states`, with a Gaussian prior."""
        model = cls(
            np.zeros((n_states, len(forest.features))), np.zeros((n_states, n_states))
        )
        targets = np.eye(n_states)[:, states]
        children = np.flatnonzero(forest.depths)
        observed_pairs = targets[:, forest.parents[children]] @ targets[:, children].T
        optimiser = Adam([model.weights, model.pairs], _LEARNING_RATE, _STEPS)
        for _ in range(_STEPS):
            marginals, expected_pairs = model.infer(forest)
            optimiser.descend(
                [
                    (marginals - targets) @ forest.features.T
                    + _WEIGHT_DECAY * model.weights,
                    expected_pairs - observed_pairs + _WEIGHT_DECAY * model.pairs,
                ]
            )
        return model

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected count of each parent-child state pair.

        Messages are passed up from the deepest level to the roots, then back down. Each step is
        vectorized over all nodes at the same depth, across all trees.
        """
        factors = np.exp(self.pairs)
        log_beliefs = self.weights @ forest.features
        marginals = np.empty_like(log_beliefs)
        roots, *lower_levels = forest.levels
        for level in reversed(lower_levels):
            marginals[:, level] = upward_beliefs = _softmax(log_beliefs[:, level])
            for state_log_beliefs, message in zip(
                log_beliefs, np.log(factors @ upward_beliefs)
            ):
                np.add.at(state_log_beliefs, forest.parents[level], message)

        marginals[:, roots] = _softmax(log_beliefs[:, roots])
        expected_pairs = np.zeros_like(factors)
        for level in lower_levels:
            upward_beliefs = marginals[:, level]
            downward_messages = marginals[:, forest.parents[level]] / (
                factors @ upward_beliefs
            )
            expected_pairs += factors * (downward_messages @ upward_beliefs.T)
            marginals[:, level] = upward_beliefs * (factors.T @ downward_messages)
        return marginals, expected_pairs


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
