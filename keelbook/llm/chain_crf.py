"""Forward-backward inference for a linear-chain conditional random field with two tags.

The forward messages are prefix products of 2 x 2 matrices. A parallel prefix scan computes them
with linear work and a logarithmic number of NumPy operations, batched over many chains of
arbitrary length.
"""

from __future__ import annotations

import numpy as np

_MAX_SCORE = 30.0


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal probability of tag 1 and the expected transition counts.

    Chains are concatenated, and `is_start` marks the first token of each. `scores` is the log
    potential of tag 1 relative to tag 0, and `transitions[a, b]` is that of tag b following tag a.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    factors = np.exp(transitions)
    forward = _forward_odds(odds, is_start, factors)
    backward = _forward_odds(
        odds[::-1], np.append(is_start[1:], True)[::-1], factors.T
    )[::-1]
    posterior_odds = forward * backward / odds

    alpha, beta = forward[:-1], backward[1:]
    norm = (
        factors[0, 0]
        + factors[0, 1] * beta
        + alpha * (factors[1, 0] + factors[1, 1] * beta)
    )
    weights = ~is_start[1:] / norm
    expected = [
        [weights.sum(), weights @ beta],
        [weights @ alpha, (weights * alpha) @ beta],
    ]
    return posterior_odds / (1 + posterior_odds), factors * expected


def _forward_odds(
    odds: np.ndarray, is_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the odds of tag 1 at each token, conditioned on its chain up to that token."""
    steps = np.repeat(factors[:, :, None], len(odds), axis=2)
    steps[:, :, np.flatnonzero(is_start)] = 1
    steps[:, 1] *= odds
    return _scan(steps)


def _scan(steps: np.ndarray) -> np.ndarray:
    """Run a prefix scan over the matrices `steps[:, :, i]` and return the odds after each step."""
    n_steps = steps.shape[2]
    odds = np.zeros(n_steps + 1)
    if n_steps > 1:
        left = steps[:, :, : n_steps - 1 : 2]
        right = steps[:, :, 1::2]
        products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        odds[2::2] = _scan(products / (products[0, 0] + products[1, 1]))
    prev_odds = odds[:n_steps:2]
    step = steps[:, :, ::2]
    odds[1::2] = (step[0, 1] + prev_odds * step[1, 1]) / (
        step[0, 0] + prev_odds * step[1, 0]
    )
    return odds[1:]
