"""A linear-chain conditional random field (CRF) with labels bad (0) and good (1), vectorised across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardsieve.llm.arrays import concat_ranges
from cardsieve.llm.learning import minimise_with_adam, sigmoid

_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF. `weights` has one column each for the features of the current, previous and next item.

    `transitions[a, b]` is the transition score from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2_penalty: float = 1.0,
        n_steps: int = 120,
    ) -> ChainModel:
        """Maximise the L2-regularised log-likelihood. NaN labels are treated as missing and marginalised out."""
        has_prev = _has_predecessor(bounds)
        label_clamp = np.nan_to_num(2.0 * labels - 1) * 1e6

        def unpack_model(parameters: np.ndarray) -> ChainModel:
            return cls(parameters[4:].reshape(-1, 3), parameters[:4].reshape(2, 2))

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = unpack_model(parameters)
            scores = model._scores(features, has_prev)
            expected, expected_counts = forward_backward(
                scores, model.transitions, bounds
            )
            observed, observed_counts = forward_backward(
                scores + label_clamp, model.transitions, bounds
            )
            residual = expected - observed
            score_grad = np.column_stack(
                [
                    residual,
                    np.roll(residual * has_prev, -1),
                    np.roll(residual, 1) * has_prev,
                ]
            )
            gradient = np.concatenate(
                [
                    (expected_counts - observed_counts).ravel(),
                    (features.T @ score_grad).ravel(),
                ]
            )
            return (gradient + l2_penalty * parameters) / len(labels)

        x0 = np.zeros(4 + 3 * features.shape[1])
        return unpack_model(
            minimise_with_adam(compute_gradient, x0, n_steps, rate=0.3)
            if len(labels)
            else x0
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 (good), given its entire sequence."""
        return forward_backward(
            self._scores(features, _has_predecessor(bounds)), self.transitions, bounds
        )[0]

    def _scores(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        for_current, for_next, for_previous = np.einsum(
            "if,fr->ri", features, self.weights
        )
        return (
            for_current
            + np.roll(for_next, 1) * has_prev
            + np.roll(for_previous * has_prev, -1)
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return label 1 marginals and expected transition counts, given scores for label 1 relative to label 0."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    potentials = np.exp(transitions)
    forward = _filtered_odds(odds, potentials, np.diff(bounds))
    backward = _filtered_odds(odds[::-1], potentials.T, np.diff(bounds)[::-1])[::-1]

    next_indices = np.flatnonzero(_has_predecessor(bounds))
    alpha = forward[next_indices - 1]
    beta = backward[next_indices]
    joint = potentials.reshape(4, 1) * np.stack(
        [np.ones(len(next_indices)), beta, alpha, alpha * beta]
    )
    return sigmoid(np.log(forward * backward / odds)), (joint / joint.sum(axis=0)).sum(
        axis=1
    ).reshape(2, 2)


def _filtered_odds(
    odds: np.ndarray, potentials: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each item's odds of label 1, given the sequence up to and including that item.

    The recurrence is a cumulative product of 2 x 2 matrices [[a, b], [c, d]]. It uses a parallel prefix scan, so
    the number of array operations is logarithmic in the length of the longest sequence.
    """
    positions = concat_ranges(0, lengths)
    a, b, c, d = (
        np.where(positions > 0, potential, 1.0) for potential in potentials.ravel()
    )
    b, d = b * odds, d * odds
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        (a0, b0, c0, d0), (a1, b1, c1, d1) = (
            [entry[i] for entry in (a, b, c, d)] for i in (active - stride, active)
        )
        product = (
            a0 * a1 + b0 * c1,
            a0 * b1 + b0 * d1,
            c0 * a1 + d0 * c1,
            c0 * b1 + d0 * d1,
        )
        scale = 1 / (product[0] + product[1])
        a[active], b[active], c[active], d[active] = (
            entry * scale for entry in product
        )
        stride *= 2
        active = active[positions[active] >= stride]
    return b / a


def _has_predecessor(bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the items that are not first in their sequence."""
    return concat_ranges(0, np.diff(bounds)) > 0
