"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array and delimited by ``offsets``. With two labels, each forward-backward
message is a single log-odds value. Updates are vectorized across sequences, one position at a time.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from ledgerlake.llm.training import minimize, sigmoid


class Posterior(NamedTuple):
    """Per-item marginals for label 1, plus the log partition and expected label changes summed over sequences."""

    marginals: np.ndarray
    log_partition: float
    changes: float


def _has_previous(offsets: np.ndarray) -> np.ndarray:
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def forward_backward(
    scores: np.ndarray, change_cost: float, offsets: np.ndarray
) -> Posterior:
    """Compute the posterior from emission ``scores`` for label 1 and a ``change_cost`` penalty per label change."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -change_cost) - np.logaddexp(
            log_odds - change_cost, 0
        )

    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    first_idx = offsets[:-1][longest_first]
    last_idx = offsets[1:][longest_first] - 1
    positions = np.arange(1, np.diff(offsets).max(initial=0))
    forward, backward = scores.copy(), scores.copy()
    for position, n_active in zip(
        positions, np.searchsorted(first_idx - last_idx, -positions, side="right")
    ):
        forward_idx = first_idx[:n_active] + position
        backward_idx = last_idx[:n_active] - position
        forward[forward_idx] += compute_message(forward[forward_idx - 1])
        backward[backward_idx] += compute_message(backward[backward_idx + 1])

    successor_idx = np.flatnonzero(_has_previous(offsets))
    left = forward[successor_idx - 1]
    right = backward[successor_idx]
    log_partition = (
        np.logaddexp(left - change_cost, 0).sum()
        + np.logaddexp(forward[last_idx[last_idx >= first_idx]], 0).sum()
    )
    changes = sigmoid(
        np.logaddexp(left, right) - change_cost - np.logaddexp(left + right, 0)
    ).sum()
    return Posterior(sigmoid(forward + backward - scores), log_partition, changes)


class _ContextFeatures:
    """Context window features: the features and bias term of each item and of the previous and next items."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray):
        self._own = np.column_stack([features, np.ones(len(features))])
        self._followers = np.flatnonzero(_has_previous(offsets))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute each item's emission score as the weighted sum of its context features."""
        # Unlike matmul, einsum sums each row in the same order regardless of its position in the batch.
        scores, as_previous, as_next = np.einsum(
            "ij,kj->ki", self._own, weights.reshape(3, -1)
        )
        scores[self._followers] += as_previous[self._followers - 1]
        scores[self._followers - 1] += as_next[self._followers]
        return scores

    def total(self, item_weights: np.ndarray) -> np.ndarray:
        """Sum the context features over all items, weighted by ``item_weights``."""
        as_previous, as_next = np.zeros((2, len(item_weights)))
        as_previous[self._followers - 1] = item_weights[self._followers]
        as_next[self._followers] = item_weights[self._followers - 1]
        return (np.stack([item_weights, as_previous, as_next]) @ self._own).ravel()


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with weights for standardized context features and a penalty for label changes."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    change_cost: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Maximize the conditional likelihood of ``labels`` under a Gaussian prior. Empty input yields zero weights."""
        features = features.astype(np.float64)
        mean = features.sum(axis=0) / max(len(features), 1)
        std = np.sqrt((((features - mean) ** 2).sum(axis=0) + 1) / (len(features) + 1))
        context = _ContextFeatures((features - mean) / std, offsets)
        changes = np.count_nonzero(np.diff(labels, prepend=0)[_has_previous(offsets)])
        observed = np.append(context.total(labels), -changes)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = forward_backward(
                context.scores(parameters[:-1]), parameters[-1], offsets
            )
            expected = np.append(context.total(posterior.marginals), -posterior.changes)
            loss = (
                posterior.log_partition
                - observed @ parameters
                + l2_penalty * (parameters @ parameters) / 2
            )
            return loss, expected - observed + l2_penalty * parameters

        solution = minimize(objective, np.zeros(len(observed)))
        return cls(mean, std, solution[:-1], float(solution[-1]))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire sequence."""
        scores = _ContextFeatures((features - self.mean) / self.spread, offsets).scores(
            self.weights
        )
        return forward_backward(scores, self.change_cost, offsets).marginals
