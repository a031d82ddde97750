"""A linear-chain conditional random field over batches of concatenated sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Tokens are processed in vectorised lanes of this length, regardless of sequence boundaries.
_LANE = 128


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences, with ``restarts`` true at the first token of each.

    A token is one of ``n_types`` types, and type ``feature_types[i]`` has feature ``features[i]``.
    """

    types: np.ndarray
    restarts: np.ndarray
    n_types: int
    features: np.ndarray
    feature_types: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF weights: emission scores per label and feature, and transition scores per label pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token label probabilities and expected transition counts (forward-backward)."""
        scores = np.column_stack(
            [
                np.bincount(
                    sequences.feature_types,
                    weights[sequences.features],
                    sequences.n_types,
                )
                for weights in self.emissions
            ]
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            sequences.types, axis=0
        )
        transition_potentials = np.exp(self.transitions)
        is_last = np.roll(sequences.restarts, -1)
        forward = (
            _forward_messages(potentials, sequences.restarts, transition_potentials)
            * potentials
        )
        backward = _forward_messages(
            potentials[::-1], is_last[::-1], transition_potentials.T
        )[::-1]
        posteriors = forward * backward
        posteriors /= _row_sums(posteriors)

        prev_forward = forward[:-1]
        next_backward = (backward * potentials)[1:]
        pair_weights = ~is_last[:-1, None] / _row_sums(
            (prev_forward @ transition_potentials) * next_backward
        )
        return posteriors, transition_potentials * (
            (prev_forward * pair_weights).T @ next_backward
        )


def train_crf(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    n_labels: int,
    n_features: int,
    epochs: int = 3,
    learning_rate: float = 0.2,
    weight_decay: float = 0.05,
) -> Crf:
    """Maximise the L2-regularised log-likelihood with AdaGrad, taking one step per labelled batch."""
    model = Crf(np.zeros((n_labels, n_features)), np.zeros((n_labels, n_labels)))
    parameters = (model.emissions, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for sequences, labels in list(batches) * epochs:
        for param, sum_squares, grad in zip(
            parameters, accumulators, log_likelihood_gradient(model, sequences, labels)
        ):
            grad -= weight_decay * param
            sum_squares += np.square(grad)
            param += learning_rate * grad / np.sqrt(sum_squares)
    return model


def log_likelihood_gradient(
    model: Crf, sequences: TokenSequences, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient: observed minus expected feature and transition counts."""
    posteriors, expected_transitions = model.marginals(sequences)
    n_labels, n_features = model.emissions.shape
    one_hot = np.eye(n_labels)[labels]
    type_errors = (
        np.bincount(sequences.types, error, sequences.n_types)
        for error in (one_hot - posteriors).T
    )
    emission_grad = [
        np.bincount(sequences.features, errors[sequences.feature_types], n_features)
        for errors in type_errors
    ]
    observed_transitions = (one_hot[:-1] * ~sequences.restarts[1:, None]).T @ one_hot[
        1:
    ]
    return np.array(emission_grad), observed_transitions - expected_transitions


def _row_sums(table: np.ndarray) -> np.ndarray:
    return table @ np.ones((table.shape[1], 1))


def _forward_messages(
    potentials: np.ndarray, restarts: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming forward message from the earlier tokens of its sequence.

    The recursion is vectorised across lanes, starting from a uniform input message for each. Each
    lane's output then becomes the next lane's input, until convergence. The fixed point equals the
    sequential result, and because the influence of the initial message decays quickly, two or
    three iterations are enough even for a very long text.
    """
    n_tokens, n_labels = potentials.shape
    padding = -n_tokens % _LANE
    lanes = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1.0)
    lanes = lanes.reshape(-1, _LANE, n_labels).transpose(1, 2, 0).copy()
    is_start = (
        np.pad(restarts, (0, padding), constant_values=True).reshape(-1, _LANE).T.copy()
    )
    incoming = np.empty_like(lanes)
    lane_inputs = np.ones(lanes.shape[1:])
    while True:
        message = lane_inputs
        for step in range(_LANE):
            incoming[step] = np.where(is_start[step], 1.0, message)
            message = transition_potentials.T @ (incoming[step] * lanes[step])
            message /= message.sum(axis=0)
        next_inputs = np.roll(message, 1, axis=1)
        if np.allclose(next_inputs, lane_inputs, rtol=1e-9, atol=0, equal_nan=True):
            return incoming.transpose(2, 0, 1).reshape(-1, n_labels)[:n_tokens]
        lane_inputs = next_inputs
