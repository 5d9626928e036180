"""Training and inference for a linear-chain conditional random field (CRF) over words.

Sequences are concatenated into one array, and the ``starts`` mask marks the first word of each. Score
arrays have shape (labels, words).
"""

from dataclasses import dataclass

import numpy as np

_WORDS_PER_LANE = 128
# Keeps every label's probability nonzero, even when a very long word strongly favours one label.
_MIN_LOG_POTENTIAL = -50.0


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix for ``terms`` distinct words, stored as (``term``, ``feature``) index pairs."""

    terms: int
    term: np.ndarray
    feature: np.ndarray

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission potential of each label for each term, scaled so each term's maximum is 1."""
        scores = np.stack(
            [np.bincount(self.term, row[self.feature], self.terms) for row in weights]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages for each word, excluding the word's own potential."""
    ends = np.roll(starts, -1)
    backward = _forward_messages(potentials[:, ::-1], transitions.T, ends[::-1])[
        :, ::-1
    ]
    return _forward_messages(potentials, transitions, starts), backward


def marginals(
    potentials: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each label at each word, given its whole sequence."""
    forward, backward = forward_backward(potentials, transitions, starts)
    return _normalise(forward * potentials * backward)


def train(
    features: Features,
    term_ids: np.ndarray,
    labels: np.ndarray,
    starts: np.ndarray,
    shape: tuple[int, int],
    steps: int,
    l2_penalty: float = 1.0,
    learning_rate: float = 0.3,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the CRF and return weights of the given (labels, features) ``shape`` and the transition potentials.

    AdaGrad maximises the conditional log-likelihood, with ``l2_penalty`` regularising the weights. The gradient
    is the observed count of each feature and transition minus its expected count from forward-backward.
    Transitions are initialised from their relative frequencies, because their gradient becomes small once
    the word features alone determine the labels.
    """
    active_features, feature_indices = np.unique(features.feature, return_inverse=True)
    features = Features(features.terms, features.term, feature_indices)
    one_hot = np.arange(shape[0])[:, None] == labels
    non_starts = np.flatnonzero(~starts)
    observed_transitions = (
        one_hot[:, non_starts - 1].astype(float) @ one_hot[:, non_starts].T
    )
    frequencies = (observed_transitions + 1) / (observed_transitions + 1).sum(
        axis=1, keepdims=True
    )
    parameters = weights, log_transitions = np.zeros(
        (shape[0], len(active_features))
    ), np.log(frequencies)
    squared_grad_sums = [np.full_like(parameter, 1.0) for parameter in parameters]

    for _ in range(steps):
        potentials = features.potentials(weights).take(term_ids, axis=1)
        transitions = np.exp(log_transitions)
        forward, backward = forward_backward(potentials, transitions, starts)
        left = (forward * potentials)[:, non_starts - 1]
        right = (potentials * backward)[:, non_starts]
        expected_transitions = transitions * (
            (left / (left * (transitions @ right)).sum(axis=0)) @ right.T
        )
        errors = one_hot - _normalise(forward * potentials * backward)
        term_errors = (np.bincount(term_ids, row, features.terms) for row in errors)
        feature_errors = np.stack(
            [np.bincount(features.feature, row[features.term]) for row in term_errors]
        )
        gradients = (
            feature_errors - l2_penalty * weights,
            observed_transitions - expected_transitions,
        )
        for parameter, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            parameter += learning_rate * gradient / np.sqrt(squared_grad_sum)

    all_weights = np.zeros(shape, np.float32)
    all_weights[:, active_features] = weights
    return all_weights, np.exp(log_transitions)


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, vectorised across fixed-size chunks of words (lanes).

    Each lane depends on the last message of the previous lane. Lanes whose incoming message has changed are
    recomputed until convergence, which gives the sequential result. The influence of earlier words decays
    quickly, so two passes are usually enough.
    """
    num_labels, num_words = potentials.shape
    num_lanes = -(-num_words // _WORDS_PER_LANE)
    padding = num_lanes * _WORDS_PER_LANE - num_words
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(num_labels, num_lanes, _WORDS_PER_LANE).transpose(2, 0, 1)
    )
    reset_mask = np.pad(starts, (0, padding)).reshape(num_lanes, _WORDS_PER_LANE).T
    messages = np.empty_like(step_potentials)
    incoming = np.ones((num_labels, num_lanes + 1))
    first, end = 0, num_lanes
    while first < end:
        message = incoming[:, first:end].copy()
        for step in range(_WORDS_PER_LANE):
            message[:, reset_mask[step, first:end]] = 1
            messages[step, :, first:end] = message
            message = transitions.T @ _normalise(
                message * step_potentials[step, :, first:end]
            )
        changed = (
            first
            + 1
            + np.flatnonzero(
                (abs(message / incoming[:, first + 1 : end + 1] - 1) > 1e-12).any(
                    axis=0
                )
            )
        )
        incoming[:, first + 1 : end + 1] = message
        first, end = (
            (changed[0], min(changed[-1] + 1, num_lanes)) if len(changed) else (0, 0)
        )
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def _normalise(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=0)
