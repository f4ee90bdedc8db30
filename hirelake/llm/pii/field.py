"""A skip-chain conditional random field (CRF; Sutton and McCallum, 2004).

In addition to the linear chain, skip edges connect repeated and similar tokens at any distance.
Edges of the same type share a table of potentials. The graph has cycles, so marginals are computed
with loopy belief propagation, both for inference and for the training gradient.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MESSAGE_PASSING_ITERATIONS = 10
EPOCHS = 80
LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.05

Edges = Sequence[tuple[np.ndarray, np.ndarray]]

_IMPOSSIBLE_SCORE = -1e4


@dataclass(frozen=True)
class Field:
    """CRF log-potentials: ``weights`` by label and feature, ``tables`` by edge type and labels."""

    weights: np.ndarray
    tables: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        edges: Edges,
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> "Field":
        """Maximise the L2-regularised likelihood with Adagrad, for weights of the given shape."""
        label_count, feature_count = shape
        crf = cls(
            np.zeros(shape, "f4"),
            np.zeros((len(edges), label_count, label_count), "f4"),
        )
        one_hot = np.eye(label_count, dtype="f4")[:, labels]
        observed_counts = np.array(
            [one_hot[:, left] @ one_hot[:, right].T for left, right in edges]
        )
        params = crf.weights, crf.tables
        grad_sq_sums = [np.full_like(param, 1e-2) for param in params]
        for _ in range(EPOCHS):
            marginals, expected_counts = propagate_beliefs(
                crf.scores(features), edges, crf.tables
            )
            weight_grads = [
                np.bincount(
                    features.ravel(), np.tile(errors, len(features)), feature_count
                )
                for errors in one_hot - marginals
            ]
            grads = np.array(weight_grads), observed_counts - expected_counts
            for param, grad, grad_sq_sum in zip(
                params, grads, grad_sq_sums, strict=True
            ):
                grad = grad - WEIGHT_DECAY * param
                grad_sq_sum += grad**2
                param += LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        return crf

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the unary log-potentials by label and token."""
        return sum(self.weights.take(template, axis=1) for template in features)

    def decode(
        self, features: np.ndarray, edges: Edges, known_labels: np.ndarray
    ) -> np.ndarray:
        """Return each token's most likely label, conditioned on the ``known_labels`` above 0."""
        return self.marginals(features, edges, known_labels).argmax(axis=0)

    def marginals(
        self, features: np.ndarray, edges: Edges, known_labels: np.ndarray
    ) -> np.ndarray:
        """Return the marginals by label and token, conditioned on the ``known_labels`` above 0."""
        disallowed = (known_labels > 0) & (
            np.arange(len(self.weights))[:, None] != known_labels
        )
        scores = np.where(disallowed, _IMPOSSIBLE_SCORE, self.scores(features))
        return propagate_beliefs(scores, edges, self.tables)[0]


def propagate_beliefs(
    scores: np.ndarray,
    edges: Edges,
    tables: np.ndarray,
    iterations: int = MESSAGE_PASSING_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals by label and token, and the expected label-pair counts per edge type.

    Messages are updated synchronously for a fixed number of iterations, so the result for one text
    does not depend on the other texts in the batch.
    """
    # Each edge appears in both directions: first all left to right, then all right to left.
    senders = np.concatenate([pair[side] for side in (0, 1) for pair in edges])
    edge_count = len(senders) // 2
    nodes, senders = np.unique(senders, return_inverse=True)
    receivers = np.roll(senders, edge_count)
    split_indices = np.cumsum([len(left) for left, _ in edges] * 2)[:-1]
    factors = np.exp([*tables.swapaxes(1, 2), *tables])

    unary_scores = node_beliefs = scores[:, nodes]
    messages = np.zeros((len(scores), len(senders)), scores.dtype)
    for _ in range(iterations):
        cavity_scores = node_beliefs.take(senders, axis=1) - np.roll(
            messages, edge_count, axis=1
        )
        cavity_probs = np.hsplit(_softmax(cavity_scores), split_indices)
        messages = np.log(
            np.hstack(
                [np.dot(*pair) for pair in zip(factors, cavity_probs, strict=True)]
            )
        )
        incoming = [
            np.bincount(receivers, label_messages, len(nodes))
            for label_messages in messages
        ]
        node_beliefs = unary_scores + np.array(incoming, scores.dtype)

    expected_counts = []
    for edge_type, factor in enumerate(np.exp(tables)):
        left, right = cavity_probs[edge_type], cavity_probs[edge_type + len(edges)]
        expected_counts.append(
            factor * (left / (left * (factor @ right)).sum(axis=0) @ right.T)
        )
    beliefs = scores.copy()
    beliefs[:, nodes] = node_beliefs
    return _softmax(beliefs), np.array(expected_counts)


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clamp the exponent to avoid subnormal numbers, which are very slow to multiply.
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return weights / weights.sum(axis=0)
