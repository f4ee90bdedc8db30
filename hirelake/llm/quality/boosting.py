"""Cyclic boosting of an additive model with pairwise interactions (Lou et al., 2013).

Each term is a table of log-odds over the bins of one or two features. Every round updates each term
in turn with a depth-two tree scaled by the learning rate. Main effects are fitted first; the feature
pairs that best explain the residuals are then added and fitted the same way.
"""

from itertools import combinations

import numpy as np

NUM_BINS = 32
MAIN_EFFECT_ROUNDS = 100
INTERACTION_ROUNDS = 30
LEARNING_RATE = 0.05

# Added to each leaf's Hessian to prevent large updates from leaves with few rows.
_L2_PENALTY = 1.0

# Lookup tables keyed by feature indices. The empty tuple maps to the intercept.
Terms = dict[tuple[int, ...], np.ndarray]


def log_odds(terms: Terms, bins: np.ndarray) -> np.ndarray:
    """Sum the term contributions for each row; ``bins[feature]`` holds the rows' bin indices."""
    logits = np.zeros(bins.shape[1])
    for features, table in terms.items():
        logits += table[tuple(bins[list(features)])]
    return logits


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_boosted_terms(
    bins: np.ndarray, labels: np.ndarray, n_interactions: int
) -> Terms:
    """Fit a lookup table for each feature and for the top feature pairs, given 0/1 labels."""
    n_positive = labels.sum()
    terms: Terms = {
        (): np.array(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    }
    _run_cyclic_boosting(
        terms,
        [(feature,) for feature in range(len(bins))],
        bins,
        labels,
        MAIN_EFFECT_ROUNDS,
    )

    probabilities = sigmoid(log_odds(terms, bins))
    gains = {
        pair: _fit_interaction_tree(
            _gradient_histogram(_cell_indices(bins, pair), 2, labels, probabilities)
        )[0]
        for pair in combinations(range(len(bins)), 2)
    }
    top_pairs = sorted(gains, key=gains.get, reverse=True)[:n_interactions]
    _run_cyclic_boosting(terms, top_pairs, bins, labels, INTERACTION_ROUNDS)
    return terms


def _run_cyclic_boosting(
    terms: Terms,
    new_term_keys: list[tuple[int, ...]],
    bins: np.ndarray,
    labels: np.ndarray,
    n_rounds: int,
) -> None:
    logits = log_odds(terms, bins)
    cells_by_term = {
        features: _cell_indices(bins, features) for features in new_term_keys
    }
    terms |= {
        features: np.zeros((NUM_BINS,) * len(features)) for features in new_term_keys
    }
    for _ in range(n_rounds):
        for features, term_cells in cells_by_term.items():
            histogram = _gradient_histogram(
                term_cells, len(features), labels, sigmoid(logits)
            )
            tree = (
                _fit_single_feature_tree(histogram, depth=2)
                if len(features) == 1
                else _fit_interaction_tree(histogram)[1]
            )
            terms[features] += LEARNING_RATE * tree
            logits += LEARNING_RATE * tree.ravel()[term_cells]


def _cell_indices(bins: np.ndarray, features: tuple[int, ...]) -> np.ndarray:
    return np.ravel_multi_index(bins[list(features)], (NUM_BINS,) * len(features))


def _gradient_histogram(
    cells: np.ndarray, ndim: int, labels: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss per cell."""
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    sums = [
        np.bincount(cells, derivative, NUM_BINS**ndim) for derivative in derivatives
    ]
    return np.reshape(sums, (2, *(NUM_BINS,) * ndim))


def _newton_step(gradient_stats: np.ndarray) -> np.ndarray:
    return gradient_stats[0] / (gradient_stats[1] + _L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting the last axis after each bin."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    return left[0] * _newton_step(left) + right[0] * _newton_step(right)


def _fit_single_feature_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree on one feature and return the leaf value for each bin."""
    n_bins = histogram.shape[1]
    if depth == 0 or (split := _split_gains(histogram).argmax() + 1) == n_bins:
        return np.full(n_bins, _newton_step(histogram.sum(axis=1)))
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.hsplit(histogram, [split])
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree splitting on one feature, then the other."""

    def fit_rows_first(histogram: np.ndarray) -> tuple[float, np.ndarray]:
        left = histogram.cumsum(axis=1)
        right = left[:, -1:] - left
        gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
        split = gains.argmax()
        subtrees = (
            _fit_single_feature_tree(child[:, split], depth=1)
            for child in (left, right)
        )
        return gains[split], np.where(np.arange(NUM_BINS)[:, None] <= split, *subtrees)

    gain, values = fit_rows_first(histogram)
    transposed_gain, transposed_values = fit_rows_first(histogram.swapaxes(1, 2))
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )
