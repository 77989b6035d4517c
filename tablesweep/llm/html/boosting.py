"""Gradient-boosted trees for binary classification, small enough to evaluate inside a task.

DOM nodes must be scored in the task that parses and decodes the page. Spark ML tree models score
rows in the JVM, which would require exploding pages into nodes and shuffling them back together.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 1.0
_LEARNING_RATE = 0.4
# Fraction of features sampled per tree, so that no single feature dominates the model.
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row, with nodes in 1-based level order."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        scores = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            scores += leaves[nodes - len(leaves)]
        return scores


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit an ensemble using Newton boosting on the logistic loss and histogram-based splits."""
    bin_edges = np.quantile(
        rows, np.arange(1, _BINS + 1) / _BINS, axis=0, method="lower"
    ).T
    bins = np.array(list(map(np.searchsorted, bin_edges, rows.T)), np.uint8)
    shape = (n_trees, 2**depth)
    trees = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, rows.dtype), np.zeros(shape)
    )
    rng = np.random.default_rng(0)
    row_indices = np.arange(len(rows))
    log_odds = np.zeros(len(rows))
    for tree in range(n_trees):
        probs = (1 + np.tanh(log_odds / 2)) / 2
        grad, hess = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(bins))[
            : round(len(bins) * _FEATURE_FRACTION) or 1
        ]
        nodes = np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            best, split_bins = _find_best_splits(
                bins[sampled_features], nodes, n_nodes, grad, hess
            )
            features = trees.features[tree, n_nodes : 2 * n_nodes] = sampled_features[
                best
            ]
            trees.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (bins[features[nodes], row_indices] > split_bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (grad, hess)
        )
        trees.leaves[tree] = _LEARNING_RATE * grad_sum / (hess_sum + _L2_REGULARIZATION)
        log_odds += trees.leaves[tree, nodes]
    return trees


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: its feature and last left-side bin."""
    gains, node_offsets = [], nodes * _BINS
    for feature_bins in bins:
        hist_indices = node_offsets + feature_bins
        grad_left, hess_left = (
            np.bincount(hist_indices, values, n_nodes * _BINS)
            .reshape(n_nodes, _BINS)
            .cumsum(1)
            for values in (grad, hess)
        )
        right_gain = (grad_left[:, -1:] - grad_left) ** 2 / (
            hess_left[:, -1:] - hess_left + _L2_REGULARIZATION
        )
        gains.append(grad_left**2 / (hess_left + _L2_REGULARIZATION) + right_gain)
    return np.divmod(np.hstack(gains).argmax(1), _BINS)
