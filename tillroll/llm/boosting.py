"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

N_BINS = 64


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, stored as one array row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes to the right child when its
    value for ``features[tree, node]`` exceeds ``thresholds[tree, node]``. The values of the leaves
    it reaches are added to ``base``, the initial log odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, vectorized over rows and trees at each level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.15,
    l2: float = 2.0,
    min_gain: float = 1.0,
) -> GradientBoostedTrees:
    """Fit trees on quantile bins by Newton boosting of the logistic loss (Chen and Guestrin, 2016).

    With no training rows the model predicts 0.5. With a single class it is biased toward that class.
    """
    n_trees = n_trees if len(rows) else 0
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((n_trees, 2**depth - 1), dtype=np.intp)
    thresholds = np.zeros((n_trees, 2**depth - 1))
    leaves = np.zeros((n_trees, 2**depth))

    edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(upper, column) for upper, column in zip(edges, rows.T)]
    )
    margins = np.full(len(rows), base)
    for tree in range(n_trees):
        predicted = sigmoid(margins)
        derivatives = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), dtype=np.intp)
        for n_nodes in (2**level for level in range(depth)):
            feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, derivatives, l2, min_gain
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(rows))] > split_bin[nodes]
            )
        grad, hess = (np.bincount(nodes, values, 2**depth) for values in derivatives)
        leaves[tree] = learning_rate * grad / (hess + l2)
        margins += leaves[tree, nodes]
    return GradientBoostedTrees(base, features, thresholds, leaves)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin.

    Each edge is the midpoint between a quantile and the next distinct value. The last is infinite.
    """
    edges = np.full(N_BINS, np.inf)
    if len(values):
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, N_BINS), method="lower")
        )
        distinct = np.append(np.unique(values), np.inf)
        next_values = distinct[np.searchsorted(distinct, quantiles, side="right")]
        edges[: len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    l2: float,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split has a gain above ``min_gain``, all bins go to the left child.
    """
    flat_bins = nodes * N_BINS + bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * N_BINS) for indices in flat_bins
        ]
        return (
            np.stack(histograms)
            .reshape(-1, n_nodes, N_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    grad, hess = map(cumulative_histograms, derivatives)
    score = grad**2 / (hess + l2) + (grad[..., -1:] - grad) ** 2 / (
        hess[..., -1:] - hess + l2
    )
    gains = (score - score[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), N_BINS)
    return feature, np.where(gains.max(axis=1) > min_gain, split_bin, N_BINS - 1)
