"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.calibration import logistic

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in heap order: node `n` has children `2n` and `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            goes_right = (
                samples[row, self.features[tree, nodes]] > self.thresholds[tree, nodes]
            )
            nodes = 2 * nodes + goes_right
        return self.leaves[tree, nodes - n_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit boosted trees to boolean `labels` using Newton steps on the logistic loss."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    global_bins = bins + np.arange(len(edges)) * _BINS
    features = np.zeros((n_trees, 2**depth), np.intp)
    thresholds = np.zeros((n_trees, 2**depth))
    leaves = np.zeros((n_trees, 2**depth))
    margins = np.zeros(len(samples))

    for tree in range(n_trees):
        probs = logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                global_bins, nodes, n_nodes, residuals, hessians, l2_penalty
            )
            features[tree, n_nodes : 2 * n_nodes] = feature
            thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sums / (hessian_sums + l2_penalty)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the inclusive upper edge of each bin, padded with infinity."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(np.quantile(values, np.arange(1, _BINS) / _BINS))
    return np.pad(edges.astype(float), (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    global_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    n_features = global_bins.shape[1]
    indices = (global_bins + nodes[:, None] * n_features * _BINS).ravel()

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            indices, np.repeat(values, n_features), n_nodes * n_features * _BINS
        )
        left = histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    gains = (sum_by_child(residuals) ** 2 / (sum_by_child(hessians) + l2_penalty)).sum(
        axis=0
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)
