"""Histogram-based gradient-boosted trees for binary classification (Chen and Guestrin 2016; Ke et al. 2017)."""

from dataclasses import dataclass

import numpy as np

from hexleaf.llm.training import log_odds, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored as arrays with one row per tree. The children of node i are 2i + 1 and 2i + 2.

    A sample goes to the right child if its feature value exceeds the threshold, so a node that does not split has an
    infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(feature_matrix), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.prior + self.leaves[tree_indices, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit trees using Newton steps on the log loss. With an empty training set, every prediction is 0.5."""
    n_leaves = 2**params.depth
    ensemble = TreeEnsemble(
        log_odds(labels),
        np.zeros((params.trees, n_leaves - 1), np.intp),
        np.full((params.trees, n_leaves - 1), np.inf),
        np.zeros((params.trees, n_leaves)),
    )
    if not len(labels):
        return ensemble
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in feature_matrix.T]
    )
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix.T)]
    )
    row_indices = np.arange(len(labels))
    margins = np.full(len(labels), ensemble.prior)
    for tree in range(params.trees):
        probabilities = sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            features, bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, params
            )
            ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        newton_steps = np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + params.l2
        )
        ensemble.leaves[tree] = -params.learning_rate * newton_steps
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent observed values. The last edge is infinite."""
    values = np.append(np.unique(column), np.inf)
    lower_indices = np.searchsorted(
        values, np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node of a level, as the feature and the highest bin sent to the left child.

    A node with no positive-gain split gets the last bin, which sends every sample left.
    """
    histogram_indices = nodes * params.bins + binned

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, n_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(-1, n_nodes, params.bins).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.stack([left, left[..., -1:] - left])

    gradient_sums, hessian_sums, counts = map(
        compute_child_sums, (gradients, hessians, None)
    )
    scores = (gradient_sums**2 / (hessian_sums + params.l2)).sum(axis=0)
    gains = np.where(
        counts.min(axis=0) >= params.min_leaf_rows, scores - scores[..., -1:], 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, bins, params.bins - 1)
