"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np

from shortfinal.llm.label_model import logit, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularisation.

    Features are subsampled per tree so that the ensemble uses all informative features.
    """

    trees: int = 80
    feature_share: float = 0.4
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_child_weight: float = 0.1
    min_gain: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i+1`` and ``2i+2``.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes without a
    useful split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Each level is vectorised across samples and trees."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.base + self.leaves[tree, node - n_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by minimising log loss on labels in [0, 1]. With no samples, the model predicts 0.5."""
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    base = float(logit((labels.sum() + 1) / (len(labels) + 2)))
    log_odds = np.full(len(labels), base)
    features_per_tree = math.ceil(params.feature_share * len(binned))
    rng, trees = np.random.default_rng(0), []
    for _ in range(params.trees):
        sampled_features = rng.permutation(len(binned))[:features_per_tree]
        predicted = sigmoid(log_odds)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        split_features, split_bins, leaf = _grow_tree(
            binned[sampled_features], gradient, hessian, params
        )
        features = sampled_features[split_features]
        grad_sum, hess_sum = (
            np.bincount(leaf, values, 2**params.depth) for values in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        log_odds += leaf_values[leaf]
        trees.append((features, edges[features, split_bins], leaf_values))
    return Forest(base, *map(np.array, zip(*trees)))


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between observed values and padded with infinity.

    Most edges lie at quantiles. The rest are placed in the widest gaps, which quantiles would miss.
    """
    values, counts = np.unique(column, return_counts=True)
    n_gaps = n_bins // 8
    quantiles = np.linspace(0, len(column), n_bins - n_gaps + 1)[1:-1]
    lower_idx = np.union1d(
        np.searchsorted(np.cumsum(counts), quantiles),
        np.argsort(-np.diff(values))[:n_gaps],
    )
    lower_idx = lower_idx[lower_idx < len(values) - 1]
    edges = (values[lower_idx] + values[lower_idx + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each node's feature and last left bin, and each sample's leaf."""
    sample_idx = np.arange(len(gradient))
    node = np.zeros(len(gradient), np.intp)
    features, split_bins = [], []
    for level in range(params.depth):
        hist_indices = node * params.bins + binned
        grad_hist, hess_hist = (
            _build_histograms(hist_indices, values, 2**level, params.bins)
            for values in (gradient, hessian)
        )
        feature, split_bin = _find_best_splits(grad_hist, hess_hist, params)
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node


def _build_histograms(
    hist_indices: np.ndarray, values: np.ndarray, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Sum the values by node, feature and bin."""
    sums = np.array(
        [np.bincount(indices, values, n_nodes * n_bins) for indices in hist_indices]
    )
    return sums.reshape(-1, n_nodes, n_bins).swapaxes(0, 1)


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    right_grad = total_grad - left_grad
    right_hess = total_hess - left_hess
    gain = (
        left_grad**2 / (left_hess + params.l2)
        + right_grad**2 / (right_hess + params.l2)
        - total_grad**2 / (total_hess + params.l2)
    )
    gain[np.minimum(left_hess, right_hess) < params.min_child_weight] = 0
    gain = gain.reshape(len(gain), -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(
        gain.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )
