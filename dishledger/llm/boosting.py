"""Histogram-based gradient-boosted trees for binary classification (0/1 labels), stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `l2` regularizes leaf values, and a split's gain must exceed `min_gain`."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 2.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The children of node `i` are `2i + 1` and `2i + 2`.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that do not split.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return _sigmoid(
            self.base + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit a model by minimizing logistic loss with Newton steps. With no training samples, it always predicts 0.5."""
    n_internal_nodes = 2**params.depth - 1
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((params.trees, n_internal_nodes), np.int64),
        thresholds=np.full((params.trees, n_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, n_internal_nodes + 1)),
    )
    if not len(labels):
        return model
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), model.base)
    sample_idx = np.arange(len(labels))
    for tree_idx in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node_idx = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, last_left_bin = _find_best_splits(
                binned + node_idx * params.bins, n_nodes, gradients, hessians, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.features[tree_idx, level], model.thresholds[tree_idx, level] = (
                feature,
                bin_edges[feature, last_left_bin],
            )
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], sample_idx] > last_left_bin[node_idx]
            )
        gradient_sum, hessian_sum = (
            np.bincount(node_idx, values, n_internal_nodes + 1)
            for values in (gradients, hessians)
        )
        model.leaves[tree_idx] = (
            -params.learning_rate * gradient_sum / (hessian_sum + params.l2)
        )
        margins += model.leaves[tree_idx, node_idx]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two distinct values. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    lower_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    histogram_idx: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left-child bin of the best split for each node in a level."""

    def compute_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, values, n_nodes * params.bins).reshape(n_nodes, -1)
            for row in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_node(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + params.l2)

    left_sums = np.stack(
        [
            compute_cumulative_histograms(gradients),
            compute_cumulative_histograms(hessians),
        ]
    )
    parent_sums = left_sums[..., -1:]
    gains = (
        score_node(*left_sums)
        + score_node(*(parent_sums - left_sums))
        - score_node(*parent_sums)
    ).reshape(n_nodes, -1)
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, last_left_bin, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
