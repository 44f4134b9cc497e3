"""Histogram-based gradient-boosted trees with logistic loss, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters.

    ``ridge`` is the L2 penalty on leaf values. A split must reduce the loss by more than ``min_gain``.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that do not split.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        tree_indices = np.arange(len(self.features))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_indices, nodes - num_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a model to labels in [0, 1]. With no samples, the model has no trees and predicts 0.5."""
    num_trees = config.trees if len(samples) else 0
    num_splits = 2**config.depth - 1
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((num_trees, num_splits), np.int64),
        thresholds=np.zeros((num_trees, num_splits)),
        leaves=np.zeros((num_trees, num_splits + 1)),
    )
    if not num_trees:
        return model
    bin_edges = np.array(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    margins = np.full(len(samples), model.bias)
    for tree in range(num_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(config.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, width, gradients, hessians, config
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, num_splits + 1)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = (
            -config.learning_rate * grad_sums / (hess_sums + config.ridge)
        )
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between observed values. The last edge is infinite."""
    values = np.append(np.sort(column), np.inf)
    quantiles = values[np.arange(1, num_bins + 1) * (len(column) - 1) // num_bins]
    return (quantiles + values[np.searchsorted(values, quantiles, side="right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each of a level's ``width`` nodes."""
    histogram_indices = nodes * config.bins + binned
    left_grad, left_hess = (
        np.array(
            [
                np.bincount(indices, weights, width * config.bins)
                for indices in histogram_indices
            ]
        )
        .reshape(len(binned), width, config.bins)
        .swapaxes(0, 1)
        .cumsum(axis=2)
        for weights in (gradients, hessians)
    )

    def leaf_gain(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.ridge) / 2

    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        leaf_gain(left_grad, left_hess)
        + leaf_gain(total_grad - left_grad, total_hess - left_hess)
        - leaf_gain(total_grad, total_hess)
    )
    gains = gains.reshape(width, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(
        gains.max(axis=1) > config.min_gain, split_bins, config.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
