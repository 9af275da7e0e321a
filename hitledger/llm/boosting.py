"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: node `i` has the children `2i + 1` and `2i + 2`.
Traversal is therefore vectorized across all rows and trees, with one numpy step per level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree complexity and regularization."""

    trees: int = 80
    depth: int = 3
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 1.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble with one array row per tree. A sample goes right if its feature value exceeds the threshold."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradient_stats: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. Unsplit nodes send all bins left."""
    node_bins = binned + nodes * settings.bins
    histograms = [
        [np.bincount(column, stat, width * settings.bins) for column in node_bins]
        for stat in gradient_stats
    ]
    left = (
        np.reshape(histograms, (3, len(binned), width, settings.bins))
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.l2)

    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
    ).reshape(width, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(
        gains.max(axis=1) > settings.min_gain, split_bins, settings.bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Minimize the logistic loss by Newton steps over quantile bins. With no samples, every prediction is 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_internal_nodes = 2**settings.depth - 1
    features = np.zeros((settings.trees, n_internal_nodes), np.int64)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((settings.trees, n_internal_nodes + 1))
    if not len(samples):
        return BoostedTrees(prior, features, thresholds, leaves)

    bin_edges = np.quantile(
        samples, np.arange(1, settings.bins + 1) / settings.bins, axis=0
    ).T.astype(np.float64)
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(bin_edges, samples.T)
        ]
    )
    logits = np.full(len(samples), prior)
    sample_indices = np.arange(len(samples))
    for tree in range(settings.trees):
        probs = _sigmoid(logits)
        gradient_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(samples))]
        )
        nodes = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(settings.depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, width, gradient_stats, settings
            )
            level = slice(width - 1, 2 * width - 1)
            features[tree, level], thresholds[tree, level] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], sample_indices] > split_bins[nodes]
            )
        residuals, hessians = (
            np.bincount(nodes, stat, n_internal_nodes + 1)
            for stat in gradient_stats[:2]
        )
        leaves[tree] = settings.learning_rate * residuals / (hessians + settings.l2)
        logits += leaves[tree, nodes]
    return BoostedTrees(prior, features, thresholds, leaves)
