"""Gradient-boosted trees for binary classification, trained on an in-memory sample."""

from dataclasses import dataclass

import numpy as np

_SPLITS_PER_FEATURE = 8
_L2_PENALTY = 20.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton steps, using feature quantiles as candidate splits."""
    quantiles = np.quantile(
        samples, np.linspace(0, 0.98, _SPLITS_PER_FEATURE), 0, method="lower"
    )
    splits = [
        (feature, value)
        for feature, values in enumerate(quantiles.T)
        for value in np.unique(values)
    ]
    split_features, split_thresholds = map(np.array, zip(*splits))
    goes_right = (samples[:, split_features] > split_thresholds).astype(np.float32)
    rows = np.arange(len(samples))
    log_odds = np.zeros(len(samples))

    selected_splits, leaves = [], []
    for _ in range(trees):
        probability = 1 / (1 + np.exp(-log_odds))
        grad_hess = np.array(
            [labels - probability, probability * (1 - probability)], np.float32
        )
        node, tree = np.zeros(len(samples), np.intp), []
        for level in range(depth):
            node_stats = np.zeros((2, 2**level, len(samples)), np.float32)
            node_stats[:, node, rows] = grad_hess
            right = (node_stats.reshape(-1, len(samples)) @ goes_right).reshape(
                2, 2**level, -1
            )
            left = node_stats.sum(axis=2, keepdims=True) - right
            gain = left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
                right[1] + _L2_PENALTY
            )
            tree.append(best_split := gain.argmax(axis=1))
            node = 2 * node + goes_right[rows, best_split[node]].astype(np.intp)
        gradient, hessian = (
            np.bincount(node, weights, 2**depth) for weights in grad_hess
        )
        leaves.append(learning_rate * gradient / (hessian + _L2_PENALTY))
        selected_splits.append(np.concatenate(tree))
        log_odds += leaves[-1][node]
    return BoostedTrees(
        split_features[selected_splits],
        split_thresholds[selected_splits],
        np.array(leaves),
    )
