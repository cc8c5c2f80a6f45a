"""Gradient-boosted decision trees for binary classification, with feature values from 0 to 255."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quoteloom.llm.logistic import sigmoid

_L2 = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. A row goes right if its feature exceeds the node's split threshold."""

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(samples), np.int64)
        for features, thresholds in zip(self.features, self.cuts):
            nodes = _descend(samples, nodes, features, thresholds)
        return self.leaves[nodes]


def _descend(
    samples: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
    )


def _fit_tree(
    samples: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    """Grow a tree level by level, choosing splits from gradient and Hessian histograms."""
    n_features = samples.shape[1]
    n_bins = int(samples.max()) + 1
    nodes = np.zeros(len(samples), np.int64)
    features = []
    thresholds = []
    for level in range(depth):
        shape = (2**level, n_features, n_bins)
        bin_indices = (
            (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + samples
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(bin_indices, np.repeat(weights, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for weights in (residual, hessian)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gain = left_residual**2 / (left_hessian + _L2) + right_residual**2 / (
            right_hessian + _L2
        )
        best_features, best_thresholds = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), n_bins
        )
        features.append(best_features)
        thresholds.append(best_thresholds)
        nodes = _descend(samples, nodes, best_features, best_thresholds)
    leaves = np.bincount(nodes, residual, 2**depth) / (
        np.bincount(nodes, hessian, 2**depth) + _L2
    )
    return Tree(features, thresholds, leaves)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.3,
) -> tuple[Tree, ...]:
    """Fit trees whose predictions sum to the log odds of ``labels``, each a damped Newton step."""
    trees, logits = [], np.zeros(len(samples))
    for _ in range(count):
        probabilities = sigmoid(logits)
        scaled_residual = learning_rate * (labels - probabilities)
        trees.append(
            _fit_tree(
                samples, scaled_residual, probabilities * (1 - probabilities), depth
            )
        )
        logits += trees[-1].predict(samples)
    return tuple(trees)


def log_odds(trees: tuple[Tree, ...], samples: np.ndarray) -> np.ndarray:
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))
