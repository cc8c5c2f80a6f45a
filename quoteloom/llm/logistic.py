"""Regularized logistic regression, fitted on a bounded sample by coordinate descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_L2 = 0.02
_TOLERANCE = 5e-3
_MAX_SWEEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def _sparse_columns(matrix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    columns, rows = np.nonzero(matrix.T)
    bounds = np.searchsorted(columns, np.arange(matrix.shape[1] + 1))
    values = matrix[rows, columns].astype(float)
    return [
        (rows[start:end], values[start:end]) for start, end in zip(bounds, bounds[1:])
    ]


def fit_logistic(
    features: Sequence[np.ndarray], labels: np.ndarray, l1: float = 0.0
) -> tuple[float, np.ndarray]:
    """Fit on the horizontally stacked ``features`` matrices and return the bias and weights.

    Each update is a damped Newton step on one weight, with cost linear in its column's non-zeros.
    """
    columns = [
        column
        for matrix in (np.ones((len(labels), 1)), *features)
        for column in _sparse_columns(matrix)
    ]
    weights = np.zeros(len(columns))
    logits = np.zeros(len(labels))

    def update_weight(index: int) -> float:
        rows, values = columns[index]
        probabilities = sigmoid(logits[rows])
        hessian = (probabilities * (1 - probabilities)) @ values**2 + _L2
        gradient = (probabilities - labels[rows]) @ values + _L2 * weights[index]
        target = weights[index] - gradient / hessian
        soft_thresholded = np.sign(target) * max(
            abs(target) - (l1 if index else 0) / hessian, 0
        )
        step = min(max(soft_thresholded - weights[index], -1), 1)
        weights[index] += step
        logits[rows] += step * values
        return abs(step)

    all_indices = active_indices = range(len(columns))
    for _ in range(_MAX_SWEEPS):
        if max(map(update_weight, active_indices)) >= _TOLERANCE:
            active_indices = [0, *np.flatnonzero(weights[1:]) + 1]
        elif active_indices is all_indices:
            break
        else:
            active_indices = all_indices
    return weights[0], weights[1:]
