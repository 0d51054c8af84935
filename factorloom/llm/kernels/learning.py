"""Gradient descent utilities shared by the lightweight models."""

from __future__ import annotations

import numpy as np


class AdaGrad:
    """Updates weights in place, reducing each step size as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float, damping: float) -> None:
        self._weights = weights
        self._rate = rate
        self._squares = np.full_like(weights, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient * gradient
        self._weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert `logits` to probabilities in place."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=axis, keepdims=True)
    return logits


def sum_rows(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group. Row i of the result is the total for group i."""
    sums = np.empty((n_groups, values.shape[1]), dtype=values.dtype)
    for column_idx, column in enumerate(values.T):
        sums[:, column_idx] = np.bincount(group_ids, column, n_groups)
    return sums
