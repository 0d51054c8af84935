"""A factorization machine (Rendle, 2010) over sparse rows, with a logistic output."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import get_list_lengths, flatten_lists
from factorloom.llm.kernels.learning import AdaGrad, sigmoid, sum_rows

_STEPS, _STEP_ROWS = 400, 48
_PENALTY = 0.02


class FactorizationMachine:
    """Learns a weight and a latent vector per feature. Pairwise interactions are dot products."""

    def __init__(self, n_features: int, rank: int) -> None:
        self.bias = np.zeros(1)
        self.weights = np.zeros(n_features)
        self.factors = np.zeros((n_features, rank))

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the log-odds of label 1 for a batch with `features` and `values` columns."""
        return self._forward(len(batch), *_entries(batch))[0]

    def learn(self, batch: pa.RecordBatch, seed: int) -> None:
        """Fit on a batch that also has a 0/1 `label` column. Unseen features have no effect."""
        rng = np.random.default_rng(seed)
        seen = np.unique(flatten_lists(batch["features"]))
        self.factors[seen] = rng.normal(0, 0.02, (len(seen), self.factors.shape[1]))
        optimizers = (
            AdaGrad(self.bias, rate=0.1, damping=1),
            AdaGrad(self.weights, rate=0.1, damping=1),
            AdaGrad(self.factors, rate=0.03, damping=1),
        )
        for _ in range(_STEPS):
            self._step(
                batch.take(rng.integers(len(batch), size=_STEP_ROWS)), *optimizers
            )

    def _forward(
        self, n_rows: int, row_idx: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the margins and each row's sum of scaled latent vectors.

        The pairwise interactions total 0.5 * (square of the sum - sum of the squares), so the cost
        per row is linear in its number of features.
        """
        scaled = self.factors.take(features, axis=0) * values[:, None]
        sums = sum_rows(row_idx, scaled, n_rows)
        unary = self.weights[features] * values - 0.5 * np.einsum(
            "ij,ij->i", scaled, scaled
        )
        margins = (
            self.bias
            + np.bincount(row_idx, unary, n_rows)
            + 0.5 * (sums * sums).sum(axis=1)
        )
        return margins, sums

    def _step(
        self,
        batch: pa.RecordBatch,
        bias_opt: AdaGrad,
        weights_opt: AdaGrad,
        factors_opt: AdaGrad,
    ) -> None:
        row_idx, features, values = _entries(batch)
        margins, sums = self._forward(len(batch), row_idx, features, values)
        errors = sigmoid(margins) - batch["label"].to_numpy()
        gradients = errors[row_idx] * values
        active, inverse = np.unique(features, return_inverse=True)
        interaction_grad = sum_rows(
            inverse, gradients[:, None] * sums[row_idx], len(active)
        )
        diagonal_grad = (
            np.bincount(inverse, gradients * values)[:, None] * self.factors[active]
        )
        bias_opt.step(errors.sum(keepdims=True))
        weights_opt.step(
            np.bincount(inverse, gradients) + _PENALTY * self.weights[active], active
        )
        factors_opt.step(
            interaction_grad - diagonal_grad + _PENALTY * self.factors[active], active
        )


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx = np.repeat(np.arange(len(batch)), get_list_lengths(batch["features"]))
    return (
        row_idx,
        flatten_lists(batch["features"]),
        flatten_lists(batch["values"]).astype(np.float64),
    )
