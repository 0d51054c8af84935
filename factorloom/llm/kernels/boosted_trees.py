"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from __future__ import annotations

import math

import numpy as np

from factorloom.llm.kernels.learning import sigmoid

_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 10.0
_FEATURE_FRACTION = 0.3
_MAX_DELTA_STEP = 2.0
_ROWS_PER_TREE = 20_000


class BoostedTrees:
    """An ensemble of complete binary trees stored in arrays.

    Node 1 is the root, and node i has children 2i and 2i + 1. Feature matrices have shape
    (n_features, n_samples).
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        seed: int,
    ) -> None:
        self._depth = depth
        self._tested = np.zeros((n_trees, 2**depth), dtype=np.int64)
        self._thresholds = np.full((n_trees, 2**depth), np.inf, dtype=np.float32)
        self._leaves = np.zeros((n_trees, 2**depth))

        rng = np.random.default_rng(seed)
        edges = np.array([_bin_edges(values) for values in features])
        bins = np.array(
            [row.astype(np.uint8) for row in map(np.searchsorted, edges, features)]
        )
        margins = np.zeros(len(labels))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            # Sample by residual magnitude, then correct the bias with inverse probability weights.
            importance = np.abs(residuals) + 0.2 * np.abs(residuals).mean() + 1e-12
            sample_probs = np.minimum(1, _ROWS_PER_TREE * importance / importance.sum())
            sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            residuals = residuals[sampled] / sample_probs[sampled]
            hessians = hessians[sampled] / sample_probs[sampled]
            # Subsample features per tree so that predictions do not rely on any single feature.
            feature_ids = rng.permutation(len(bins))[
                : math.ceil(_FEATURE_FRACTION * len(bins))
            ]
            self._grow(
                tree,
                edges[feature_ids],
                bins.take(sampled, axis=1)[feature_ids],
                residuals,
                hessians,
            )
            self._tested[tree] = feature_ids[self._tested[tree]]
            margins += self._answers(tree, features)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each sample."""
        return sum(self._answers(tree, features) for tree in range(len(self._leaves)))

    def _answers(self, tree: int, features: np.ndarray) -> np.ndarray:
        sample_idx = np.arange(features.shape[1])
        offsets = self._tested[tree] * len(sample_idx)
        thresholds = self._thresholds[tree]
        nodes = np.ones(len(sample_idx), dtype=np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                features.take(offsets[nodes] + sample_idx) > thresholds[nodes]
            )
        return self._leaves[tree][nodes - 2**self._depth]

    def _grow(
        self,
        tree: int,
        edges: np.ndarray,
        bins: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> None:
        sample_idx = np.arange(len(residuals))
        nodes = np.zeros(len(residuals), dtype=np.int64)
        for width in 2 ** np.arange(self._depth):
            histogram_idx = nodes * _BINS + bins
            residual_sum, hessian_sum = (
                np.array(
                    [np.bincount(row, values, width * _BINS) for row in histogram_idx]
                )
                .reshape(len(bins), width, _BINS)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = residual_sum**2 / (hessian_sum + _L2_PENALTY)
            gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
                hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY
            )
            best_splits = gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            split_features, split_bins = np.divmod(best_splits, _BINS)
            self._tested[tree, width : 2 * width] = split_features
            self._thresholds[tree, width : 2 * width] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[split_features[nodes], sample_idx] > split_bins[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**self._depth)
            for values in (residuals, hessians)
        )
        self._leaves[tree] = _LEARNING_RATE * (
            residual_sum / (hessian_sum + _L2_PENALTY)
        ).clip(-_MAX_DELTA_STEP, _MAX_DELTA_STEP)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges for one feature. The last bin is unbounded."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
        )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)
