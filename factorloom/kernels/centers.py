"""K-means initialization, refinement and nearest-center assignment."""

from __future__ import annotations

import numpy as np

from factorloom.kernels.arrays import row_dots

_ROWS_PER_CHUNK = 1024
_DRAWS_PER_CENTER = 4
_STARTS, _STEPS_PER_START = 32, 15


def nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest center.

    Fast for many centers, but numerically unreliable when centers are nearly equidistant.
    """
    half_sq_norms = row_dots(centers, centers) / 2
    labels = np.empty(len(vectors), dtype=np.intp)
    for start in range(0, len(vectors), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        labels[chunk] = (vectors[chunk] @ centers.T - half_sq_norms).argmax(axis=1)
    return labels


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the vector-by-center matrix of squared Euclidean distances.

    Distances are 0 only for identical vectors. Intended for a small number of centers.
    """
    return np.column_stack(
        [np.square(vectors - center).sum(axis=1) for center in centers]
    )


def refine_centers(
    points: np.ndarray,
    centers: np.ndarray,
    n_iterations: int,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Refine centers with weighted Lloyd iterations, dropping empty clusters."""
    for _ in range(n_iterations):
        labels = nearest_center(points, centers)
        sizes = np.bincount(labels, np.broadcast_to(weights, len(points)))
        sums = np.column_stack(
            [np.bincount(labels, column * weights) for column in points.T]
        )
        centers = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit up to `k` centers to a small set of weighted points, keeping the best k-means restart."""
    rng = np.random.default_rng(seed)
    inits = (_init_kmeans_plus_plus(points, weights, k, rng) for _ in range(_STARTS))
    runs = (refine_centers(points, init, _STEPS_PER_START, weights) for init in inits)
    return min(
        runs,
        key=lambda centers: weights @ squared_distances(points, centers).min(axis=1),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `k` distinct points as initial centers using greedy k-means++."""
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    costs = squared_distances(points, points[selected])[:, 0]
    while len(selected) < k and costs.any():
        trials = rng.choice(
            len(points), _DRAWS_PER_CENTER, p=weights * costs / (weights @ costs)
        )
        trial_costs = np.minimum(
            costs[:, None], squared_distances(points, points[trials])
        )
        best = (weights @ trial_costs).argmin()
        selected.append(trials[best])
        costs = trial_costs[:, best]
    return points[selected]
