"""Cell assignment, probing and pruning for partitioned vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import (
    normalize_vectors,
    positions_in_runs,
    to_list_array,
    to_matrix,
)
from factorloom.kernels.centers import nearest_center, refine_centers
from factorloom.kernels.top_n import prepare_candidates, find_top_matches

ROUNDING_TOLERANCE = 1e-9
# A row is shuffled once per cell group (`district`) it probes, with a bitmask of its cells there.
CELLS_PER_GROUP = 16
PROBES_SCHEMA = "visits array<struct<district: long, cells: long>>"

_KMEANS_ITERATIONS = 4


def choose_centers(sample: np.ndarray, n_centers: int) -> np.ndarray:
    """Fit up to `n_centers` centers to a randomly ordered sample.

    Dense regions get more centers, which keeps cell sizes balanced.
    """
    return refine_centers(sample, sample[:n_centers], _KMEANS_ITERATIONS)


def one_hot_cell_mask(cell_ids: np.ndarray, n_cells: int) -> np.ndarray:
    """One-hot encode cell ids as a row-by-cell boolean mask."""
    return cell_ids[:, None] == np.arange(n_cells)


def mask_to_probes(
    mask: np.ndarray, cells_per_group: int = CELLS_PER_GROUP, group_offset: int = 0
) -> pa.ListArray:
    """Convert a row-by-cell mask to a list of (cell group, cell bitmask) probes per row."""
    rows, cell_ids = np.nonzero(mask)
    group_ids, bits = np.divmod(cell_ids, cells_per_group)
    starts = np.flatnonzero(np.diff(rows * mask.shape[1] + group_ids, prepend=-1))
    fields = [
        group_offset + group_ids[starts],
        np.bitwise_or.reduceat(1 << bits, starts),
    ]
    probes = pa.StructArray.from_arrays(fields, ["district", "cells"])
    return to_list_array(np.bincount(rows[starts], minlength=len(mask)), probes)


def search_cell_group(
    queries: pa.Table,
    candidates: pa.Table,
    rank: int,
    decimals: int | None,
    schema: pa.Schema,
) -> pa.Table:
    """Return each query's top matches among the candidates that share one of its `cells`."""
    ids = candidates["id"].to_numpy()
    vectors = to_matrix(candidates["features"], rank)
    max_results = np.minimum(queries["top_n"].to_numpy(), len(candidates)).sum()
    results = schema.empty_table()
    for bit in 1 << np.arange(CELLS_PER_GROUP):
        in_cell = candidates["cells"].to_numpy() & bit > 0
        index = prepare_candidates(ids[in_cell], vectors[in_cell])
        batches = queries.filter(queries["cells"].to_numpy() & bit > 0).to_batches()
        matches = [
            chunk
            for batch in batches
            for chunk in find_top_matches(batch, index, decimals)
        ]
        results = pa.concat_tables([results, pa.Table.from_batches(matches, schema)])
        if len(results) > 2 * max_results:
            results = _merge_top_n(results)
    return _merge_top_n(results) if len(results) > max_results else results


def assign_cells(
    vectors: np.ndarray, centers: np.ndarray, norm_threshold: float
) -> np.ndarray:
    """Return a mask of each vector's nearest cell. High-norm outliers go to an extra, last cell."""
    is_outlier = normalize_vectors(vectors)[1] > norm_threshold
    cell_ids = np.where(is_outlier, len(centers), nearest_center(vectors, centers))
    return one_hot_cell_mask(cell_ids, len(centers) + 1)


def select_initial_cells(
    queries: np.ndarray, depths: np.ndarray, cells: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a mask of the outlier cell and the best-scoring cell with enough candidates."""
    scores = np.where(
        cells["sizes"] >= depths[:, None], queries @ cells["centers"].T, -np.inf
    )
    mask = one_hot_cell_mask(scores.argmax(axis=1), scores.shape[1])
    mask[:, -1] = True
    return mask


def select_candidate_cells(
    queries: np.ndarray,
    depths: np.ndarray,
    thresholds: np.ndarray,
    cells: dict[str, np.ndarray],
) -> np.ndarray:
    """Return a mask of the cells whose score upper bound meets each query's threshold.

    All scores tie for a zero query vector, so only the cells with the lowest ids matter.
    """
    unit_vectors, norms = normalize_vectors(queries)
    eligible = (
        norms[:, None] * score_upper_bounds(unit_vectors, cells) >= thresholds[:, None]
    )
    id_ranks = np.argsort(np.argsort(cells["lowest_ids"]))
    return np.where(norms[:, None] > 0, eligible, id_ranks < depths[:, None])


def score_upper_bounds(
    unit_vectors: np.ndarray, cells: dict[str, np.ndarray]
) -> np.ndarray:
    """Compute an upper bound on the score of each unit vector u in each cell.

    A vector within `radius` of `center` scores at most u . center + radius. If its norm is at most
    m and it is at least `gap` away from m * u, it also scores at most m - gap^2 / 2m, which is the
    tighter bound when all vectors have similar norms.
    """
    dots = unit_vectors @ cells["centers"].T
    center_norms = normalize_vectors(cells["centers"])[1]
    radii = cells["radii"]
    max_norms = cells["longest"]
    extent = center_norms + radii
    sq_dist = (
        max_norms**2
        - 2 * max_norms * dots
        + center_norms**2
        - ROUNDING_TOLERANCE * extent**2
    )
    gaps = (np.sqrt(sq_dist.clip(min=0)) - radii).clip(0, 2 * max_norms)
    sphere_bounds = max_norms - gaps**2 / (2 * np.where(max_norms > 0, max_norms, 1.0))
    return np.minimum(dots + radii, sphere_bounds) + ROUNDING_TOLERANCE * extent


def _merge_top_n(table: pa.Table) -> pa.Table:
    table = table.sort_by(
        [("id", "ascending"), ("score", "descending"), ("match_id", "ascending")]
    )
    ids = table["id"].to_numpy()
    ranks = positions_in_runs(np.append(True, ids[1:] != ids[:-1]))
    return table.filter(ranks < table["top_n"].to_numpy())
