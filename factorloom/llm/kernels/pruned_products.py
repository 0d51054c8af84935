"""Exact top-k inner product search within a candidate block, pruning most pairs by upper bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import flatten_lists, positions_in_runs
from factorloom.llm.kernels.runs import mark_run_starts

# Widen bounds by this fraction of the product of the two norms, well above any rounding error.
_SLACK = 1e-9
_LEADING_ENERGY = 0.9
_STEP_CANDIDATES = 256
_NUMBERS_AT_ONCE = 2**20


def first_floors(
    longest: pa.Table,
    block_norms: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append the initial pruning bounds `floor` and `reach` to each query.

    `floor` is a lower bound on the k-th best score, and `reach` counts the blocks that can meet it.
    `longest` holds the largest-norm candidates, and `block_norms` the maximum norm of each block.
    """
    candidates = _to_vector_matrix(longest).astype(np.float64)
    chunk_size = max(1, _NUMBERS_AT_ONCE // len(longest))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            queries = batch[start : start + chunk_size]
            norms = queries["norm"].to_numpy()
            floors = np.full(len(queries), -np.inf)
            if len(longest) >= k:
                floors = np.partition(
                    _to_vector_matrix(queries) @ candidates.T, -k, axis=1
                )[:, -k]
                floors = floors - 2 * _SLACK * norms * block_norms[0]
            min_norms = floors / np.where(norms > 0, norms, 1)
            n_blocks = np.searchsorted(-block_norms, -min_norms, side="right")
            yield queries.append_column("floor", pa.array(floors)).append_column(
                "reach", pa.array(n_blocks)
            )


def search_block(
    k: int, exclude_self: bool, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Return each query's top k candidates in the block that score at least its `floor`."""
    if not len(queries) or not len(block):
        empty_ids = pa.array([], pa.int64())
        empty_scores = pa.array([], block["vector"].type.value_type)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": empty_scores}
        )

    block = _limit_duplicate_vectors(
        block.sort_by([("norm", "descending"), ("id", "ascending")]), k + 1
    )
    query_ids, query_norms, floors = (
        queries[name].to_numpy() for name in ("id", "norm", "floor")
    )
    ids = block["id"].to_numpy()
    norms = block["norm"].to_numpy()
    query_vectors = _to_vector_matrix(queries)
    candidate_vectors = _to_vector_matrix(block)
    query_bounds, candidate_bounds = _bounding_vectors(query_vectors, candidate_vectors)

    floors = floors.copy()
    slack = _SLACK * query_norms * norms[0]
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, candidate_vectors.dtype),
    )
    for start in range(0, len(block), _STEP_CANDIDATES):
        # Skip queries whose Cauchy-Schwarz upper bound has dropped below their floor.
        active = np.flatnonzero(query_norms * norms[start] + slack >= floors)
        if not len(active):
            break
        bounds = (
            query_bounds[active] @ candidate_bounds[start : start + _STEP_CANDIDATES].T
        )
        rows, columns = np.nonzero(bounds >= (floors - slack)[active, None])
        rows, columns = active[rows], start + columns
        scores = _exact_products(query_vectors, rows, candidate_vectors, columns)
        is_match = (scores >= floors[rows]) & ~(
            exclude_self & (query_ids[rows] == ids[columns])
        )
        matches = (rows[is_match], ids[columns[is_match]], scores[is_match])
        top_k = _keep_top_k(
            k, floors, *map(np.concatenate, zip(top_k, matches, strict=True))
        )
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_lists(rows["vector"]).reshape(len(rows), -1)


def _limit_duplicate_vectors(block: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first `max_copies` rows of each distinct vector.

    Duplicates tie on score and ties go to the lowest id, so later copies cannot be in the top k.
    """
    _, groups = np.unique(_to_vector_matrix(block), axis=0, return_inverse=True)
    order = np.argsort(groups, kind="stable")
    return block.take(
        np.sort(order[positions_in_runs(mark_run_starts(groups[order])) < max_copies])
    )


def _bounding_vectors(
    queries: np.ndarray, offered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-dimensional vectors whose inner products are upper bounds on the exact ones.

    Both sides are rotated onto the singular vectors of the candidates (`offered`). The leading
    coordinates give a partial sum. The residual is replaced by its norm, which bounds its
    contribution.
    """
    queries = queries.astype(np.float64)
    offered = offered.astype(np.float64)
    axes, energies, _ = np.linalg.svd(offered.T @ offered, hermitian=True)
    n_leading = 1 + np.searchsorted(
        np.cumsum(energies), _LEADING_ENERGY * energies.sum()
    )

    def reduce_dimensions(vectors: np.ndarray) -> np.ndarray:
        leading, residual = np.hsplit(vectors @ axes, [n_leading])
        return np.column_stack((leading, np.linalg.norm(residual, axis=1)))

    return reduce_dimensions(queries), reduce_dimensions(offered)


def _exact_products(
    queries: np.ndarray, rows: np.ndarray, offered: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), dtype=offered.dtype)
    chunk_size = max(1, _NUMBERS_AT_ONCE // offered.shape[1])
    for start in range(0, len(rows), chunk_size):
        pairs = slice(start, start + chunk_size)
        scores[pairs] = (queries[rows[pairs]] * offered[columns[pairs]]).sum(axis=1)
    return scores


def _keep_top_k(
    k: int, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each query's top k results and raise its floor in place to the k-th score, if any."""
    order = np.lexsort((ids, -scores, rows))
    ranks = positions_in_runs(mark_run_starts(rows[order]))
    kth_idx = order[ranks == k - 1]
    top_k_idx = order[ranks < k]
    floors[rows[kth_idx]] = scores[kth_idx]
    return rows[top_k_idx], ids[top_k_idx], scores[top_k_idx]
