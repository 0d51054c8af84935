"""Exact top-N inner product search for a batch of queries over in-memory candidates.

A single-precision matrix product prunes candidates that cannot be in the top N, with a margin for
rounding error. The remaining candidates are rescored in double precision and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import (
    normalize_vectors,
    get_list_lengths,
    flatten_lists,
    positions_in_runs,
    row_dots,
    to_matrix,
)

MATCHES_SCHEMA = "id long, top_n long, list_rank int, match_id long, score double"

_SCORES_PER_CHUNK = 2**21
_MIN_QUERIES_PER_CHUNK = 16
# The top eighth of the candidates by norm is scored first, with the count clamped to these bounds.
_FEWEST_LEADING, _MOST_LEADING = 512, 8192
# Coarse scores are scaled to lie between -1 and 1.
_SCORE_SENTINEL = 2.0


def prepare_candidates(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Prepare candidates for `find_top_matches`.

    Candidates are sorted by descending norm, with duplicate vectors adjacent and ordered by id.
    """
    norms = np.sqrt(row_dots(vectors, vectors))
    fingerprints = row_dots(vectors, np.sqrt(np.arange(vectors.shape[1]) + np.pi))
    order = np.lexsort((ids, fingerprints, -norms))
    ids = ids[order]
    vectors = vectors[order]
    norms = norms[order]
    scale = norms.max(initial=0.0) or 1.0
    id_order = np.argsort(ids)
    return {
        "ids": ids,
        "by_id": id_order,
        "vectors": vectors,
        "scale": scale,
        "coarse": np.ascontiguousarray(vectors.T / scale, dtype=np.float32),
        "negated_lengths": -norms / scale,
        "copy_no": positions_in_runs(
            np.diff(vectors, axis=0, prepend=np.nan).any(axis=1)
        ),
        "tie_scores": (-np.argsort(id_order) / max(len(ids), 1)).astype(np.float32),
    }


def find_top_matches(
    queries: pa.RecordBatch, candidates: dict[str, np.ndarray], decimals: int | None
) -> Iterator[pa.RecordBatch]:
    """Rank candidates for each query (`id`, `features`, `top_n`, `skip`), breaking ties by lower id.

    `skip` lists the candidate ids to exclude, and the optional `floor` column sets a minimum score.
    If `decimals` is set, scores are rounded before they are compared.
    """
    if len(candidates["ids"]) == 0:
        return
    chunk_size = max(
        _MIN_QUERIES_PER_CHUNK, _SCORES_PER_CHUNK // len(candidates["ids"])
    )
    for start in range(0, len(queries), chunk_size):
        yield _rank_candidates(queries.slice(start, chunk_size), candidates, decimals)


def _rank_candidates(
    queries: pa.RecordBatch, candidates: dict[str, np.ndarray], decimals: int | None
) -> pa.RecordBatch:
    vectors = to_matrix(queries["features"], candidates["vectors"].shape[1])
    top_n = queries["top_n"].to_numpy()
    has_min_scores = "floor" in queries.column_names
    min_scores = (
        queries["floor"].to_numpy()
        if has_min_scores
        else np.full(len(queries), -np.inf)
    )
    rows, cols = _find_candidate_pairs(
        vectors, top_n, min_scores, queries["skip"], candidates, decimals
    )

    match_ids = candidates["ids"][cols]
    scores = row_dots(vectors[rows], candidates["vectors"][cols])
    if decimals is not None:
        scores = (
            np.trunc(scores * 10.0**decimals + np.copysign(0.5, scores))
            / 10.0**decimals
        )

    order = np.lexsort((match_ids, -scores, rows))
    ranks = positions_in_runs(np.diff(rows, prepend=-1) > 0) + 1
    selected = (ranks <= top_n[rows]) & (scores[order] >= min_scores[rows])
    return pa.record_batch(
        {
            "id": queries["id"].to_numpy()[rows[selected]],
            "top_n": top_n[rows[selected]],
            "list_rank": ranks[selected].astype(np.int32),
            "match_id": match_ids[order[selected]],
            "score": scores[order[selected]],
        }
    )


def _find_candidate_pairs(
    vectors: np.ndarray,
    top_n: np.ndarray,
    min_scores: np.ndarray,
    exclusions: pa.Array,
    candidates: dict[str, np.ndarray],
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of all potential top-N pairs, ordered by query."""
    unit_vectors, norms = normalize_vectors(vectors)
    is_zero = norms == 0
    score_scale = np.where(is_zero, 1.0, norms * candidates["scale"])
    coarse_min_scores = np.where(is_zero, -np.inf, min_scores / score_scale)
    margin = 2.0**-22 * (vectors.shape[1] + 4)
    if decimals is not None:
        margin += np.where(is_zero, 0.0, 10.0**-decimals / score_scale)
    excluded_rows, excluded_cols = _find_excluded_pairs(exclusions, candidates)
    max_duplicates = (top_n + get_list_lengths(exclusions)).max()

    def score_prefix(width: int) -> tuple[np.ndarray, np.ndarray]:
        scores = unit_vectors.astype(np.float32) @ candidates["coarse"][:, :width]
        # All candidates tie for a zero vector, so rank them by id.
        scores[is_zero] = candidates["tie_scores"][:width]
        scores[:, candidates["copy_no"][:width] >= max_duplicates] = -np.inf
        in_prefix = excluded_cols < width
        scores[excluded_rows[in_prefix], excluded_cols[in_prefix]] = -np.inf
        thresholds = (
            np.maximum(_nth_score_lower_bound(scores, top_n), coarse_min_scores)
            - margin
        )
        return scores, thresholds.clip(-_SCORE_SENTINEL, _SCORE_SENTINEL).astype(
            np.float32
        )

    n_initial = min(max(len(candidates["ids"]) // 8, _FEWEST_LEADING), _MOST_LEADING)
    scores, thresholds = score_prefix(n_initial)
    # A candidate's norm bounds its score, so skip candidates with a norm below the threshold.
    n_eligible = np.searchsorted(
        candidates["negated_lengths"], -float(thresholds.min()), "right"
    )
    if n_eligible > scores.shape[1]:
        scores, thresholds = score_prefix(n_eligible)
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1])


def _find_excluded_pairs(
    exclusions: pa.Array, candidates: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ids = candidates["ids"]
    id_order = candidates["by_id"]
    excluded_ids = flatten_lists(exclusions)
    rows = np.repeat(np.arange(len(exclusions)), get_list_lengths(exclusions))
    cols = id_order[
        np.searchsorted(ids, excluded_ids, sorter=id_order).clip(max=len(ids) - 1)
    ]
    is_present = ids[cols] == excluded_ids
    return rows[is_present], cols[is_present]


def _nth_score_lower_bound(scores: np.ndarray, top_n: np.ndarray) -> np.ndarray:
    """Return a close lower bound on each row's n-th best score: its n-th largest group maximum."""
    n_rows, width = scores.shape
    group_size = max(1, width // max(128, 8 * int(top_n.max())))
    n_groups = width // group_size
    maxima = (
        scores[:, : n_groups * group_size]
        .reshape(n_rows, group_size, n_groups)
        .max(axis=1)
    )
    maxima.sort(axis=1)
    nth_best = maxima[np.arange(n_rows), n_groups - np.clip(top_n, 1, n_groups)]
    return np.where(top_n <= n_groups, nth_best, -np.inf)
