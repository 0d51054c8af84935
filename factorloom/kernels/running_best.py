"""Running top-N matches for a fixed set of queries over one task's stream of candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import (
    coalesce_batches,
    get_list_lengths,
    flatten_lists,
    positions_in_runs,
    to_list_array,
    to_matrix,
)
from factorloom.kernels.top_n import prepare_candidates, find_top_matches

Batches = Iterator[pa.RecordBatch]


def compute_running_top_n(
    candidates: Batches, queries: pa.RecordBatch, tile_rows: int, decimals: int | None
) -> Batches:
    """Yield each query's top matches. `queries` has `id` (ascending), `features` and `top_n`.

    Candidates have `id`, `features` and `skip`, the query ids they are excluded from. Once a query
    has `top_n` matches, its lowest score becomes the threshold for later candidates.
    """
    query_ids = queries["id"].to_numpy()
    thresholds = np.full(len(queries), -np.inf)
    matches: list[pa.RecordBatch] = []
    n_merged = 0
    for tile in coalesce_batches(candidates, tile_rows):
        vectors = to_matrix(tile["features"], len(tile["features"][0]))
        query_batch = queries.append_column(
            "skip", _group_exclusions_by_query(tile, query_ids)
        )
        query_batch = query_batch.append_column("floor", pa.array(thresholds))
        matches += find_top_matches(
            query_batch, prepare_candidates(tile["id"].to_numpy(), vectors), decimals
        )
        if sum(map(len, matches)) > 1.5 * n_merged:
            merged = _merge_top_n(matches)
            matches, n_merged = [merged], len(merged)
            nth = merged.filter(
                merged["list_rank"].to_numpy() == merged["top_n"].to_numpy()
            )
            thresholds[np.searchsorted(query_ids, nth["id"].to_numpy())] = nth[
                "score"
            ].to_numpy()
    if matches:
        yield _merge_top_n(matches)


def _group_exclusions_by_query(
    tile: pa.RecordBatch, query_ids: np.ndarray
) -> pa.ListArray:
    rows = np.searchsorted(query_ids, flatten_lists(tile["skip"]))
    excluded_ids = np.repeat(tile["id"].to_numpy(), get_list_lengths(tile["skip"]))
    return to_list_array(
        np.bincount(rows, minlength=len(query_ids)), excluded_ids[np.argsort(rows)]
    )


def _merge_top_n(matches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sort_keys = [
        ("id", "ascending"),
        ("score", "descending"),
        ("match_id", "ascending"),
    ]
    ordered = pa.concat_batches(matches).sort_by(sort_keys)
    ids = ordered["id"].to_numpy()
    ranks = pa.array(positions_in_runs(ids != np.roll(ids, 1)) + 1, pa.int32())
    ranked = ordered.set_column(
        ordered.schema.get_field_index("list_rank"), "list_rank", ranks
    )
    return ranked.filter(ranks.to_numpy() <= ranked["top_n"].to_numpy())
