"""Scan users' ranked items to select the top-N unseen items for each request."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import (
    flatten_struct_field,
    get_list_lengths,
    lengths_to_offsets,
)

RESPONSES_SCHEMA = "request_id long, top_n long, item_id long, score double"

_ENTRIES_PER_CHUNK = 2**21


def select_top_unseen(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """For each of a row's `requests`, yield the first `top_n` `entries` unseen as of `asked_at`.

    All requests are scanned together with a growing stride, and each stops once it has enough items,
    so the cost depends on the scan depth needed rather than on the total number of entries.
    """
    request_ids, top_n, requested_at = (
        flatten_struct_field(batch["requests"], name)
        for name in ("request_id", "top_n", "asked_at")
    )
    item_ids, scores, seen_at = (
        flatten_struct_field(batch["entries"], name)
        for name in ("item_id", "score", "seen_at")
    )
    request_rows = np.repeat(np.arange(len(batch)), get_list_lengths(batch["requests"]))
    offsets = lengths_to_offsets(get_list_lengths(batch["entries"]))
    cursor = offsets[request_rows]
    end = offsets[request_rows + 1]
    remaining = top_n.copy()

    stride = 8
    while (active := np.flatnonzero((remaining > 0) & (cursor < end))).size:
        stride = max(1, min(2 * stride, _ENTRIES_PER_CHUNK // len(active)))
        entry_idx = cursor[active, None] + np.arange(stride)
        unseen = entry_idx < end[active, None]
        unseen &= seen_at.take(entry_idx, mode="clip") > requested_at[active, None]
        selected = unseen & (unseen.cumsum(axis=1) <= remaining[active, None])
        n_selected = selected.sum(axis=1)
        yield pa.record_batch(
            {
                "request_id": np.repeat(request_ids[active], n_selected),
                "top_n": np.repeat(top_n[active], n_selected),
                "item_id": item_ids[entry_idx[selected]],
                "score": scores[entry_idx[selected]],
            }
        )
        remaining[active] -= n_selected
        cursor[active] += stride
