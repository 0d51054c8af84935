"""Compute one tile of A @ A.T, where A is the document-by-shingle incidence matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import coalesce_batches, lengths_to_offsets
from factorloom.llm.kernels.runs import mark_run_starts, expand_runs
from factorloom.llm.kernels.shingles import shingle_sets

# Counting one pair of entries costs about as much as this many cells of a dense product.
_CELLS_PER_PAIR = 400
_DENSE_COLUMNS = 2048
_PAIRS_PER_CHUNK = 2**20
_EDGES_PER_CHUNK = 2**20


class IncidenceBlock:
    """A block of the incidence matrix in sparse coordinate (COO) format, sorted by column."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, n_columns: int) -> None:
        order = np.argsort(columns)
        self.n_rows = len(sizes)
        self.rows = np.repeat(np.arange(self.n_rows), sizes)[order]
        self.columns = columns[order]
        self.counts = np.bincount(columns, minlength=n_columns)
        self._starts = lengths_to_offsets(self.counts)

    def entries_of(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and the index into `columns` of each nonzero entry in those columns."""
        column_idx, positions = expand_runs(self.counts[columns])
        return self.rows[self._starts[columns][column_idx] + positions], column_idx

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_rows, len(columns)), dtype=np.float32)
        matrix[self.entries_of(columns)] = 1
        return matrix


def overlap_counts(left: IncidenceBlock, right: IncidenceBlock) -> np.ndarray:
    """Compute `left @ right.T`, using dense multiplication for high-frequency columns."""
    overlaps = np.zeros((left.n_rows, right.n_rows), dtype=np.int64)
    is_dense = left.counts * right.counts * _CELLS_PER_PAIR > overlaps.size
    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS):
        columns = dense_columns[start : start + _DENSE_COLUMNS]
        overlaps += (left.dense(columns) @ right.dense(columns).T).astype(np.int64)

    sparse_idx = np.flatnonzero(~is_dense[left.columns])
    chunk_ids = (
        lengths_to_offsets(right.counts[left.columns[sparse_idx]])[:-1]
        // _PAIRS_PER_CHUNK
    )
    for entries in np.split(sparse_idx, np.flatnonzero(mark_run_starts(chunk_ids))[1:]):
        right_rows, entry_idx = right.entries_of(left.columns[entries])
        cells = left.rows[entries][entry_idx] * right.n_rows + right_rows
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps


def link_tile(width: int, threshold_pct: int, tile: pa.Table) -> pa.Table:
    """Link similar shingle sets between blocks `low` and `high`, which may be the same block.

    Pairs are aggregated within the tile and never emitted. For each linked set, return the minimum
    id in its tile-local connected component and the total document count of its neighboring sets.
    """
    doc_ids, first_idx = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(first_idx)
    shingles, offsets = shingle_sets(tile["text"].combine_chunks(), width)
    encoded = pc.dictionary_encode(pa.array(shingles))
    sizes = np.diff(offsets)
    columns = encoded.indices.to_numpy()
    block_masks = [
        pc.equal(tile["block"], tile[side]).to_numpy() for side in ("low", "high")
    ]
    blocks = [
        IncidenceBlock(
            sizes[mask], columns[np.repeat(mask, sizes)], len(encoded.dictionary)
        )
        for mask in block_masks
    ]

    left, right = map(np.flatnonzero, block_masks)
    # Sets of sizes a and b have Jaccard similarity >= t iff their overlap >= t (a + b) / (1 + t).
    min_overlaps = -(
        -threshold_pct * (sizes[left, None] + sizes[right]) // (100 + threshold_pct)
    )
    linked = overlap_counts(*blocks) >= min_overlaps
    left_idx, right_idx = np.nonzero(
        np.triu(linked, 1) if np.array_equal(left, right) else linked
    )
    left, right = left[left_idx], right[right_idx]

    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(tile))
    n_links += np.bincount(right, n_copies[left], len(tile))
    labels = doc_ids[label_components(len(tile), left, right)]
    result = pa.table(
        {"doc_id": doc_ids, "lowest": labels, "n_links": n_links.astype(np.int64)}
    )
    return result.filter(n_links > 0)


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the minimum node id in its connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label connected components by minimum node id within each bounded chunk of edges."""
    for edges in coalesce_batches(batches, _EDGES_PER_CHUNK):
        endpoints = np.stack([column.to_numpy() for column in edges.columns])
        nodes, index = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {"node": nodes, "label": nodes[label_components(len(nodes), *index)]}
        )
