"""Conversions between Arrow list columns and NumPy arrays, and grouping within a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


class Groups:
    """Array indices grouped by value. `keys` holds the distinct values in ascending order."""

    def __init__(self, values: np.ndarray, ascending: bool = False) -> None:
        self._order = np.arange(len(values)) if ascending else _argsort(values)
        sorted_values = values[self._order]
        is_group_start = np.ones(len(values), dtype=bool)
        is_group_start[1:] = sorted_values[1:] != sorted_values[:-1]
        self._starts = np.flatnonzero(is_group_start)
        self._sizes = np.diff(self._starts, append=len(values))
        self.keys = sorted_values[self._starts]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by group along the first axis."""
        totals = np.empty((len(self.keys), *values.shape[1:]), dtype=values.dtype)
        for group_idx, indices in self.by_size():
            totals[group_idx] = values.take(indices, axis=0).sum(axis=1)
        return totals

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its elements, in the original array order."""
        expanded = np.empty(len(self._order), dtype=values.dtype)
        expanded[self._order] = np.repeat(values, self._sizes)
        return expanded

    def by_size(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each group size, yield the group indices and a row of element indices per group."""
        for size in np.unique(self._sizes):
            group_idx = np.flatnonzero(self._sizes == size)
            yield group_idx, self._order[
                self._starts[group_idx, None] + np.arange(size)
            ]

    def by_similar_size(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like `by_size`, but pad rows with -1 (by under 25%) to yield far fewer batches."""
        steps = 2 ** np.maximum(np.frexp(self._sizes)[1] - 3, 0)
        widths = -(-self._sizes // steps) * steps
        for width in np.unique(widths):
            group_idx = np.flatnonzero(widths == width)
            offsets = np.arange(width)
            indices = self._order.take(
                self._starts[group_idx, None] + offsets, mode="clip"
            )
            indices[offsets >= self._sizes[group_idx, None]] = -1
            yield group_idx, indices


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least `min_rows` rows. The last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return (
        flatten_lists(vectors)
        .astype(np.float64, copy=False)
        .reshape(len(vectors), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_packed(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_array`, but as binary, which Spark copies in bulk instead of per element."""
    buffers = (
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_packed(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_packed` into its lengths and values."""
    packed = packed.cast(pa.large_binary())
    _, offsets, values = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    offsets = offsets // np.dtype(dtype).itemsize
    return np.diff(offsets), np.frombuffer(values, dtype, offsets[-1])[offsets[0] :]


def get_list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def flatten_struct_field(lists: ArrowColumn, name: str) -> np.ndarray:
    """Extract one field from a list-of-structs column as a flat array."""
    return pc.struct_field(pc.list_flatten(lists), name).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, as marked by `is_run_start`."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(np.where(is_run_start, index, 0))


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so equal rows give equal results."""
    total = np.zeros(len(left))
    for dim in range(left.shape[1]):
        total += left[:, dim] * right[..., dim]
    return total


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms. Zero vectors are unchanged."""
    norms = np.sqrt(row_dots(vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1.0)[:, None], norms


def _argsort(values: np.ndarray) -> np.ndarray:
    """Argsort `values`, using a linear-time sort on ranks for up to 65,536 distinct values."""
    encoded = pc.dictionary_encode(pa.array(values))
    if len(encoded.dictionary) > 2**16:
        return np.argsort(values)
    ranks = np.argsort(np.argsort(encoded.dictionary.to_numpy())).astype(np.uint16)
    return np.argsort(ranks.take(encoded.indices.to_numpy()), kind="stable")
