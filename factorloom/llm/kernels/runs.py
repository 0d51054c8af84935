"""Operations on segmented arrays (consecutive runs of values) and a 64-bit hash index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import lengths_to_offsets

_SLOT_BITS_PER_KEY = 2


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def reduce_runs(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each run to one value. Empty runs reduce to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(offsets) - 1, dtype=dtype or values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def count_values_per_run(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each run's sorted distinct values, their counts, and the new run offsets."""
    ordered = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        ordered[start:end].sort()
    is_start = mark_run_starts(ordered)
    is_start[offsets[offsets < len(ordered)]] = True
    starts = np.flatnonzero(is_start)
    return (
        ordered[starts],
        np.diff(starts, append=len(ordered)),
        np.searchsorted(starts, offsets),
    )


def running_sums(
    weight: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each row's index and the exclusive prefix sum of `weight` within the partition."""
    n_rows = running_total = 0
    for batch in batches:
        sums = running_total + lengths_to_offsets(batch[weight].to_numpy())
        positions = pa.array(np.arange(n_rows, n_rows + len(batch)))
        yield batch.append_column("position", positions).append_column(
            "offset", pa.array(sums[:-1])
        )
        n_rows = n_rows + len(batch)
        running_total = sums[-1]


class SortedHashIndex:
    """A sorted index of distinct, uniformly distributed 64-bit hashes.

    A directory keyed on the leading bits gives the starting point for a short linear scan, which is
    several times faster than binary search.
    """

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        bits = len(keys).bit_length() + _SLOT_BITS_PER_KEY
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        slots = np.arange(2**bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, slots).astype(np.int32)

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return the index of each probe in the original key array, or -1 if it is missing."""
        positions = self._directory[(probes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        current_keys = self._keys[positions]
        pending = np.flatnonzero(current_keys < probes)
        while len(pending):
            positions[pending] += 1
            current_keys[pending] = next_keys = self._keys[positions[pending]]
            pending = pending[next_keys < probes[pending]]
        positions[current_keys != probes] = -1
        return self._places[positions].astype(np.int64)
