"""Build and solve the least-squares normal equations for a batch of users or items.

A batch of systems has the columns `id`, `n_rows`, `gram` (the upper triangle of the sum of
weight * y * y^T over the partner vectors y) and `rhs` (the sum of target * y). A cell is an entry
of the rating matrix, and its partner is the id on the other side: an item for a user, or vice versa.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import (
    Groups,
    from_matrix,
    from_packed,
    row_dots,
    to_matrix,
    to_packed,
)

NORMAL_EQUATIONS_SCHEMA = "id long, n_rows long, gram array<double>, rhs array<double>"
VECTORS_SCHEMA = "id long, n_rows long, features array<double>"
SOLUTIONS_SCHEMA = f"{VECTORS_SCHEMA}, explained double, penalties double"

_CELL_KEY = ("id", "partner", "part")
_CELL_TYPES = {
    "partner": np.int64,
    "n_rows": np.int64,
    "weight": np.float64,
    "target": np.float64,
    "part": np.int64,
}


def pack_cells(cells: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group cells sorted by ascending `id` into one row per id, packing other columns as binary.

    Cells with the same `id`, `partner` and `part` are summed.
    """

    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        columns = {name: combined[name].to_numpy() for name in combined.column_names}
        keys = np.array([columns[name] for name in _CELL_KEY if name in columns])
        order = np.lexsort(keys[::-1])
        starts = np.flatnonzero(np.append(True, np.diff(keys[:, order]).any(axis=0)))
        ids, lengths = np.unique(columns.pop("id")[order[starts]], return_counts=True)
        for name, values in columns.items():
            values = values[order].astype(_CELL_TYPES[name], copy=False)
            merged = (
                values[starts] if name in _CELL_KEY else np.add.reduceat(values, starts)
            )
            columns[name] = to_packed(lengths, merged)
        return pa.record_batch({"id": ids, **columns})

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, cells):
        ids = batch["id"].to_numpy()
        # Buffer the last id, since its cells may continue in the next batch.
        if n_complete := int(np.searchsorted(ids, ids[-1])):
            yield pack_batches([*pending, batch.slice(0, n_complete)])
            pending = []
        pending.append(batch.slice(n_complete))
    if pending:
        yield pack_batches(pending)


class CellBatch:
    """Rating matrix cells decoded from each id's packed `partner`, `n_rows`, `weight` and `target`.

    If given, `parts` and `partners` filter the cells to those `part` and `partner` values.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        parts: Sequence[int] | None = None,
        partners: np.ndarray | None = None,
    ) -> None:
        def unpack(name: str) -> np.ndarray:
            return from_packed(batch[name], _CELL_TYPES[name])[1]

        lengths, partner_ids = from_packed(batch["partner"], _CELL_TYPES["partner"])
        filters = [] if parts is None else [np.isin(unpack("part"), parts)]
        if partners is not None:
            filters.append(
                pc.is_in(partner_ids, pa.array(partners)).to_numpy(zero_copy_only=False)
            )
        mask = np.all(filters, axis=0) if filters else slice(None)
        self.ids = batch["id"].to_numpy()
        self.rows = np.repeat(np.arange(len(batch)), lengths)[mask]
        self.partners = Groups(partner_ids[mask])
        # Append a zero-valued padding cell, which does not affect any sum.
        self.terms = [
            np.append(unpack(name)[mask], 0) for name in ("n_rows", "weight", "target")
        ]

    def own_systems(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """Build each id's complete system. `ids` must be ascending and include every partner."""
        groups = Groups(self.rows, ascending=True)
        return self._systems(
            self.ids[groups.keys], groups, *self._partner_vectors(ids, vectors)
        )

    def own_vectors(
        self, ids: np.ndarray, vectors: np.ndarray, penalty: float, implicit: bool
    ) -> pa.RecordBatch:
        """Solve the systems defined by `own_systems`, returning `id`, `n_rows` and `features`."""
        groups = Groups(self.rows, ascending=True)
        rank = vectors.shape[1]
        shared_gram = vectors.T @ vectors if implicit else None
        factors = np.empty((len(groups.keys), rank))
        counts = np.empty(len(groups.keys), dtype=np.int64)
        stacks = self._stacks(groups, *self._partner_vectors(ids, vectors))
        for group_idx, n_rows, stacked, weighted, targets in stacks:
            counts[group_idx], ridge = n_rows, penalty * n_rows
            if stacked.shape[1] < rank and not implicit:
                # The solution is a linear combination of the partner vectors, so solve the smaller
                # dual system with one unknown per partner.
                dual_coefs = _solve(
                    weighted @ stacked.mT, ridge, targets, symmetric=False
                )
                factors[group_idx] = (dual_coefs[:, None, :] @ stacked)[:, 0]
            else:
                gram = (
                    weighted.mT @ stacked + shared_gram
                    if implicit
                    else weighted.mT @ stacked
                )
                factors[group_idx] = _solve(
                    gram, ridge, (targets[:, None, :] @ stacked)[:, 0]
                )
        columns = {
            "id": self.ids[groups.keys],
            "n_rows": counts,
            "features": from_matrix(factors),
        }
        return pa.record_batch(columns)

    def partner_systems(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """Build each partner's partial system from the vectors of this batch's `ids`."""
        id_order = np.argsort(ids)
        indices = np.searchsorted(ids, self.ids, sorter=id_order)[self.rows]
        return self._systems(
            self.partners.keys, self.partners, indices, vectors[id_order]
        )

    def _partner_vectors(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each cell's index into this batch's partners, and the partner vectors."""
        keys = self.partners.keys
        return (
            self.partners.spread(np.arange(len(keys))),
            vectors[np.searchsorted(ids, keys)],
        )

    def _systems(
        self, ids: np.ndarray, groups: Groups, indices: np.ndarray, vectors: np.ndarray
    ) -> pa.RecordBatch:
        upper_rows, upper_cols = np.triu_indices(vectors.shape[1])
        gram = np.empty((len(ids), len(upper_rows)))
        rhs = np.empty((len(ids), vectors.shape[1]))
        counts = np.empty(len(ids), dtype=np.int64)
        for group_idx, n_rows, stacked, weighted, targets in self._stacks(
            groups, indices, vectors
        ):
            gram[group_idx] = (weighted.mT @ stacked)[:, upper_rows, upper_cols]
            rhs[group_idx] = (targets[:, None, :] @ stacked)[:, 0]
            counts[group_idx] = n_rows
        return to_equations_batch(ids, counts, gram, rhs)

    def _stacks(
        self, groups: Groups, indices: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Stack groups of similar size for batched matrix multiplication.

        Yields group indices, their `n_rows`, and per-cell vectors, weighted vectors and targets.
        """
        n_rows, weights, targets = self.terms
        indices = np.append(indices, -1)
        vectors = np.pad(vectors, [(0, 1), (0, 0)])
        for group_idx, cells in groups.by_similar_size():
            stacked = vectors.take(indices.take(cells), axis=0)
            weighted = np.einsum("gcd,gc->gcd", stacked, weights.take(cells))
            yield group_idx, n_rows.take(cells).sum(
                axis=1
            ), stacked, weighted, targets.take(cells)


def sum_normal_equations(
    partials: Iterable[pa.RecordBatch], rank: int, max_bytes: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Sum partial systems by id. Memory scales with distinct ids, not with the number of partials.

    When the running total exceeds `max_bytes`, it is flushed and aggregation restarts.
    """
    total = None
    for batch in partials:
        combined = (
            batch
            if total is None
            else pa.concat_batches([total, batch.cast(total.schema)])
        )
        groups = Groups(combined["id"].to_numpy())
        total = to_equations_batch(
            groups.keys, *map(groups.totals, _from_equations_batch(combined, rank))
        )
        if total.nbytes > max_bytes:
            yield total
            total = None
    if total is not None:
        yield total


def compute_gram(vectors: np.ndarray) -> np.ndarray:
    """Return the upper triangle of the Gram matrix, the sum of y * y^T over all rows y."""
    return (vectors.T @ vectors)[np.triu_indices(vectors.shape[1])]


def solve_systems(
    systems: pa.RecordBatch,
    rank: int,
    penalty: float,
    shared_gram: np.ndarray | float = 0.0,
    judged: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Solve (gram + shared_gram + penalty * n_rows * I) x = rhs for every row.

    Two extra columns give the explicit-feedback loss without another pass over the ratings:
    `explained` is the sum of squared ratings minus the squared error, and `penalties` is the
    regularization on both vectors of each of the id's ratings. Both are evaluated at the vectors
    in `judged`, which defaults to the solutions.
    """
    upper_rows, upper_cols = np.triu_indices(rank)
    triu_idx = np.empty((rank, rank), dtype=np.intp)
    triu_idx[upper_rows, upper_cols] = triu_idx[upper_cols, upper_rows] = range(
        len(upper_rows)
    )
    n_rows, gram, rhs = _from_equations_batch(systems, rank)
    ridge = penalty * n_rows

    matrices = (gram + shared_gram).take(triu_idx, axis=1)
    factors = _solve(matrices, ridge, rhs)

    if judged is None:
        judged, lhs = factors, rhs
    else:
        lhs = (matrices @ judged[:, :, None])[:, :, 0]
    l2_penalty = ridge * row_dots(judged, judged)
    return pa.record_batch(
        {
            "id": systems["id"],
            "n_rows": systems["n_rows"],
            "features": from_matrix(factors),
            "explained": row_dots(judged, 2 * rhs - lhs) + l2_penalty,
            "penalties": l2_penalty
            + penalty * gram[:, triu_idx.diagonal()].sum(axis=1),
        }
    )


def to_equations_batch(
    ids: np.ndarray | pa.Array, n_rows: np.ndarray, gram: np.ndarray, rhs: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "id": ids,
        "n_rows": n_rows,
        "gram": from_matrix(gram),
        "rhs": from_matrix(rhs),
    }
    return pa.record_batch(columns)


def _solve(
    matrices: np.ndarray, ridge: np.ndarray, rhs: np.ndarray, symmetric: bool = True
) -> np.ndarray:
    """Add each `ridge` to the diagonal of its matrix, in place, and solve for `rhs`."""
    diagonals = np.einsum("gii->gi", matrices)
    diagonals += ridge[:, None]
    try:
        return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        # With very large vectors the ridge term is lost to rounding; use the minimum-norm solution.
        return (np.linalg.pinv(matrices, hermitian=symmetric) @ rhs[:, :, None])[
            :, :, 0
        ]


def _from_equations_batch(
    systems: pa.RecordBatch, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gram = to_matrix(systems["gram"], rank * (rank + 1) // 2)
    return systems["n_rows"].to_numpy(), gram, to_matrix(systems["rhs"], rank)
