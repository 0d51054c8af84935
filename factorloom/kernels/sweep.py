"""The map and reduce stages of one ALS iteration, which solves user factors, then item factors.

Spark shuffles the items' partial normal equations between the stages. With implicit feedback, all
systems share a Gram matrix, the sum of x * x^T over all users. Its partial sums have a null `id`
and are replicated to every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import to_matrix
from factorloom.kernels.least_squares import (
    CellBatch,
    sum_normal_equations,
    to_equations_batch,
    compute_gram,
    solve_systems,
)

# Item ids in ascending order, and their vectors.
Items = tuple[np.ndarray, np.ndarray]
Batches = Iterator[pa.RecordBatch]

PACKED_EQUATIONS_SCHEMA = "bucket int, systems binary"

_MAX_COMBINED_BYTES = 32 * 2**20
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_EQUATIONS_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_rows": pa.int64(),
        "gram": _DOUBLE_LIST_TYPE,
        "rhs": _DOUBLE_LIST_TYPE,
    }
)


class ALSSweep(NamedTuple):
    rank: int
    penalty: float
    implicit: bool
    parts: Sequence[int] | None

    def solve_users(self, cells: CellBatch, items: Items) -> pa.RecordBatch:
        return cells.own_vectors(*items, self.penalty, self.implicit)

    def item_shares(self, batches: Batches, items: Items | None) -> Batches:
        """Yield one task's partial normal equations for the items.

        User vectors are solved from `items`, or read from `features` if `items` is None.
        """
        shared_gram = np.zeros((1, self.rank * (self.rank + 1) // 2))

        def build_partials(batch: pa.RecordBatch) -> pa.RecordBatch:
            cells = CellBatch(batch, self.parts)
            users = batch if items is None else self.solve_users(cells, items)
            vectors = to_matrix(users["features"], self.rank)
            shared_gram[0] += compute_gram(vectors)
            return cells.partner_systems(users["id"].to_numpy(), vectors)

        yield from sum_normal_equations(
            map(build_partials, batches), self.rank, _MAX_COMBINED_BYTES
        )
        if self.implicit:
            null_id = pa.nulls(1, pa.int64())
            zero_count = np.zeros(1, dtype=np.int64)
            yield to_equations_batch(
                null_id, zero_count, shared_gram, np.zeros((1, self.rank))
            )

    def solve_items(self, partials: Batches, items: Items | None) -> Batches:
        """Sum the partials and solve for item factors. Loss terms use the previous `items`."""
        shared_gram = np.zeros(self.rank * (self.rank + 1) // 2)

        def extract_shared_gram(batch: pa.RecordBatch) -> pa.RecordBatch:
            grams = batch["gram"].filter(batch["id"].is_null())
            shared_gram[:] += to_matrix(grams, len(shared_gram)).sum(axis=0)
            return batch.select(["id", "n_rows", "gram", "rhs"]).drop_null()

        for systems in sum_normal_equations(
            map(extract_shared_gram, partials), self.rank
        ):
            prev_vectors = None
            if items is not None:
                prev_vectors = items[1][
                    np.searchsorted(items[0], systems["id"].to_numpy())
                ]
            yield solve_systems(
                systems, self.rank, self.penalty, shared_gram, judged=prev_vectors
            )


def pack_equations(partials: Batches, n_buckets: int) -> Batches:
    """Hash-partition each batch by id and serialize it to one binary row per bucket.

    Spark copies binary values in bulk instead of per element.
    """
    for batch in partials:
        if batch["id"].null_count:
            buckets, parts = range(n_buckets), [batch] * n_buckets
        else:
            bucket_ids = (batch["id"].to_numpy() * _HASH_MULTIPLIER >> 32) % n_buckets
            order = np.argsort(bucket_ids, kind="stable")
            buckets, starts = np.unique(bucket_ids[order], return_index=True)
            parts = map(batch.take, np.split(order, starts)[1:])
        packed = pa.array(
            [part.serialize().to_pybytes() for part in parts], pa.binary()
        )
        yield pa.record_batch(
            {"bucket": pa.array(buckets, pa.int32()), "systems": packed}
        )


def unpack_equations(packed_batches: Batches) -> Batches:
    for batch in packed_batches:
        buffers = (payload.as_buffer() for payload in batch["systems"])
        yield pa.concat_batches(
            [pa.ipc.read_record_batch(buf, _EQUATIONS_ARROW_SCHEMA) for buf in buffers]
        )
