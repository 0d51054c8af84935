"""Split a cell's queries into subcells by direction and shortlist candidates for each subcell."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import normalize_vectors, flatten_lists, to_matrix
from factorloom.kernels.cells import (
    ROUNDING_TOLERANCE,
    mask_to_probes,
    choose_centers,
    one_hot_cell_mask,
)
from factorloom.kernels.centers import nearest_center

# Fraction of a cell's candidates that a shortlist retains at each threshold level.
THRESHOLD_FRACTIONS = 2 ** (-np.arange(64) / 4)
CELL_SPLIT_SCHEMA = (
    "cell long, centers array<double>, floors array<double>, "
    "pair array<long>, home array<long>, cut array<long>"
)

_ROWS_PER_CHUNK = 2048


class CellSplitter(NamedTuple):
    """Splits each cell into up to `n_parts` subcells, with a minimum shortlist size of `shortest`.

    A query is assigned to the subcell with the nearest center. A candidate is shortlisted for every
    subcell where its score against the center meets that subcell's threshold.
    """

    rank: int
    n_parts: int
    shortest: int

    def divide(self, sample: pa.Table, pairs: pa.Table) -> pa.Table:
        """Fit centers, and thresholds for each of `THRESHOLD_FRACTIONS`, to a sample of one cell.

        For each ground-truth (query, match) in `pairs`, also return the query's subcell (`home`)
        and the strictest threshold level that retains the match (`cut`).
        """
        cell = sample["cell"][0].as_py() if len(sample) else pairs["cell"][0].as_py()
        vectors = to_matrix(sample["features"], self.rank)
        is_query = sample["is_query"].to_numpy()
        order = np.argsort(sample["draw"].to_numpy()[is_query])
        unit_vectors = normalize_vectors(
            vectors[is_query][order] if len(order) else np.ones((1, self.rank))
        )[0]
        centers = choose_centers(unit_vectors, self.n_parts)
        candidates = vectors[~is_query]

        sizes = np.maximum(
            np.ceil(THRESHOLD_FRACTIONS * len(candidates)).astype(np.int64),
            self.shortest,
        )
        is_pruned = sizes < len(candidates)
        thresholds = np.full((len(THRESHOLD_FRACTIONS), len(centers)), -np.inf)
        for subcell, center in enumerate(centers):
            thresholds[is_pruned, subcell] = np.sort(candidates @ center)[
                -sizes[is_pruned]
            ]
        thresholds -= ROUNDING_TOLERANCE * np.abs(candidates).max(initial=0)

        labels = nearest_center(
            normalize_vectors(to_matrix(pairs["features"], self.rank))[0], centers
        )
        scores = (to_matrix(pairs["match"], self.rank) * centers[labels]).sum(axis=1)
        columns = {
            "centers": centers.ravel(),
            "floors": thresholds.ravel(),
            "pair": pairs["pair"].to_numpy(),
            "home": cell * self.n_parts + labels,
            "cut": (scores >= thresholds[:, labels]).sum(axis=0) - 1,
        }
        return pa.table(
            {"cell": [cell]} | {name: [values] for name, values in columns.items()}
        )

    def route(
        self, rows: pa.Table, split: pa.Table, level: int, cells_per_group: int
    ) -> pa.Table:
        """Append subcell probes (`visits`) to one cell's rows, in groups of `cells_per_group`."""
        centers = flatten_lists(split["centers"]).reshape(-1, self.rank)
        thresholds = flatten_lists(split["floors"]).reshape(
            len(THRESHOLD_FRACTIONS), -1
        )[level]
        group_offset = split["cell"][0].as_py() * self.n_parts
        probes = [mask_to_probes(np.empty((0, len(centers)), dtype=bool))]
        for batch in rows.to_batches(_ROWS_PER_CHUNK):
            vectors = to_matrix(batch["features"], self.rank)
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            labels = nearest_center(normalize_vectors(vectors[is_query])[0], centers)
            mask = np.empty((len(batch), len(centers)), dtype=bool)
            mask[is_query] = one_hot_cell_mask(labels, len(centers))
            mask[~is_query] = vectors[~is_query] @ centers.T >= thresholds
            probes.append(mask_to_probes(mask, cells_per_group, group_offset))
        return rows.append_column("visits", pa.chunked_array(probes))
