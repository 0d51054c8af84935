"""Solve for one side's factor vectors while holding the other side (its partners) fixed.

The input is a table of rating matrix cells, one per user-item pair, so duplicate ratings of a pair
are aggregated into one row. Each id's vector x solves the normal equations

    (sum of weight * y * y^T  +  penalty * n_rows * I) x  =  sum of target * y

over its cells, where y is the partner's vector.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.vectors import (
    sum_of_outer_products,
    sum_of_vectors,
    upper_triangle_indices,
)
from factorloom.kernels.least_squares import (
    SOLUTIONS_SCHEMA,
    NORMAL_EQUATIONS_SCHEMA,
    CellBatch,
    compute_gram,
    pack_cells,
    solve_systems,
)
from factorloom.model import (
    PAIR_KEYS,
    OPPOSITE_SIDE,
    USER,
    Factors,
    estimate_vector_bytes,
)
from factorloom.operators.duplicates import sum_ratings_per_pair
from factorloom.operators.joins import HotKeys, RepeatedLookup, lookup
from factorloom.operators.scoring import with_vector
from factorloom.settings import FitSettings, max_broadcast_bytes, max_task_rows

# Optional integer column on the ratings that lets several fits train on different subsets.
PART = "part"

BatchFinalizer = Callable[[pa.RecordBatch], pa.RecordBatch]


def positive_pairs(ratings: DataFrame) -> DataFrame:
    """Return the user-item pairs whose ratings sum to more than 0, indicating interest."""
    return sum_ratings_per_pair(ratings).filter(F.col("rating") > 0).drop("n_rows")


def rating_cells(
    ratings: DataFrame, settings: FitSettings, unique_pairs: bool = False
) -> DataFrame:
    """Return one row per pair (and `part`, if present) with `n_rows`, `weight` and `target`."""
    part_cols = [PART] if PART in ratings.columns else []
    if unique_pairs:
        aggregated = ratings.withColumn("n_rows", F.lit(1))
    else:
        aggregated = sum_ratings_per_pair(ratings, *part_cols)
    if settings.implicit:
        # The baseline weight of 1 per pair is shared by all ids and is added once when solving.
        weight = F.col("rating") * settings.confidence
        aggregated = aggregated.filter(F.col("rating") > 0).withColumn(
            "n_rows", F.lit(1)
        )
        terms = {"weight": weight, "target": weight + 1}
    else:
        terms = {"weight": F.col("n_rows").cast("double"), "target": F.col("rating")}
    bigint_casts = (f"bigint({name}) AS {name}" for name in (*PAIR_KEYS, "n_rows"))
    return aggregated.withColumns(terms).selectExpr(*bigint_casts, *terms, *part_cols)


def orient_cells(cells: DataFrame, side: str) -> DataFrame:
    """Rename the id column of `side` to `id` and that of the opposite side to `partner`."""
    return cells.withColumnsRenamed(
        {f"{side}_id": "id", f"{OPPOSITE_SIDE[side]}_id": "partner"}
    )


def pack_cells_by_id(cells: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return one row per `id`, with the values of every other column packed as binary.

    An id has at most one cell per partner and part. Callers have checked that the partners are
    within the broadcast limit, which therefore bounds the row size.
    """
    value_cols = [name for name in cells.columns if name != "id"]
    # Partition on a hash of the id. After a join on the plain id, Spark could skip this shuffle
    # and still split a skewed id across partitions.
    id_hash = F.xxhash64("id")
    partitioned = (
        cells.repartition(id_hash)
        if n_partitions is None
        else cells.repartition(n_partitions, id_hash)
    )
    schema = ", ".join(["id long", *(f"{name} binary" for name in value_cols)])
    return partitioned.sortWithinPartitions("id").mapInArrow(pack_cells, schema)


def pack_cells_by_user(
    ratings: DataFrame,
    settings: FitSettings,
    n_partitions: int,
    unique_pairs: bool = False,
) -> DataFrame:
    """Apply `pack_cells_by_id` to the user side, shuffling the ratings once.

    Packing sums duplicate explicit ratings, so only those of hot users need pre-aggregation.
    """
    build_cells = partial(rating_cells, settings=settings, unique_pairs=unique_pairs)
    if unique_pairs or settings.implicit:
        cells = build_cells(ratings)
    else:
        build_unaggregated_cells = partial(
            rating_cells, settings=settings, unique_pairs=True
        )
        cells = HotKeys(ratings, ["user_id"]).map_hot(
            ratings, build_cells, build_unaggregated_cells
        )
    return pack_cells_by_id(orient_cells(cells, USER), n_partitions)


class BroadcastLayout:
    """Layout that packs each id's cells into one row and broadcasts the partner vectors."""

    def __init__(self, cells: DataFrame) -> None:
        self.rows = pack_cells_by_id(cells)

    def map_systems(
        self, fixed: Factors, finalize: BatchFinalizer, schema: str
    ) -> DataFrame:
        partner_broadcast = self.rows.sparkSession.sparkContext.broadcast(
            fixed.arrays()
        )

        def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return finalize(CellBatch(batch).own_systems(*partner_broadcast.value))

        return self.rows.mapInArrow(lambda batches: map(process_batch, batches), schema)


class ShuffleLayout:
    """Layout that joins cells to the partner vectors and scales to any number of partners.

    Each task partially aggregates an id's normal equations, so no task gets all rows of a hot id.
    """

    def __init__(
        self,
        rows: DataFrame,
        join: Callable[[DataFrame], DataFrame],
        skewed_like: DataFrame,
    ) -> None:
        self.rows = rows
        self._join = join
        # With high id cardinality, a task sees each id only about once, and a partial aggregate is
        # several times as wide as a vector. It is then cheaper to repartition by id first.
        n_ids = skewed_like.agg(F.approx_count_distinct("id")).first()[0]
        is_high_cardinality = 8 * n_ids > max_task_rows(rows.sparkSession)
        self._regrouping = HotKeys(skewed_like, ["id"]) if is_high_cardinality else None

    def map_systems(
        self, fixed: Factors, finalize: BatchFinalizer, schema: str
    ) -> DataFrame:
        joined = self._join(fixed.keyed("partner", "y"))
        if self._regrouping is not None:
            joined = self._regrouping.clustered(joined.drop("partner"))
        systems = joined.groupBy("id").agg(
            F.sum("n_rows").alias("n_rows"),
            sum_of_outer_products("y", fixed.rank, "weight").alias("gram"),
            sum_of_vectors("y", fixed.rank, "target").alias("rhs"),
        )
        return systems.mapInArrow(lambda batches: map(finalize, batches), schema)


Layout = BroadcastLayout | ShuffleLayout


def build_layout(cells: DataFrame, side: str, rank: int, n_partners: int) -> Layout:
    """Lay out cached cells for repeated solves of `side`. Every partner must have a vector."""
    cells = orient_cells(cells, side)
    partner_bytes = estimate_vector_bytes(n_partners, rank)
    if partner_bytes <= max_broadcast_bytes(cells.sparkSession):
        return BroadcastLayout(cells)
    partner_lookup = RepeatedLookup(cells, "partner", partner_bytes)
    return ShuffleLayout(partner_lookup.rows, partner_lookup.join, cells)


def solve(layout: Layout, fixed: Factors, settings: FitSettings) -> DataFrame:
    """Solve each system, returning `id`, `n_rows`, double-precision `features` and loss terms."""
    return layout.map_systems(fixed, _make_solver(fixed, settings), SOLUTIONS_SCHEMA)


def solve_side(
    ratings: DataFrame,
    side: str,
    fixed: Factors,
    settings: FitSettings = FitSettings(),
    *,
    unique_pairs: bool = False,
) -> DataFrame:
    """Return `id`, `n_rows` and `features` for every id of `side` that has a partner in `fixed`.

    Set `unique_pairs` to skip aggregation when the ratings contain no duplicate pairs.
    """
    layout = _build_single_use_layout(ratings, side, fixed, settings, unique_pairs)
    return solve(layout, fixed, settings).select("id", "n_rows", "features")


def build_normal_equations(
    ratings: DataFrame, side: str, fixed: Factors, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Build each id's unregularized normal equations: `id`, `n_rows`, `gram` and `rhs`.

    For explicit feedback, the systems of two disjoint sets of ratings sum to those of their union.
    """
    layout = _build_single_use_layout(ratings, side, fixed, settings)
    return layout.map_systems(fixed, lambda systems: systems, NORMAL_EQUATIONS_SCHEMA)


def solve_normal_equations(
    systems: DataFrame, fixed: Factors, settings: FitSettings
) -> DataFrame:
    """Solve pre-aggregated normal equations, returning the same columns as `solve`."""
    solver = _make_solver(fixed, settings)
    return systems.mapInArrow(lambda batches: map(solver, batches), SOLUTIONS_SCHEMA)


def explode_normal_equations(systems: DataFrame, rank: int) -> DataFrame:
    """Explode each system into one row per upper-triangle entry, indexed by `dim_a` and `dim_b`."""
    positions = ", ".join(f"({a}, {b})" for a, b in upper_triangle_indices(rank))
    position = F.expr(
        f"CAST(array({positions}) AS array<struct<dim_a: int, dim_b: int>>)[entry]"
    )
    return (
        systems.select(
            "id", "n_rows", "rhs", F.posexplode("gram").alias("entry", "gram")
        )
        .withColumn("position", position)
        .selectExpr("id", "position.*", "n_rows", "gram", "rhs[position.dim_a] AS rhs")
    )


def _make_solver(fixed: Factors, settings: FitSettings) -> BatchFinalizer:
    shared_gram = _compute_gram_matrix(fixed) if settings.implicit else 0.0
    return partial(
        solve_systems,
        rank=fixed.rank,
        penalty=settings.penalty,
        shared_gram=shared_gram,
    )


def _build_single_use_layout(
    ratings: DataFrame,
    side: str,
    fixed: Factors,
    settings: FitSettings,
    unique_pairs: bool = False,
) -> Layout:
    """Lay out ratings for a single solve, skipping partners that have no vector."""
    ratings = ratings.select(*PAIR_KEYS, "rating")
    if fixed.fits_broadcast:
        matched = with_vector(ratings, fixed, OPPOSITE_SIDE[side], "left_semi")
        return BroadcastLayout(
            orient_cells(rating_cells(matched, settings, unique_pairs), side)
        )
    # The normal equations sum duplicate explicit ratings, so pre-aggregating is not worth a shuffle.
    cells = orient_cells(
        rating_cells(ratings, settings, unique_pairs or not settings.implicit), side
    )
    raw = orient_cells(ratings, side)
    join = partial(
        lookup, cells, keys=["partner"], table_bytes=fixed.n_bytes, skewed_like=raw
    )
    return ShuffleLayout(cells, join, raw)


def _compute_gram_matrix(factors: Factors) -> np.ndarray:
    """Return the upper triangle of the Gram matrix, the sum of y * y^T over all factor vectors."""
    if factors.fits_broadcast:
        return compute_gram(factors.arrays()[1])
    gram = factors.frame.agg(sum_of_outer_products("features", factors.rank)).first()[0]
    return np.array(gram, dtype=np.float64)
