"""Alternating least squares (ALS) over DataFrames.

Unlike Spark ML's estimator, it handles users or items with more ratings than fit in one task,
supports 64-bit ids and warm starts, and reports the loss at every iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.hashing import random_vector
from factorloom.functions.vectors import divide_vector, squared_norm
from factorloom.kernels.arrays import to_matrix
from factorloom.kernels.least_squares import SOLUTIONS_SCHEMA, VECTORS_SCHEMA, CellBatch
from factorloom.kernels.sweep import (
    PACKED_EQUATIONS_SCHEMA,
    Items,
    ALSSweep,
    pack_equations,
    unpack_equations,
)
from factorloom.model import FactorModel, Factors
from factorloom.operators.least_squares import PART, Layout, solve
from factorloom.settings import FitSettings
from factorloom.workspace import checkpoint

_VECTOR_COLUMNS = ["id", "n_rows", "features"]
_LOSS_TERMS = ["explained", "penalties"]
# Each bucket is solved by one task, which holds the normal equations of all its items in memory.
_MIN_ITEMS_PER_BUCKET = 16
_MAX_ITEMS_PER_BUCKET = 50_000


@dataclass(frozen=True)
class IterationStats:
    """Training metrics for one iteration of an explicit-feedback fit."""

    iteration: int
    loss: float
    rmse: float


class ConvergenceTracker:
    """Tracks the loss of an explicit-feedback fit on `ratings` and detects convergence.

    The fit has converged once an iteration's relative loss reduction is at most `tolerance`.
    """

    def __init__(self, ratings: DataFrame, tolerance: float) -> None:
        self.tolerance = tolerance
        self.progress: list[IterationStats] = []
        self._n_rows, self._squares = ratings.selectExpr(
            "count(*)", "sum(rating * rating)"
        ).first()

    def settled(self, explained: float, penalties: float) -> bool:
        if not self._n_rows:
            return True
        sq_error = max(0.0, self._squares - explained)
        loss = sq_error + penalties
        rmse = math.sqrt(sq_error / self._n_rows)
        self.progress.append(IterationStats(len(self.progress) + 1, loss, rmse))
        return (
            len(self.progress) > 1
            and loss >= (1 - self.tolerance) * self.progress[-2].loss
        )


@dataclass(frozen=True)
class TrainingRun:
    """Configuration for a single ALS fit.

    `parts` restricts training to ratings with one of those `part` values. User vectors are
    initialized randomly, or warm-started from `start` with zeros for missing users. `until` enables
    early stopping before `settings.iterations`.
    """

    settings: FitSettings
    parts: Sequence[int] | None = None
    start: Factors | None = None
    until: ConvergenceTracker | None = None

    def __post_init__(self) -> None:
        rank = self.settings.rank
        if self.start is not None and self.start.size and self.start.rank != rank:
            raise ValueError(
                f"Cannot start a rank-{rank} fit from rank {self.start.rank}"
            )
        if self.settings.implicit and self.until is not None:
            raise ValueError("The loss is tracked for explicit ratings only")
        if self.settings.implicit and self.parts is not None:
            raise ValueError(
                "An implicit fit adds up all ratings of a pair, and so takes no parts"
            )

    def trains(self) -> Column:
        """Return a predicate that selects the training ratings."""
        return F.lit(True) if self.parts is None else F.col(PART).isin(*self.parts)

    def with_first_vectors(self, users: DataFrame) -> DataFrame:
        """Add initial `features` to `users`, which must have one row per `id`."""
        rank = self.settings.rank
        seed = self.settings.seed
        if self.start is None:
            return (
                users.withColumn("drawn", random_vector("id", rank, seed))
                .withColumn("length", F.sqrt(squared_norm("drawn", rank)))
                .select(
                    *users.columns,
                    divide_vector("drawn", "length", rank).alias("features"),
                )
            )
        features = F.coalesce("features", F.array_repeat(F.lit(0.0), rank))
        return users.join(self.start.keyed("id"), "id", "left").withColumn(
            "features", features
        )


def num_item_buckets(n_partitions: int, n_items: int) -> int:
    """Return the number of tasks for the item solve, given `n_partitions` user partitions."""
    extra_buckets = min(n_partitions - 1, n_items // _MIN_ITEMS_PER_BUCKET)
    return 1 + max(extra_buckets, n_items // _MAX_ITEMS_PER_BUCKET)


def sweep_items(
    by_user: DataFrame, sweep: ALSSweep, n_buckets: int, items: Broadcast | None = None
) -> DataFrame:
    """Solve item factors, using user factors solved from `items` or else read from `features`."""

    def build_partial_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return pack_equations(
            sweep.item_shares(batches, items and items.value), n_buckets
        )

    def solve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sweep.solve_items(unpack_equations(batches), items and items.value)

    partials = by_user.mapInArrow(build_partial_equations, PACKED_EQUATIONS_SCHEMA)
    return partials.repartitionById(n_buckets, "bucket").mapInArrow(
        solve_bucket, SOLUTIONS_SCHEMA
    )


def sweep_users(by_user: DataFrame, sweep: ALSSweep, items: Items) -> DataFrame:
    """Solve user factors from their rating cells, skipping cells whose item is not in `items`."""
    items_bc = by_user.sparkSession.sparkContext.broadcast(items)

    def solve_users(batch: pa.RecordBatch) -> pa.RecordBatch:
        return sweep.solve_users(
            CellBatch(batch, sweep.parts, items_bc.value[0]), items_bc.value
        )

    return by_user.mapInArrow(lambda batches: map(solve_users, batches), VECTORS_SCHEMA)


class UsersInPlace:
    """ALS strategy for any number of users when the item factors fit the broadcast limit.

    Each iteration is a single pass over the users' cached rating cells. Each task solves its users
    and pre-aggregates their contributions to the item normal equations, so neither ratings nor user
    vectors are shuffled, and hot items cause no skew.
    """

    def __init__(
        self,
        run: TrainingRun,
        by_user: DataFrame,
        n_partitions: int,
        n_users: int,
        n_items: int,
    ) -> None:
        self.run = run
        self._by_user = by_user
        self._n_users = n_users
        self._spark = by_user.sparkSession
        settings = run.settings
        self._sweep = ALSSweep(
            settings.rank, settings.penalty, settings.implicit, run.parts
        )
        self._buckets = num_item_buckets(n_partitions, n_items)

    def first_items(self) -> pa.Table:
        return self._solve_items(self.run.with_first_vectors(self._by_user), None)

    def next_items(self, items: pa.Table) -> tuple[pa.Table, Sequence[float]]:
        solved = self._solve_items(self._by_user, self._arrays(items))
        return solved, [float(solved[term].to_numpy().sum()) for term in _LOSS_TERMS]

    def model(self, items: pa.Table) -> FactorModel:
        sweep = self._sweep
        users = checkpoint(sweep_users(self._by_user, sweep, self._arrays(items)))
        items_df = self._spark.createDataFrame(items.select(_VECTOR_COLUMNS))
        return FactorModel(
            Factors(users, sweep.rank, self._n_users),
            Factors(items_df, sweep.rank, len(items)),
        )

    def _solve_items(self, users: DataFrame, items: Items | None) -> pa.Table:
        """Run one pass and collect the item factors to the driver for the next broadcast."""
        items_bc = self._spark.sparkContext.broadcast(items)
        solved = sweep_items(users, self._sweep, self._buckets, items_bc).toArrow()
        items_bc.destroy()
        return solved.sort_by("id")

    def _arrays(self, items: pa.Table) -> Items:
        return items["id"].to_numpy(), to_matrix(items["features"], self._sweep.rank)


class SideBySide:
    """ALS strategy for data of any size. Each side is solved from its own layout of the ratings."""

    def __init__(
        self,
        run: TrainingRun,
        by_item: Layout,
        by_user: Layout,
        users: Factors,
        n_items: int,
    ) -> None:
        self.run = run
        self._by_item, self._by_user = by_item, by_user
        self._first_users, self._n_items = users, n_items

    def first_items(self) -> Factors:
        return self._solve(self._by_item, self._first_users, self._n_items)

    def next_items(self, items: Factors) -> tuple[Factors, Sequence[float]]:
        users = self._solve(self._by_user, items, self._first_users.size)
        loss_terms = users.frame.agg(*map(F.sum, _LOSS_TERMS)).first()
        return self._solve(self._by_item, users, self._n_items), loss_terms

    def model(self, items: Factors) -> FactorModel:
        sides = self._solve(self._by_user, items, self._first_users.size), items
        return FactorModel(
            *(side.with_frame(side.frame.select(*_VECTOR_COLUMNS)) for side in sides)
        )

    def _solve(self, layout: Layout, fixed: Factors, size: int) -> Factors:
        return Factors(
            checkpoint(solve(layout, fixed, self.run.settings)), fixed.rank, size
        )


def alternate(steps: UsersInPlace | SideBySide) -> FactorModel:
    """Run the ALS loop, alternating between item and user updates.

    Only item factors are carried between iterations, since user factors can be derived from them.
    Each iteration's loss is a by-product of the next iteration's item update.
    """
    iterations = steps.run.settings.iterations
    tracker = steps.run.until
    items = steps.first_items()
    for _ in range(iterations - 1):
        updated_items, loss_terms = steps.next_items(items)
        if tracker is not None and tracker.settled(*loss_terms):
            return steps.model(items)
        items = updated_items
    if tracker is not None:
        tracker.settled(*steps.next_items(items)[1])
    return steps.model(items)
