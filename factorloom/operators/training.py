"""Fit factor models with alternating least squares (ALS).

All fits use the same algorithm, and initialization depends only on the ids and the seed. Catalog
size only determines how the sums are distributed, so the model is the same on any cluster, up to
rounding. User factors are solved last. The factor tables have the columns `id`, `n_rows` (the id's
training row count) and `features`.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import map_concurrently
from factorloom.model import (
    ITEM,
    PAIR_KEYS,
    USER,
    FactorModel,
    Factors,
    estimate_vector_bytes,
)
from factorloom.operators.alternating import (
    ConvergenceTracker,
    TrainingRun,
    SideBySide,
    UsersInPlace,
    alternate,
)
from factorloom.operators.least_squares import (
    PART,
    pack_cells_by_user,
    build_layout,
    positive_pairs,
    rating_cells,
)
from factorloom.settings import FitSettings, max_broadcast_bytes, partitions_for_rows
from factorloom.workspace import checkpoint, persisted

# Concurrency limit for fits that each cache their own layout.
_MAX_CONCURRENT_FITS = 3


def fit(
    ratings: DataFrame,
    settings: FitSettings = FitSettings(),
    *,
    unique_pairs: bool = False,
) -> FactorModel:
    """Fit a randomly initialized model to usable ratings with ids of up to 64 bits.

    Duplicate ratings all contribute to the fit. If user-item pairs are known to be unique, set
    `unique_pairs` to skip the shuffle that merges them.
    """
    return fit_models(
        ratings.select(*PAIR_KEYS, "rating"), [TrainingRun(settings)], unique_pairs
    )[0]


def refit(
    ratings: DataFrame,
    initial_users: Factors,
    settings: FitSettings = FitSettings(),
    until: ConvergenceTracker | None = None,
) -> FactorModel:
    """Warm-start a fit from `initial_users`. The result is reproducible and in double precision."""
    run = TrainingRun(settings, start=initial_users, until=until)
    return fit_models(ratings.select(*PAIR_KEYS, "rating"), [run])[0]


def fit_models(
    ratings: DataFrame, runs: Sequence[TrainingRun], unique_pairs: bool = False
) -> list[FactorModel]:
    """Fit several models concurrently, counting and preparing the ratings only once."""
    if len({(run.settings.implicit, run.settings.confidence) for run in runs}) != 1:
        raise ValueError(
            "Give at least one run, and let all runs read the ratings the same way"
        )
    if runs[0].settings.implicit:
        pair_totals = ratings if unique_pairs else checkpoint(positive_pairs(ratings))
        ratings = pair_totals.filter(F.col("rating") > 0)
        unique_pairs = True

    spark = ratings.sparkSession
    counts = RatingCounts.of(ratings)
    catalog_bytes = estimate_vector_bytes(
        counts.n_items, max(run.settings.rank for run in runs)
    )
    if catalog_bytes <= max_broadcast_bytes(spark):
        models = _fit_partitioned_by_user(ratings, runs, counts, unique_pairs)
    else:
        fit_one = partial(_fit_with_layouts, ratings, counts, unique_pairs)
        models = map_concurrently(spark, fit_one, runs, _MAX_CONCURRENT_FITS)
    # With random initialization the trailing digits are noise, so store only single precision.
    return [
        (
            model
            if run.start
            else FactorModel(model.users.as_floats(), model.items.as_floats())
        )
        for model, run in zip(models, runs)
    ]


@dataclass(frozen=True)
class RatingCounts:
    n_rows: int
    n_items: int

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingCounts:
        counts = ratings.groupBy("item_id").count().selectExpr("sum(count)", "count(*)")
        return cls(*(value or 0 for value in counts.first()))


def _fit_partitioned_by_user(
    ratings: DataFrame,
    runs: Sequence[TrainingRun],
    counts: RatingCounts,
    unique_pairs: bool,
) -> list[FactorModel]:
    spark = ratings.sparkSession
    n_partitions = partitions_for_rows(spark, counts.n_rows)
    with persisted(
        pack_cells_by_user(ratings, runs[0].settings, n_partitions, unique_pairs)
    ) as by_user:
        sizes = n_partitions, by_user.count(), counts.n_items
        steps = [UsersInPlace(run, by_user, *sizes) for run in runs]
        return map_concurrently(spark, alternate, steps)


def _fit_with_layouts(
    ratings: DataFrame, counts: RatingCounts, unique_pairs: bool, run: TrainingRun
) -> FactorModel:
    rank = run.settings.rank
    user_ids = checkpoint(ratings.selectExpr("bigint(user_id) AS id").distinct())
    users = Factors(run.with_first_vectors(user_ids), rank, user_ids.count())
    cells = rating_cells(
        ratings.filter(run.trains()).drop(PART), run.settings, unique_pairs
    )
    with ExitStack() as stack:
        stack.enter_context(persisted(cells))
        by_item = build_layout(cells, ITEM, rank, users.size)
        by_user = build_layout(cells, USER, rank, counts.n_items)
        for layout in (by_item, by_user):
            stack.enter_context(persisted(layout.rows))
        return alternate(SideBySide(run, by_item, by_user, users, counts.n_items))
