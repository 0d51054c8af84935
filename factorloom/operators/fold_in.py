"""Incrementally update a model with new ratings, without a full refit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from factorloom.model import ITEM, USER, FactorModel, Factors
from factorloom.operators.joins import KeySet
from factorloom.operators.least_squares import solve_side
from factorloom.operators.scoring import with_vector
from factorloom.operators.timeline import RatingSnapshot
from factorloom.settings import FitSettings
from factorloom.workspace import checkpoint


def filter_known_items(ratings: DataFrame, items: Factors) -> DataFrame:
    return with_vector(ratings, items, ITEM, "left_semi")


def fold_in(
    ratings: DataFrame,
    new_ratings: DataFrame,
    items: Factors,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Recompute vectors from all `ratings` for users who rated a known item in `new_ratings`."""
    affected_users = KeySet(filter_known_items(new_ratings, items), "user_id")
    return solve_side(affected_users.keep(ratings), USER, items, settings)


def refresh_model(
    ratings: DataFrame | RatingSnapshot,
    users: Factors,
    settings: FitSettings = FitSettings(),
) -> FactorModel:
    """Solve item factors from `users`, then all user factors from those, in single precision.

    Unlike a full refit, this skips ratings that have no vector on the fixed side yet. To build a
    series of models, take `ratings` from a `RatingTimeline`.
    """
    solve = (
        partial(solve_side, ratings)
        if isinstance(ratings, DataFrame)
        else ratings.solve_side
    )

    def solve_factors(side: str, fixed: Factors) -> Factors:
        vectors = checkpoint(solve(side, fixed, settings))
        return Factors(vectors, fixed.rank, vectors.count()).as_floats()

    items = solve_factors(ITEM, users)
    return FactorModel(solve_factors(USER, items), items)
