"""Predict ratings as the dot product of user and item vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.vectors import dot
from factorloom.model import ITEM, USER, FactorModel, Factors
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import add_row_numbers

COLD_START_POLICIES = ("null", "drop", "nan")


def with_vector(
    df: DataFrame,
    factors: Factors,
    side: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add `<side>_vector` by joining the factor table on `<side>_id`."""
    join_key = f"{side}_id"
    vectors = factors.keyed(join_key, f"{side}_vector")
    return lookup(
        df,
        vectors,
        [join_key],
        how,
        table_bytes=factors.n_bytes,
        skewed_like=skewed_like,
    )


def with_vectors(
    pairs: DataFrame, model: FactorModel, how: str, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join user and item vectors, larger table first to avoid shuffling vectors unnecessarily."""
    sides = [(USER, model.users), (ITEM, model.items)]
    skewed_like = pairs if skewed_like is None else skewed_like
    for side, factors in sorted(sides, key=lambda entry: -entry[1].size):
        pairs = with_vector(pairs, factors, side, how, skewed_like)
    return pairs


def predict(
    pairs: DataFrame,
    model: FactorModel,
    cold_start: str = "null",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the unclamped `prediction` and `cold_side` (which side has no vector, or 'none').

    `cold_start` controls whether a pair that the model cannot score gets a null prediction, is
    dropped, or gets NaN. NaN propagates to every error metric that includes the pair.
    """
    if cold_start not in COLD_START_POLICIES:
        raise ValueError(
            f"cold_start must be one of {COLD_START_POLICIES}, got {cold_start!r}"
        )
    cold_user = F.isnull("user_vector")
    cold_item = F.isnull("item_vector")
    cold_side = (
        F.when(cold_user & cold_item, "both")
        .when(cold_user, USER)
        .when(cold_item, ITEM)
        .otherwise("none")
    )
    prediction = F.when(
        cold_user | cold_item, math.nan if cold_start == "nan" else None
    ).otherwise(dot("user_vector", "item_vector", model.rank))
    joined = with_vectors(
        pairs, model, "inner" if cold_start == "drop" else "left", skewed_like
    )
    return joined.select(
        *pairs.columns, prediction.alias("prediction"), cold_side.alias("cold_side")
    )


def predict_with_models(
    pairs: DataFrame, models: Sequence[FactorModel], model_col: str | None = None
) -> DataFrame:
    """Score pairs with multiple models without shuffling them more often than for a single model.

    Each pair is scored by the model whose index is in `model_col`, or by every model if no column
    is given. Adds `prediction`, which is null for cold-start pairs, and the index as `model`.
    """
    if all(
        side.fits_broadcast for model in models for side in (model.users, model.items)
    ):
        scored = (
            predict(
                pairs.filter(F.col(model_col) == index) if model_col else pairs, model
            )
            .drop("cold_side")
            .withColumn("model", F.lit(index))
            for index, model in enumerate(models)
        )
        return reduce(DataFrame.union, scored)

    rank = max(model.rank for model in models)
    users = _combine_factors([model.users for model in models], rank)
    items = _combine_factors([model.items for model in models], rank)
    model_expr = model_col or f"explode(sequence(0, {len(models) - 1}))"
    return (
        with_vectors(pairs, FactorModel(users, items), "left")
        .selectExpr("*", f"{model_expr} AS model")
        .withColumn("x", F.try_element_at("user_vector", "model"))
        .withColumn("y", F.try_element_at("item_vector", "model"))
        .select(*pairs.columns, dot("x", "y", rank).alias("prediction"), "model")
    )


def sorted_predictions(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return predictions with a 1-based `row_no`, ordered by user descending and item ascending."""
    scored = predict(ratings, model, "drop").select("user_id", "item_id", "prediction")
    numbered = add_row_numbers(
        scored, [F.desc("user_id"), "item_id"], "row_no", start=1
    )
    return numbered.select("row_no", *scored.columns)


def _combine_factors(tables: Sequence[Factors], rank: int) -> Factors:
    """Merge factor tables so `features` maps each table's index to its vector, padded to `rank`."""
    padded = (
        table.frame.selectExpr(
            "id",
            f"{index} AS at",
            f"features || array_repeat(0F, {rank - table.rank}) AS features",
        )
        for index, table in enumerate(tables)
    )
    vectors = F.map_from_entries(F.collect_list(F.struct("at", "features")))
    combined = (
        reduce(DataFrame.union, padded).groupBy("id").agg(vectors.alias("features"))
    )
    return Factors(combined, rank, sum(table.size for table in tables))
