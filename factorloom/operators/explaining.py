"""Explain recommendations by attributing their scores to the items a user has rated.

A user's vector is x = A^-1 * (sum of target * y) over their rated items y, where A is the matrix of
their normal equations. The score of an item z therefore decomposes into one term per rated item,
target * y . (A^-1 z). See Hu, Koren and Volinsky (2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.model import ITEM, USER, FactorModel, Factors
from factorloom.operators.least_squares import (
    rating_cells,
    solve_normal_equations,
    build_normal_equations,
)
from factorloom.operators.recommending import recommend_items
from factorloom.operators.scoring import predict, with_vector
from factorloom.settings import FitSettings
from factorloom.workspace import checkpoint

DEFAULT_NUM_REASONS = 3


def explain_best_item(
    ratings: DataFrame,
    items: Factors,
    settings: FitSettings = FitSettings(),
    n_reasons: int = DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Solve user factors against `items` and explain the score of each user's top unrated item.

    Returns `user_id`, `item_id`, `score`, `reason_rank`, `rated_item_id` and `contribution` for the
    top `n_reasons` contributing items. The contributions of all rated items sum to the score.
    """
    equations = checkpoint(build_normal_equations(ratings, USER, items, settings))
    users = Factors(
        solve_normal_equations(equations, items, settings),
        items.rank,
        equations.count(),
    )
    top_items = checkpoint(
        recommend_items(FactorModel(users, items), 1, ratings).drop("list_rank")
    )

    item_rhs = with_vector(top_items, items, ITEM).selectExpr(
        "user_id AS id", "item_vector AS rhs"
    )
    attribution_vectors = solve_normal_equations(
        equations.drop("rhs").join(item_rhs, "id"), items, settings
    )
    attribution_model = FactorModel(users.with_frame(attribution_vectors), items)
    terms = predict(
        rating_cells(ratings, settings), attribution_model, "drop", skewed_like=ratings
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("contribution"), "rated_item_id"
    )
    reasons = (
        terms.selectExpr(
            "user_id", "item_id AS rated_item_id", "target * prediction contribution"
        )
        .withColumn("reason_rank", F.row_number().over(rank_window))
        .filter(F.col("reason_rank") <= n_reasons)
        .select("user_id", "reason_rank", "rated_item_id", "contribution")
    )
    return top_items.join(reasons, "user_id")
