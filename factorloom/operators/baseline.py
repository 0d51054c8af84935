"""Baseline for evaluating factor models: the global mean rating plus user and item biases."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.model import ITEM, USER, union_sides, estimate_vector_bytes
from factorloom.operators.duplicates import sum_ratings_per_pair
from factorloom.operators.joins import RepeatedLookup
from factorloom.settings import FitSettings, max_broadcast_bytes, partitions_for_rows
from factorloom.workspace import checkpoint, persisted


def fit_biases(ratings: DataFrame, settings: FitSettings = FitSettings()) -> DataFrame:
    """Fit biases by alternating item and user updates.

    Returns `side`, `id`, `n_rows`, `bias` and `global_mean`. If the item biases fit the broadcast
    limit, which also bounds the rating cells per user, user biases are computed locally within each
    partition. An iteration then shuffles only per-item sums.
    """
    spark = ratings.sparkSession
    n_rows, mean, n_items = ratings.selectExpr(
        "count(*)", "avg(rating)", "count(DISTINCT item_id)"
    ).first()
    global_mean = F.lit(mean).cast("double")
    centered = F.col("rating") - F.col("n_rows") * global_mean
    cells = sum_ratings_per_pair(ratings).withColumn("rating", centered)
    item_bytes = estimate_vector_bytes(n_items, 1)
    can_broadcast_items = item_bytes <= max_broadcast_bytes(spark)
    if can_broadcast_items:
        cells = cells.repartition(partitions_for_rows(spark, n_rows), "user_id")
        cells = cells.sortWithinPartitions("user_id")

    with ExitStack() as stack:
        stack.enter_context(persisted(cells))
        by_item = RepeatedLookup(cells, "item_id", item_bytes)
        by_user = None if can_broadcast_items else RepeatedLookup(cells, "user_id")
        for layout in filter(None, (by_item, by_user)):
            stack.enter_context(persisted(layout.rows))

        with_user_bias = cells.withColumn("bias", F.lit(0.0))
        for _ in range(settings.iterations):
            items = checkpoint(_update_biases(with_user_bias, ITEM, settings))
            with_item_bias = by_item.join(items.selectExpr("id AS item_id", "bias"))
            users = _update_biases(with_item_bias, USER, settings)
            if can_broadcast_items:
                user_bias = F.expr(_bias_sql(settings, "OVER (PARTITION BY user_id)"))
                with_user_bias = with_item_bias.withColumn("bias", user_bias)
            else:
                with_user_bias = by_user.join(users.selectExpr("id AS user_id", "bias"))
        return union_sides(checkpoint(users), items).withColumn(
            "global_mean", global_mean
        )


def _update_biases(cells: DataFrame, side: str, settings: FitSettings) -> DataFrame:
    return cells.groupBy(F.col(f"{side}_id").alias("id")).agg(
        F.sum("n_rows").alias("n_rows"), F.expr(_bias_sql(settings)).alias("bias")
    )


def _bias_sql(settings: FitSettings, window: str = "") -> str:
    """Build the SQL for an id's bias from the centered `rating` and the opposite side's `bias`."""
    residual = f"sum(rating - n_rows * bias) {window}"
    return f"{residual} / sum(n_rows) {window} / {1 + settings.penalty!r}D"
