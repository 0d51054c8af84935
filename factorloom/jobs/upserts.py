"""Incrementally upsert batches into the latest-ratings and user-vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.model import PAIR_KEYS, Factors
from factorloom.operators.duplicates import RECENCY_ORDER
from factorloom.operators.fold_in import fold_in
from factorloom.settings import FitSettings
from factorloom.sources.keyed_table import KeyedTable


def open_latest_ratings(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of each pair's latest rating. Late data never overwrites newer rows."""
    return KeyedTable(spark, root, PAIR_KEYS, newest=RECENCY_ORDER)


def open_user_vectors(users: Factors, root: str) -> KeyedTable:
    """Open the user-vector table, initializing it from a model's user factors on first use.

    Users that have not been folded in have `n_rows` set to 0.
    """
    table = KeyedTable(users.frame.sparkSession, root, ["id"])
    if not table.store.versions():
        initial_df = users.frame.selectExpr(
            "id", "0L AS n_rows", "CAST(features AS array<double>)"
        )
        table.upsert(initial_df, "saved-model")
    return table


def fold_in_batch(
    user_vectors: KeyedTable,
    ratings: DataFrame,
    batch_id: int,
    items: Factors,
    settings: FitSettings = FitSettings(),
) -> None:
    """Recompute and upsert the vectors of a batch's users from their ratings through that batch."""
    label = f"load-{batch_id}"
    if not user_vectors.has(label):
        history_df = ratings.filter(F.col("batch_id") <= batch_id)
        batch_df = ratings.filter(F.col("batch_id") == batch_id)
        user_vectors.upsert(fold_in(history_df, batch_df, items, settings), label)
