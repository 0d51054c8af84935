"""Deduplication policies for multiple ratings of the same user-item pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.model import PAIR_KEYS

# The latest rating of a user-item pair is the one that sorts last by these columns.
RECENCY_ORDER = ["ts", "batch_id", "rating"]

DUPLICATE_POLICIES = ("keep", "latest", "sum")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by `order_by` (nulls lowest), plus any extra `aggregates`.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    reduced = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return reduced.select(*columns, *reduced.columns[len(keys) + 1 :])


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest row per user-item pair, with the pair's row count in `n_rows`."""
    order_by = [name for name in RECENCY_ORDER if name in ratings.columns]
    return max_row_per_key(ratings, PAIR_KEYS, order_by, F.count("*").alias("n_rows"))


def sum_ratings_per_pair(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `rating` per user-item pair and any `extra_keys`, with the row count in `n_rows`."""
    return ratings.groupBy(*PAIR_KEYS, *extra_keys).agg(
        F.sum("rating").alias("rating"), F.count("*").alias("n_rows")
    )


def resolve_duplicates(ratings: DataFrame, policy: str) -> DataFrame:
    """Keep all ratings of each pair ('keep'), the most recent ('latest'), or their sum ('sum')."""
    if policy == "keep":
        return ratings
    if policy == "latest":
        return get_latest_ratings(ratings).drop("n_rows")
    if policy == "sum":
        return sum_ratings_per_pair(ratings).drop("n_rows")
    raise ValueError(f"policy must be one of {DUPLICATE_POLICIES}, got {policy!r}")
