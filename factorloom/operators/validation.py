"""Validate typed ratings for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.fields import is_finite


def filter_usable(ratings: DataFrame) -> DataFrame:
    """Keep rows with a user, an item and a finite rating. The filter is pushed down to Parquet."""
    has_ids = F.isnotnull("user_id") & F.isnotnull("item_id")
    return ratings.filter(has_ids & is_finite(F.col("rating")))


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        F.when(F.isnull("user_id"), "no_user")
        .when(F.isnull("item_id"), "no_item")
        .when(F.isnull("rating"), "no_rating")
        .when(~is_finite(F.col("rating")), "not_finite")
    )
