"""Attribute user actions to recommendations within a time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.operators.ordering import running_totals


def list_outcomes(
    recommendations: DataFrame, actions: DataFrame, window: int
) -> DataFrame:
    """Compute `n_actions`, `n_hits` and `best_rank` for each recommendation list.

    `recommendations` has the columns (request_id, user_id, time, top_items), and `actions` has
    (user_id, item_id, time). The metrics are the user's action count in (time, time + window], the
    number of recommended items among those actions, and the minimum rank of those items.

    Joining recommendations to actions would be quadratic for a shared account. Instead, a single
    running count of actions is computed, ordered by user, item and time. Each list probes that
    count at both ends of its window: once per item, and once for the user's actions on any item.
    """
    any_item = F.lit(None).cast("long")
    action_events = actions.select(
        "user_id", "time", F.explode(F.array(any_item, "item_id")).alias("item_id")
    ).select(_event_sort_key(F.col("time"), is_reading=False), F.lit(1).alias("so_far"))
    probe_events = (
        recommendations.withColumn("watched", F.array_prepend("top_items", any_item))
        .select(
            "request_id",
            "user_id",
            "time",
            F.posexplode("watched").alias("rank", "item_id"),
        )
        .withColumn("sign", F.explode(F.lit([-1, 1])))
        .withColumn(
            "time", F.col("time") + F.when(F.col("sign") > 0, window).otherwise(0)
        )
        .select(
            _event_sort_key(F.col("time"), is_reading=True),
            "request_id",
            "rank",
            "sign",
        )
        .withColumn("so_far", F.lit(0))
    )
    events = action_events.unionByName(probe_events, allowMissingColumns=True)
    is_hit = (F.col("rank") > 0) & (F.col("n_within") > 0)
    return (
        running_totals(events, "place", {"so_far": F.sum})
        .filter("place.is_reading")
        .groupBy("request_id", "place.user_id", "rank")
        .agg(F.sum(F.col("sign") * F.col("so_far")).alias("n_within"))
        .groupBy("request_id", "user_id")
        .agg(
            F.max("n_within").alias("n_actions"),
            F.count_if(is_hit).alias("n_hits"),
            F.min(F.when(is_hit, F.col("rank"))).alias("best_rank"),
        )
    )


def _event_sort_key(time: Column, is_reading: bool) -> Column:
    """Build a sort key that orders probes (`is_reading`) after actions with the same timestamp."""
    tiebreaker = F.lit(is_reading).alias("is_reading")
    return F.struct("user_id", "item_id", time.alias("time"), tiebreaker).alias("place")
