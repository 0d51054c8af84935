"""Generate top-N recommendations: items for users, users for items, and similar users or items.

`list_rank` starts at 1 and is ordered by score descending, with ties broken by the lower id.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.vectors import divide_vector, dot, squared_norm
from factorloom.model import (
    PAIR_KEYS,
    OPPOSITE_SIDE,
    USER,
    FactorModel,
    Factors,
    union_sides,
)
from factorloom.operators.joins import KeySet
from factorloom.operators.search import best_matches, near_best_matches
from factorloom.settings import DEFAULT_TOP_N
from factorloom.workspace import checkpoint

log = logging.getLogger(__name__)

COSINE_DECIMALS = 9


def recommend_items(
    model: FactorModel,
    top_n: int | Column = DEFAULT_TOP_N,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top-N items for each user, excluding the user-item pairs in `seen`."""
    excluded = (
        None
        if seen is None
        else seen.select("user_id", "item_id").toDF("id", "match_id")
    )
    users = model.users
    recs = best_matches(
        users.frame,
        model.items,
        top_n,
        excluded=excluded,
        decimals=decimals,
        n_queries=users.size,
    )
    return recs.toDF("user_id", "list_rank", "item_id", "score")


def recommend_users(
    model: FactorModel,
    top_n: int | Column = DEFAULT_TOP_N,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the top-N users for each item, excluding the user-item pairs in `seen`."""
    excluded = (
        None
        if seen is None
        else seen.select("item_id", "user_id").toDF("id", "match_id")
    )
    items = model.items
    recs = best_matches(
        items.frame, model.users, top_n, excluded=excluded, n_queries=items.size
    )
    return recs.toDF("item_id", "list_rank", "user_id", "score")


def approx_recommend_items(
    model: FactorModel, top_n: int = DEFAULT_TOP_N, recall: float = 0.97
) -> DataFrame:
    """Approximate `recommend_items` by scoring each user against a candidate set of items only."""
    recs = near_best_matches(model.users, model.items, top_n, recall)
    return recs.toDF("user_id", "list_rank", "item_id", "score")


def recommend_for_id(
    model: FactorModel, side: str, query_id: int, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top-N matches for one user or item in a single scan. Warn if the id is unknown."""
    query_factors, candidates = (
        (model.users, model.items) if side == USER else (model.items, model.users)
    )
    partner_side = OPPOSITE_SIDE[side]
    query_row = query_factors.frame.filter(F.col("id") == query_id).first()
    if query_row is None:
        log.warning(
            "The model has no vector for %s %d, so the list is empty", side, query_id
        )
        schema = f"{side}_id long, list_rank int, {partner_side}_id long, score double"
        return query_factors.frame.sparkSession.createDataFrame([], schema)
    order_by = [F.desc("score"), F.asc(f"{partner_side}_id")]
    return (
        candidates.keyed(f"{partner_side}_id")
        .withColumn("wish", F.lit(query_row.features))
        .select(
            f"{partner_side}_id", dot("wish", "features", model.rank).alias("score")
        )
        .orderBy(*order_by)
        .limit(top_n)
        .select(
            F.lit(query_id).cast("long").alias(f"{side}_id"),
            F.row_number().over(Window.orderBy(*order_by)).alias("list_rank"),
            "*",
        )
    )


def find_similar(factors: Factors, side: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Find nearest neighbors by cosine similarity, skipping zero vectors, where it is undefined."""
    normalized = _normalize_vectors(factors)
    neighbors = best_matches(
        normalized.frame,
        normalized,
        top_n,
        exclude_self=True,
        decimals=COSINE_DECIMALS,
        n_queries=normalized.size,
    )
    return neighbors.toDF(f"{side}_id", "list_rank", f"similar_{side}_id", "cosine")


def approx_find_similar(
    factors: Factors, side: str, top_n: int = DEFAULT_TOP_N, recall: float = 0.9
) -> DataFrame:
    """Approximate `find_similar` by comparing each vector with a candidate set only."""
    normalized = _normalize_vectors(factors)
    neighbors = near_best_matches(
        normalized,
        normalized,
        top_n,
        recall,
        exclude_self=True,
        decimals=COSINE_DECIMALS,
    )
    return neighbors.toDF(f"{side}_id", "list_rank", f"similar_{side}_id", "cosine")


def raters_per_item(ratings: DataFrame) -> DataFrame:
    return (
        ratings.select(*PAIR_KEYS)
        .distinct()
        .groupBy("item_id")
        .agg(F.count("*").alias("n_raters"))
    )


def popularity_factors(ratings: DataFrame) -> Factors:
    """Build rank-1 item factors that score items by rater count against a user vector of [1]."""
    vectors = raters_per_item(ratings).selectExpr("item_id", "array(double(n_raters))")
    return Factors.of(checkpoint(vectors.toDF("id", "features")))


def recommend_unseen_or_popular(
    users: DataFrame, ratings: DataFrame, model: FactorModel, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend unrated items to each `user_id`, with a popularity fallback for cold-start users."""
    user_ids = users.select("user_id").dropna().distinct()
    known_users = user_ids.join(model.users.keyed("user_id"), "user_id")
    requested_ids, cold_start_ids, popularity = run_concurrently(
        users.sparkSession,
        lambda: KeySet(users, "user_id"),
        lambda: KeySet(
            user_ids.join(model.users.keyed("user_id"), "user_id", "left_anti"),
            "user_id",
        ),
        lambda: popularity_factors(ratings),
    )

    def recommend(
        origin: str, queries: DataFrame, items: Factors, rated: DataFrame
    ) -> DataFrame:
        seen = rated.select(*PAIR_KEYS).toDF("id", "match_id")
        return best_matches(
            queries.toDF("id", "features"), items, top_n, excluded=seen
        ).selectExpr(
            "id AS user_id",
            "list_rank",
            f"'{origin}' AS origin",
            "match_id AS item_id",
            "score",
        )

    cold_start_users = cold_start_ids.values.withColumn("features", F.array(F.lit(1.0)))
    model_recs = recommend(
        "model", known_users, model.items, requested_ids.prune(ratings)
    )
    return model_recs.unionByName(
        recommend(
            "popular", cold_start_users, popularity, cold_start_ids.prune(ratings)
        )
    )


def collect_top_items(recs: DataFrame, group_col: str = "user_id") -> DataFrame:
    """Collect each group's fixed-length recommendation list into `top_items`, ordered by rank."""
    ranked = F.sort_array(F.collect_list(F.struct("list_rank", "item_id")))
    return recs.groupBy(group_col).agg(ranked["item_id"].alias("top_items"))


def with_top_items(
    model: FactorModel, recs: DataFrame, id_type: str = "long"
) -> DataFrame:
    """Union both factor tables, adding each user's recommendations as `top_items` (null for items)."""
    items_by_user = collect_top_items(recs).withColumnRenamed("user_id", "id")
    top_items = F.coalesce("top_items", F.array()).cast(f"array<{id_type}>")
    users = model.users.frame.join(items_by_user, "id", "left").withColumn(
        "top_items", top_items
    )
    return union_sides(users, model.items.frame).withColumn(
        "id", F.col("id").cast(id_type)
    )


def _normalize_vectors(factors: Factors) -> Factors:
    with_norms = factors.frame.withColumn(
        "length", F.sqrt(squared_norm("features", factors.rank))
    )
    unit_vector = divide_vector("features", "length", factors.rank).alias("features")
    return factors.with_frame(
        with_norms.filter(F.col("length") > 0).select("id", unit_vector)
    )
