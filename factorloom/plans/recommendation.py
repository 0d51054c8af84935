"""Top-N recommendation queries based on the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.fit_export import SAMPLE_USER
from factorloom.model import ITEM, USER
from factorloom.operators import recommending, requests
from factorloom.operators.list_quality import compute_exposure
from factorloom.operators.segments import segment_users
from factorloom.settings import DEFAULT_TOP_N
from factorloom.sources.tables import Tables

SEGMENTS = 10


def top_items_one_user(
    spark: SparkSession,
    data_dir: str,
    user_id: int = SAMPLE_USER,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top N items for a single user."""
    return recommending.recommend_for_id(
        Tables(spark, data_dir).saved_model(), USER, user_id, top_n
    )


def top_users_one_item(
    spark: SparkSession,
    data_dir: str,
    item_id: int | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top N users for a single item, defaulting to the lowest item ID."""
    model = Tables(spark, data_dir).saved_model()
    if item_id is None:
        item_id = model.items.frame.agg(F.min("id")).first()[0] or 0
    return recommending.recommend_for_id(model, ITEM, item_id, top_n)


def top_items_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items per user, including items they have already rated."""
    return recommending.recommend_items(Tables(spark, data_dir).saved_model())


def top_users_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users per item."""
    return recommending.recommend_users(Tables(spark, data_dir).saved_model())


def top_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items per user, excluding items they have already rated."""
    tables = Tables(spark, data_dir)
    return recommending.recommend_items(
        tables.saved_model(), seen=tables.usable_ratings()
    )


def top_items_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top items for each user request, flagging requests that cannot be served."""
    tables = Tables(spark, data_dir)
    return requests.answer_user_requests(
        tables.read("user_requests"), tables.saved_model()
    )


def audience_for_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top users for each requested item, excluding users who have already rated it."""
    tables = Tables(spark, data_dir)
    requests_df = tables.read("item_requests")
    return requests.answer_item_requests(
        requests_df, tables.usable_ratings(), tables.saved_model()
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items to each requesting user, falling back to popularity for cold-start users."""
    tables = Tables(spark, data_dir)
    users = tables.read("user_requests")
    return recommending.recommend_unseen_or_popular(
        users, tables.usable_ratings(), tables.saved_model()
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each request's candidate items by the user's predicted rating."""
    tables = Tables(spark, data_dir)
    return requests.rerank(tables.read("user_requests"), tables.saved_model())


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's exposure in users' top-10 lists with its observed popularity."""
    tables = Tables(spark, data_dir)
    model = tables.saved_model()
    return compute_exposure(
        recommending.recommend_items(model), tables.usable_ratings(), model.items
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbors by cosine similarity."""
    return recommending.find_similar(Tables(spark, data_dir).saved_factors(ITEM), ITEM)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 items per user from candidate sets shared by similar users."""
    return recommending.approx_recommend_items(Tables(spark, data_dir).saved_model())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbors per user, avoiding an all-pairs comparison."""
    return recommending.approx_find_similar(
        Tables(spark, data_dir).saved_factors(USER), USER
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 10 preference segments, each with shared item recommendations."""
    return segment_users(Tables(spark, data_dir).saved_model(), SEGMENTS)
