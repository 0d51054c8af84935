"""Serve recommendations for logged requests, deduplicated by `request_id`."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.kernels.unseen import RESPONSES_SCHEMA, select_top_unseen
from factorloom.model import (
    ITEM,
    PAIR_KEYS,
    USER,
    FactorModel,
    Factors,
    estimate_vector_bytes,
)
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import rank_within
from factorloom.operators.recommending import recommend_items, recommend_users
from factorloom.operators.scoring import predict, with_vector
from factorloom.operators.search import best_matches
from factorloom.settings import DEFAULT_TOP_N, partitions_for_scores, max_tile_rows
from factorloom.workspace import checkpoint

_NEVER_SEEN_TS = 2**63 - 1


def answer_user_requests(
    requests: DataFrame,
    model: FactorModel,
    decimals: int | None = None,
    n_requests: float = math.inf,
) -> DataFrame:
    """Return the `top_n` items for each request.

    A rejected request gets a single row with rank 0 and the reason in `status`. Pass `n_requests`,
    if known, to avoid over-partitioning a small batch.
    """
    validated = _validate_requests(requests, model.users, USER)
    queries = validated.filter("status = 'ok'").selectExpr(
        "request_id AS id", "user_vector AS features", "top_n"
    )
    results = best_matches(
        queries, model.items, F.col("top_n"), decimals=decimals, n_queries=n_requests
    )
    return _union_rejected_requests(
        results.toDF("request_id", "list_rank", "item_id", "score"), validated
    )


def answer_item_requests(
    requests: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Return each request's `top_n` users who have not rated its item, or a rejection status.

    A popular item has both many requests and many raters, so users are ranked once per item, up to
    the largest requested `top_n`. Requests then join to pages of doubling size, so a request with
    a small `top_n` does not scan the full ranking.
    """
    validated = _validate_requests(requests, model.items, ITEM)
    valid = validated.filter("status = 'ok'").select("request_id", "item_id", "top_n")
    depths = valid.groupBy(F.col("item_id").alias("id")).agg(
        F.max("top_n").alias("depth")
    )
    query_items = model.items.with_frame(model.items.keyed("id").join(depths, "id"))
    audiences = recommend_users(
        FactorModel(model.users, query_items), F.col("depth"), seen=ratings
    )

    request_pages = valid.withColumn(
        "page", F.explode(F.sequence(F.lit(1), _page_for_rank("top_n")))
    )
    audience_pages = audiences.withColumn("page", _page_for_rank("list_rank"))
    results = lookup(request_pages, audience_pages, ["item_id", "page"]).filter(
        "list_rank <= top_n"
    )
    return _union_rejected_requests(
        results.select("request_id", "list_rank", "user_id", "score"), validated
    )


def rerank(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Rank each request's distinct `candidates` by score, keeping input order for ties and nulls."""
    deduplicated = requests.select(
        "request_id", "user_id", "candidates"
    ).dropDuplicates(["request_id"])
    candidates = F.posexplode(F.array_distinct("candidates")).alias(
        "position", "item_id"
    )
    pairs = deduplicated.select("request_id", "user_id", candidates).dropna(
        subset="item_id"
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc("prediction"), "position"
    )
    return predict(pairs, model).select(
        "request_id",
        "item_id",
        F.row_number().over(rank_window).alias("list_rank"),
        F.col("prediction").alias("score"),
    )


def answer_as_of(
    requests: DataFrame,
    ratings: DataFrame,
    model: FactorModel,
    decimals: int | None = None,
) -> DataFrame:
    """Return each request's top items, excluding those its user had rated as of `requested_at`.

    Requests are never joined directly to ratings. Items are ranked once per user, deep enough to
    cover all of that user's requests, and each request scans the ranking for `top_n` unseen items.
    """
    queries = requests.select(
        "request_id",
        "user_id",
        _top_n(),
        F.unix_seconds("requested_at").alias("asked_at"),
    )
    queries = queries.filter("user_id IS NOT NULL AND top_n >= 1")
    user_stats = checkpoint(
        queries.groupBy("user_id").agg(
            F.min("asked_at").alias("first_asked"),
            F.max("asked_at").alias("last_asked"),
            F.max("top_n").alias("longest"),
            F.ceil(F.count("*") / max_tile_rows(queries.sparkSession)).alias(
                "n_slices"
            ),
        )
    )
    stats_bytes = estimate_vector_bytes(user_stats.count(), len(user_stats.columns))
    seen_items = checkpoint(
        lookup(ratings, user_stats, ["user_id"], table_bytes=stats_bytes)
        .filter("ts <= last_asked")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("ts").alias("seen_at"),
            F.expr("bool_or(ts <= first_asked) AS seen_by_all"),
        )
    )
    rankings = _rank_once_per_user(user_stats, seen_items, model, decimals)
    enriched = lookup(
        queries.distinct(),
        user_stats,
        ["user_id"],
        table_bytes=stats_bytes,
        skewed_like=queries,
    )
    return _join_ranking_pages(enriched, user_stats, rankings, model.items.size)


def _rank_once_per_user(
    user_stats: DataFrame,
    seen_items: DataFrame,
    model: FactorModel,
    decimals: int | None,
) -> DataFrame:
    """Rank items for each user and add `seen_at`.

    The ranking is deep enough to fill every request even if all items first seen between the
    user's first and last request rank highest.
    """
    newly_seen = seen_items.filter("NOT seen_by_all").drop("seen_by_all")
    depths = user_stats.join(
        newly_seen.groupBy("user_id").count(), "user_id", "left"
    ).selectExpr("user_id AS id", "longest + coalesce(count, 0) AS depth")
    query_users = model.users.with_frame(model.users.keyed("id").join(depths, "id"))
    rankings = recommend_items(
        FactorModel(query_users, model.items),
        F.col("depth"),
        seen_items.filter("seen_by_all"),
        decimals,
    )
    return rankings.join(newly_seen, PAIR_KEYS, "left").withColumn(
        "seen_at", F.coalesce("seen_at", F.lit(_NEVER_SEEN_TS))
    )


def _join_ranking_pages(
    requests: DataFrame, user_stats: DataFrame, rankings: DataFrame, n_items: int
) -> DataFrame:
    """Select top unseen items by joining request slices to ranking pages, both of bounded size."""
    spark = requests.sparkSession
    join_keys = ["user_id", "slice"]
    slices = (
        requests.withColumn("slice", F.pmod(F.xxhash64("request_id"), "n_slices"))
        .repartition(partitions_for_scores(spark), *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.collect_list(F.struct("request_id", "top_n", "asked_at")).alias(
                "requests"
            )
        )
    )
    entry = F.struct("list_rank", "item_id", "score", "seen_at")
    pages = (
        rankings.groupBy("user_id", F.floor(F.col("list_rank") / max_tile_rows(spark)))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .join(user_stats, "user_id")
        .selectExpr("user_id", "entries", "explode(sequence(0, n_slices - 1)) AS slice")
    )

    def build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from select_top_unseen(batch)

    responses = slices.join(pages, join_keys).mapInArrow(
        build_responses, RESPONSES_SCHEMA
    )
    return (
        rank_within(
            responses, "request_id", [F.desc("score"), "item_id"], "list_rank", n_items
        )
        .filter("list_rank <= top_n")
        .select("request_id", "list_rank", "item_id", "score")
    )


def _top_n() -> Column:
    return F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).cast("long").alias("top_n")


def _page_for_rank(rank: str) -> Column:
    """Return the page number: 1 for rank 1, 2 for ranks 2-3, 3 for ranks 4-7, and so on."""
    return F.length(F.bin(rank))


def _validate_requests(requests: DataFrame, factors: Factors, side: str) -> DataFrame:
    """Deduplicate requests, join the user or item vector, and add a validation `status`."""
    deduplicated = requests.select("request_id", f"{side}_id", _top_n()).distinct()
    status = (
        F.when(F.isnull(f"{side}_id") | (F.col("top_n") < 1), "bad_request")
        .when(F.isnull(f"{side}_vector"), f"unknown_{side}")
        .otherwise("ok")
    )
    joined = with_vector(deduplicated, factors, side, "left", skewed_like=requests)
    return joined.withColumn("status", status)


def _union_rejected_requests(results: DataFrame, validated: DataFrame) -> DataFrame:
    responses = results.select(
        *results.columns[:2], F.lit("ok").alias("status"), *results.columns[2:]
    )
    rejected = validated.filter("status != 'ok'").selectExpr(
        "request_id", "0 AS list_rank", "status"
    )
    return responses.unionByName(rejected, allowMissingColumns=True)
