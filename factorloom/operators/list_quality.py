"""Evaluate recommendation lists: ranking metrics, catalog exposure and list comparisons."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.model import PAIR_KEYS, FactorModel, Factors
from factorloom.operators.recommending import recommend_items, raters_per_item
from factorloom.settings import DEFAULT_TOP_N
from factorloom.workspace import checkpoint

# Scores are compared at this precision, so that rounding noise is not reported as a change.
CHANGE_DECIMALS = 6


class RankingEvaluator:
    """Evaluate recommendations against a time-based holdout of the ratings.

    An item is relevant to a user who liked it recently and had not rated it earlier.
    """

    def __init__(self, ratings: DataFrame, is_recent: Column, is_liked: Column) -> None:
        pairs = ratings.filter(~is_recent | is_liked).groupBy(*PAIR_KEYS)
        labeled = checkpoint(pairs.agg(F.bool_and(is_recent).alias("relevant")))
        self._relevant = labeled.filter("relevant")
        self._earlier = labeled.filter("NOT relevant")
        per_user = self._relevant.groupBy(F.col("user_id").alias("id"))
        self._wishes = checkpoint(per_user.agg(F.count("*").alias("n_relevant")))

    def judge(self, model: FactorModel, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Compute per-user precision, recall and NDCG at `top_n`, excluding items rated earlier."""
        eval_users = model.users.with_frame(
            model.users.keyed("id").join(self._wishes, "id")
        )
        dcg = F.sum(1 / F.log2(F.col("list_rank") + 1))
        hits = (
            recommend_items(FactorModel(eval_users, model.items), top_n, self._earlier)
            .join(self._relevant, PAIR_KEYS)
            .groupBy(F.col("user_id").alias("id"))
            .agg(F.count("*").alias("n_hits"), dcg.alias("gain"))
        )

        ideal_dcgs = F.lit(
            list(accumulate(1 / math.log2(rank + 2) for rank in range(top_n)))
        )
        ideal_dcg = F.element_at(
            ideal_dcgs, F.least("n_relevant", F.lit(top_n)).cast("int")
        )
        return (
            eval_users.frame.join(hits, "id", "left")
            .fillna(0, ["n_hits", "gain"])
            .select(
                F.col("id").alias("user_id"),
                "n_relevant",
                "n_hits",
                (F.col("n_hits") / top_n).alias(f"precision_at_{top_n}"),
                (F.col("n_hits") / F.col("n_relevant")).alias(f"recall_at_{top_n}"),
                (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{top_n}"),
            )
        )


def compute_exposure(recs: DataFrame, ratings: DataFrame, items: Factors) -> DataFrame:
    """Return each item's recommendation count, first-place count, mean rank and rater count."""
    exposure = recs.groupBy("item_id").agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("list_rank") == 1).alias("n_first"),
        F.avg("list_rank").alias("mean_rank"),
    )
    return (
        items.frame.select(F.col("id").alias("item_id"))
        .join(exposure, "item_id", "left")
        .join(raters_per_item(ratings), "item_id", "left")
        .fillna(0, ["n_lists", "n_first", "n_raters"])
    )


def compare_lists(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Return every pair in either input with its `old_rank` and `new_rank`, null where absent."""
    return old_recs.selectExpr(*PAIR_KEYS, "list_rank AS old_rank").join(
        new_recs.selectExpr(*PAIR_KEYS, "list_rank AS new_rank"), PAIR_KEYS, "full"
    )


def list_changes(
    model: FactorModel, new_users: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the recommendations added, removed or re-ranked by the vectors in `new_users`."""
    new_vectors = checkpoint(new_users.select("id", "features"))
    old_vectors = model.users.frame.join(new_vectors, "id", "left_semi")
    old_recs, new_recs = (
        recommend_items(
            FactorModel(users, model.items), top_n, decimals=CHANGE_DECIMALS
        )
        for users in (model.users.with_frame(old_vectors), Factors.of(new_vectors))
    )
    return compare_lists(old_recs, new_recs).filter(
        "old_rank IS DISTINCT FROM new_rank"
    )


def list_overlap(
    model_a: FactorModel, model_b: FactorModel, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Count the items that both models recommend to each user, as `n_common`."""
    in_both = F.isnotnull("old_rank") & F.isnotnull("new_rank")
    return (
        compare_lists(recommend_items(model_a, top_n), recommend_items(model_b, top_n))
        .groupBy("user_id")
        .agg(F.count_if(in_both).cast("int").alias("n_common"))
    )
