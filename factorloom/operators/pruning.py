"""Apply k-core filtering to remove users and items with too few ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.model import (
    PAIR_KEYS,
    OPPOSITE_SIDE,
    SIDES,
    union_sides,
    estimate_vector_bytes,
)
from factorloom.operators.id_index import unpivot_ids
from factorloom.operators.joins import lookup
from factorloom.workspace import checkpoint


def filter_k_core(ratings: DataFrame, min_degree: int) -> DataFrame:
    """Keep the largest subgraph in which every id has at least `min_degree` distinct partners.

    Ids below the threshold are removed iteratively until none remain. The pairs are checkpointed
    once. Each iteration shuffles only the degree decrements for the partners of removed ids.
    """
    pairs = checkpoint(ratings.select(*PAIR_KEYS).distinct())
    degrees = (
        unpivot_ids(pairs).groupBy("side", "id").agg(F.count("*").alias("n_partners"))
    )
    is_low_degree = F.col("n_partners") < min_degree
    while True:
        degrees = checkpoint(degrees)
        n_ids, n_low_degree = degrees.agg(
            F.count("*"), F.count_if(is_low_degree)
        ).first()
        if not n_low_degree:
            break
        low_degree_ids = degrees.filter(is_low_degree)
        affected_ids = (
            _filter_by_ids(
                pairs, low_degree_ids, n_low_degree, OPPOSITE_SIDE[side]
            ).selectExpr(f"{side}_id AS id")
            for side in SIDES
        )
        decrements = union_sides(*affected_ids).selectExpr("*", "-1 AS n_partners")
        degrees = (
            degrees.filter(~is_low_degree)
            .unionByName(decrements)
            .groupBy("side", "id")
            .agg(
                F.sum("n_partners").alias("n_partners"),
                F.max("n_partners").alias("before"),
            )
            .filter(F.col("before") > 0)
            .drop("before")
        )

    filtered = ratings
    for side in SIDES:
        filtered = _filter_by_ids(filtered, degrees, n_ids, side)
    return filtered.select(*ratings.columns)


def _filter_by_ids(df: DataFrame, ids: DataFrame, n_ids: int, side: str) -> DataFrame:
    side_ids = ids.filter(F.col("side") == side).selectExpr(f"id AS {side}_id")
    return lookup(
        df,
        side_ids,
        side_ids.columns,
        "left_semi",
        table_bytes=estimate_vector_bytes(n_ids, 0),
    )
