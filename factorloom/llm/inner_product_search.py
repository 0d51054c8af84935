"""Exact top-k inner product search over candidates sorted by norm.

Candidates are split into blocks by descending norm. The largest give each query a score threshold,
and by Cauchy-Schwarz the query only needs to search blocks whose norms are large enough to meet it.
Queries that search a similar number of blocks share a tile, and a block is replicated only to the
tiles that need it. Within a block, partial sums along its singular vectors, plus a residual bound,
prune most candidates before their full products are computed (Teflioudi et al., 2015;
Li et al., 2017).
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from factorloom.llm.kernels.pruned_products import first_floors, search_block
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import add_row_numbers
from factorloom.settings import partitions_for_scores
from factorloom.workspace import checkpoint

_FLOOR_CANDIDATES = 2048
_BLOCK_NUMBERS = 2**20
_MOST_TILE_QUERIES = 4096
_DEMAND_BYTES = 64


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k candidates, or all if fewer.

    Both inputs are (vec_id, embedding). Scores are exact integers if both hold integers, and
    doubles otherwise. Raises ValueError if the norms are large enough to overflow a score. Ties go
    to the lower id. With `exclude_self`, a query never matches the candidate with the same id.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Neither input
    is broadcast. `block_rows` affects only partitioning.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    dtypes = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    number = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )
    queries, candidates = _select_valid_vectors(queries, number), _select_valid_vectors(
        candidates, number
    )
    n_queries, query_width, query_norm = _compute_vector_stats(queries)
    n_candidates, width, norm = _compute_vector_stats(candidates)
    schema = f"query_id long, vec_id long, score {number}"
    if not n_queries or not n_candidates:
        return _rank_top_k(queries.sparkSession.createDataFrame([], schema), k)
    if not query_norm * norm < (2**62 if number == "long" else math.inf):
        raise ValueError(f"The vectors are too long for scores of type {number}")

    width = max(width, query_width, 1)
    block_rows = block_rows or max(1, _BLOCK_NUMBERS // width)
    ordered = add_row_numbers(
        _deduplicate_and_pad(candidates, width), [F.desc("norm"), "id"], "position"
    )
    with_thresholds = _with_score_thresholds(
        _deduplicate_and_pad(queries, width), ordered, k + exclude_self, block_rows
    )
    tiled_queries = _assign_tiles(with_thresholds, min(block_rows, _MOST_TILE_QUERIES))
    tiled_candidates = _copies_for(
        tiled_queries, ordered.withColumn("block", F.expr(f"position DIV {block_rows}"))
    )
    tiled_queries, tiled_candidates = (
        df.drop("position").repartition(
            partitions_for_scores(df.sparkSession), "tile", "block"
        )
        for df in (tiled_queries, tiled_candidates)
    )
    tiles = tiled_queries.groupBy("tile", "block").cogroup(
        tiled_candidates.groupBy("tile", "block")
    )
    scores = tiles.applyInArrow(
        lambda tile, block: search_block(k, exclude_self, tile, block), schema
    )
    return _rank_top_k(scores, k)


def _select_valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    """Return (id, vector, norm) for rows with a non-null id and a finite vector."""
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        rows.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("embedding").cast(f"array<{number}>").alias("vector"),
        )
        .filter(F.isnotnull("id") & is_finite)
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    return rows.agg(F.count("*"), F.max(F.size("vector")), F.max("norm")).first()


def _deduplicate_and_pad(rows: DataFrame, width: int) -> DataFrame:
    deduped = rows.groupBy("id").agg(F.min(F.struct("vector", "norm")).alias("row"))
    zeros = F.array_repeat(F.lit(0), width - F.size("row.vector"))
    return deduped.select(
        "id", F.concat("row.vector", zeros).alias("vector"), "row.norm"
    )


def _with_score_thresholds(
    queries: DataFrame, ordered: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Add each query's score threshold (`floor`) and number of blocks to search (`reach`).

    Tasks receive only a bounded number of the largest-norm candidates and one norm per block.
    """
    largest = ordered.filter(
        F.col("position") < min(_FLOOR_CANDIDATES, block_rows)
    ).toArrow()
    block_starts = ordered.filter(F.col("position") % block_rows == 0).select(
        "position", "norm"
    )
    block_norms = block_starts.toArrow().sort_by("position")["norm"].to_numpy()
    return queries.mapInArrow(
        partial(first_floors, largest, block_norms, k),
        f"{queries.schema.toDDL()}, floor double, reach long",
    )


def _assign_tiles(queries: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per query and `block` to search, assigning `tile` by descending `reach`."""
    sorted_queries = add_row_numbers(
        checkpoint(queries), [F.desc("reach"), "id"], "position"
    )
    return sorted_queries.withColumn(
        "tile", F.expr(f"position DIV {tile_rows}")
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))


def _copies_for(tiled_queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to every `tile` that searches its block."""
    max_tiles = checkpoint(
        tiled_queries.groupBy("block").agg(F.max("tile").alias("last_tile"))
    )
    joined = lookup(
        candidates, max_tiles, ["block"], table_bytes=max_tiles.count() * _DEMAND_BYTES
    )
    return joined.selectExpr(
        *candidates.columns, "explode(sequence(0, last_tile)) AS tile"
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
