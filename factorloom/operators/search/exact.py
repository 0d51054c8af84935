"""Exact top-N search without materializing the query-candidate cross join.

If either side is within the broadcast limit, it is broadcast to the tasks that hold the other side.
Otherwise the candidates are clustered into cells. A first pass probes two promising cells to get a
lower bound on each query's top-N scores, and a second pass probes only the cells that could reach
that bound. A query is replicated at most once per tile of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.vectors import squared_distance, squared_norm
from factorloom.kernels.arrays import normalize_vectors, from_matrix, to_matrix
from factorloom.kernels.cells import (
    CELLS_PER_GROUP,
    select_candidate_cells,
    choose_centers,
    assign_cells,
    select_initial_cells,
)
from factorloom.kernels.running_best import compute_running_top_n
from factorloom.kernels.top_n import (
    MATCHES_SCHEMA,
    prepare_candidates,
    find_top_matches,
)
from factorloom.model import Factors
from factorloom.operators.joins import lookup
from factorloom.operators.search.cells import (
    SAMPLES_PER_CELL,
    match_in_cells,
    merge_lists,
    route,
    sample_vectors,
    with_exclusions,
    limit_duplicate_vectors,
)
from factorloom.settings import (
    partitions_for_scores,
    partitions_for_rows,
    max_task_rows,
    max_tile_rows,
)
from factorloom.workspace import checkpoint

# Every task receives all centers, so cap their number. Past the cap, cells grow and are sharded.
_MAX_CELLS = 4096
# A result entry is only a few numbers, so a task can hold more of them than regular rows.
_RESULTS_PER_TASK_ROW = 3
# Approximate overhead of reading a query and writing its results, measured in dot products.
_QUERY_COST_IN_SCORES = 2000

_EMPTY_CELL_STATS = {"sizes": 0, "radii": 0.0, "longest": 0.0, "lowest_ids": 2**63 - 1}


def best_matches(
    queries: DataFrame,
    candidates: Factors,
    top_n: int | Column,
    *,
    excluded: DataFrame | None = None,
    exclude_self: bool = False,
    decimals: int | None = None,
    n_queries: float = math.inf,
) -> DataFrame:
    """Return `id`, `list_rank`, `match_id` and `score` for each query's top candidates.

    `queries` has unique `id`s and their `features`; `top_n` is at least 1 and may vary per query.
    Scores are double-precision dot products, rounded to `decimals` if given, with ties broken by
    the lower `match_id`. The (`id`, `match_id`) pairs in `excluded` are skipped, and a query gets
    fewer than `top_n` matches only if no eligible candidates remain. Pass `n_queries`, if known,
    to avoid over-partitioning a small search.
    """
    prepared_queries = as_queries(queries, top_n, exclude_self)
    if excluded is not None:
        excluded = excluded.selectExpr(
            "bigint(id) AS id", "bigint(match_id) AS match_id"
        )
    if not candidates.fits_broadcast:
        return _search_many(prepared_queries, candidates, excluded, decimals).drop(
            "top_n"
        )
    n_scores = n_queries * (candidates.size + _QUERY_COST_IN_SCORES)
    prepared_queries = prepared_queries.repartition(
        partitions_for_scores(queries.sparkSession, n_scores), "id"
    )
    return _broadcast_candidates(prepared_queries, candidates, excluded, decimals).drop(
        "top_n"
    )


def as_queries(
    queries: DataFrame, top_n: int | Column, exclude_self: bool
) -> DataFrame:
    skip_ids = F.array("id") if exclude_self else F.array()
    return queries.select(
        F.col("id").cast("long"),
        "features",
        F.lit(top_n).cast("long").alias("top_n"),
        skip_ids.cast("array<long>").alias("skip"),
    )


def _search_many(
    queries: DataFrame,
    candidates: Factors,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    spark = queries.sparkSession
    queries = checkpoint(queries)
    n_results_expr = f"coalesce(sum(least(top_n, {candidates.size})), 0)"
    n_queries, n_results = queries.selectExpr("count(*)", n_results_expr).first()
    fits_broadcast = Factors(queries, candidates.rank, n_queries).fits_broadcast
    if fits_broadcast and n_results <= _RESULTS_PER_TASK_ROW * max_task_rows(spark):
        return _broadcast_queries(queries, candidates, excluded, decimals)
    return _search_cells(queries, candidates, excluded, decimals)


def _broadcast_candidates(
    queries: DataFrame,
    candidates: Factors,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    spark = queries.sparkSession
    candidates_bc = spark.sparkContext.broadcast(
        prepare_candidates(*candidates.arrays())
    )
    if excluded is not None:
        exclusions = excluded.join(
            F.broadcast(candidates.keyed("match_id")), "match_id", "left_semi"
        )
        queries = with_exclusions(queries, exclusions, ["id"])

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_matches(batch, candidates_bc.value, decimals)

    return queries.mapInArrow(match_batches, MATCHES_SCHEMA)


def _broadcast_queries(
    queries: DataFrame,
    candidates: Factors,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Broadcast the queries, compute their top N per candidate partition, and merge the results."""
    spark = queries.sparkSession
    rows_per_tile = max_tile_rows(queries.sparkSession)
    query_table = queries.drop("skip").toArrow().sort_by("id").combine_chunks()
    queries_bc = spark.sparkContext.broadcast(query_table.to_batches())
    exclusions = queries.select("id", F.explode("skip").alias("match_id"))
    if excluded is not None:
        exclusions = exclusions.union(
            excluded.join(F.broadcast(queries), "id", "left_semi")
        )
    candidates_df = candidates.keyed("id").withColumn(
        "skip", F.array().cast("array<long>")
    )
    candidates_df = with_exclusions(
        candidates_df.repartition(partitions_for_scores(spark), "id"),
        exclusions.toDF("match_id", "id"),
        ["id"],
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if queries_bc.value:
            yield from compute_running_top_n(
                batches, queries_bc.value[0], rows_per_tile, decimals
            )

    n_tasks = partitions_for_rows(
        spark, candidates.size, fewest_rows=rows_per_tile // 4
    )
    max_top_n = int(query_table["top_n"].to_numpy().max(initial=0))
    # Without a shuffle here, these few tasks would run the whole join and hold all its sorted rows.
    matches = candidates_df.repartition(n_tasks, "id").mapInArrow(
        match_batches, MATCHES_SCHEMA
    )
    return merge_lists(matches, min(n_tasks * max_top_n, candidates.size))


def _search_cells(
    queries: DataFrame,
    candidates: Factors,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    if excluded is not None:
        excluded = checkpoint(excluded.distinct())
    queries = _with_search_depth(queries, excluded)
    candidates = limit_duplicate_vectors(
        candidates, queries.agg(F.max("depth")).first()[0] or 0
    )
    if not candidates.size:
        return _broadcast_candidates(queries, candidates, None, decimals)
    rank = candidates.rank
    clustered, cell_stats = _cluster_candidates(candidates)
    if excluded is not None:
        candidate_groups = clustered.select(
            F.col("id").alias("match_id"), F.inline("visits")
        ).drop("cells")
        excluded = checkpoint(lookup(excluded, candidate_groups, ["match_id"]))

    def route_first_pass(vectors: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        return select_initial_cells(vectors, batch["depth"].to_numpy(), cell_stats)

    def route_second_pass(vectors: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        return select_candidate_cells(
            vectors, batch["depth"].to_numpy(), batch["floor"].to_numpy(), cell_stats
        )

    probes = route(
        queries.withColumn("floor", F.lit(-math.inf)), rank, route_first_pass
    )
    rounding_margin = 0.0 if decimals is None else 10.0**-decimals
    lower_bounds = (
        match_in_cells(probes, clustered, rank, excluded, decimals)
        .filter(F.col("list_rank") == F.col("top_n"))
        .select("id", (F.col("score") - rounding_margin).alias("floor"))
    )
    with_bounds = queries.join(lower_bounds, "id", "left").fillna({"floor": -math.inf})
    return match_in_cells(
        route(with_bounds, rank, route_second_pass), clustered, rank, excluded, decimals
    )


def _with_search_depth(queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Add `depth`, the number of candidates needed to guarantee `top_n` matches after exclusions."""
    depth = F.col("top_n") + F.size("skip")
    if excluded is None:
        return queries.withColumn("depth", depth)
    with_counts = queries.join(excluded.groupBy("id").count(), "id", "left").fillna(
        {"count": 0}
    )
    return checkpoint(
        with_counts.withColumn("depth", depth + F.col("count")).drop("count")
    )


def _cluster_candidates(candidates: Factors) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Assign each candidate to a cell and compute per-cell statistics.

    The highest-norm vectors dominate most results, so they get a dedicated cell at the origin.
    """
    spark = candidates.frame.sparkSession
    rank = candidates.rank
    n_cells = min(
        math.ceil(candidates.size * CELLS_PER_GROUP / max_tile_rows(spark)), _MAX_CELLS
    )
    sample = to_matrix(
        sample_vectors(candidates, n_cells * SAMPLES_PER_CELL)["features"], rank
    )
    fitted_centers = choose_centers(sample, n_cells)
    norm_threshold = np.quantile(normalize_vectors(sample)[1], 1 - 1 / (n_cells + 1))
    clustered = route(
        candidates.keyed("id"),
        rank,
        lambda vectors, _: assign_cells(vectors, fitted_centers, norm_threshold),
    )

    centers = np.vstack([fitted_centers, np.zeros(rank)])
    center_rows = pa.table(
        {"cell": np.arange(len(centers)), "center": from_matrix(centers)}
    )
    aggregates = (
        clustered.select("id", "features", F.inline("visits"))
        .withColumn(
            "cell", F.expr(f"district * {CELLS_PER_GROUP} + bit_count(cells - 1)")
        )
        .join(F.broadcast(spark.createDataFrame(center_rows)), "cell")
        .groupBy("cell")
        .agg(
            F.count("*").alias("sizes"),
            F.sqrt(F.max(squared_distance("features", "center", rank))).alias("radii"),
            F.sqrt(F.max(squared_norm("features", rank))).alias("longest"),
            F.min("id").alias("lowest_ids"),
        )
        .toArrow()
    )
    cell_stats = {"centers": centers}
    for name, default in _EMPTY_CELL_STATS.items():
        cell_stats[name] = np.full(len(centers), default)
        cell_stats[name][aggregates["cell"].to_numpy()] = aggregates[name].to_numpy()
    return clustered, cell_stats
