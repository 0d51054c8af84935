"""Approximate top-N search at a fraction of the cost of scoring every pair.

Queries with similar directions are clustered into a cell and share a shortlist: the candidates that
score highest against the cell's center. Cells are split level by level, each in its own task, so
the cell count scales with the table and shortlist length stays roughly constant. That length is
calibrated by running an exact search for a few hundred queries and sizing the shortlists to reach
the target recall on their matches.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.hashing import hash_uniform
from factorloom.functions.vectors import squared_norm
from factorloom.kernels.cells import CELLS_PER_GROUP, PROBES_SCHEMA
from factorloom.kernels.shortlists import (
    CELL_SPLIT_SCHEMA,
    THRESHOLD_FRACTIONS,
    CellSplitter,
)
from factorloom.model import Factors, estimate_vector_bytes
from factorloom.operators.joins import lookup
from factorloom.operators.search.cells import (
    SAMPLES_PER_CELL,
    explode_buckets,
    match_in_cells,
    hash_to_bucket,
    limit_duplicate_vectors,
)
from factorloom.operators.search.exact import as_queries, best_matches
from factorloom.settings import partitions_for_scores, max_tile_rows
from factorloom.workspace import checkpoint

log = logging.getLogger(__name__)

_CALIBRATION_QUERIES = 512
_SAMPLED_CANDIDATES = 32_768
_MAX_CANDIDATES_PER_CELL = 256


def near_best_matches(
    queries: Factors,
    candidates: Factors,
    top_n: int,
    recall: float,
    *,
    exclude_self: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Approximate `best_matches` at roughly `recall`, with full-length lists and exact scores."""
    routed_queries, routed_candidates = build_shortlists(
        queries, candidates, top_n, recall, exclude_self
    )
    return match_in_cells(
        routed_queries, routed_candidates, queries.rank, decimals=decimals
    ).drop("top_n")


def build_shortlists(
    queries: Factors,
    candidates: Factors,
    top_n: int,
    recall: float,
    exclude_self: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and the candidates, each with their cell assignments in `visits`."""
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    spark = queries.frame.sparkSession
    depth = top_n + exclude_self
    candidates = limit_duplicate_vectors(candidates, depth)
    pairs = _sample_ground_truth_pairs(queries, candidates, top_n, exclude_self)
    n_pairs = len(pairs)

    # More cells give shorter shortlists, but routing a query costs one dot product per cell.
    target_cells = max(
        2 * math.isqrt(candidates.size), candidates.size // _MAX_CANDIDATES_PER_CELL
    )
    n_cells = max(2, min(target_cells, queries.size // SAMPLES_PER_CELL))
    n_levels = math.ceil(
        math.log(n_cells, max(CELLS_PER_GROUP, max_tile_rows(spark) // 32))
    )
    splitter = CellSplitter(queries.rank, math.ceil(n_cells ** (1 / n_levels)), depth)

    vectors = (
        as_queries(queries.frame, top_n, exclude_self)
        .unionByName(candidates.keyed("id"), allowMissingColumns=True)
        .withColumns({"is_query": F.isnotnull("top_n"), "cell": F.lit(0).cast("long")})
    )
    for level in range(1, n_levels + 1):
        cells_per_group = CELLS_PER_GROUP if level == n_levels else 1
        n_required = math.ceil(n_pairs * recall ** (level / n_levels))
        routed, pairs = _split_cells(
            vectors, pairs, splitter, n_required, cells_per_group
        )
        vectors = (
            routed.drop("cell")
            .withColumn("cell", F.explode("visits.district"))
            .drop("visits")
        )
    routed_queries = routed.filter("is_query").withColumn("floor", F.lit(-math.inf))
    return routed_queries, routed.filter("NOT is_query")


def _split_cells(
    vectors: DataFrame,
    pairs: pa.Table,
    splitter: CellSplitter,
    n_required: int,
    cells_per_group: int,
) -> tuple[DataFrame, pa.Table]:
    """Route vectors to child cells so that `n_required` ground-truth pairs still share a cell."""
    spark = vectors.sparkSession
    is_nonzero_query = F.col("is_query") & (squared_norm("features", splitter.rank) > 0)
    cell_sizes = checkpoint(
        vectors.groupBy("cell")
        .agg(
            F.count_if(is_nonzero_query).alias("n_steering"),
            F.count_if(~F.col("is_query")).alias("n_candidates"),
            F.ceil(4 * F.count("*") / max_tile_rows(spark)).alias("slices"),
            F.bool_or("is_query").alias("is_asked"),
        )
        .filter("is_asked")
    )
    with_sizes = lookup(
        vectors,
        cell_sizes,
        ["cell"],
        table_bytes=estimate_vector_bytes(cell_sizes.count(), 4),
    )
    sample_rate = F.when(
        is_nonzero_query, splitter.n_parts * SAMPLES_PER_CELL / F.col("n_steering")
    ).when(
        ~F.col("is_query"),
        (_SAMPLED_CANDIDATES + splitter.shortest) / F.col("n_candidates"),
    )
    sample = with_sizes.withColumn("draw", hash_uniform("id", "cell")).filter(
        F.col("draw") <= sample_rate
    )
    splits = checkpoint(
        sample.repartition(partitions_for_scores(spark), "cell")
        .groupBy("cell")
        .cogroup(spark.createDataFrame(pairs).groupBy("cell"))
        .applyInArrow(
            lambda cell_sample, true_pairs: splitter.divide(cell_sample, true_pairs),
            CELL_SPLIT_SCHEMA,
        )
    )

    calibration = splits.select(F.inline(F.arrays_zip("pair", "home", "cut")))
    calibration = calibration.toArrow().sort_by("pair")
    pair_cutoffs = calibration["cut"].to_numpy()
    cutoff = (
        int(np.sort(pair_cutoffs)[-n_required])
        if n_required
        else len(THRESHOLD_FRACTIONS) - 1
    )
    log.info(
        "Shortlists keep %.3g%% of the candidates of their cell",
        100 * THRESHOLD_FRACTIONS[cutoff],
    )
    retained_pairs = (
        pairs.drop_columns("cell")
        .append_column("cell", calibration["home"])
        .filter(pair_cutoffs >= cutoff)
    )

    sliced = with_sizes.select(
        *vectors.columns, hash_to_bucket("slices").alias("slice")
    )
    replicated_splits = splits.join(cell_sizes, "cell").withColumn(
        "slice", explode_buckets("slices")
    )
    routed = (
        sliced.repartition(partitions_for_scores(spark), "cell", "slice")
        .groupBy("cell", "slice")
        .cogroup(
            replicated_splits.select("cell", "slice", "centers", "floors").groupBy(
                "cell", "slice"
            )
        )
        .applyInArrow(
            lambda slice_rows, split: splitter.route(
                slice_rows, split, cutoff, cells_per_group
            ),
            f"{sliced.schema.toNullable().toDDL()}, {PROBES_SCHEMA}",
        )
    )
    return checkpoint(routed.drop("slice")), retained_pairs


def _sample_ground_truth_pairs(
    queries: Factors, candidates: Factors, top_n: int, exclude_self: bool
) -> pa.Table:
    """Return sampled query `features` with each exact top-N `match` vector, indexed by `pair`."""
    query_sample = checkpoint(
        queries.keyed("id")
        .filter(squared_norm("features", queries.rank) > 0)
        .orderBy(F.xxhash64("id"))
        .limit(_CALIBRATION_QUERIES)
    )
    exact_matches = best_matches(
        query_sample,
        candidates,
        top_n,
        exclude_self=exclude_self,
        n_queries=_CALIBRATION_QUERIES,
    )
    joined = candidates.keyed("match_id", "match").join(
        F.broadcast(exact_matches.join(F.broadcast(query_sample), "id")), "match_id"
    )
    pairs = joined.select(
        "features", "match", F.lit(0).cast("long").alias("cell")
    ).toArrow()
    return pairs.append_column("pair", pa.array(np.arange(len(pairs))))
