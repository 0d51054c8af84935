"""Route queries and candidates to cells, and match only the pairs that share a cell.

Consecutive cells form a cell group (the `district` column). A row is shuffled once per group,
however many of the group's cells it probes. Large groups are tiled by splitting candidates into
shards and queries into slices, so no task holds more than `max_tile_rows` of either, regardless of
data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.kernels.arrays import to_matrix
from factorloom.kernels.cells import PROBES_SCHEMA, mask_to_probes, search_cell_group
from factorloom.kernels.top_n import MATCHES_SCHEMA
from factorloom.model import Factors, estimate_vector_bytes
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import rank_within
from factorloom.settings import partitions_for_scores, max_task_rows, max_tile_rows
from factorloom.workspace import checkpoint

SAMPLES_PER_CELL = 16

_ROWS_PER_STEP = 2048
# Up to this rank, Spark applies a window's row limit in every task before the shuffle.
_MAX_PARTIAL_LIMIT = 1000

RoutingRule = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]


def sample_vectors(factors: Factors, n_samples: int) -> pa.Table:
    """Return up to `n_samples` random rows in random order.

    The sample is only used to define cells and does not restrict the search results.
    """
    vectors = factors.frame.select("id", "features")
    if factors.size > 2 * n_samples:
        vectors = vectors.sample(2 * n_samples / factors.size, seed=0)
    return vectors.orderBy(F.xxhash64("id")).limit(n_samples).toArrow()


def limit_duplicate_vectors(candidates: Factors, depth: int) -> Factors:
    """Keep the `depth` lowest ids per distinct vector, as no others can rank in the top `depth`."""
    if depth > _MAX_PARTIAL_LIMIT:
        return candidates
    # Put the hash first so the sort rarely has to compare whole vectors.
    vector_window = Window.partitionBy(F.xxhash64("features"), "features").orderBy("id")
    numbered = candidates.keyed("id").withColumn(
        "copy_no", F.row_number().over(vector_window)
    )
    return Factors.of(
        checkpoint(numbered.where(F.col("copy_no") <= depth).drop("copy_no"))
    )


def route(df: DataFrame, rank: int, rule: RoutingRule) -> DataFrame:
    """Add `visits`, each row's cell assignments from the row-by-cell mask returned by `rule`."""

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                chunk = batch.slice(start, _ROWS_PER_STEP)
                mask = rule(to_matrix(chunk["features"], rank), chunk)
                yield chunk.append_column("visits", mask_to_probes(mask))

    repartitioned = df.repartition(partitions_for_scores(df.sparkSession), "id")
    return checkpoint(
        repartitioned.mapInArrow(add_probes, f"{df.schema.toDDL()}, {PROBES_SCHEMA}")
    )


def match_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    rank: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each query's top matches among the candidates that share a cell with it.

    Both inputs need `visits`, and a pair may share at most one cell. Queries also need `top_n`,
    `skip` and `floor`, the minimum score to consider. `excluded` holds (`id`, `match_id`) pairs,
    with the cell group (`district`) in which they could match.
    """
    spark = queries.sparkSession
    matches_per_shard = F.size("visits") * F.least("top_n", F.lit(max_tile_rows(spark)))
    max_matches_per_shard = queries.agg(F.max(matches_per_shard)).first()[0] or 0
    queries = queries.select(
        "id", "features", "top_n", "skip", "floor", F.inline("visits")
    )
    candidates = candidates.select("id", "features", F.inline("visits"))
    tiling = checkpoint(_compute_tiling(queries, candidates))
    n_groups, max_shards = tiling.selectExpr(
        "count(*)", "coalesce(max(shards), 0)"
    ).first()
    tiling_bytes = estimate_vector_bytes(n_groups, 2)
    join_tiling = partial(
        lookup, table=tiling, keys=["district"], table_bytes=tiling_bytes
    )
    queries = join_tiling(queries).withColumn("slice", hash_to_bucket("slices"))
    queries = queries.withColumn("shard", explode_buckets("shards"))
    candidates = join_tiling(candidates).withColumn("shard", hash_to_bucket("shards"))
    if excluded is not None:
        sharded_exclusions = join_tiling(excluded).withColumn(
            "shard", hash_to_bucket("shards", "match_id")
        )
        queries = with_exclusions(
            queries, sharded_exclusions, ["id", "district", "shard"]
        )
    candidates = candidates.withColumn("slice", explode_buckets("slices"))
    schema = to_arrow_schema(StructType.fromDDL(MATCHES_SCHEMA))

    def match_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return search_cell_group(tile_queries, tile_candidates, rank, decimals, schema)

    tile_keys = ["district", "shard", "slice"]
    grouped_queries, grouped_candidates = (
        side.drop("shards", "slices")
        .repartition(partitions_for_scores(spark), *tile_keys)
        .groupBy(*tile_keys)
        # Both sides may derive from the same table, so re-alias columns to avoid ambiguous references.
        for side in (
            queries.toDF(*queries.columns),
            candidates.toDF(*candidates.columns),
        )
    )
    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        match_tile, MATCHES_SCHEMA
    )
    return merge_lists(matches, max_shards * max_matches_per_shard)


def merge_lists(matches: DataFrame, max_matches: int) -> DataFrame:
    """Merge disjoint partial results, up to `max_matches` rows per query, into each query's top N."""
    ranked = rank_within(
        matches, "id", [F.desc("score"), "match_id"], "list_rank", max_matches
    )
    return ranked.where(F.col("list_rank") <= F.col("top_n"))


def with_exclusions(
    queries: DataFrame, excluded: DataFrame, keys: list[str]
) -> DataFrame:
    """Append each query's excluded `match_id`s to its `skip` array.

    To bound the array size, the caller must restrict exclusions to the candidates held by one task.
    """
    excluded_ids = excluded.groupBy(*keys).agg(
        F.collect_set("match_id").alias("excluded")
    )
    return (
        queries.join(excluded_ids, keys, "left")
        .withColumn("skip", F.coalesce(F.concat("skip", "excluded"), "skip"))
        .drop("excluded")
    )


def _compute_tiling(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the number of query `slices` and candidate `shards` for each cell group."""
    spark = queries.sparkSession
    rows_per_tile = max_tile_rows(spark)
    max_output_rows = F.sum(F.least("top_n", F.lit(rows_per_tile)))
    n_slices = F.ceil(
        F.greatest(F.count("*") / rows_per_tile, max_output_rows / max_task_rows(spark))
    )
    n_shards = F.ceil(F.count("*") / rows_per_tile)
    slice_counts = queries.groupBy("district").agg(n_slices.alias("slices"))
    return slice_counts.join(
        candidates.groupBy("district").agg(n_shards.alias("shards")), "district"
    )


def hash_to_bucket(n_buckets_col: str, key: str = "id") -> Column:
    return F.pmod(F.xxhash64(key), n_buckets_col)


def explode_buckets(n_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_buckets_col) - 1))
