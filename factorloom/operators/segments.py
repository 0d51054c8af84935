"""Cluster similar users with k-means so that each segment can share one recommendation list.

K-means is sensitive to initialization. As in k-means|| (Bahmani et al., 2012), a few passes over
all users sample candidate centers weighted by their distance from earlier samples, so even small,
distant clusters are found. The best of many clusterings of these weighted candidates provides the
initial centers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.hashing import hash_uniform
from factorloom.functions.vectors import component_exprs, mean_vector, squared_distance
from factorloom.kernels.arrays import to_matrix
from factorloom.kernels.centers import fit_weighted_kmeans, squared_distances
from factorloom.model import FactorModel, Factors
from factorloom.operators.recommending import collect_top_items, recommend_items
from factorloom.settings import DEFAULT_TOP_N
from factorloom.workspace import checkpoint

_INIT_SAMPLING_PASSES = 4
_SAMPLES_PER_SEGMENT = 5
_CONVERGENCE_FRACTION = 0.98
_CONVERGENCE_TOLERANCE = 0.001


def segment_users(
    model: FactorModel, n_segments: int, seed: int = 0, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's segment, squared distance to its centroid, and the centroid's top items.

    Produces `n_segments` segments, capped at the number of distinct vectors. A segment's id is its
    lowest `user_id`.
    """
    users, rank = model.users, model.rank
    centers = _settle(users, _init_centers(users, n_segments, seed), n_segments)
    assignments = _assign_nearest_center(users.keyed("id"), centers, "cluster")
    segments = checkpoint(
        assignments.groupBy("cluster").agg(
            F.min("id").alias("id"), mean_vector("features", rank).alias("features")
        )
    )
    recommendations = recommend_items(
        FactorModel(Factors(segments, rank, n_segments), model.items), top_n
    )
    segment_items = segments.toDF("cluster", "segment_id", "mean").join(
        collect_top_items(recommendations).withColumnRenamed("user_id", "segment_id"),
        "segment_id",
        "left",
    )
    return assignments.join(F.broadcast(segment_items), "cluster").select(
        F.col("id").alias("user_id"),
        "segment_id",
        squared_distance("features", "mean", rank).alias("sq_distance"),
        F.coalesce("top_items", F.array()).alias("top_items"),
    )


def _init_centers(users: Factors, n_segments: int, seed: int) -> np.ndarray:
    candidates = np.zeros((1, users.rank))
    for pass_index in range(_INIT_SAMPLING_PASSES):
        # Taking the largest keys gives a random sample weighted by squared distance.
        sample_key = F.log(hash_uniform("id", F.lit(seed), F.lit(pass_index))) / F.col(
            "distance"
        )
        ranked = (
            _search_nearest_candidate(users, candidates)
            .filter("distance > 0")
            .orderBy(sample_key.desc())
        )
        vectors = ranked.limit(n_segments * _SAMPLES_PER_SEGMENT).toArrow()["features"]
        candidates = np.vstack([candidates, to_matrix(vectors, users.rank)])
    cluster_stats = (
        _search_nearest_candidate(users, candidates)
        .groupBy("nearest")
        .agg(
            mean_vector("features", users.rank).alias("mean"),
            F.count("*").alias("n_users"),
        )
        .toArrow()
        .sort_by("nearest")
    )
    if not len(cluster_stats):
        return candidates
    means = to_matrix(cluster_stats["mean"], users.rank)
    weights = cluster_stats["n_users"].to_numpy()
    return fit_weighted_kmeans(means, weights, n_segments, seed)


def _settle(users: Factors, centers: np.ndarray, n_segments: int) -> np.ndarray:
    """Run Lloyd's algorithm over all users until the cost and cluster assignments converge.

    Every iteration lowers the cost, so the loop terminates without an iteration limit.
    """
    prev_centers, prev_cost = None, math.inf
    while True:
        assignments = _assign_nearest_center(
            users.frame.select("features"), centers, "cluster"
        )
        with_previous = (
            assignments
            if prev_centers is None
            else _assign_nearest_center(assignments, prev_centers, "before")
        )
        is_unchanged = (
            F.lit(False)
            if prev_centers is None
            else F.col("cluster") == F.col("before")
        )
        cluster_stats = (
            with_previous.groupBy("cluster")
            .agg(
                mean_vector("features", users.rank).alias("mean"),
                F.sum("cluster_distance").alias("cost"),
                F.count("*").alias("n_users"),
                F.count_if(is_unchanged).alias("n_stay"),
            )
            .toArrow()
            .sort_by("cluster")
            .to_pydict()
        )
        cost = sum(cluster_stats["cost"])
        if not cost:
            return centers
        if len(cluster_stats["cluster"]) < n_segments:
            farthest_point = (
                assignments.orderBy(F.desc("cluster_distance"), "features")
                .first()
                .features
            )
            centers = np.vstack([centers[cluster_stats["cluster"]], farthest_point])
            prev_centers = None
        elif (
            sum(cluster_stats["n_stay"])
            >= _CONVERGENCE_FRACTION * sum(cluster_stats["n_users"])
            and cost >= (1 - _CONVERGENCE_TOLERANCE) * prev_cost
        ):
            return prev_centers
        else:
            centers, prev_centers, prev_cost = (
                np.array(cluster_stats["mean"]),
                centers,
                cost,
            )


def _assign_nearest_center(
    vectors: DataFrame, centers: np.ndarray, output_col: str
) -> DataFrame:
    """Add the nearest center's index (`output_col`) and squared distance (`<output_col>_distance`)."""
    components = component_exprs("features", centers.shape[1])
    component_cols = {
        f"_x{dim}": F.expr(f"coalesce({expr}, 0D)")
        for dim, expr in enumerate(components)
    }
    distance_exprs = (
        " + ".join(
            [
                "0D",
                *(
                    f"pow({x} - ({value!r}D), 2)"
                    for x, value in zip(component_cols, center)
                ),
            ]
        )
        for center in centers.tolist()
    )
    return (
        vectors.withColumns(component_cols)
        .withColumn("_distances", F.expr(f"array({', '.join(distance_exprs)})"))
        .selectExpr(
            *vectors.columns,
            f"array_position(_distances, array_min(_distances)) - 1 AS {output_col}",
            f"array_min(_distances) AS {output_col}_distance",
        )
    )


def _search_nearest_candidate(users: Factors, candidates: np.ndarray) -> DataFrame:
    """Add the index of the `nearest` candidate center and the squared `distance` to it.

    Uses `mapInArrow` to handle more candidates than fit in a SQL expression.
    """

    def add_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"], candidates.shape[1])
            distances = squared_distances(vectors, candidates)
            yield batch.append_column(
                "nearest", pa.array(distances.argmin(axis=1))
            ).append_column("distance", pa.array(distances.min(axis=1)))

    vectors = users.keyed("id")
    return vectors.mapInArrow(
        add_nearest, f"{vectors.schema.toDDL()}, nearest long, distance double"
    )
