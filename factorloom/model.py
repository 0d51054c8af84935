"""A factor model: one vector per user and one per item, whose dot product predicts a rating."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.kernels.arrays import to_matrix
from factorloom.settings import max_broadcast_bytes

USER = "user"
ITEM = "item"
SIDES = (USER, ITEM)
OPPOSITE_SIDE = {USER: ITEM, ITEM: USER}
PAIR_KEYS = ["user_id", "item_id"]


def estimate_vector_bytes(count: int, rank: int) -> int:
    """Estimate the memory used by `count` double-precision vectors, including ids and row headers."""
    return count * 8 * (rank + 5)


@dataclass(frozen=True, eq=False)
class Factors:
    """A DataFrame of factor vectors with schema `id bigint, features array` and unique ids.

    `size` is a measured upper bound on the row count. Operators check it before broadcasting.
    """

    frame: DataFrame
    rank: int
    size: int

    @classmethod
    def of(cls, frame: DataFrame) -> Factors:
        """Wrap a DataFrame of vectors, computing its row count and rank."""
        size, rank = _vector_shape(frame).first()
        return cls(_with_long_ids(frame), rank or 0, size)

    @property
    def n_bytes(self) -> int:
        return estimate_vector_bytes(self.size, self.rank)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= max_broadcast_bytes(self.frame.sparkSession)

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect ids and vectors, sorted by id, to broadcast. They must fit the broadcast limit."""
        if not self.fits_broadcast:
            raise ValueError(
                f"{self.size} vectors of rank {self.rank} are too many to broadcast"
            )
        table = self.frame.select("id", "features").toArrow().sort_by("id")
        return table["id"].to_numpy(), to_matrix(table["features"], self.rank)

    def keyed(self, key_col: str, features_col: str = "features") -> DataFrame:
        """Select the id and vector columns, aliased for a join."""
        return self.frame.select(
            F.col("id").alias(key_col), F.col("features").alias(features_col)
        )

    def as_floats(self) -> Factors:
        floats = F.col("features").cast("array<float>")
        return self.with_frame(self.frame.withColumn("features", floats))

    def with_frame(self, frame: DataFrame) -> Factors:
        """Wrap `frame` with the same rank and size. It must not have more rows than this table."""
        return Factors(frame, self.rank, self.size)


@dataclass(frozen=True, eq=False)
class FactorModel:
    users: Factors
    items: Factors

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Build a model, computing the row count and rank of both DataFrames in one job."""
        shapes = union_sides(_vector_shape(users), _vector_shape(items)).collect()
        sizes = {shape.side: shape.size for shape in shapes}
        ranks = {shape.rank for shape in shapes if shape.size}
        if len(ranks) > 1:
            raise ValueError(f"User and item vectors differ in length: {sorted(ranks)}")
        rank = max(ranks, default=0)
        users = _with_long_ids(users)
        items = _with_long_ids(items)
        return cls(Factors(users, rank, sizes[USER]), Factors(items, rank, sizes[ITEM]))

    @property
    def rank(self) -> int:
        return self.users.rank

    def stacked(self) -> DataFrame:
        """Union the user and item factors, with a leading `side` column."""
        return union_sides(self.users.frame, self.items.frame)


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item DataFrames by name, with a leading `side` column."""
    return users.select(F.lit(USER).alias("side"), "*").unionByName(
        items.select(F.lit(ITEM).alias("side"), "*"), allowMissingColumns=True
    )


def _with_long_ids(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("id", F.expr("bigint(id)"))


def _vector_shape(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("count(*) AS size", "max(size(features)) AS rank")
