"""Model hyperparameters and the size limits that control broadcasting and partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_TOP_N = 10
BATCH_SECONDS = 6

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_BYTES = "spark.factorloom.broadcastBytes"
TASK_ROWS = "spark.factorloom.taskRows"

_MIN_SCORES_PER_TASK = 8_000_000
# Partition even the smallest input so that it runs the same plan as a large one.
_MIN_TASKS = 2


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for fitting a factor model with alternating least squares (ALS).

    `penalty` is the regularization strength, scaled by each user's and item's rating count. With
    `implicit`, a user-item pair whose ratings sum to s > 0 has target 1 and weight
    1 + confidence * s; all other pairs have target 0 and weight 1.
    """

    rank: int = 10
    iterations: int = 6
    penalty: float = 0.01
    seed: int = 0
    implicit: bool = False
    confidence: float = 1.0

    def __post_init__(self) -> None:
        for name in ("rank", "iterations", "penalty", "confidence"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be above 0, got {getattr(self, name)}")


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the per-task row limit above which a skewed key is split."""
    return int(spark.conf.get(TASK_ROWS, "2000000"))


def max_tile_rows(spark: SparkSession) -> int:
    """Return the maximum number of vectors per side in a pairwise scoring task."""
    return max(1, max_task_rows(spark) // 32)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def partitions_for_scores(spark: SparkSession, n_scores: float = math.inf) -> int:
    """Return the partition count for computing up to `n_scores` dot products.

    Adaptive query execution sizes partitions by bytes and would create far too few for these
    CPU-bound stages.
    """
    max_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(
        _MIN_TASKS, math.ceil(min(max_partitions, n_scores / _MIN_SCORES_PER_TASK))
    )


def partitions_for_rows(
    spark: SparkSession, n_rows: int, fewest_rows: int = 100_000
) -> int:
    """Return the partition count for `n_rows` when per-task overhead is significant.

    Uses enough partitions to bound task size, and to occupy the available cores as long as each
    partition still gets `fewest_rows` rows.
    """
    parallelism = min(
        math.ceil(n_rows / max(1, fewest_rows)), spark.sparkContext.defaultParallelism
    )
    return max(_MIN_TASKS, parallelism, math.ceil(n_rows / max_task_rows(spark)))
