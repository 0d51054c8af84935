"""Split ratings into training and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.hashing import pair_bucket

TRAIN = "train"
TEST = "test"
TRAIN_PERCENT = 80


def random_split_label(seed: int, train_percent: int = TRAIN_PERCENT) -> Column:
    """Randomly label each row 'train' or 'test', independently of the others.

    The labels depend on partitioning. Write both splits in one pass before reading either, or a
    row could end up in both or in neither.
    """
    return F.when(F.rand(seed) * 100 < train_percent, TRAIN).otherwise(TEST)


def split_by_hash(ratings: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add a deterministic `hash_bucket` (0 to 99) and `split_name` based on the user and item ids."""
    split_label = F.when(F.col("hash_bucket") < train_percent, TRAIN).otherwise(TEST)
    return ratings.withColumn("hash_bucket", pair_bucket(100)).withColumn(
        "split_name", split_label
    )


def latest_batch_ids(ratings: DataFrame, count: int) -> list[int]:
    """Return the `count` highest distinct `batch_id` values in ascending order."""
    latest_batches = (
        ratings.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(count)
    )
    return sorted(row.batch_id for row in latest_batches.collect())


def in_latest_batches(ratings: DataFrame, count: int = 1) -> Column:
    """Build a filter for the latest `count` batches, using literals to allow predicate pushdown."""
    return F.col("batch_id").isin(latest_batch_ids(ratings, count))
