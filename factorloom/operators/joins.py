"""Skew-aware lookup joins.

A lookup table that is known to be small is broadcast. Otherwise a salted shuffle join is used: each
hot key's rows are spread over several tasks, and the matching lookup rows are replicated to each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from factorloom.model import estimate_vector_bytes
from factorloom.settings import max_broadcast_bytes, shuffle_partitions, max_task_rows
from factorloom.workspace import checkpoint

SALT = "_salt"

# Salt only the most frequent keys to bound the size of the hot key broadcast. Any other key holds
# less than 1 / 100,000 of the rows, no more than a task's fair share.
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_SPLIT = 50
# Splits are hash partitioned and may share a task, so keep each well below the task row limit.
_SPLITS_PER_TASK = 8


class HotKeys:
    """Detect and salt the keys of `rows` that are frequent enough to cause straggler tasks.

    Frequencies are estimated from a sample. This only affects partitioning, never the result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        rows_per_split = max(1, max_task_rows(rows.sparkSession) // _SPLITS_PER_TASK)
        samples_per_split = min(rows_per_split, _SAMPLES_PER_SPLIT)
        split_counts = (
            rows.select(self._hash(rows).alias("_key"))
            .sample(samples_per_split / rows_per_split, seed=0)
            .groupBy("_key")
            .agg(F.ceil(F.count("*") / samples_per_split).cast("int").alias("_ways"))
            .filter(F.col("_ways") > 1)
            .orderBy(F.desc("_ways"))
            .limit(_MAX_HOT_KEYS)
            .toArrow()
        )
        self._ways = (
            rows.sparkSession.createDataFrame(split_counts)
            if len(split_counts)
            else None
        )

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that splits each hot key.

        The salt combines the partition id, which spreads identical rows, with a hash of the integer
        and string columns, which spreads a key confined to one partition. Floats and arrays can
        depend on aggregation order, so they are excluded to keep salts stable across retries.
        """
        stable_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType | StringType)
        ]
        row_hash = F.hash(F.lit(0), *stable_cols).cast("long") + F.spark_partition_id()
        salt = F.when(
            F.col("_ways") > 1, F.pmod(row_hash, "_ways").cast("int")
        ).otherwise(0)
        return self._with_salt(rows, salt)

    def join(
        self,
        salted_rows: DataFrame,
        table: DataFrame,
        how: str,
        table_bytes: int | None,
    ) -> DataFrame:
        """Run a salted join, as a hash join to avoid sorting if `table` partitions fit in memory."""
        spark = table.sparkSession
        replicated = self._with_salt(
            table, F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
        )
        if table_bytes is not None and table_bytes <= shuffle_partitions(
            spark
        ) * max_broadcast_bytes(spark):
            replicated = replicated.hint("shuffle_hash")
        return salted_rows.join(replicated, self.join_keys, how).drop(SALT)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Salt the rows and repartition by join key, so only hot keys span multiple partitions."""
        return self.salted(rows).repartition(*self.join_keys)

    def map_hot(
        self,
        rows: DataFrame,
        hot_transform: Callable[[DataFrame], DataFrame],
        default_transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply separate transforms to hot key rows and all other rows, then union the results."""
        if self._ways is None:
            return default_transform(rows)
        hashed = rows.withColumn("_key", self._hash(rows))
        split_counts = F.broadcast(self._ways)
        hot_rows, other_rows = (
            hashed.join(split_counts, "_key", how).drop("_key")
            for how in ("left_semi", "left_anti")
        )
        return default_transform(other_rows).unionByName(hot_transform(hot_rows))

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self._ways is None else [*self.keys, SALT]

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._ways is None:
            return rows
        hashed = rows.withColumn("_key", self._hash(rows))
        hashed = hashed.join(F.broadcast(self._ways), "_key", "left").fillna(
            {"_ways": 1}
        )
        return hashed.select(*rows.columns, salt.alias(SALT))

    def _hash(self, rows: DataFrame) -> Column:
        """Return a fixed-width key hash that is equal for 32-bit and 64-bit forms of an integer."""
        integral_cols = {
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        }
        return F.xxhash64(
            *(
                F.col(key).cast("long") if key in integral_cols else F.col(key)
                for key in self.keys
            )
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_bytes: int | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `table` to `rows`. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    `table_bytes` is a guaranteed upper bound on the table's size, if known. `skewed_like` is a
    DataFrame with the same hot keys as `rows` that is cheaper to scan.
    """
    if table_bytes is not None and table_bytes <= max_broadcast_bytes(
        rows.sparkSession
    ):
        return rows.join(F.broadcast(table), list(keys), how)
    hot_keys = HotKeys(rows if skewed_like is None else skewed_like, keys)
    return hot_keys.join(hot_keys.salted(rows), table, how, table_bytes)


class KeySet:
    """The distinct values of a numeric key, with a size estimate, for filtering other tables."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.key = key
        self.values = checkpoint(rows.select(key).distinct())
        self._n_bytes = estimate_vector_bytes(self.values.count(), 0)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return only the rows whose key is in the set."""
        return lookup(
            rows, self.values, [self.key], "left_semi", table_bytes=self._n_bytes
        )

    def prune(self, rows: DataFrame) -> DataFrame:
        """Apply `keep` if the set can be broadcast; otherwise skip filtering to avoid a shuffle."""
        return (
            self.keep(rows)
            if self._n_bytes <= max_broadcast_bytes(rows.sparkSession)
            else rows
        )


class RepeatedLookup:
    """Rows partitioned once for repeated joins with different tables, as in an iterative fit.

    When `rows` is persisted, each join shuffles or broadcasts only the lookup table.
    """

    def __init__(
        self, rows: DataFrame, key: str, table_bytes: int | None = None
    ) -> None:
        self.key = key
        self.rows = rows
        self._table_bytes = table_bytes
        self._hot = None
        if table_bytes is None or table_bytes > max_broadcast_bytes(rows.sparkSession):
            self._hot = HotKeys(rows, [key])
            self.rows = self._hot.clustered(rows).sortWithinPartitions(
                *self._hot.join_keys
            )

    def join(self, table: DataFrame) -> DataFrame:
        if self._hot is None:
            return self.rows.join(F.broadcast(table), self.key)
        return self._hot.join(self.rows, table, "inner", self._table_bytes)
