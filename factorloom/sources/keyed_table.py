"""A persistent table with one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.duplicates import max_row_per_key
from factorloom.operators.joins import KeySet
from factorloom.settings import partitions_for_rows, max_task_rows
from factorloom.sources.filesystem import Location
from factorloom.sources.store import VersionedStore, Version

CHANGES = "changes"

_MAX_BUCKETS = 2**16
_BUCKETS_PER_TASK = 8


class KeyedTable:
    """A merge-on-read table: upserts write only their own rows and reads deduplicate by key.

    The current row has the highest `newest` column values, with ties going to the latest write.
    Tiered compaction limits the number of versions to scan. Each version is hash-partitioned into
    bounded-size buckets by the first key column, which must be an integer, so the cost of a lookup
    on that column does not depend on table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
    ) -> None:
        self.store = VersionedStore(spark, root)
        self.keys = list(keys)
        self.newest = list(newest)

    def has(self, label: str) -> bool:
        """Return whether a recent upsert used this label."""
        return self.store.find(label) is not None

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert `df`, idempotently per label. Without `newest` columns, its keys must be unique."""
        if self.has(label):
            return
        n_rows = df.count()
        if self.newest:
            df = max_row_per_key(df, self.keys, self.newest)
        with self.store.append(label, self._merge) as version:
            self._write(version, df, n_rows)

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose first key is in `only`."""
        versions = self.store.require_versions()
        if only is None:
            return self._current(self.store.read(CHANGES, versions, with_version=True))
        bucket_dirs = self._folders_of(only, versions)
        df = self.store.read(CHANGES, versions, with_version=True, folders=bucket_dirs)
        return self._current(only.keep(df).select(*df.columns), df.count())

    def read_outcomes(self, untouched: str = "untouched") -> DataFrame:
        """Return the current rows with the `outcome` of the latest upsert for each key.

        The outcome is 'inserted', 'updated', 'stale' (the stored row was newer) or the value of
        `untouched` (the key was not in the upsert).
        """
        versions = self.store.require_versions()
        is_latest_version = F.col("version") == versions[-1].name
        current_df = max_row_per_key(
            self._by_key(self.store.read(CHANGES, versions, with_version=True)),
            self.keys,
            [*self.newest, "version"],
            F.bool_or(is_latest_version).alias("offered"),
            F.bool_or(~is_latest_version).alias("stored"),
        )
        outcome = (
            F.when(~F.col("offered"), untouched)
            .when(~F.col("stored"), "inserted")
            .when(is_latest_version, "updated")
            .otherwise("stale")
        )
        return current_df.withColumn("outcome", outcome).drop(
            "version", "offered", "stored"
        )

    def _current(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        partitioned_df = self._by_key(df, max_rows)
        return max_row_per_key(
            partitioned_df, self.keys, [*self.newest, "version"]
        ).drop("version")

    def _by_key(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Repartition by key, bounding partition size because deduplication requires a sort.

        Keys are unique within each version, so there is no key skew.
        """
        n_rows = df.count() if max_rows is None else max_rows
        return df.repartition(partitions_for_rows(df.sparkSession, n_rows), *self.keys)

    def _merge(
        self, target_version: Version, source_versions: Sequence[Version]
    ) -> None:
        df = self.store.read(CHANGES, source_versions, with_version=True)
        n_rows = df.count()
        self._write(target_version, self._current(df, n_rows), n_rows)

    def _write(self, version: Version, df: DataFrame, max_rows: int) -> None:
        """Write `df` to `version` in hash buckets.

        Bucket counts are powers of two, so a key's bucket in any version can be derived from its
        bucket in the version with the most buckets.
        """
        n_full_buckets = max_rows * _BUCKETS_PER_TASK // max_task_rows(version.spark)
        version.notes["n_buckets"] = n_buckets = min(
            2 ** n_full_buckets.bit_length(), _MAX_BUCKETS
        )
        version.write(CHANGES, df, self._bucket(n_buckets))

    def _folders_of(self, keys: KeySet, versions: Sequence[Version]) -> list[str]:
        max_buckets = max(version.notes["n_buckets"] for version in versions)
        buckets = [
            row[0]
            for row in keys.values.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]
        bucket_dirs = []
        for version in versions:
            path, n_buckets = version.path(CHANGES), version.notes["n_buckets"]
            target_dirs = {f"bucket={bucket % n_buckets}" for bucket in buckets}
            existing_dirs = Location(version.spark, path).names()
            bucket_dirs += [
                f"{path}/{name}" for name in existing_dirs if name in target_dirs
            ]
        return bucket_dirs

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.keys[0]).cast("long")), F.lit(n_buckets))
