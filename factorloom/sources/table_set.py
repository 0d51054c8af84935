"""A folder of tables that were written together, with a manifest of their schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.sources.filesystem import Location

MANIFEST = "_manifest.json"


class TableSet:
    """Plain Parquet tables in `<folder>/table=<name>`, with custom metadata in `notes`."""

    def __init__(self, spark: SparkSession, folder: str, is_new: bool = False) -> None:
        self.spark = spark
        self.folder = folder
        self._manifest = {"tables": {}, "notes": {}} if is_new else None

    @property
    def manifest(self) -> dict[str, Any]:
        if self._manifest is None:
            self._manifest = json.loads(self.entry(MANIFEST).read())
        return self._manifest

    @property
    def notes(self) -> dict[str, Any]:
        return self.manifest["notes"]

    @property
    def tables(self) -> list[str]:
        return list(self.manifest["tables"])

    def save_manifest(self) -> None:
        self.entry(MANIFEST).create(json.dumps(self.manifest))

    def entry(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}")

    def path(self, table: str) -> str:
        return f"{self.folder}/table={table}"

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.manifest["tables"][table])

    def read(self, table: str) -> DataFrame:
        schema = self.schema(table)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.names)
        )

    def write(
        self, table: str, df: DataFrame, bucket: Column | None = None
    ) -> DataFrame:
        """Write a table, partitioned by `bucket` if given, and read it back."""
        if bucket is None:
            df.write.parquet(self.path(table))
        else:
            bucketed_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
            bucketed_df.write.partitionBy("bucket").parquet(self.path(table))
        self.manifest["tables"][table] = df.schema.jsonValue()
        return self.read(table)

    def write_routed(
        self,
        df: DataFrame,
        route: Column,
        tables: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write each row to the table named by `route`, in a single pass over `df`.

        `tables` maps each table to its columns. With `partition_by`, rows are rebalanced first to
        avoid small files and to split skewed partitions across several tasks.
        """
        columns = []
        for name in df.columns:
            target_tables = [table for table, names in tables.items() if name in names]
            if target_tables:
                columns.append(
                    F.when(F.col("table").isin(target_tables), F.col(name)).alias(name)
                )
        routed_df = df.withColumn("table", route).select("table", *columns)
        if partition_by:
            routed_df = routed_df.hint("rebalance", "table", *partition_by)
        routed_df.write.mode("append").partitionBy("table", *partition_by).parquet(
            self.folder
        )
        for table, names in tables.items():
            Location(self.spark, self.path(table)).make_folder()
            self.manifest["tables"][table] = df.select(*names).schema.jsonValue()
