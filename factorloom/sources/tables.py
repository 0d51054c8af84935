"""Read the shop's input tables, stored as `<name>.parquet` files or folders under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.model import ITEM, USER, FactorModel, Factors
from factorloom.operators.validation import filter_usable

# Timestamps are stored in UTC without a time zone. Declaring them as `timestamp` reads them as the
# correct instant regardless of the session time zone.
SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, ts long, batch_id long",
    "rating_lines": "line_id long, file_name string, line string",
    "history_lines": "line_id long, file_name string, shipped_at timestamp, line string",
    "topic_messages": "msg_offset long, received_at timestamp, msg_value string",
    "user_factors": "user_id long, features array<float>",
    "item_factors": "item_id long, features array<float>",
    "user_requests": (
        "request_id long, requested_at timestamp, user_id long, top_n int, candidates array<long>"
    ),
    "item_requests": "request_id long, requested_at timestamp, item_id long, top_n int",
}


class Tables:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def usable_ratings(self) -> DataFrame:
        return filter_usable(self.read("ratings"))

    def saved_factors(self, side: str) -> Factors:
        return Factors.of(self._vectors(side))

    def saved_model(self) -> FactorModel:
        return FactorModel.of(self._vectors(USER), self._vectors(ITEM))

    def _vectors(self, side: str) -> DataFrame:
        return self.read(f"{side}_factors").withColumnRenamed(f"{side}_id", "id")
