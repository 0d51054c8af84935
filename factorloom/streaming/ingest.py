"""Ingest messages and log files into typed tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.clock import to_event_date
from factorloom.jobs.loading import QUARANTINE, RATINGS, route_or_quarantine
from factorloom.model import PAIR_KEYS
from factorloom.operators.logs import parse_messages
from factorloom.operators.parsing import (
    BEHAVIOR_LOG,
    RATING_COLUMNS,
    filter_accepted,
    parse_lines,
)
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.metrics import create_small_dataframe
from factorloom.sources.store import VersionedStore, Version
from factorloom.streaming.base import StreamJob
from factorloom.streaming.redelivery import drop_redelivered_rows


class MessageLog:
    """Stores topic messages in `ratings` and `quarantine` tables, deduplicated by offset."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = VersionedStore(spark, root)

    def append(self, messages: DataFrame, label: str) -> Version:
        """Append a batch, once per label. The returned version holds only its new messages."""
        if existing_version := self.store.find(label):
            return existing_version
        messages = messages.select("msg_offset", "received_at", "msg_value")
        tables = {
            RATINGS: ["msg_offset", "received_at", *RATING_COLUMNS],
            QUARANTINE: [*messages.columns, "reason"],
        }
        with self.store.append(label) as version:
            new_messages = drop_redelivered_rows(
                messages, "msg_offset", version, list(tables)
            )
            version.write_routed(
                parse_messages(new_messages), route_or_quarantine(RATINGS), tables
            )
        return version

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Return the union of both tables; `reason` is null for accepted messages."""
        ratings, quarantine = (
            self.store.read(table, versions) for table in (RATINGS, QUARANTINE)
        )
        return ratings.unionByName(quarantine, allowMissingColumns=True)


class MessageIngest(StreamJob):
    """Parse topic messages into a ratings history and quarantine the invalid ones."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.log = MessageLog(spark, f"{self.output}/messages")

    def process(self, batch: DataFrame, label: str) -> None:
        self.log.append(batch, label)


class LatestRatings(StreamJob):
    """Upsert the latest rating per user-item pair. Duplicate or stale messages have no effect."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark, f"{self.output}/ratings", PAIR_KEYS, newest=["ts", "msg_offset"]
        )

    def process(self, batch: DataFrame, label: str) -> None:
        ratings = filter_accepted(parse_messages(batch)).select(
            *RATING_COLUMNS, "msg_offset"
        )
        self.table.upsert(ratings, label)


class HistoryLoader(StreamJob):
    """Append the log shipper's completed files to a `ratings` table partitioned by `event_day`.

    Expects a stream from `text.stream_lines`; the checkpoint tracks which files have been loaded.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.history = VersionedStore(spark, f"{self.output}/history")

    def process(self, batch: DataFrame, label: str) -> None:
        if self.history.find(label):
            return
        parsed = parse_lines(batch, BEHAVIOR_LOG).withColumn(
            "event_day", to_event_date(F.col("ts"))
        )
        tables = {
            RATINGS: [*RATING_COLUMNS, "event_day"],
            QUARANTINE: [*batch.columns, "reason"],
        }
        with self.history.publish(label) as version:
            version.write_routed(
                parsed, route_or_quarantine(RATINGS), tables, ["event_day"]
            )

    def read(self) -> DataFrame:
        """Return the ratings loaded so far, or an empty DataFrame if no file has been loaded."""
        if self.history.versions():
            return self.history.read(RATINGS)
        schema = "user_id int, item_id int, rating double, ts long, event_day date"
        return create_small_dataframe(self.spark, [], schema)
