"""Running totals per day or hour.

No watermark is used: producer clocks can be skewed, partitions can lag arbitrarily, and late data
must always be counted. The tables still stay small because only plausible timestamps are
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    to_event_date,
    floor_to_interval,
    is_valid_timestamp,
)
from factorloom.jobs.loading import RATINGS
from factorloom.operators.evaluation import squared_error
from factorloom.operators.scoring import predict
from factorloom.operators.validation import filter_usable
from factorloom.sources.models import ModelStore
from factorloom.sources.store import VersionedStore
from factorloom.streaming.base import RETAINED_VERSIONS, StreamJob
from factorloom.streaming.ingest import MessageLog

LATE_AFTER_SECONDS = HOUR


class RunningTotals:
    """A stored table of sums per key, updated exactly once per batch."""

    def __init__(self, spark: SparkSession, root: str, *keys: str) -> None:
        self.store = VersionedStore(spark, root)
        self.keys = keys

    def add(self, sums: DataFrame, label: str) -> None:
        if self.store.find(label):
            return
        if self.store.versions():
            agg_exprs = [
                F.sum(name).alias(name)
                for name in sums.columns
                if name not in self.keys
            ]
            sums = sums.unionByName(self.read()).groupBy(*self.keys).agg(*agg_exprs)
        with self.store.publish(label) as version:
            version.write("totals", sums)
        self.store.retire_own(RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        return self.store.latest().read("totals")


class DailyCounts(StreamJob):
    """Count the topic's ratings per `event_day`, and those that arrived over an hour late."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.log = MessageLog(spark, f"{self.output}/messages")
        self.counts = RunningTotals(spark, f"{self.output}/counts", "event_day")

    def process(self, batch: DataFrame, label: str) -> None:
        ts = F.col("ts")
        is_late = (
            F.unix_micros("received_at") > (ts + LATE_AFTER_SECONDS) * MICROS_PER_SECOND
        )
        daily_totals = (
            self.log.append(batch, label)
            .read(RATINGS)
            .filter(is_valid_timestamp(ts))
            .groupBy(to_event_date(ts).alias("event_day"))
            .agg(
                F.count("*").alias("n_ratings"),
                F.sum("rating").alias("rating_sum"),
                F.count_if(is_late).alias("n_late"),
            )
        )
        self.counts.add(daily_totals, label)


class ErrorMonitor(StreamJob):
    """Track the current model's error and cold starts per hour, to show when a refit is due."""

    def __init__(
        self, spark: SparkSession, output: str, model_store: ModelStore
    ) -> None:
        super().__init__(spark, output)
        self.models = model_store
        self.sums = RunningTotals(spark, f"{self.output}/errors", "hour_start")

    def process(self, batch: DataFrame, label: str) -> None:
        ts = F.col("ts")
        hourly_totals = (
            predict(
                filter_usable(batch).filter(is_valid_timestamp(ts)), self.models.load()
            )
            .groupBy(floor_to_interval(ts, HOUR).alias("hour_start"))
            .agg(
                F.count("prediction").alias("n_scored"),
                F.count_if(F.isnull("prediction")).alias("n_cold"),
                F.sum(squared_error()).alias("sq_error"),
            )
        )
        self.sums.add(hourly_totals, label)

    def read(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("sq_error", "n_scored"))
        return self.sums.read().withColumn("rmse", rmse).drop("sq_error")


class TopicHealth(StreamJob):
    """Count messages by arrival hour and `status` to detect faulty producers.

    Each message is counted exactly once, even if it is read late or redelivered.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.log = MessageLog(spark, f"{self.output}/messages")
        self.counts = RunningTotals(
            spark, f"{self.output}/health", "hour_start", "status"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        hourly_totals = (
            self.log.read([self.log.append(batch, label)])
            .groupBy(
                floor_to_interval(F.unix_seconds("received_at"), HOUR).alias(
                    "hour_start"
                ),
                F.coalesce("reason", F.lit("ok")).alias("status"),
            )
            .agg(F.count("*").alias("n_messages"))
        )
        self.counts.add(hourly_totals, label)
