"""Shared trigger, checkpoint and batch labeling logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorloom.settings import BATCH_SECONDS
from factorloom.sources.replay import StreamReplay

REPLAY_DELIVERIES = 2
# Versions of a replaced table that a running stream retains, as readers may still be using them.
RETAINED_VERSIONS = 10

_POLL_SECONDS = 0.05


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `output`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output.rstrip("/")

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch. After a failure, Spark retries with the same rows and label."""

    def start(
        self, stream: DataFrame, every: float | None = BATCH_SECONDS
    ) -> StreamingQuery:
        """Start the query with a trigger interval of `every` seconds, or `availableNow` if None."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.output}/_checkpoint"
        )
        writer = writer.foreachBatch(
            lambda df, batch_id: self.process(df, f"batch-{batch_id}")
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every} seconds").start()

    def run(
        self,
        stream: DataFrame,
        every: float = BATCH_SECONDS,
        seconds: float | None = None,
    ) -> None:
        """Run the query indefinitely, or stop after `seconds` once the active batch finishes."""
        query = self.start(stream, every)
        try:
            query.awaitTermination(seconds)
            last_ts = _last_progress_timestamp(query)
            while (
                query.status["isTriggerActive"]
                and _last_progress_timestamp(query) == last_ts
            ):
                query.awaitTermination(_POLL_SECONDS)
        finally:
            query.stop()

    def catch_up(self, stream: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(stream, every=None).awaitTermination()

    def replay(
        self, source_df: DataFrame, arrival: Column, count: int = REPLAY_DELIVERIES
    ) -> None:
        """Replay a static table through the job in `count` chunks, stopping after each."""
        replay = StreamReplay(source_df, arrival)
        for until in replay.span_ends(count):
            replay.release(until)
            self.catch_up(replay.stream)


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return None if progress is None else progress.timestamp
