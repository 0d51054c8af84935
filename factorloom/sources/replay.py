"""Replay a static table as a stream, for backfills and for testing streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.sources.filesystem import Location
from factorloom.workspace import scratch_path


class StreamReplay:
    """Releases a table's rows to `stream` in the order of an integer `arrival` column.

    The caller controls what happens between releases, such as restarting a job.
    """

    def __init__(self, source_df: DataFrame, arrival: Column) -> None:
        spark = source_df.sparkSession
        self._recorded = self._waiting = source_df
        self._arrival = arrival
        self._inbox = scratch_path(spark, "inbox")
        Location(spark, self._inbox).make_folder()
        self.stream = spark.readStream.schema(source_df.schema).parquet(self._inbox)

    def release(self, until: int) -> None:
        """Emit the rows that arrived after the last release, up to and including `until`."""
        self._waiting.filter(self._arrival <= until).write.mode("append").parquet(
            self._inbox
        )
        self._waiting = self._recorded.filter(self._arrival > until)

    def span_ends(self, count: int) -> list[int]:
        """Split the arrival range into `count` equal spans and return the distinct upper bounds."""
        bounds = self._recorded.agg(F.min(self._arrival), F.max(self._arrival)).first()
        first, last = (bound or 0 for bound in bounds)
        return sorted(
            {first + (last - first) * i // count for i in range(1, count + 1)}
        )

    def intervals(self, length: int) -> Iterator[range]:
        """Yield the non-empty tumbling windows of size `length`, in arrival order."""
        remaining_df = self._recorded
        while (
            min_arrival := remaining_df.agg(F.min(self._arrival)).first()[0]
        ) is not None:
            start = min_arrival - min_arrival % length
            yield range(start, start + length)
            remaining_df = self._recorded.filter(self._arrival >= start + length)
