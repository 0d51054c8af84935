"""Time arithmetic in epoch seconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The last second of the year 2099. Later values are usually milliseconds sent as seconds.
MAX_EPOCH_SECONDS = 4_102_444_799


def is_valid_timestamp(seconds: Column) -> Column:
    """Check whether a producer timestamp is within the valid range of epoch seconds."""
    return seconds.between(1, MAX_EPOCH_SECONDS)


def floor_to_interval(seconds: Column, interval: int) -> Column:
    """Round `seconds` down to a multiple of `interval`."""
    return seconds - F.pmod(seconds, F.lit(interval))


def to_event_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if the timestamp is invalid."""
    return F.when(
        is_valid_timestamp(seconds),
        F.date_from_unix_date(F.floor(seconds / DAY).cast("int")),
    )
