"""Deduplicate records that a stream delivers more than once.

Records can arrive in any order, so no watermark could safely evict keys from a state store. Batches
are deduplicated against the job's existing output instead. Keys mostly increase over time, so a
batch is compared only with recent versions that reach its key range, and usually with none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.sources.store import Version
from factorloom.sources.topic import OFFSET_BITS

_KEY_HIGH_WATERMARKS = "highest_keys_so_far"


def drop_redelivered_rows(
    batch: DataFrame, key: str, version: Version, tables: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose integer `key` is not in any earlier version of `tables`.

    The caller must write every returned row to one of those tables in `version`. High watermarks
    are tracked per topic partition (the key's top 12 bits), since partitions advance independently.
    """
    partition = F.expr(f"string(shiftright({key}, {OFFSET_BITS})) AS lane")
    ranges = (
        batch.groupBy(partition)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .collect()
    )
    newest_first = version.store.versions()[::-1]
    high_watermarks = (
        dict(newest_first[0].notes[_KEY_HIGH_WATERMARKS]) if newest_first else {}
    )
    for r in ranges:
        high_watermarks[r.lane] = max(r.high, high_watermarks.get(r.lane, r.high))
    version.notes[_KEY_HIGH_WATERMARKS] = high_watermarks

    def may_overlap_batch(prior_version: Version) -> bool:
        prior_watermarks = prior_version.notes[_KEY_HIGH_WATERMARKS]
        return any(
            r.lane in prior_watermarks and prior_watermarks[r.lane] >= r.low
            for r in ranges
        )

    overlapping = list(takewhile(may_overlap_batch, newest_first))
    if not overlapping:
        return batch.distinct()
    key_dfs = (version.store.read(table, overlapping).select(key) for table in tables)
    in_range = F.col(key).between(
        min(r.low for r in ranges), max(r.high for r in ranges)
    )
    existing_keys = reduce(DataFrame.union, key_dfs).filter(in_range)
    return batch.distinct().join(existing_keys, key, "left_anti").select(*batch.columns)
