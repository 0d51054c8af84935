"""Dictionary-encode large or non-numeric ids as dense 32-bit indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.model import ITEM, SIDES, USER
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import add_row_numbers

MAX_INDEXES = 2**31
_ENTRY_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class IdDictionary:
    """A mapping table of `side`, `id` and `idx`, with the id count and estimated bytes per side."""

    entries: DataFrame
    sizes: Mapping[str, int]
    n_bytes: Mapping[str, int]

    @classmethod
    def of(cls, entries: DataFrame) -> IdDictionary:
        entry_bytes = F.octet_length(F.col("id").cast("string")) + _ENTRY_OVERHEAD_BYTES
        sizes = dict.fromkeys(SIDES, 0)
        n_bytes = dict.fromkeys(SIDES, 0)
        side_stats = entries.groupBy("side").agg(F.count("*"), F.sum(entry_bytes))
        for side, *stats in side_stats.collect():
            sizes[side], n_bytes[side] = stats
        return cls(entries, sizes, n_bytes)

    def encode(self, ratings: DataFrame) -> DataFrame:
        """Replace ids with `user_idx` and `item_idx`, dropping rows where either is unmatched."""
        encoded = ratings
        for side in SIDES:
            key = f"{side}_id"
            entries = self._side(side).toDF(key, f"{side}_idx")
            encoded = lookup(
                encoded,
                entries,
                [key],
                table_bytes=self.n_bytes[side],
                skewed_like=ratings,
            ).drop(key)
        return encoded

    def decode(self, df: DataFrame, side: str) -> DataFrame:
        """Replace `idx` with the original `id`."""
        return lookup(
            df, self._side(side), ["idx"], table_bytes=self.n_bytes[side]
        ).drop("idx")

    def _side(self, side: str) -> DataFrame:
        return self.entries.filter(F.col("side") == side).select("id", "idx")


def unpivot_ids(ratings: DataFrame, *columns: str | Column) -> DataFrame:
    """Unpivot `user_id` and `item_id` into `side` and `id`, producing two rows per rating."""
    stack_expr = F.expr(f"stack(2, '{USER}', user_id, '{ITEM}', item_id) AS (side, id)")
    return ratings.select(stack_expr, *columns)


def index_ids(ratings: DataFrame) -> IdDictionary:
    """Assign separate zero-based indexes to distinct users and items, in ascending id order."""
    return index_distinct_ids(unpivot_ids(ratings).dropna().distinct())


def index_distinct_ids(
    ids: DataFrame, order_by: Sequence[str] = ("id",), after: IdDictionary | None = None
) -> IdDictionary:
    """Add `idx` to distinct (side, id) rows, continuing from the last index in `after` if given."""
    numbered = IdDictionary.of(add_row_numbers(ids, ["side", *order_by], "idx"))
    existing_sizes = after.sizes if after else dict.fromkeys(SIDES, 0)
    if any(existing_sizes[side] + numbered.sizes[side] > MAX_INDEXES for side in SIDES):
        raise OverflowError("There are more ids than 32-bit indexes")
    # Items sort before users in the global row numbering.
    user_offset = existing_sizes[USER] - numbered.sizes[ITEM]
    offset = F.when(F.col("side") == USER, user_offset).otherwise(existing_sizes[ITEM])
    entries = numbered.entries.withColumn("idx", (F.col("idx") + offset).cast("int"))
    return IdDictionary(entries, numbered.sizes, numbered.n_bytes)


def index_new_ids(ratings: DataFrame, existing: IdDictionary) -> IdDictionary:
    """Index the ids missing from `existing`, ordered by the `first_batch` they appeared in."""
    ids = unpivot_ids(ratings, "batch_id").dropna(subset="id")
    first_seen = ids.groupBy("side", "id").agg(F.min("batch_id").alias("first_batch"))
    new_ids = first_seen.join(
        existing.entries.select("side", "id"), ["side", "id"], "left_anti"
    )
    return index_distinct_ids(new_ids, ["first_batch", "id"], after=existing)
