"""Build, store and extend the dictionaries that map ids to dense indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.fields import parse_decimal, is_finite, trim_padding
from factorloom.model import FactorModel
from factorloom.operators.id_index import (
    IdDictionary,
    index_distinct_ids,
    index_ids,
    index_new_ids,
)
from factorloom.operators.parsing import BEHAVIOR_LOG
from factorloom.sources.store import VersionedStore, Version

DICTIONARY = "dictionary"
ENCODED = "encoded"


def encode_ratings(ratings: DataFrame, output: str) -> Version:
    """Publish the user and item id mappings as `dictionary` and indexed ratings as `encoded`."""
    dictionary = index_ids(ratings)
    with VersionedStore(ratings.sparkSession, output).publish("index") as version:
        version.write(DICTIONARY, dictionary.entries)
        version.write(ENCODED, dictionary.encode(ratings))
    return version


def parse_string_id_ratings(lines: DataFrame) -> DataFrame:
    """Parse comma-delimited lines, keeping rows with non-empty string ids and a finite rating."""
    user, item, rating = (F.get("fields", i) for i in range(3))
    record = F.struct(
        trim_padding(user).alias("user_id"),
        trim_padding(item).alias("item_id"),
        parse_decimal(rating).alias("rating"),
    )
    # As in `parse_lines`, the generator blocks filter pushdown, which would split each line again.
    return (
        lines.withColumn("fields", BEHAVIOR_LOG.fields(F.col("line")))
        .select("line_id", F.inline(F.array(record)))
        .filter(
            (F.col("user_id") != "")
            & (F.col("item_id") != "")
            & is_finite(F.col("rating"))
        )
    )


class StoredDictionary:
    """An append-only id dictionary in which assigned indexes never change."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = VersionedStore(spark, root)

    def start_from(self, model: FactorModel) -> None:
        """Initialize the dictionary from a model's ids. No-op if it is already initialized."""
        if not self.store.versions():
            entries = index_distinct_ids(model.stacked().select("side", "id")).entries
            self._append(
                entries.withColumn("first_batch", F.lit(None).cast("long")), "start"
            )

    def extend(self, ratings: DataFrame) -> int:
        """Append new ids from `ratings` and return the number added."""
        new_ids = index_new_ids(ratings, IdDictionary.of(self.read()))
        n_new = sum(new_ids.sizes.values())
        if n_new:
            self._append(new_ids.entries, "extension")
        return n_new

    def read(self) -> DataFrame:
        return self.store.read(DICTIONARY)

    def _append(self, entries: DataFrame, label: str) -> None:
        with self.store.publish(label) as version:
            version.write(
                DICTIONARY, entries.select("side", "id", "idx", "first_batch")
            )
