"""Corpus table schemas, and document filters that avoid shuffling the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.settings import max_broadcast_bytes
from factorloom.workspace import checkpoint

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_ID_BYTES = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from the `<name>.parquet` file or directory under `folder`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(folder).rstrip('/')}/{name}.parquet"
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Return (doc_id, text) for rows with a non-null id."""
    return documents.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )


def exclude_documents(
    documents: DataFrame, excluded: DataFrame, key: Column | None = None
) -> DataFrame:
    """Drop rows whose join `key` (`doc_id` by default) matches a `doc_id` in `excluded`."""
    ids = _materialize_ids(excluded)
    key = documents["doc_id"] if key is None else key
    return documents.join(ids, key == ids["doc_id"], "left_anti")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping a row whose `text` sorts last.

    Only rows with duplicate ids are shuffled, and each task emits one of them per id.
    """
    counts = documents.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = _materialize_ids(counts.filter(F.col("count") > 1))
    if duplicate_ids.isEmpty():
        return documents
    unique, duplicates = (
        documents.join(
            duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], how
        )
        for how in ("left_anti", "left_semi")
    )
    deduped = duplicates.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique.union(checkpoint(deduped.select("row.*")))


def _materialize_ids(df: DataFrame) -> DataFrame:
    """Checkpoint the `doc_id` column, adding a broadcast hint if it fits the broadcast limit."""
    ids = checkpoint(df.select(F.col("doc_id").alias("doc_id")))
    return (
        F.broadcast(ids)
        if ids.count() * _ID_BYTES <= max_broadcast_bytes(ids.sparkSession)
        else ids
    )
