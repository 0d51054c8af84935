"""Split documents into contiguous, size-balanced shards using prefix sums of their byte sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import select_texts_with_id
from factorloom.llm.prefix_sums import with_prefix_sums
from factorloom.operators.joins import lookup
from factorloom.workspace import checkpoint

_ROW_BYTES = 96
_DOCUMENT_COLUMNS = ["doc_id", "size", "text_crc32"]


def assign_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Return `size`, `text_crc32`, `shard` and a dense per-shard `slot` for each (doc_id, text).

    Documents are ordered by id, except that duplicate texts follow their first occurrence. Shard
    boundaries are evenly spaced in bytes, so a shard's size differs from the mean by at most the
    size of the largest document. Duplicates stay in one shard unless their combined size exceeds
    that of the largest document.

    `size` is the text's length in UTF-8 bytes plus one separator. Null text is treated as empty.
    Duplicate rows count once, distinct texts that share an id each get a slot, and rows with a null
    id are dropped. Small inputs can leave shards empty. Only ids, sizes and digests are shuffled.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    metadata = checkpoint(_with_size_and_hashes(documents).drop("text").distinct())
    sort_keys = ["first_id", "size", "text_crc32", "doc_id"]
    with_offsets, total_bytes = with_prefix_sums(
        _assign_shard_units(metadata), sort_keys, "weight"
    )
    doubled_midpoint = "(2 * CAST(offset AS DECIMAL(20)) + unit_size)"
    sharded = with_offsets.withColumn(
        "shard",
        F.expr(f"INT({doubled_midpoint} * {n_shards} DIV {2 * max(total_bytes, 1)})"),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("start"))
    slot = (F.col("position") - F.col("start")).alias("slot")
    return lookup(
        sharded, shard_starts, ["shard"], table_bytes=n_shards * _ROW_BYTES
    ).select(*_DOCUMENT_COLUMNS, "shard", slot)


def write_shards(documents: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write (doc_id, text, slot) as Parquet, partitioned by `shard`, to a new `output_dir`.

    Large shards are written by multiple tasks. Reading a shard's files in name order yields its
    rows in slot order.
    """
    (
        _with_size_and_hashes(documents)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.max("text").alias("text"))
        .join(assign_shards(documents, n_shards), _DOCUMENT_COLUMNS)
        .select("doc_id", "text", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _with_size_and_hashes(documents: DataFrame) -> DataFrame:
    content = F.coalesce("text", F.lit("")).cast("binary")
    return select_texts_with_id(documents).withColumns(
        {
            "size": F.octet_length(content).cast("long") + 1,
            "text_crc32": F.crc32(content),
            "digest": F.xxhash64(content),
        }
    )


def _assign_shard_units(metadata: DataFrame) -> DataFrame:
    """Assign documents to units that never span shards: a small duplicate group or one document.

    A unit's full weight is assigned to its last row, so all of its rows get the same offset.
    """
    content_keys = ["digest", "text_crc32", "size"]
    duplicates = checkpoint(
        metadata.groupBy(*content_keys)
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.sum("size").alias("group_size"),
        )
        .filter(F.col("first_id") < F.col("last_id"))
    )
    is_small_group = F.col("group_size") <= (
        metadata.agg(F.max("size")).first()[0] or 0
    )
    unit_size = F.when(is_small_group, F.col("group_size")).otherwise(F.col("size"))
    is_non_final_row = is_small_group & (F.col("doc_id") < F.col("last_id"))
    return lookup(
        metadata,
        duplicates,
        content_keys,
        "left",
        table_bytes=duplicates.count() * _ROW_BYTES,
    ).select(
        *_DOCUMENT_COLUMNS,
        F.coalesce("first_id", "doc_id").alias("first_id"),
        unit_size.alias("unit_size"),
        F.when(is_non_final_row, 0).otherwise(unit_size).alias("weight"),
    )
