"""Read the message topic as a stream of `msg_offset`, `received_at` and `msg_value`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.sources.tables import SCHEMAS

# Kafka offsets are only unique per partition, so the high bits of `msg_offset` hold the partition.
OFFSET_BITS = 52


def stream_kafka_messages(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic. Spark's Kafka connector must be on the classpath."""
    options |= {"kafka.bootstrap.servers": brokers, "subscribe": topic}
    options["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return from_kafka_records(spark.readStream.load(format="kafka", **options))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, dropping the record key."""
    partition_id = F.col("partition").cast("long")
    limit_error = F.raise_error(
        f"A topic may have at most {2 ** (64 - OFFSET_BITS)} partitions"
    )
    partition = F.when(partition_id < 2 ** (64 - OFFSET_BITS), partition_id).otherwise(
        limit_error
    )
    return records.select(
        (F.shiftleft(partition, OFFSET_BITS) + F.col("offset")).alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("msg_value"),
    )


def stream_archived_messages(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Stream messages from a folder where the topic is archived as Parquet files."""
    return (
        spark.readStream.schema(SCHEMAS["topic_messages"])
        .options(**options)
        .parquet(folder)
    )
