"""Parse and reconcile the two behavior log sources: log shipper files (history) and the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.clock import floor_to_interval
from factorloom.functions.fields import trim_padding
from factorloom.model import PAIR_KEYS
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import running_totals
from factorloom.operators.parsing import BEHAVIOR_LOG, filter_accepted, parse_lines
from factorloom.settings import BATCH_SECONDS


def parse_messages(messages: DataFrame) -> DataFrame:
    return parse_lines(messages, BEHAVIOR_LOG, text="msg_value")


def parse_behavior_ratings(history: DataFrame) -> DataFrame:
    """Parse the history and return the accepted lines with their typed fields."""
    return filter_accepted(parse_lines(history, BEHAVIOR_LOG))


def counts_per_file(history: DataFrame) -> DataFrame:
    """Count the total, accepted, rejected and duplicate lines in each file."""
    line_counts = history.groupBy("file_name", "line").agg(F.count("*").alias("copies"))
    accepted_count = F.when(F.isnull("reason"), F.col("copies")).otherwise(0)
    return (
        parse_lines(line_counts, BEHAVIOR_LOG)
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("n_lines"),
            F.sum(accepted_count).alias("n_accepted"),
            F.sum(F.col("copies") - accepted_count).alias("n_rejected"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
        )
    )


def union_sources(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Union accepted lines and messages with `origin` and `record_id`, keeping duplicate ratings."""

    def to_records(parsed: DataFrame, origin: str, id_col: str) -> DataFrame:
        return filter_accepted(parsed).select(
            F.lit(origin).alias("origin"),
            F.col(id_col).alias("record_id"),
            *PAIR_KEYS,
            "rating",
        )

    history_records = to_records(
        parse_lines(history, BEHAVIOR_LOG), "history", "line_id"
    )
    topic_records = to_records(
        parse_messages(messages), "topic", "msg_offset"
    ).distinct()
    return history_records.unionByName(topic_records)


def reconcile(messages: DataFrame, history: DataFrame) -> DataFrame:
    """For each message, count its text in the topic and the history, and compute shipping lag."""
    deliveries = messages.select(
        "msg_offset", "received_at", trim_padding(F.col("msg_value")).alias("text")
    ).filter(F.col("text") != "")
    deduplicated = deliveries.distinct()
    history_lines = history.select(
        "shipped_at", trim_padding(F.col("line")).alias("text")
    )
    text_stats = (
        deduplicated.unionByName(history_lines, allowMissingColumns=True)
        .groupBy("text")
        .agg(
            F.count("msg_offset").alias("n_topic"),
            F.count("shipped_at").alias("n_history"),
            F.min("shipped_at").alias("first_shipped"),
        )
        .filter(F.col("n_topic") > 0)
    )
    lag = F.unix_micros("first_shipped") - F.unix_micros("received_at")
    return lookup(deduplicated, text_stats, ["text"], skewed_like=deliveries).select(
        "msg_offset", "n_topic", "n_history", lag.alias("lag_micros")
    )


def batch_start(timestamp_col: str, batch_seconds: int = BATCH_SECONDS) -> Column:
    """Floor a timestamp column to the start of its batch interval, in epoch seconds."""
    return floor_to_interval(F.unix_seconds(timestamp_col), batch_seconds).alias(
        "batch_start"
    )


def counts_per_batch(
    messages: DataFrame, history: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the history size at the end of each message batch, with and without that batch."""
    is_accepted = F.isnull("reason")
    message_counts = (
        parse_messages(messages)
        .select("msg_offset", batch_start("received_at", batch_seconds), "reason")
        .distinct()
        .groupBy("batch_start")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_accepted).alias("n_accepted"),
        )
    )
    history_counts = (
        parse_lines(history, BEHAVIOR_LOG)
        .groupBy(batch_start("shipped_at", batch_seconds))
        .agg(
            F.count("*").alias("n_history_lines"),
            F.count_if(is_accepted).alias("n_history"),
        )
    )
    timeline = message_counts.join(history_counts, "batch_start", "full").fillna(0)
    aggregates = {"n_history_lines": F.sum, "n_history": F.sum}
    return (
        running_totals(timeline, "batch_start", aggregates)
        .filter(F.col("n_messages") > 0)
        .withColumn("n_train", F.col("n_history") + F.col("n_accepted"))
        .withColumn("refit_due", F.col("n_accepted") > 0)
        .drop("n_history")
    )
