"""Ingest raw text lines as typed ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.loading import QUARANTINE, export_for_replay, load_lines
from factorloom.model import PAIR_KEYS
from factorloom.operators import logs
from factorloom.operators.parsing import (
    LENIENT_RATINGS,
    RATING_COLUMNS,
    STRICT_RATINGS,
    filter_accepted,
    parse_lines,
)
from factorloom.sources.tables import Tables
from factorloom.sources.text import read_lines, restore_files, stream_lines
from factorloom.streaming.ingest import HistoryLoader
from factorloom.workspace import scratch_path


def parse_strict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings from `::`-delimited lines that have exactly four well-formed fields."""
    lines = Tables(spark, data_dir).read("rating_lines")
    return filter_accepted(parse_lines(lines, STRICT_RATINGS)).select(
        "line_id", *RATING_COLUMNS
    )


def parse_lenient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user, item and rating from `::`-delimited lines, ignoring padding and extra fields."""
    lines = Tables(spark, data_dir).read("rating_lines")
    return filter_accepted(parse_lines(lines, LENIENT_RATINGS)).select(
        "line_id", *PAIR_KEYS, "rating"
    )


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `::`-delimited lines in strict mode and return the quarantined lines with their reasons."""
    lines = Tables(spark, data_dir).read("rating_lines")
    return load_lines(lines, scratch_path(spark, "ratings")).read(QUARANTINE)


def load_history_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each shipped log file exactly once into a date-partitioned table, in two incremental runs."""
    lines = Tables(spark, data_dir).read("history_lines")
    landing_dir = scratch_path(spark, "shipped")
    loader = HistoryLoader(spark, scratch_path(spark, "history"))
    in_first_run = F.xxhash64("file_name") < 0
    for file_filter in (in_first_run, ~in_first_run):
        restore_files(lines.filter(file_filter), landing_dir)
        loader.catch_up(stream_lines(spark, landing_dir))
    return loader.read()


def history_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, accepted, rejected and duplicate lines in each history file."""
    return logs.counts_per_file(Tables(spark, data_dir).read("history_lines"))


def export_replay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `::`-delimited ratings as comma-separated text and count the copies of each line."""
    lines = Tables(spark, data_dir).read("rating_lines")
    exported = read_lines(
        spark, export_for_replay(lines, scratch_path(spark, "replay"))
    )
    return exported.groupBy("line").agg(F.count("*").alias("n_copies"))


def union_history_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and topic ratings into one training set, keeping duplicates."""
    tables = Tables(spark, data_dir)
    return logs.union_sources(
        tables.read("history_lines"), tables.read("topic_messages")
    )


def reconcile_topic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic and history to find messages the log shipper lost, delayed or duplicated."""
    tables = Tables(spark, data_dir)
    return logs.reconcile(tables.read("topic_messages"), tables.read("history_lines"))


def training_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training set size and whether a refit is due for each 6-second micro-batch."""
    tables = Tables(spark, data_dir)
    return logs.counts_per_batch(
        tables.read("topic_messages"), tables.read("history_lines")
    )
