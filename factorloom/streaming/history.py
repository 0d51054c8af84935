"""Incrementally sync the log shipper's folder as files are created, appended to and deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.loading import QUARANTINE, RATINGS, route_or_quarantine
from factorloom.operators.joins import lookup
from factorloom.operators.parsing import BEHAVIOR_LOG, RATING_COLUMNS, parse_lines
from factorloom.sources.store import VersionedStore, Version
from factorloom.sources.text import list_files, read_files
from factorloom.workspace import checkpoint

_FILES = "files"
_FILE_ID_BYTES = 32
_TABLES = {
    RATINGS: [*RATING_COLUMNS, "file_id"],
    QUARANTINE: ["file_name", "line", "reason", "file_id"],
}


class HistoryMirror:
    """Mirrors a folder's lines into `ratings` and `quarantine` tables, as of the last `refresh`.

    A refresh parses only new or modified files, and a file gets a new `file_id` each time it is
    parsed. Reads filter on a table of current ids, which hides stale rows until compaction drops
    them.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str) -> None:
        self.store = VersionedStore(spark, root)
        self.folder = folder

    def refresh(self, label: str) -> None:
        """Sync the tables with the folder's current contents, once per label."""
        if self.store.find(label):
            return
        files, n_previous = self._compare_listing()
        n_files, n_unchanged = files.selectExpr("count(*)", "count(file_id)").first()
        if n_files == n_unchanged == n_previous:
            return

        with self.store.append(label, self._merge) as version:
            file_id = F.xxhash64("file_name", F.lit(version.number))
            changed = (
                files.filter(F.isnull("file_id"))
                .drop(*_TABLES)
                .withColumn("file_id", file_id)
            )
            lines = read_files(self.folder, changed).withColumn("file_id", file_id)
            parsed = parse_lines(lines, BEHAVIOR_LOG)
            version.write_routed(parsed, route_or_quarantine(RATINGS), _TABLES)
            file_stats = changed.join(_rows_per_file(version), "file_id", "left")
            snapshot = version.write(
                _FILES, files.dropna(subset="file_id").unionByName(file_stats)
            )
            totals = snapshot.agg(
                *(F.sum(table).alias(table) for table in _TABLES)
            ).first()
            version.notes.update(n_files=n_files, rows=totals.asDict())

    def read(self, table: str = RATINGS) -> DataFrame:
        return self._current_rows(table, self.store.require_versions()).drop("file_id")

    def count(self, table: str = RATINGS) -> int:
        return self.store.latest().notes["rows"][table] or 0

    def _compare_listing(self) -> tuple[DataFrame, int | None]:
        """Return the current file listing and the previous file count, if any.

        Unchanged files keep their `file_id` and row counts; new or modified files have nulls.
        """
        listing = list_files(self.store.spark, self.folder)
        versions = self.store.versions()
        if not versions:
            null_columns = dict.fromkeys(
                ["file_id", *_TABLES], F.lit(None).cast("long")
            )
            return checkpoint(listing.withColumns(null_columns)), None
        joined_df = listing.join(versions[-1].read(_FILES), listing.columns, "left")
        return checkpoint(joined_df), versions[-1].notes["n_files"]

    def _current_rows(self, table: str, versions: Sequence[Version]) -> DataFrame:
        df = self.store.read(table, versions)
        file_ids = versions[-1].read(_FILES).select("file_id")
        id_bytes = versions[-1].notes["n_files"] * _FILE_ID_BYTES
        current_df = lookup(
            df, file_ids, ["file_id"], "left_semi", table_bytes=id_bytes
        )
        return current_df.select(*df.columns)

    def _merge(self, merged: Version, parts: Sequence[Version]) -> None:
        for table in _TABLES:
            merged.write(table, self._current_rows(table, parts).hint("rebalance"))
        merged.write(_FILES, parts[-1].read(_FILES))
        merged.notes.update(parts[-1].notes)


def _rows_per_file(version: Version) -> DataFrame:
    accepted, rejected = (
        version.read(table).select("file_id", F.lit(table).alias("table"))
        for table in _TABLES
    )
    counts = (F.count_if(F.col("table") == table).alias(table) for table in _TABLES)
    return accepted.union(rejected).groupBy("file_id").agg(*counts)
