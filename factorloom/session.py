"""SparkSession setup for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint in every batch to truncate lineage; let Spark delete unreferenced files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs milliseconds for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via `spark-submit` or `options`."""
    conf = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
