"""Per-run counts and error metrics, stored as a table for comparison across runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.sources.table_set import TableSet

log = logging.getLogger(__name__)

METRICS = "metrics"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def write_metrics(
    tables: TableSet, metrics: Mapping[str, float | None], run: str
) -> None:
    """Log `metrics` and write them to a table with `run`, `metric` and `value` columns."""
    log.info("%s: %s", run, dict(metrics))
    rows = [
        {"run": run, "metric": name, "value": value} for name, value in metrics.items()
    ]
    schema = "run string, metric string, value double"
    tables.write(METRICS, create_small_dataframe(tables.spark, rows, schema))


def read_metrics(tables: TableSet) -> dict[str, float | None]:
    return dict(tables.read(METRICS).select("metric", "value").collect())
