"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.model import Factors
from factorloom.settings import BROADCAST_BYTES, TASK_ROWS
from factorloom.sources.tables import SCHEMAS

TINY_LIMITS = {
    BROADCAST_BYTES: "0",
    TASK_ROWS: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def slow_param(dataset: str):
    return pytest.param(dataset, marks=pytest.mark.slow)


# For model quality checks, which need enough data to be meaningful.
on_sample_tables = pytest.mark.parametrize(
    "data_dir", ["sample", slow_param("odd"), slow_param("odd-shuffled")], indirect=True
)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle output, as if every executor had been replaced."""
    java_context = spark.sparkContext._jsc
    spark.catalog.clearCache()
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def factors(spark: SparkSession, vectors: Mapping[int, Sequence[float]]) -> Factors:
    rows = [(int(key), [float(x) for x in vector]) for key, vector in vectors.items()]
    return Factors.of(frame(spark, rows, "id long, features array<double>"))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    result: DataFrame, expected: pa.Table | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. For SQL results, also check types."""
    actual = result.toArrow()
    if isinstance(expected, pd.DataFrame):
        assert actual.column_names == list(expected.columns)
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            tolerance,
            tolerance,
            err_msg=name,
        )


def assert_close(
    actual: Mapping[int, np.ndarray], expected: Mapping[int, np.ndarray]
) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert np.linalg.norm(actual[key] - vector) <= 1e-3 * np.linalg.norm(vector)
