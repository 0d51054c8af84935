"""Predefined queries over a directory of the shop's tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Intermediate output is
written to a new directory under `spark.checkpoint.dir`. Where a query can be expressed in SQL, the
matching `*_sql` module provides a DuckDB reference implementation, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.plans import (
    evaluation,
    ingest,
    preparation,
    recommendation,
    solving,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        ingest,
        preparation,
        evaluation,
        recommendation,
        solving,
        training,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
