"""Check that each query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import pytest

from factorloom.plans import (
    all_queries,
    evaluation_sql,
    ingest_sql,
    preparation_sql,
    recommendation_sql,
    solving_sql,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
MODULES = (
    ingest_sql,
    preparation_sql,
    evaluation_sql,
    recommendation_sql,
    solving_sql,
    streams_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql(empty_dir, STATEMENTS[name])
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"tune_rank_and_penalty": 6, "refit_and_promote": 1}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
