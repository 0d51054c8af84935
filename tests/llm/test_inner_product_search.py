"""Tests for pruned inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm import inner_product_search
from factorloom.llm.corpus import SCHEMAS
from factorloom.llm.inner_product_search import top_inner_products
from factorloom.llm.kernels import pruned_products
from factorloom.llm.queries import embedding_neighbors
from factorloom.llm.queries_sql import EMBEDDING_NEIGHBORS
from tests.llm.texts import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, frame, rows_of


def table(spark, rows, element_type="long"):
    return with_conflicting_columns(
        frame(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        )
        matches += [
            (query_id, i + 1, match_id, -neg_score)
            for i, (neg_score, match_id) in enumerate(scored[:k])
        ]
    return sorted(matches)


@pytest.fixture(scope="module")
def cloud():
    """Return vectors with widely varying norms. A third are duplicates; some are zero or negative."""
    rng = np.random.default_rng(0)
    matrix = (rng.normal(1, 1, (900, 8)) * rng.lognormal(1, 1, (900, 1))).astype(int)
    matrix[::3], matrix[10::100], matrix[20::100] = 3 * matrix[1], 0, -9
    return list(enumerate(matrix.tolist()))


@pytest.mark.parametrize(
    ("block_rows", "skip_own"), [(None, True), (60, True), (60, False)]
)
def test_top_k_is_exact_for_any_block_size(spark, cloud, block_rows, skip_own):
    queries = table(spark, cloud[::10])
    candidates = table(spark, cloud)
    matches = top_inner_products(queries, candidates, 7, skip_own, block_rows)
    assert rows_of(matches) == brute_force_top_k(cloud[::10], cloud, 7, skip_own)


def test_k_larger_than_block_or_table(spark, cloud):
    matches = top_inner_products(
        table(spark, cloud[:3]), table(spark, cloud[:30]), 50, block_rows=8
    )
    assert rows_of(matches) == brute_force_top_k(cloud[:3], cloud[:30], 50)


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [(i, [2**30, i % 7]) for i in range(600)]
    matches = top_inner_products(table(spark, rows[:3]), table(spark, rows), 4)
    assert rows_of(matches) == brute_force_top_k(rows[:3], rows, 4)
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(table(spark, [(1, [2**40])]), table(spark, rows), 4)


def test_edge_case_inputs(spark):
    valid_rows = [(1, [1.5, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    df = table(
        spark, [*valid_rows, *valid_rows, (1, [9.0, 9.0]), *invalid_rows], "double"
    )
    assert rows_of(top_inner_products(df, df, 2)) == brute_force_top_k(
        valid_rows, valid_rows, 2
    )
    assert top_inner_products(df, table(spark, []), 2).isEmpty()
    assert top_inner_products(table(spark, []), df, 2).isEmpty()


def test_bounds_prune_most_inner_products(monkeypatch):
    rng, product_counts = np.random.default_rng(0), []
    matrix = rng.normal(size=(20_000, 32)) * 0.8 ** np.arange(32)
    block = pa.table(
        {
            "id": np.arange(20_000),
            "vector": matrix.tolist(),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    original_fn = pruned_products._exact_products
    monkeypatch.setattr(
        pruned_products,
        "_exact_products",
        lambda *args: product_counts.append(len(args[1])) or original_fn(*args),
    )
    queries = block[:50].append_column("floor", [[-np.inf] * 50])
    pruned_products.search_block(5, True, queries, block)
    assert sum(product_counts) < 0.03 * 50 * 20_000


def test_low_norm_blocks_are_replicated_only_to_tiles_that_need_them(
    spark, monkeypatch
):
    candidates = [(i, [1000 - i, 1]) for i in range(400)]
    queries = [(-i, [i, 0]) for i in range(1, 100)] + [(-100, [-1, 0])]
    original_fn = inner_product_search._copies_for
    replicas = []
    monkeypatch.setattr(
        inner_product_search,
        "_copies_for",
        lambda *args: replicas.append(original_fn(*args)) or replicas[0],
    )
    matches = top_inner_products(
        table(spark, queries), table(spark, candidates), 3, block_rows=20
    )
    assert rows_of(matches) == brute_force_top_k(queries, candidates, 3)
    assert rows_of(replicas[0].groupBy("tile").count()) == list(
        enumerate([400, 20, 20, 20, 20])
    )


def test_query_rounds_down_and_skips_invalid_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [0.999, 1.0]),
        (2, [math.nan, 1.0]),
        (20, [math.inf, 0.0]),
    ]
    frame(spark, rows, SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows_of(embedding_neighbors(spark, str(tmp_path))) == [
        (0, 1, 1, 32 * 63 - 64)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, EMBEDDING_NEIGHBORS)
    assert_same_rows(embedding_neighbors(spark, sample_dir), expected)
