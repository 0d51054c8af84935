"""Tests comparing exact and approximate vector search with brute-force scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from factorloom.kernels.arrays import normalize_vectors
from factorloom.kernels.cells import mask_to_probes, score_upper_bounds
from factorloom.kernels.top_n import prepare_candidates, find_top_matches
from factorloom.operators.search import best_matches, near_best_matches
from factorloom.operators.search.approximate import build_shortlists
from factorloom.operators.search.cells import match_in_cells
from factorloom.plans import recommendation
from factorloom.settings import BROADCAST_BYTES, TASK_ROWS
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    factors,
    frame,
    on_sample_tables,
    session_options,
)

SMALL_TILES = {BROADCAST_BYTES: "0", TASK_ROWS: "6400"}
EXACT_SEARCHES = {
    "broadcast-candidates": {},
    "broadcast-queries": {
        BROADCAST_BYTES: "20000",
        TASK_ROWS: "3200",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "35",
    },
    "search-cells": SMALL_TILES,
}


def assert_kernel_is_exact(queries, candidates, top_n, exclusions, decimals=None):
    ids = np.random.default_rng(0).permutation(len(candidates)) - 5
    batch = pa.record_batch(
        {
            "id": np.arange(len(queries)),
            "features": queries.tolist(),
            "top_n": np.asarray(top_n),
            "skip": pa.array(exclusions, pa.list_(pa.int64())),
        }
    )
    batches = find_top_matches(batch, prepare_candidates(ids, candidates), decimals)
    actual = [
        (row["id"], row["list_rank"], row["match_id"], row["score"])
        for matches in batches
        for row in matches.to_pylist()
    ]
    expected = []
    for i, query in enumerate(queries):
        ranked_ids, scores = brute.rank_candidates(query, ids, candidates, decimals)
        allowed = ~np.isin(ranked_ids, exclusions[i])
        entries = zip(range(1, top_n[i] + 1), ranked_ids[allowed], scores[allowed])
        expected += [(i, *entry) for entry in entries]
    assert actual == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(1, 4), st.integers(1, 6), st.sampled_from([None, 0, 3]))
def test_kernel_on_ties_zeros_and_extreme_magnitudes(data, rank, n_queries, decimals):
    numbers = st.sampled_from([0.0, 1.0, -1.0]) | st.floats(
        width=32, allow_nan=False, allow_infinity=False
    )
    size_kwargs = {"min_size": n_queries, "max_size": n_queries}
    assert_kernel_is_exact(
        data.draw(arrays(float, (n_queries, rank), elements=numbers)),
        data.draw(
            arrays(float, (data.draw(st.integers(1, 40)), rank), elements=numbers)
        ),
        data.draw(st.lists(st.integers(1, 50), **size_kwargs)),
        data.draw(st.lists(st.lists(st.integers(-8, 40), max_size=30), **size_kwargs)),
        decimals,
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 2.0])
def test_kernel_on_many_candidates_that_differ_below_single_precision(
    spread_of_lengths,
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(3000, 5)) * rng.lognormal(
        0, spread_of_lengths, (3000, 1)
    )
    candidates = (
        np.repeat(base_vectors, 10, axis=0) + rng.integers(0, 2, (30_000, 5)) * 1e-11
    )
    queries = np.vstack([rng.normal(size=(150, 5)), np.zeros((1, 5))])
    exclusions = [rng.integers(0, 30_000, rng.choice([0, 5, 20_000])) for _ in queries]
    assert_kernel_is_exact(
        queries, candidates, rng.choice([1, 10, 25], len(queries)), exclusions
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(1, 3), st.integers(1, 3), st.booleans())
def test_scores_never_exceed_cell_upper_bound(data, rank, size, normalize):
    numbers = st.sampled_from([0.0, 1.0, -1.0]) | st.floats(-1e6, 1e6, width=32)
    members, others = (
        data.draw(arrays(float, (size, rank), elements=numbers)) for _ in range(2)
    )
    members = normalize_vectors(members)[0] if normalize else members
    center = data.draw(
        st.sampled_from([members.mean(axis=0), others[0], np.zeros(rank)])
    )
    cell = {
        "centers": center[None],
        "radii": np.linalg.norm(members - center, axis=1).max(keepdims=True),
        "longest": np.linalg.norm(members, axis=1).max(keepdims=True),
    }
    unit_vectors, norms = normalize_vectors(np.vstack([members, -members, others]))
    assert (unit_vectors @ members.T <= score_upper_bounds(unit_vectors, cell))[
        norms > 0
    ].all()


def test_mask_to_probes_emits_one_probe_per_cell_group():
    mask = np.zeros((3, 40), dtype=bool)
    mask[0], mask[2, [17, 19]] = True, True
    probes = [
        [tuple(probe.values()) for probe in row]
        for row in mask_to_probes(mask).to_pylist()
    ]
    assert probes == [[(0, 0xFFFF), (1, 0xFFFF), (2, 0xFF)], [], [(1, 0b1010)]]


@pytest.fixture(scope="module")
def cloud():
    """Return 3,000 clustered vectors by ID. A third are duplicates of one vector; some are zero."""
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(12, 6))[rng.integers(0, 12, 3000)] + rng.normal(
        0, 0.4, (3000, 6)
    )
    matrix[::3] = 2 * matrix[0]
    matrix[1::100] = 0
    return dict(zip(rng.permutation(3000).tolist(), matrix))


@pytest.fixture(params=EXACT_SEARCHES)
def limits(request, monkeypatch):
    """Return the config that selects each search strategy. Using any other one fails the test."""
    for other in EXACT_SEARCHES.keys() - {request.param}:
        monkeypatch.delattr(
            f"factorloom.operators.search.exact._{other.replace('-', '_')}"
        )
    return EXACT_SEARCHES[request.param]


def test_exact_search_rounds_scores_and_excludes_self_matches(spark, cloud, limits):
    queries = dict(list(cloud.items())[:120])
    with_self = brute.top_n_matches(queries, cloud, top_n=6, decimals=0)
    expected = with_self[with_self.id != with_self.match_id].groupby("id").head(5)
    expected = expected.assign(list_rank=expected.groupby("id").cumcount() + 1)
    with session_options(spark, limits):
        query_df = factors(spark, queries).frame
        actual = best_matches(
            query_df, factors(spark, cloud), 5, exclude_self=True, decimals=0
        )
        assert_same_rows(actual, expected, tolerance=0)


@pytest.mark.parametrize("longest", [12, 1500])
def test_exact_search_with_per_query_top_n_and_exclusions(
    spark, cloud, limits, longest
):
    ids = np.array(list(cloud))
    matrix = brute.stacked(cloud, cloud)
    queries = {key: cloud[key] for key in ids[:120].tolist()}
    exclusions, expected = [], []
    for key, query in queries.items():
        ranked_ids, scores = brute.rank_candidates(query, ids, matrix)
        allowed = np.arange(len(ids)) >= (0, 0, 3, 400)[key % 4]
        exclusions += [
            (key, match_id) for match_id in [*ranked_ids[~allowed].tolist() * 2, -1]
        ]
        ranks = range(1, (longest if key % 40 == 0 else 1 + key % 7) + 1)
        expected += [
            (key, *entry) for entry in zip(ranks, ranked_ids[allowed], scores[allowed])
        ]

    with session_options(spark, limits):
        actual = best_matches(
            factors(spark, queries).frame,
            factors(spark, cloud),
            F.expr(f"if(id % 40 = 0, {longest}, 1 + id % 7)"),
            excluded=frame(spark, exclusions, "id int, match_id int"),
        )
        assert_same_rows(
            actual, pd.DataFrame(expected, columns=actual.columns), tolerance=0
        )


def validate_and_compute_recall(matches, queries, candidates, cosine=False):
    """Assert each query has 10 distinct, sorted matches with exact scores, and return recall@10."""
    matches = matches.toDF("id", "list_rank", "match_id", "score").toPandas()
    if cosine:
        queries = candidates = {
            key: x / np.linalg.norm(x) for key, x in queries.items() if x.any()
        }
    ids = np.array(list(candidates))
    matrix = brute.stacked(candidates, candidates)
    assert set(matches.id) == set(queries)
    n_hits = 0
    for key, rows in matches.sort_values("list_rank").groupby("id"):
        assert list(rows.list_rank) == list(range(1, 11)) and rows.match_id.is_unique
        assert not cosine or key not in set(rows.match_id)
        sort_keys = list(zip(-rows.score, rows.match_id))
        assert sort_keys == sorted(sort_keys)
        exact_scores = brute.stacked(candidates, rows.match_id) @ queries[key]
        np.testing.assert_allclose(rows.score, exact_scores, rtol=0, atol=1e-9)
        tenth_best = brute.rank_candidates(queries[key], ids, matrix)[1][9 + cosine]
        n_hits += (rows.score >= tenth_best - 1e-9).sum()
    return n_hits / len(matches)


@pytest.mark.parametrize("limits", [{}, SMALL_TILES], ids=["broadcast", "cells"])
@pytest.mark.parametrize("recall", [0.6, 0.95])
def test_approximate_search_meets_target_recall(spark, cloud, limits, recall):
    table = factors(spark, cloud)
    with session_options(spark, limits):
        assert (
            validate_and_compute_recall(
                near_best_matches(table, table, 10, recall), cloud, cloud
            )
            > recall - 0.03
        )


def test_scored_pair_fraction_decreases_with_table_size_without_losing_recall(spark):
    scored_fractions = []
    for size in (2_000, 40_000):
        matrix = normalize_vectors(np.random.default_rng(3).normal(size=(size, 6)))[0]
        table = factors(spark, dict(enumerate(matrix)))
        query_df, candidate_df = build_shortlists(table, table, 10, recall=0.9)
        query_counts, candidate_counts = (
            df.select(F.inline("visits")).groupBy("district", "cells").count()
            for df in (query_df, candidate_df)
        )
        joined_df = (
            query_counts.toDF("district", "home", "n")
            .join(candidate_counts, "district")
            .where("home & cells > 0")
        )
        scored_fractions.append(
            joined_df.selectExpr("sum(n * count)").first()[0] / size**2
        )

        matches = (
            match_in_cells(query_df, candidate_df, 6).where("id < 1000").toPandas()
        )
        tenth_best = np.sort(matrix[:1000] @ matrix.T)[:, -10]
        assert (
            len(matches) == 10_000
            and (matches.score >= tenth_best[matches.id] - 1e-9).mean() > 0.87
        )
    assert scored_fractions[1] < scored_fractions[0] / 3 < 0.02


def test_zero_vector_queries_get_full_top_n_from_small_shortlist(spark, cloud):
    queries = dict.fromkeys(range(50), np.zeros(6))
    query_df, candidate_df = build_shortlists(
        factors(spark, queries), factors(spark, cloud), 10, recall=0.9
    )
    assert candidate_df.where("size(visits) > 0").count() <= 20
    assert (
        validate_and_compute_recall(
            match_in_cells(query_df, candidate_df, 6).drop("top_n"), queries, cloud
        )
        == 1
    )


@on_sample_tables
def test_approx_top_items_recall(spark, data_dir):
    users, items = (
        brute.load_saved_vectors(data_dir, side) for side in ("user", "item")
    )
    assert (
        validate_and_compute_recall(
            recommendation.approx_top_items(spark, data_dir), users, items
        )
        > 0.94
    )


@on_sample_tables
def test_approx_similar_users_recall(spark, data_dir):
    users = brute.load_saved_vectors(data_dir, "user")
    matches = recommendation.approx_similar_users(spark, data_dir)
    assert validate_and_compute_recall(matches, users, users, cosine=True) > 0.87


def test_unknown_user_is_logged_and_gets_no_recommendations(spark, odd_dir, caplog):
    known_df = recommendation.top_items_one_user(spark, odd_dir, user_id=5, top_n=1000)
    unknown_df = recommendation.top_items_one_user(spark, odd_dir, user_id=999)
    assert known_df.count() == len(brute.load_saved_vectors(odd_dir, "item"))
    assert unknown_df.isEmpty() and unknown_df.dtypes == known_df.dtypes
    assert "user 999" in caplog.text
