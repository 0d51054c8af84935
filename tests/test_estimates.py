"""Test that sketches, random splits and clustering stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from factorloom.model import FactorModel
from factorloom.operators.profiling import most_frequent_ids
from factorloom.operators.segments import segment_users
from factorloom.plans import evaluation, preparation, recommendation
from factorloom.plans.shared_sql import SCORED, USABLE_RATINGS
from tests import brute_force as brute
from tests.support import assert_same_rows, factors, on_sample_tables, rows_of, run_sql


def test_error_quantiles(spark, data_dir):
    errors = run_sql(
        data_dir, f"SELECT batch_id, abs(error) AS error FROM {SCORED}"
    ).to_pandas()
    batches = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert (
        dict(batch[:2] for batch in batches) == errors.batch_id.value_counts().to_dict()
    )
    for batch in batches:
        sorted_errors = np.sort(errors.error[errors.batch_id == batch.batch_id])
        for quantile, estimate in (
            (0.5, batch.p50),
            (0.9, batch.p90),
            (0.99, batch.p99),
        ):
            ranks = np.flatnonzero(np.abs(sorted_errors - estimate) < 1e-12) + 1
            assert (
                np.abs(ranks - quantile * batch.n_rows).min()
                <= 0.002 * batch.n_rows + 1
            )


def test_matrix_growth(spark, data_dir):
    ratings = brute.usable_ratings(data_dir)
    batches = preparation.approx_matrix_growth(spark, data_dir).collect()
    assert sorted(batch.batch_id for batch in batches) == sorted(
        ratings.batch_id.unique()
    )
    for batch in batches:
        pairs = ratings[ratings.batch_id <= batch.batch_id][["user_id", "item_id"]]
        exact_counts = (
            pairs.user_id.nunique(),
            pairs.item_id.nunique(),
            len(pairs.drop_duplicates()),
        )
        assert batch.n_rows == len(pairs)
        assert batch[2:] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_heavy_hitters(spark, data_dir):
    ratings = brute.usable_ratings(data_dir)
    expected = []
    for side in ("item", "user"):
        counts = ratings[f"{side}_id"].value_counts().items()
        top_counts = sorted(counts, key=lambda entry: (-entry[1], entry[0]))[:20]
        expected += [
            (side, i + 1, *entry, len(ratings)) for i, entry in enumerate(top_counts)
        ]
    assert rows_of(preparation.approx_heavy_ids(spark, data_dir)) == expected


def test_most_frequent_ids_returns_full_top_n_with_single_hot_key(spark):
    ratings = spark.range(1, 300_001, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "id AS item_id"
    )
    rows = most_frequent_ids(ratings, 20).orderBy("est_rows", ascending=False).collect()
    assert len({(row.side, row.id) for row in rows}) == 40
    assert (rows[0].side, rows[0].id, rows[0].est_rows) == ("user", 0, 100_000)
    assert {row.est_rows for row in rows[1:]} == {1}


def test_random_split(spark, data_dir):
    split = preparation.random_split(spark, data_dir)
    assert_same_rows(
        split.drop("split_name"), run_sql(data_dir, f"FROM {USABLE_RATINGS}")
    )
    rows = split.toPandas()
    assert set(rows.split_name) == {"train", "test"}
    for subset in [rows, *(batch for _, batch in rows.groupby("batch_id"))]:
        n_train = (subset.split_name == "train").sum()
        assert abs(n_train - 0.8 * len(subset)) <= 1 + 2 * np.sqrt(len(subset))


def test_random_split_is_determined_by_seed(spark, odd_dir):
    splits = (preparation.random_split(spark, odd_dir, seed) for seed in (1, 1, 9))
    baseline_rows, same_seed_rows, other_seed_rows = map(rows_of, splits)
    assert baseline_rows == same_seed_rows != other_seed_rows


def converged_k_means_cost(points, n_clusters, seed):
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(unique_points)[:n_clusters]
    for _ in range(100):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = sq_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return sq_distances.min(axis=1).sum()


@on_sample_tables
def test_user_segments(spark, data_dir):
    users, items = (
        brute.load_saved_vectors(data_dir, side) for side in ("user", "item")
    )
    result = recommendation.user_segments(spark, data_dir).toPandas()
    assert sorted(result.user_id) == sorted(users)
    centroids = {}
    for segment, members in result.groupby("segment_id"):
        centroids[segment] = brute.stacked(users, members.user_id).mean(axis=0)
        expected_items = brute.top_n_matches(
            {segment: centroids[segment]}, items
        ).match_id.tolist()
        assert segment == members.user_id.min()
        assert all(list(top_items) == expected_items for top_items in members.top_items)
    assert len(centroids) == 10

    points = brute.stacked(users, result.user_id)
    assigned_sq_dist = (
        (points - brute.stacked(centroids, result.segment_id)) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - brute.stacked(centroids, centroids)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    np.testing.assert_allclose(result.sq_distance, assigned_sq_dist, atol=1e-9)
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.97
    assert assigned_sq_dist.sum() <= 1.1 * min(
        converged_k_means_cost(points, 10, seed) for seed in range(5)
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 10, 11])
def test_segment_count_with_mostly_duplicate_vectors(spark, n_distinct):
    users = {key: [0.1 * max(0, n_distinct - 1 - key), 0.3] for key in range(500)}
    model = FactorModel(factors(spark, users), factors(spark, {1: [1, 1]}))
    assert segment_users(model, 10).select("segment_id").distinct().count() == min(
        n_distinct, 10
    )


def test_rare_outliers_get_separate_segments(spark):
    points = np.random.default_rng(0).normal(size=(100_000, 10))
    points[:5] *= 300
    model = FactorModel(
        factors(spark, dict(enumerate(points))), factors(spark, {1: points[0]})
    )
    result = segment_users(model, 10).toPandas().sort_values("user_id")
    centroids = [
        points[result.segment_id == segment].mean(axis=0)
        for segment in result.segment_id.unique()
    ]
    nearest_sq_dist = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
    assert (result.sq_distance <= nearest_sq_dist + 1e-9).mean() >= 0.97
    assert result.sq_distance.sum() <= 1.05 * converged_k_means_cost(
        points[5:], 5, seed=0
    )
