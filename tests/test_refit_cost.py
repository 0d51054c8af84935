"""Check that refitting and top-N search avoid unnecessary work, as both run every micro-batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import from_matrix
from factorloom.kernels.top_n import prepare_candidates, find_top_matches
from factorloom.operators.training import RatingCounts


def test_rating_counts_do_not_group_by_user(spark):
    ratings = spark.range(100).selectExpr("id % 7 AS item_id")
    assert RatingCounts.of(ratings) == RatingCounts(n_rows=100, n_items=7)


def test_low_norm_candidates_are_pruned_in_small_catalog():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5000, 4))
    query_vectors = rng.normal(size=(20, 4))
    vectors[500:] /= 1000
    candidates = prepare_candidates(np.arange(5000), vectors)
    # Inject NaNs so that scoring any of these low-norm candidates would corrupt the results.
    candidates["coarse"][:, 1000:] = np.nan
    exclusions = pa.array([[]] * 20, pa.list_(pa.int64()))
    queries = {
        "id": range(20),
        "features": from_matrix(query_vectors),
        "top_n": [10] * 20,
        "skip": exclusions,
    }
    (matches,) = find_top_matches(pa.record_batch(queries), candidates, None)
    expected = np.argsort(-query_vectors @ vectors.T)[:, :10]
    assert matches["match_id"].to_pylist() == expected.ravel().tolist()
