"""Tests for point-in-time models built from ratings that are grouped by user only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from factorloom.kernels.arrays import from_packed
from factorloom.kernels.least_squares import pack_cells
from factorloom.operators.fold_in import refresh_model
from factorloom.operators.least_squares import pack_cells_by_user
from factorloom.operators.profiling import explode_features
from factorloom.operators.timeline import RatingTimeline
from factorloom.settings import BROADCAST_BYTES, FitSettings
from tests.support import TINY_LIMITS, assert_same_rows, factors, frame, session_options

TIMESTAMPS = range(-10, 11, 10)


@pytest.fixture
def users(spark):
    return factors(
        spark, dict(enumerate(np.random.default_rng(0).normal(size=(40, 3))))
    )


@pytest.fixture
def ratings(spark):
    """Ratings with duplicate pairs. Item 99 is rated only by users 50 and 51, who lack factors."""
    random_rows = (
        np.random.default_rng(1)
        .integers([0, 0, 1, -10], [45, 6, 6, 15], (300, 4))
        .tolist()
    )
    edge_cases = [
        (50, 99, 5, 0),
        (51, 99, 5, -1),
        (51, 1, 2, -1),
        (1, 1, 9, None),
        (2, 2, 9, 2**63 - 1),
    ]
    return frame(
        spark,
        [*random_rows, *edge_cases],
        "user_id long, item_id long, rating double, ts long",
    )


@pytest.mark.parametrize(
    "limits", [{}, {**TINY_LIMITS, BROADCAST_BYTES: "1000"}, TINY_LIMITS]
)
def test_timeline_model_matches_refresh_on_ratings_before_cutoff(
    spark, ratings, users, limits
):
    expected_models = [
        refresh_model(ratings.filter(f"ts < {cutoff}"), users) for cutoff in TIMESTAMPS
    ]
    with session_options(spark, limits):
        timeline = RatingTimeline(ratings, users, TIMESTAMPS)
        for cutoff, expected in zip(TIMESTAMPS, expected_models):
            actual = explode_features(
                refresh_model(timeline.before(cutoff), users).stacked()
            )
            assert_same_rows(
                actual, explode_features(expected.stacked()).toArrow(), 1e-6
            )


def test_later_models_do_not_rescan_ratings(spark, ratings, users):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    timeline = RatingTimeline(
        ratings.mapInArrow(count_rows, ratings.schema), users, TIMESTAMPS
    )
    refresh_model(timeline.before(0), users)
    initial_rows_read = rows_read.value
    assert refresh_model(timeline.before(10), users).items.size == 6
    assert rows_read.value == initial_rows_read > 0


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_packs_one_row_per_id_across_batch_boundaries(batch_rows):
    cells = pa.table({"id": [-5, 1, 1, 1, 1, 1, 2, 7, 7], "partner": range(9)})
    packed = pa.concat_batches(list(pack_cells(cells.to_batches(batch_rows))))
    assert packed["id"].to_pylist() == [-5, 1, 2, 7]
    lengths, partners = from_packed(packed["partner"].slice(1), np.int64)
    assert lengths.tolist() == [5, 1, 2] and partners.tolist() == list(range(1, 9))


def test_aggregates_duplicate_pairs_for_skewed_and_regular_users(spark, layout):
    ratings = spark.range(1008).selectExpr(
        "if(id < 1000, 0, id div 4) AS user_id", "id % 2 AS item_id", "1.5D AS rating"
    )
    packed = pack_cells_by_user(ratings, FitSettings(), 3).toArrow().sort_by("id")
    lengths, targets = from_packed(packed["target"].combine_chunks(), np.float64)
    assert lengths.tolist() == [2, 2, 2] and targets.tolist() == [750, 750, 3, 3, 3, 3]
