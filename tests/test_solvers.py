"""Check that training produces the same model across solvers and data layouts."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.alternating import ConvergenceTracker, TrainingRun
from factorloom.operators.training import fit, fit_models
from factorloom.settings import TASK_ROWS, FitSettings
from tests import brute_force as brute
from tests.support import (
    TINY_LIMITS,
    assert_close,
    simulate_executor_loss,
    session_options,
)

# Session config that selects each solver for the synthetic low-rank matrix.
SOLVERS = {
    "UsersInPlace": {
        TASK_ROWS: "400",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    },
    "SideBySide": TINY_LIMITS,
}


@pytest.fixture(params=SOLVERS)
def solver(request, spark, monkeypatch):
    """Run the test once per solver. Using any other solver fails the test."""
    for other in SOLVERS.keys() - {request.param}:
        monkeypatch.delattr(f"factorloom.operators.training.{other}")
    with session_options(spark, SOLVERS[request.param]):
        yield request.param


@pytest.fixture(scope="module")
def planted():
    """Return a 30 x 100 rank-3 matrix and noisy ratings (std 0.1) for about half its entries."""
    rng = np.random.default_rng(0)
    ground_truth = rng.uniform(0.2, 1.5, (30, 3)) @ rng.uniform(0.2, 1.5, (3, 100))
    users, items = np.nonzero(rng.random(ground_truth.shape) < 0.5)
    ratings = ground_truth[users, items] + rng.normal(0, 0.1, len(users))
    return ground_truth, pd.DataFrame(
        {"user_id": users, "item_id": items, "rating": ratings}
    )


@pytest.fixture(scope="module")
def skewed(planted):
    """Return the synthetic ratings with 64-bit IDs and one user oversampled to a third of rows."""
    _, ratings = planted
    oversampled = pd.concat(
        [ratings, *[ratings[ratings.user_id == 0]] * 15], ignore_index=True
    )
    return oversampled.assign(
        user_id=oversampled.user_id * 2**40, item_id=oversampled.item_id - 2**62
    )


def vectors(model):
    return [
        brute.to_vector_dict(side.frame.toPandas())
        for side in (model.users, model.items)
    ]


def fit_prediction_matrix(spark, ratings, settings, n_partitions=2):
    users, items = vectors(
        fit(spark.createDataFrame(ratings).repartition(n_partitions), settings)
    )
    return brute.stacked(users, sorted(users)) @ brute.stacked(items, sorted(items)).T


def assert_counts(model, ratings):
    for key, side in (("user_id", model.users), ("item_id", model.items)):
        assert side.frame.dtypes[1:] == [
            ("n_rows", "bigint"),
            ("features", "array<float>"),
        ]
        counts_by_id = dict(side.frame.select("id", "n_rows").collect())
        assert (
            counts_by_id == ratings[key].value_counts().to_dict()
            and len(counts_by_id) <= side.size
        )


def test_fit_recovers_unobserved_entries(spark, layout, planted):
    ground_truth, ratings = planted
    predictions = fit_prediction_matrix(spark, ratings, FitSettings(rank=3))
    assert np.sqrt(((predictions - ground_truth) ** 2).mean()) < 0.15


def test_solver_recovers_unobserved_entries_despite_user_skew(
    spark, solver, planted, skewed
):
    predictions = fit_prediction_matrix(
        spark, skewed, FitSettings(rank=3, iterations=10)
    )
    assert np.sqrt(((predictions - planted[0]) ** 2).mean()) < 0.15


def test_same_seed_gives_same_model_regardless_of_partitioning(spark, solver, skewed):
    settings = FitSettings(iterations=2)
    baseline, repartitioned = (
        fit_prediction_matrix(spark, skewed, settings, n_partitions)
        for n_partitions in (2, 7)
    )
    np.testing.assert_allclose(baseline, repartitioned, atol=1e-4)
    assert (
        np.abs(
            baseline - fit_prediction_matrix(spark, skewed, replace(settings, seed=1))
        ).max()
        > 0.01
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_size_limits_do_not_change_the_model(spark, skewed, implicit):
    settings = FitSettings(implicit=implicit)
    baseline = fit_prediction_matrix(spark, skewed, settings)
    for conf in SOLVERS.values():
        with session_options(spark, conf):
            np.testing.assert_allclose(
                fit_prediction_matrix(spark, skewed, settings), baseline, atol=1e-4
            )


def test_model_survives_executor_loss(spark, solver, skewed):
    model = fit(spark.createDataFrame(skewed), FitSettings(rank=2, iterations=2))
    before = vectors(model)
    simulate_executor_loss(spark)
    for actual, expected in zip(vectors(model), before):
        assert_close(actual, expected)


def test_implicit_feedback_is_weighted_by_confidence(spark, solver, skewed):
    ratings = skewed.assign(rating=skewed.rating - 1)
    pairs = brute.positive_pairs(ratings)
    settings = FitSettings(rank=4, iterations=1, implicit=True, confidence=15.0)
    with session_options(spark, {TASK_ROWS: "50"}):
        one_iter_model, two_iter_model = fit_models(
            spark.createDataFrame(ratings),
            [TrainingRun(settings), TrainingRun(replace(settings, iterations=2))],
        )
    users, items = vectors(two_iter_model)
    assert_counts(two_iter_model, pairs)
    assert_close(
        items,
        brute.solve_implicit(
            pairs, "item", vectors(one_iter_model)[0], confidence=15.0
        ),
    )
    assert_close(users, brute.solve_implicit(pairs, "user", items, confidence=15.0))


def test_each_run_trains_only_on_its_assigned_splits(spark, solver, skewed):
    ratings = skewed.assign(
        part=np.where(skewed.user_id > 25 * 2**40, 2, skewed.index % 3)
    )
    runs = [
        TrainingRun(FitSettings(2, 2), parts=[0, 1]),
        TrainingRun(FitSettings(3, 1, 0.5), parts=[2]),
    ]
    for run, model in zip(runs, fit_models(spark.createDataFrame(ratings), runs)):
        train_ratings, (users, items) = ratings[ratings.part.isin(run.parts)], vectors(
            model
        )
        assert_counts(model, train_ratings)
        assert_close(
            users, brute.solve(train_ratings, "user", items, run.settings.penalty)
        )


@pytest.mark.parametrize(("tolerance", "iterations"), [(0.0, 3), (1.0, 2)])
def test_final_reported_loss_matches_model_loss(
    spark, layout, skewed, tolerance, iterations
):
    ratings = spark.createDataFrame(skewed)
    tracker = ConvergenceTracker(ratings, tolerance)
    [model] = fit_models(
        ratings, [TrainingRun(FitSettings(rank=2, iterations=3), until=tracker)]
    )
    assert len(tracker.progress) == iterations
    assert tracker.progress[-1].loss == pytest.approx(
        brute.loss(skewed, *vectors(model))
    )


def test_stronger_regularization_increases_training_error(spark, planted):
    _, ratings = planted
    errors = [
        np.abs(predictions[ratings.user_id, ratings.item_id] - ratings.rating).mean()
        for predictions in (
            fit_prediction_matrix(spark, ratings, FitSettings(penalty=p))
            for p in (0.01, 0.1)
        )
    ]
    assert errors[0] < errors[1]


def test_timestamp_in_rating_column_yields_finite_predictions(spark, planted):
    ratings = planted[1].copy()
    ratings.loc[0, "rating"] = 1.7e12
    assert np.isfinite(fit_prediction_matrix(spark, ratings, FitSettings())).all()


@pytest.mark.parametrize("name", ["rank", "iterations", "penalty", "confidence"])
def test_settings_must_be_positive(name):
    with pytest.raises(ValueError, match=name):
        FitSettings(**{name: 0})
