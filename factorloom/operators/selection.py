"""Estimate model performance on held-out ratings.

Models in the same evaluation share one layout of the ratings and are scored in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.hashing import pair_bucket
from factorloom.model import PAIR_KEYS, USER, FactorModel, Factors
from factorloom.operators.alternating import TrainingRun
from factorloom.operators.evaluation import rmse
from factorloom.operators.least_squares import PART
from factorloom.operators.list_quality import RankingEvaluator, list_overlap
from factorloom.operators.recommending import popularity_factors
from factorloom.operators.scoring import predict_with_models
from factorloom.operators.splitting import TRAIN, latest_batch_ids, split_by_hash
from factorloom.operators.training import fit, fit_models
from factorloom.settings import FitSettings
from factorloom.workspace import checkpoint, persisted

_EMPTY_METRICS = {
    **dict.fromkeys(["n_train", "n_scored", "n_cold"], 0),
    **dict.fromkeys(["baseline_rmse", "train_rmse", "test_rmse"]),
}


@dataclass(frozen=True)
class Trial:
    """A fitted model with its settings and evaluation metrics.

    `measures` holds the counts `n_train`, `n_scored` and `n_cold`, the errors `train_rmse` and
    `test_rmse`, and `baseline_rmse`: the RMSE of always predicting the mean training rating.
    """

    settings: FitSettings
    model: FactorModel
    measures: Mapping[str, float | None]


def compare_settings(ratings: DataFrame, grid: Sequence[FitSettings]) -> list[Trial]:
    """Run a grid search on a single hash-based train/test split."""
    _require_explicit(*grid)
    split = split_by_hash(ratings).select(
        *PAIR_KEYS, "rating", (F.col("split_name") == TRAIN).alias("trains")
    )
    with persisted(split):
        models = fit_models(
            split.filter("trains"), [TrainingRun(settings) for settings in grid]
        )
        metrics = _compute_metrics(
            predict_with_models(split, models), F.col("trains"), len(models)
        )
    return list(map(Trial, grid, models, metrics))


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest test RMSE, breaking ties by lower rank, then lower penalty."""

    def sort_key(trial: Trial) -> tuple[float, int, float]:
        error = trial.measures["test_rmse"]
        return (
            math.inf if error is None else error,
            trial.settings.rank,
            trial.settings.penalty,
        )

    return min(trials, key=sort_key)


def backtest(ratings: DataFrame, settings: FitSettings, loads: int) -> dict[int, Trial]:
    """Test on each of the last `loads` batches, using a model trained on all earlier batches.

    The earliest batch in `ratings` is never tested because it has no training data.
    """
    _require_explicit(settings)
    test_batches = latest_batch_ids(ratings, loads + 1)[1:]
    if not test_batches:
        return {}
    # Part 0 is the history shared by all models, and part n is the n-th test batch.
    part_index = sum(
        (F.col("batch_id") >= batch_id).cast("int") for batch_id in test_batches
    )
    rows = ratings.select(*PAIR_KEYS, "rating", part_index.alias(PART))
    part, model_index = F.col(PART), F.col("model")
    runs = [TrainingRun(settings, parts=range(i + 1)) for i in range(len(test_batches))]
    models = fit_models(rows.filter(part < len(test_batches)), runs)
    predictions = predict_with_models(rows, models).filter(part <= model_index + 1)
    metrics = _compute_metrics(predictions, part <= model_index, len(models))
    return {
        batch_id: Trial(settings, *trial)
        for batch_id, *trial in zip(test_batches, models, metrics)
    }


def out_of_fold_predictions(
    ratings: DataFrame, settings: FitSettings, folds: int
) -> DataFrame:
    """Predict each rating with a model trained on the other folds.

    All ratings for a user-item pair are assigned to the same `fold`.
    """
    _require_explicit(settings)
    rows = ratings.select(*PAIR_KEYS, "rating", pair_bucket(folds).alias("fold"))
    runs = [
        TrainingRun(settings, [part for part in range(folds) if part != fold])
        for fold in range(folds)
    ]
    with persisted(rows):
        models = fit_models(rows.withColumnRenamed("fold", PART), runs)
        predictions = checkpoint(
            predict_with_models(rows, models, "fold").drop("model")
        )
    rmse_by_fold = dict(predictions.groupBy("fold").agg(rmse()).collect())
    rmse_array = F.lit([rmse_by_fold.get(fold) for fold in range(folds)]).cast(
        "array<double>"
    )
    return predictions.withColumn("fold_rmse", rmse_array[F.col("fold")])


def seed_sensitivity(ratings: DataFrame, settings: FitSettings) -> DataFrame:
    """Fit with two seeds and return both models' vectors and each user's recommendation overlap."""
    runs = [
        TrainingRun(settings),
        TrainingRun(replace(settings, seed=settings.seed + 1)),
    ]
    model_a, model_b = fit_models(ratings.select(*PAIR_KEYS, "rating"), runs)
    overlap = list_overlap(model_a, model_b).selectExpr(
        f"'{USER}' AS side", "user_id AS id", "n_common"
    )
    return (
        model_a.stacked()
        .withColumnRenamed("features", "features_a")
        .join(
            model_b.stacked().selectExpr("side", "id", "features AS features_b"),
            ["side", "id"],
        )
        .join(overlap, ["side", "id"], "left")
    )


def compare_feedback_methods(
    scores: DataFrame, is_recent: Column, settings: FitSettings
) -> DataFrame:
    """Compare explicit ALS, implicit ALS and a popularity baseline on behavior scores.

    Each `method` ('explicit', 'implicit', 'popular') is trained on the earlier scores. Its ranking
    metrics are averaged over the users who later interacted with new items.
    """
    train_scores = scores.filter(~is_recent)
    explicit, implicit, popular, evaluator = run_concurrently(
        scores.sparkSession,
        lambda: fit(train_scores, replace(settings, implicit=False)),
        lambda: fit(train_scores, replace(settings, implicit=True)),
        lambda: popularity_factors(train_scores),
        lambda: RankingEvaluator(scores, is_recent, F.col("rating") > 0),
    )
    # The implicit model covers the fewest users, so evaluate every method on those users.
    eval_users = implicit.users.frame.selectExpr("id", "array(1D) AS features")
    explicit_users = explicit.users.with_frame(
        explicit.users.frame.join(eval_users, "id", "left_semi")
    )
    models = {
        "explicit": FactorModel(explicit_users, explicit.items),
        "implicit": implicit,
        "popular": FactorModel(Factors(eval_users, 1, implicit.users.size), popular),
    }
    metrics = (
        evaluator.judge(model).withColumn("method", F.lit(name))
        for name, model in models.items()
    )
    per_user = reduce(DataFrame.union, metrics).drop("user_id", "n_relevant", "n_hits")
    means = [F.avg(name).alias(name) for name in per_user.columns if name != "method"]
    return per_user.groupBy("method").agg(F.count("*").alias("n_users"), *means)


def _compute_metrics(
    predictions: DataFrame, is_train: Column, n_models: int
) -> list[dict[str, float | None]]:
    """Compute the metrics for each model. `is_train` marks the rows that the model was trained on."""
    is_scored_test = ~is_train & F.isnotnull("prediction")
    test_rating = F.when(is_scored_test, F.col("rating"))
    mean_diff = F.avg(test_rating) - F.avg(F.when(is_train, F.col("rating")))
    per_model = predictions.groupBy("model").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_scored_test).alias("n_scored"),
        F.count_if(~is_train & ~is_scored_test).alias("n_cold"),
        F.sqrt(F.var_pop(test_rating) + mean_diff * mean_diff).alias("baseline_rmse"),
        rmse(is_train).alias("train_rmse"),
        rmse(is_scored_test).alias("test_rmse"),
    )
    metrics_by_model = {
        row.pop("model"): row for row in per_model.toArrow().to_pylist()
    }
    return [metrics_by_model.get(i, _EMPTY_METRICS) for i in range(n_models)]


def _require_explicit(*grid: FitSettings) -> None:
    if any(settings.implicit for settings in grid):
        raise ValueError(
            "An implicit model predicts interest, not ratings; judge it by its lists"
        )
