"""Select the model to serve through hyperparameter tuning or champion/challenger evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.jobs.nightly import SERVING_SETTINGS
from factorloom.operators.evaluation import compare_models
from factorloom.operators.selection import best_trial, compare_settings
from factorloom.operators.splitting import in_latest_batches
from factorloom.operators.training import fit
from factorloom.operators.validation import filter_usable
from factorloom.settings import FitSettings
from factorloom.sources.metrics import create_small_dataframe
from factorloom.sources.models import ModelStore, read_model
from factorloom.sources.store import VersionedStore

TUNING_SETTINGS = FitSettings(iterations=5)
RANKS = (5, 10, 20)
PENALTIES = (0.01, 0.1)

_TRIALS_SCHEMA = (
    "model_rank int, penalty string, n_train long, n_scored long, "
    "baseline_rmse double, train_rmse double, test_rmse double, is_best boolean"
)
_DECISION_SCHEMA = (
    "n_train long, n_compared long, saved_rmse double, refit_rmse double, "
    "published string, published_rmse double"
)


def run_tuning(
    ratings: DataFrame,
    output: str,
    settings: FitSettings = TUNING_SETTINGS,
    ranks: Sequence[int] = RANKS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Grid-search `ranks` and `penalties`, and publish the best model to `<output>/model`.

    Error metrics for all trials are written to `<output>/trials` and returned.
    """
    spark = ratings.sparkSession
    grid = [replace(settings, rank=r, penalty=p) for r, p in product(ranks, penalties)]
    trials = compare_settings(filter_usable(ratings), grid)
    best = best_trial(trials)
    ModelStore(spark, f"{output}/model").publish(best.model, best.settings, "tuned")
    rows = [
        {
            "model_rank": trial.settings.rank,
            "penalty": str(trial.settings.penalty),
            "is_best": trial is best,
            **trial.measures,
        }
        for trial in trials
    ]
    with VersionedStore(spark, f"{output}/trials").publish("tuning") as version:
        return version.write(
            "trials", create_small_dataframe(spark, rows, _TRIALS_SCHEMA)
        )


def run_promotion(
    ratings: DataFrame, output: str, settings: FitSettings = SERVING_SETTINGS
) -> DataFrame:
    """Retrain with the latest batch held out, and promote the new model if holdout RMSE improves.

    Both models are evaluated only on the rows that both can score. The new model is saved as a
    version in `<output>/model` whether or not it is promoted. The decision is written to
    `<output>/decisions` and returned.
    """
    spark = ratings.sparkSession
    model_store = ModelStore(spark, f"{output}/model")
    saved = model_store.load()
    is_latest = in_latest_batches(ratings)
    candidate = model_store.stage(
        fit(filter_usable(ratings).filter(~is_latest), settings), settings
    )
    refit = read_model(candidate)

    holdout_df = filter_usable(ratings).filter(is_latest)
    n_compared, saved_rmse, refit_rmse = compare_models(
        holdout_df, saved, refit
    ).first()
    should_promote = refit_rmse is not None and refit_rmse < saved_rmse
    if should_promote:
        model_store.promote(candidate)
    published_metrics = compare_models(
        holdout_df, model_store.load(), saved if should_promote else refit
    ).first()
    decision = {
        "n_train": refit.items.frame.agg(F.sum("n_rows")).first()[0] or 0,
        "n_compared": n_compared,
        "saved_rmse": saved_rmse,
        "refit_rmse": refit_rmse,
        "published": "refit" if should_promote else "saved",
        "published_rmse": published_metrics.rmse_a,
    }
    with VersionedStore(spark, f"{output}/decisions").publish("promotion") as version:
        return version.write(
            "decisions", create_small_dataframe(spark, [decision], _DECISION_SCHEMA)
        )
