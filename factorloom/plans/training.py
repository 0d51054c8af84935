"""End-to-end batch jobs that train models from a random initialization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.clock import DAY
from factorloom.jobs.fit_export import run_fit_export
from factorloom.jobs.holdout import run_holdout
from factorloom.jobs.nightly import SERVING_SETTINGS, run_nightly
from factorloom.jobs.promotion import run_promotion, run_tuning
from factorloom.jobs.reporting import PREDICTIONS
from factorloom.model import PAIR_KEYS
from factorloom.operators import selection
from factorloom.operators.least_squares import positive_pairs
from factorloom.operators.logs import parse_behavior_ratings
from factorloom.operators.recommending import recommend_items, with_top_items
from factorloom.operators.training import fit
from factorloom.plans.inputs import rating_files_folder
from factorloom.settings import FitSettings
from factorloom.sources.metrics import read_metrics, create_small_dataframe
from factorloom.sources.models import ModelStore, read_model
from factorloom.sources.tables import Tables
from factorloom.workspace import checkpoint, scratch_path

FOLDS = 5
BACKTESTED_LOADS = 3
HELD_OUT_DAYS = 7


def holdout_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split and return all ratings with predictions and the holdout RMSE."""
    source = rating_files_folder(Tables(spark, data_dir))
    result = run_holdout(spark, source, scratch_path(spark, "holdout"))
    test_rmse = F.lit(read_metrics(result)["rmse"]).cast("double")
    return result.read(PREDICTIONS).drop("cold_side").withColumn("test_rmse", test_rmse)


def fit_score_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all rating files, export the result and return ratings with predictions and MSE."""
    source = rating_files_folder(Tables(spark, data_dir))
    result = run_fit_export(spark, source, scratch_path(spark, "export"))
    mse = F.lit(read_metrics(result)["mse"]).cast("double")
    return result.read(PREDICTIONS).drop("sq_error").withColumn("mse", mse)


def batch_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return the published factors and top 10 unrated items per user."""
    run = run_nightly(
        Tables(spark, data_dir).read("ratings"), scratch_path(spark, "nightly")
    )
    return with_top_items(run.model, run.result.read("recommendations"))


def fit_factors(
    spark: SparkSession, data_dir: str, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Factorize the rating matrix and save the user and item factors."""
    model = fit(Tables(spark, data_dir).usable_ratings(), settings)
    model_version = ModelStore(spark, scratch_path(spark, "model")).publish(
        model, settings
    )
    return read_model(model_version).stacked()


def fit_implicit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on behavior scores as implicit feedback and recommend 10 unseen items per user."""
    scores = parse_behavior_ratings(Tables(spark, data_dir).read("history_lines"))
    positives = checkpoint(positive_pairs(scores))
    model = fit(positives, FitSettings(implicit=True), unique_pairs=True)
    factors_with_top_items = with_top_items(
        model, recommend_items(model, seen=positives), "int"
    )
    return factors_with_top_items.withColumnRenamed("n_rows", "n_positive")


def compare_feedback_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicit, implicit and popularity recommenders, holding out the last week of data."""
    history = Tables(spark, data_dir).read("history_lines")
    shipped_ts = F.unix_seconds("shipped_at")
    is_recent = (
        shipped_ts
        > (history.agg(F.max(shipped_ts)).first()[0] or 0) - HELD_OUT_DAYS * DAY
    )
    scores = parse_behavior_ratings(history).select(
        *PAIR_KEYS, "rating", is_recent.alias("recent")
    )
    return selection.compare_feedback_methods(
        checkpoint(scores), F.col("recent"), FitSettings()
    )


def tune_rank_and_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search three ranks and two penalties, save the best model and return holdout errors."""
    return run_tuning(
        Tables(spark, data_dir).read("ratings"), scratch_path(spark, "tuning")
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each rating."""
    settings = FitSettings(iterations=5, penalty=SERVING_SETTINGS.penalty)
    ratings = Tables(spark, data_dir).usable_ratings()
    return selection.out_of_fold_predictions(ratings, settings, FOLDS)


def backtest_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last three refits, evaluating each on the following batch."""
    ratings = Tables(spark, data_dir).usable_ratings()
    trials = selection.backtest(ratings, SERVING_SETTINGS, BACKTESTED_LOADS)
    return create_small_dataframe(
        spark,
        [
            {"batch_id": batch_id, **trial.measures}
            for batch_id, trial in trials.items()
        ],
        "batch_id long, n_train long, n_scored long, n_cold long, "
        "baseline_rmse double, train_rmse double, test_rmse double",
    )


def refit_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, promoting the new model only if it outperforms the saved one on the latest batch."""
    tables = Tables(spark, data_dir)
    output = scratch_path(spark, "promotion")
    ModelStore(spark, f"{output}/model").publish(tables.saved_model(), label="saved")
    return run_promotion(tables.read("ratings"), output)


def refit_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each user's top-10 list is to the random seed."""
    return selection.seed_sensitivity(
        Tables(spark, data_dir).usable_ratings(), FitSettings()
    )
