"""Score ratings with the saved model and analyze its errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.reporting import (
    PREDICTIONS,
    export_predictions,
    append_error_metrics,
)
from factorloom.model import PAIR_KEYS
from factorloom.operators import evaluation
from factorloom.operators.list_quality import RankingEvaluator
from factorloom.operators.profiling import summarize_factors
from factorloom.operators.scoring import predict, sorted_predictions
from factorloom.operators.splitting import in_latest_batches
from factorloom.settings import FitSettings
from factorloom.sources.metrics import METRICS
from factorloom.sources.tables import Tables
from factorloom.workspace import scratch_path

RECENT_LOADS = 7
LIKED_FROM = 4.0


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct user-item pair, flagging cold-start pairs that cannot be scored."""
    tables = Tables(spark, data_dir)
    pairs = tables.read("ratings").select(*PAIR_KEYS).dropna()
    return predict(pairs.distinct(), tables.saved_model(), skewed_like=pairs)


def rates_and_preds_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each rating with its prediction and squared error, then read the export back."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "export")
    export = export_predictions(
        tables.usable_ratings(), tables.saved_model(), output_dir
    )
    return export.read(PREDICTIONS)


def scores_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predictions with global row numbers, sorted by user descending."""
    tables = Tables(spark, data_dir)
    return sorted_predictions(tables.usable_ratings(), tables.saved_model())


def model_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the saved model's MSE, RMSE and MAE, and how many ratings it could not score."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "metrics")
    return append_error_metrics(
        tables.usable_ratings(), tables.saved_model(), output_dir
    ).read(METRICS)


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-start ratings per batch, by whether the user, the item or both lack a vector."""
    return evaluation.cold_starts_per_load(
        _predict_with_saved_model(spark, data_dir, "null")
    )


def errors_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's mean error and RMSE for each item."""
    return evaluation.item_errors(_predict_with_saved_model(spark, data_dir, "drop"))


def errors_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error by user activity level."""
    return evaluation.activity_band_errors(
        _predict_with_saved_model(spark, data_dir, "drop")
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in each half-star prediction bucket."""
    return evaluation.calibration(_predict_with_saved_model(spark, data_dir, "drop"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the saved model's absolute error per batch."""
    return evaluation.error_quantiles(
        _predict_with_saved_model(spark, data_dir, "drop")
    )


def regularized_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's training loss: squared error plus weighted regularization."""
    tables = Tables(spark, data_dir)
    penalty = FitSettings().penalty
    return evaluation.training_loss(
        tables.usable_ratings(), tables.saved_model(), penalty
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user precision, recall and NDCG at 10 on items liked in the last seven batches."""
    tables = Tables(spark, data_dir)
    is_recent = in_latest_batches(tables.read("ratings"), RECENT_LOADS)
    evaluator = RankingEvaluator(
        tables.usable_ratings(), is_recent, F.col("rating") >= LIKED_FROM
    )
    return evaluator.judge(tables.saved_model())


def factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each latent dimension of the saved model."""
    return summarize_factors(Tables(spark, data_dir).saved_model())


def _predict_with_saved_model(
    spark: SparkSession, data_dir: str, cold_start: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return predict(tables.usable_ratings(), tables.saved_model(), cold_start)
