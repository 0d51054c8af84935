"""Nightly batch pipeline from raw ratings to published recommendations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.jobs.loading import QUARANTINE
from factorloom.model import PAIR_KEYS, FactorModel
from factorloom.operators.duplicates import resolve_duplicates
from factorloom.operators.evaluation import error_metrics
from factorloom.operators.least_squares import positive_pairs
from factorloom.operators.recommending import recommend_items
from factorloom.operators.scoring import predict
from factorloom.operators.training import fit
from factorloom.operators.validation import rejection_reason, filter_usable
from factorloom.settings import DEFAULT_TOP_N, FitSettings
from factorloom.sources.metrics import write_metrics
from factorloom.sources.models import ModelStore, read_model
from factorloom.sources.result_folder import replace_result
from factorloom.sources.store import VersionedStore
from factorloom.sources.table_set import TableSet
from factorloom.workspace import checkpoint

# On held-out star ratings, this penalty clearly outperforms 0.01, which overfits.
SERVING_SETTINGS = FitSettings(penalty=0.1)


@dataclass(frozen=True)
class NightlyRun:
    model: FactorModel
    result: TableSet


def run_nightly(
    ratings: DataFrame,
    output: str,
    settings: FitSettings = SERVING_SETTINGS,
    *,
    duplicates: str = "latest",
    top_n: int = DEFAULT_TOP_N,
) -> NightlyRun:
    """Validate ratings, train and publish a model, and recommend the top unrated items per user.

    The model becomes the current version in `<output>/model`. `recommendations` and `quarantine`
    are overwritten in `<output>/results`, and run metrics are appended to `<output>/metrics`.
    """
    spark = ratings.sparkSession
    rejected = ratings.withColumn("reason", rejection_reason()).dropna(subset="reason")
    resolved = resolve_duplicates(filter_usable(ratings), duplicates).select(
        *PAIR_KEYS, "rating"
    )
    if settings.implicit:
        resolved = positive_pairs(resolved)

    with replace_result(spark, f"{output}/results") as result:
        train_df, n_quarantined, n_rows = run_concurrently(
            spark,
            lambda: checkpoint(resolved),
            lambda: result.write(QUARANTINE, rejected).count(),
            ratings.count,
        )
        fitted = fit(
            train_df, settings, unique_pairs=settings.implicit or duplicates != "keep"
        )
        model_version = ModelStore(spark, f"{output}/model").publish(fitted, settings)
        model = read_model(model_version)

        targets = (
            train_df.selectExpr(*PAIR_KEYS, "1D AS rating")
            if settings.implicit
            else train_df
        )
        train_metrics, _ = run_concurrently(
            spark,
            lambda: error_metrics(predict(targets, model)).first(),
            lambda: result.write(
                "recommendations", recommend_items(model, top_n, seen=train_df)
            ),
        )

    metrics = {
        "model_version": model_version.number,
        "n_rows": n_rows,
        "n_quarantined": n_quarantined,
        "n_train": train_metrics.n_scored,
        "train_rmse": train_metrics.rmse,
    }
    with VersionedStore(spark, f"{output}/metrics").append(
        "nightly"
    ) as metrics_version:
        write_metrics(metrics_version, metrics, f"nightly-{model_version.number}")
    return NightlyRun(model, result)
