"""Evaluate a model on a holdout set of ratings."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.loading import read_split, write_parsed_lines
from factorloom.jobs.reporting import PREDICTIONS
from factorloom.operators.evaluation import error_metrics
from factorloom.operators.parsing import STRICT_RATINGS
from factorloom.operators.scoring import predict
from factorloom.operators.splitting import (
    TEST,
    TRAIN,
    TRAIN_PERCENT,
    random_split_label,
)
from factorloom.operators.training import fit
from factorloom.settings import FitSettings
from factorloom.sources.metrics import write_metrics
from factorloom.sources.models import write_model
from factorloom.sources.store import VersionedStore, Version
from factorloom.sources.text import read_lines

HOLDOUT_SETTINGS = FitSettings(iterations=5)


def run_holdout(
    spark: SparkSession,
    source: str,
    output: str,
    settings: FitSettings = HOLDOUT_SETTINGS,
    *,
    train_percent: int = TRAIN_PERCENT,
    cold_start: str = "null",
    fail_on_bad_lines: bool = False,
) -> Version:
    """Parse `::` files strictly, then train and evaluate a model on a random train/test split.

    Publishes `train`, `test`, `quarantine`, `user_factors`, `item_factors`, `predictions` for both
    splits, and `metrics` for the test split.
    """
    with VersionedStore(spark, output).publish("holdout") as result:
        write_parsed_lines(
            result,
            read_lines(spark, source),
            STRICT_RATINGS,
            fail_on_bad_lines=fail_on_bad_lines,
            route=random_split_label(settings.seed, train_percent),
            tables=(TRAIN, TEST),
        )
        model = write_model(result, fit(result.read(TRAIN), settings), settings)
        predictions = result.write(
            PREDICTIONS, predict(read_split(result), model, cold_start)
        )
        metrics = (
            error_metrics(predictions.filter(F.col("split_name") == TEST))
            .first()
            .asDict()
        )
        if cold_start == "drop":
            metrics["n_cold"] = result.read(TEST).count() - metrics["n_scored"]
        write_metrics(result, metrics, f"holdout-{result.number}")
    return result
