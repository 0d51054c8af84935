"""Export a model's predictions and error metrics for a ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.model import PAIR_KEYS, FactorModel
from factorloom.operators.evaluation import error_metrics, squared_error
from factorloom.operators.scoring import predict
from factorloom.sources.metrics import METRICS
from factorloom.sources.models import write_model
from factorloom.sources.result_folder import replace_result
from factorloom.sources.store import VersionedStore, Version
from factorloom.sources.table_set import TableSet

PREDICTIONS = "predictions"


def write_predictions(
    result: TableSet, ratings: DataFrame, model: FactorModel, single_file: bool = False
) -> DataFrame:
    """Write each scorable rating with its `prediction` and `sq_error`, and read the table back.

    Ratings are not deduplicated, so a user-item pair with n ratings produces n rows.
    `single_file` writes from a single partition and is only suitable for small exports.
    """
    scored = predict(ratings.select(*PAIR_KEYS, "rating"), model, "drop").drop(
        "cold_side"
    )
    predictions = scored.withColumn("sq_error", squared_error())
    return result.write(
        PREDICTIONS, predictions.repartition(1) if single_file else predictions
    )


def export_predictions(
    ratings: DataFrame, model: FactorModel, output: str, single_file: bool = False
) -> TableSet:
    """Write the `predictions` table, overwriting any previous export."""
    with replace_result(ratings.sparkSession, output) as result:
        write_predictions(result, ratings, model, single_file)
    return result


def export_scores_and_vectors(
    ratings: DataFrame, model: FactorModel, output: str
) -> TableSet:
    """Write `predictions` and factor tables for the scored ids, overwriting any previous export."""
    with replace_result(ratings.sparkSession, output) as result:
        scored = write_predictions(result, ratings, model)
        users, items = (
            factors.with_frame(
                factors.frame.join(scored.select(key).distinct().toDF("id"), "id")
            )
            for factors, key in zip((model.users, model.items), PAIR_KEYS)
        )
        write_model(result, FactorModel(users, items))
    return result


def append_error_metrics(
    ratings: DataFrame, model: FactorModel, output: str
) -> Version:
    """Append one row of error metrics to the `metrics` table in `output`."""
    with VersionedStore(ratings.sparkSession, output).publish("errors") as version:
        version.write(METRICS, error_metrics(predict(ratings, model)))
    return version
