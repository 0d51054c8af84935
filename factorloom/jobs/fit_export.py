"""Train on all ratings in a directory and export factors, predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from factorloom.jobs.loading import RATINGS, write_parsed_lines
from factorloom.jobs.reporting import write_predictions
from factorloom.model import USER
from factorloom.operators.parsing import LENIENT_RATINGS
from factorloom.operators.recommending import recommend_for_id
from factorloom.operators.training import fit
from factorloom.settings import DEFAULT_TOP_N, FitSettings
from factorloom.sources.metrics import write_metrics
from factorloom.sources.models import write_model
from factorloom.sources.result_folder import replace_result
from factorloom.sources.table_set import TableSet
from factorloom.sources.text import read_lines

SAMPLE_USER = 2


def run_fit_export(
    spark: SparkSession,
    source: str,
    output: str,
    settings: FitSettings = FitSettings(),
    *,
    user_id: int = SAMPLE_USER,
    top_n: int = DEFAULT_TOP_N,
    single_file: bool = False,
    fail_on_bad_lines: bool = False,
) -> TableSet:
    """Parse `::` files leniently, train on all ratings and overwrite any previous result.

    Publishes `ratings`, `quarantine`, `user_factors`, `item_factors`, `predictions`, one user's
    `recommendations`, and `metrics`. The MSE is computed on the training data, so it measures
    goodness of fit, not generalization.
    """
    with replace_result(spark, output) as result:
        lines = read_lines(spark, source)
        write_parsed_lines(
            result, lines, LENIENT_RATINGS, fail_on_bad_lines=fail_on_bad_lines
        )
        ratings = result.read(RATINGS)
        model = write_model(result, fit(ratings, settings), settings)
        predictions = write_predictions(result, ratings, model, single_file)
        result.write("recommendations", recommend_for_id(model, USER, user_id, top_n))
        metrics = predictions.selectExpr("count(*) AS n_rows", "avg(sq_error) AS mse")
        write_metrics(result, metrics.first().asDict(), "fit-export")
    return result
