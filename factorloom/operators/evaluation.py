"""Error metrics for predicted ratings.

`predictions` is always the output of `scoring.predict` on ratings. Rows without a prediction are
counted but excluded from error metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.vectors import dot, squared_norm
from factorloom.model import ITEM, PAIR_KEYS, USER, FactorModel
from factorloom.operators.scoring import predict, with_vectors

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 5000


def error() -> Column:
    return F.col("rating") - F.col("prediction")


def squared_error() -> Column:
    return error() * error()


def rmse(condition: Column | None = None) -> Column:
    """Return an RMSE aggregate expression, optionally limited to rows matching `condition`."""
    return F.sqrt(
        F.avg(
            squared_error() if condition is None else F.when(condition, squared_error())
        )
    )


def error_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with `n_scored`, `n_cold`, `mse`, `rmse` and `mae`."""
    is_scored = F.col("cold_side") == "none"
    return predictions.agg(
        F.count_if(is_scored).alias("n_scored"),
        F.count_if(~is_scored).alias("n_cold"),
        F.avg(squared_error()).alias("mse"),
        rmse().alias("rmse"),
        F.avg(F.abs(error())).alias("mae"),
    )


def cold_starts_per_load(predictions: DataFrame) -> DataFrame:
    """Count scored ratings, cold-start ratings and distinct unknown ids per batch."""
    side = F.col("cold_side")
    # Pre-aggregate scored rows to one per batch before the distinct counts expand their input.
    grouped = predictions.groupBy(
        "batch_id",
        "cold_side",
        F.when(side.isin(USER, "both"), F.col("user_id")).alias("unknown_user"),
        F.when(side.isin(ITEM, "both"), F.col("item_id")).alias("unknown_item"),
    ).count()
    side_by_metric = {
        "n_scored": "none",
        "n_cold_user": USER,
        "n_cold_item": ITEM,
        "n_cold_both": "both",
    }
    return grouped.groupBy("batch_id").agg(
        *(
            F.sum(F.when(side == cold_side, F.col("count")).otherwise(0)).alias(metric)
            for metric, cold_side in side_by_metric.items()
        ),
        F.count_distinct("unknown_user").alias("n_unknown_users"),
        F.count_distinct("unknown_item").alias("n_unknown_items"),
    )


def item_errors(predictions: DataFrame) -> DataFrame:
    """Return each item's mean error, RMSE and the user with the largest absolute error."""
    worst = F.min(F.struct((-F.abs(error())).alias("closeness"), "user_id"))
    return (
        _filter_scored(predictions)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(error()).alias("mean_error"),
            rmse().alias("rmse"),
            worst["user_id"].alias("worst_user_id"),
        )
    )


def activity_band_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE for users bucketed by scored row count, rounded down to a power of two."""
    user_errors = (
        _filter_scored(predictions)
        .groupBy("user_id")
        .agg(F.count("*").alias("n"), F.sum(squared_error()).alias("sq_error"))
    )
    return user_errors.groupBy(F.expr("shiftleft(1L, length(bin(n)) - 1) AS band")).agg(
        F.count("*").alias("n_users"),
        F.sum("n").alias("n_rows"),
        F.sqrt(F.sum("sq_error") / F.sum("n")).alias("rmse"),
        F.avg(F.sqrt(F.col("sq_error") / F.col("n"))).alias("mean_user_rmse"),
    )


def calibration(predictions: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Compare actual and predicted ratings within prediction bins of size `bin_width`.

    Recommendations come from the highest predictions, so calibration matters most in the top bins.
    """
    bin_start = F.floor(F.col("prediction") / bin_width) * bin_width
    return (
        _filter_scored(predictions)
        .groupBy(bin_start.alias("predicted_from"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            rmse().alias("rmse"),
        )
    )


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate the median and tail absolute error per batch, using a bounded-size sketch."""
    quantiles = F.percentile_approx(
        F.abs(error()), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _filter_scored(predictions)
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def compare_models(
    ratings: DataFrame, model_a: FactorModel, model_b: FactorModel
) -> DataFrame:
    """Return one row with `n_compared`, `rmse_a` and `rmse_b` for ratings both models can score."""
    errors_a = predict(ratings, model_a, "drop").select(
        *PAIR_KEYS, "rating", squared_error().alias("sq_error")
    )
    return predict(errors_a, model_b, "drop", skewed_like=ratings).agg(
        F.count("*").alias("n_compared"),
        F.sqrt(F.avg("sq_error")).alias("rmse_a"),
        rmse().alias("rmse_b"),
    )


def training_loss(ratings: DataFrame, model: FactorModel, penalty: float) -> DataFrame:
    """Return one row with the training loss and its squared error and regularization terms.

    Weighting a vector's penalty by its rating count is equivalent to adding it once per rating, so
    this takes a single pass and needs no per-id counts.
    """

    def sum_or_zero(term: Column) -> Column:
        return F.coalesce(F.sum(term), F.lit(0.0))

    return (
        with_vectors(ratings, model, "inner")
        .withColumn("prediction", dot("user_vector", "item_vector", model.rank))
        .agg(
            F.count("*").alias("n_rows"),
            sum_or_zero(squared_error()).alias("sq_error"),
            (penalty * sum_or_zero(squared_norm("user_vector", model.rank))).alias(
                "user_penalty"
            ),
            (penalty * sum_or_zero(squared_norm("item_vector", model.rank))).alias(
                "item_penalty"
            ),
        )
        .withColumn("loss", F.expr("sq_error + user_penalty + item_penalty"))
    )


def _filter_scored(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("cold_side") == "none")
