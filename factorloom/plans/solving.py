"""Deterministic least-squares queries on the saved model: single steps, fold-ins and warm starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.jobs.upserts import fold_in_batch, open_user_vectors
from factorloom.model import ITEM, USER
from factorloom.operators.alternating import ConvergenceTracker
from factorloom.operators.baseline import fit_biases
from factorloom.operators.explaining import explain_best_item
from factorloom.operators.fold_in import fold_in
from factorloom.operators.least_squares import (
    explode_normal_equations,
    solve_side,
    build_normal_equations,
)
from factorloom.operators.list_quality import list_changes
from factorloom.operators.profiling import explode_features
from factorloom.operators.splitting import in_latest_batches, latest_batch_ids
from factorloom.operators.training import refit
from factorloom.settings import FitSettings
from factorloom.sources.metrics import create_small_dataframe
from factorloom.sources.models import ModelStore
from factorloom.sources.tables import Tables
from factorloom.workspace import scratch_path

MOST_ITERATIONS = 30
STABLE_WITHIN = 0.001


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's normal equations from the saved item factors."""
    tables = Tables(spark, data_dir)
    items = tables.saved_factors(ITEM)
    equations = build_normal_equations(tables.usable_ratings(), USER, items)
    return explode_normal_equations(equations, items.rank).withColumnRenamed(
        "id", "user_id"
    )


def solve_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the user factors, holding the saved item factors fixed."""
    tables = Tables(spark, data_dir)
    factors = solve_side(tables.usable_ratings(), USER, tables.saved_factors(ITEM))
    return explode_features(factors).selectExpr(
        "id AS user_id", "dim", "n_rows", "factor"
    )


def solve_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the item factors, including new items, holding the saved user factors fixed."""
    tables = Tables(spark, data_dir)
    factors = solve_side(tables.usable_ratings(), ITEM, tables.saved_factors(USER))
    return explode_features(factors).selectExpr(
        "id AS item_id", "dim", "n_rows", "factor"
    )


def solve_implicit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for user factors, treating ratings as confidence and unrated pairs as weak negatives."""
    tables = Tables(spark, data_dir)
    settings = FitSettings(implicit=True)
    factors = solve_side(
        tables.usable_ratings(), USER, tables.saved_factors(ITEM), settings
    )
    return explode_features(factors).selectExpr(
        "id AS user_id", "dim", "n_rows AS n_positive", "factor"
    )


def explain_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top unrated item and their three ratings that contribute most to it."""
    tables = Tables(spark, data_dir)
    return explain_best_item(tables.usable_ratings(), tables.saved_factors(ITEM))


def fold_in_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute factors for users in the latest batch and upsert them into the saved factors."""
    tables = Tables(spark, data_dir)
    model = tables.saved_model()
    vectors = open_user_vectors(model.users, scratch_path(spark, "user-factors"))
    latest_batch_id = max(latest_batch_ids(tables.read("ratings"), 1), default=0)
    fold_in_batch(vectors, tables.usable_ratings(), latest_batch_id, model.items)
    merged = explode_features(vectors.read_outcomes(untouched="kept"))
    return merged.selectExpr("id AS user_id", "dim", "outcome", "factor")


def refresh_changed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the changes to users' top-10 lists after folding in the latest batch."""
    tables = Tables(spark, data_dir)
    ratings = tables.usable_ratings()
    model = tables.saved_model()
    new_ratings = ratings.filter(in_latest_batches(tables.read("ratings")))
    return list_changes(model, fold_in(ratings, new_ratings, model.items))


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a deterministic refit, warm-started from the saved user factors."""
    tables = Tables(spark, data_dir)
    model = refit(tables.usable_ratings(), tables.saved_factors(USER))
    return explode_features(model.stacked()).select(
        "side", "id", "dim", "n_rows", "factor"
    )


def refit_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit from the saved user factors until convergence and return the loss per iteration."""
    tables = Tables(spark, data_dir)
    ratings = tables.usable_ratings()
    settings = FitSettings(iterations=MOST_ITERATIONS)
    convergence = ConvergenceTracker(ratings, STABLE_WITHIN)
    model = refit(ratings, tables.saved_factors(USER), settings, until=convergence)
    ModelStore(spark, scratch_path(spark, "model")).publish(model, settings)
    rows = [
        {"round_no": step.iteration, "loss": step.loss, "train_rmse": step.rmse}
        for step in convergence.progress
    ]
    return create_small_dataframe(
        spark, rows, "round_no int, loss double, train_rmse double"
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of the global mean rating plus user and item biases."""
    return fit_biases(Tables(spark, data_dir).usable_ratings())
