"""Model fitting tests. Initialization is random, so they check properties, not exact results."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.functions.clock import DAY
from factorloom.operators.selection import compare_feedback_methods
from factorloom.plans import streams, training
from factorloom.plans.ingest_sql import PARSE_LENIENT_LINES, PARSE_STRICT_LINES
from factorloom.plans.preparation_sql import DEDUPE_LATEST
from factorloom.plans.shared_sql import PARSED_HISTORY, PARSED_MESSAGES
from factorloom.settings import FitSettings
from factorloom.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.support import (
    assert_close,
    assert_same_rows,
    frame,
    on_sample_tables,
    run_sql,
)


def assert_counts(result, ratings, column="n_rows"):
    for side in ("user", "item"):
        rows = result[result.side == side]
        assert rows.id.is_unique
        assert (
            dict(zip(rows.id, rows[column]))
            == ratings[f"{side}_id"].value_counts().to_dict()
        )


def assert_well_fitted(result, ratings, penalty, column="features"):
    users, items = (
        brute.to_vector_dict(result, side, column) for side in ("user", "item")
    )
    assert_close(users, brute.solve(ratings, "user", items, penalty))
    refit_items = brute.solve(ratings, "item", users, penalty)
    loss = brute.loss(ratings, users, items, penalty)
    assert brute.loss(ratings, users, refit_items, penalty) > 0.9 * loss
    assert brute.squared_error(ratings, users, items) < brute.item_mean_squared_error(
        ratings
    )


def get_top_items(result, seen=None, column="features"):
    users, items = (
        brute.to_vector_dict(result, side, column) for side in ("user", "item")
    )
    item_ids = np.array(list(items))
    item_matrix = brute.stacked(items, items)
    seen_by_user = (
        {} if seen is None else seen.groupby("user_id").item_id.agg(list).to_dict()
    )
    top_items = {}
    for user, vector in users.items():
        ranked_ids, _ = brute.rank_candidates(vector, item_ids, item_matrix)
        top_items[user] = ranked_ids[~np.isin(ranked_ids, seen_by_user.get(user, []))][
            :10
        ].tolist()
    return top_items


def assert_recommendations(result, seen=None):
    users = result[result.side == "user"]
    assert dict(zip(users.id, map(list, users.top_items))) == get_top_items(
        result, seen
    )
    assert result[result.side == "item"].top_items.isna().all()


def rmse(rows):
    return np.sqrt(((rows.rating - rows.prediction) ** 2).mean())


def is_covered(rows, train):
    return rows.user_id.isin(train.user_id) & rows.item_id.isin(train.item_id)


def hash_user_item_pairs(ratings):
    keys = (
        f"{user}:{item}".encode()
        for user, item in zip(ratings.user_id, ratings.item_id)
    )
    return np.array([int(hashlib.md5(key).hexdigest()[:8], 16) for key in keys])


@on_sample_tables
def test_fit_with_64_bit_ids(spark, data_dir):
    result = training.fit_factors(spark, data_dir)
    ratings = brute.usable_ratings(data_dir)
    assert result.schema.simpleString() == (
        "struct<side:string,id:bigint,n_rows:bigint,features:array<float>>"
    )
    result = result.toPandas()
    assert_counts(result, ratings)
    assert_well_fitted(result, ratings, 0.01)


@on_sample_tables
def test_nightly_job_fits_latest_ratings_and_recommends_unrated_items(spark, data_dir):
    result = training.batch_recommend_job(spark, data_dir).toPandas()
    latest_ratings = run_sql(data_dir, DEDUPE_LATEST).to_pandas()
    assert_counts(result, latest_ratings)
    assert_well_fitted(result, latest_ratings, 0.1)
    assert_recommendations(result, seen=latest_ratings)


@on_sample_tables
def test_implicit_fit(spark, data_dir):
    result = training.fit_implicit_recommend(spark, data_dir).toPandas()
    pairs = brute.positive_pairs(brute.load_accepted_ratings(data_dir, PARSED_HISTORY))
    users, items = (brute.to_vector_dict(result, side) for side in ("user", "item"))
    assert_counts(result, pairs, "n_positive")
    assert_close(users, brute.solve_implicit(pairs, "user", items))
    refit_loss = brute.implicit_loss(
        pairs, users, brute.solve_implicit(pairs, "item", users), 0.01
    )
    assert refit_loss > 0.95 * brute.implicit_loss(pairs, users, items, 0.01)
    assert_recommendations(result, seen=pairs)


def test_popularity_baseline_is_evaluated_on_last_week(spark, sample_dir):
    last_week_predicate = (
        "shipped_at > (SELECT max(shipped_at) FROM history_lines) - INTERVAL 7 DAY"
    )
    query = f"SELECT user_id, item_id, rating, {last_week_predicate} AS recent FROM {PARSED_HISTORY}"
    ratings = run_sql(sample_dir, f"{query} WHERE reason IS NULL").to_pandas()
    train = ratings[~ratings.recent]
    test_positives = ratings[ratings.recent & (ratings.rating > 0)]
    rater_counts = train.groupby("item_id").user_id.nunique()
    ranked_ids = sorted(
        rater_counts.index, key=lambda item: (-rater_counts[item], item)
    )
    precisions = []
    for user, user_ratings in train.groupby("user_id"):
        seen = set(user_ratings.item_id)
        relevant = set(test_positives.item_id[test_positives.user_id == user]) - seen
        if relevant and len(brute.positive_pairs(user_ratings)):
            precisions.append(
                len(
                    relevant & {*[item for item in ranked_ids if item not in seen][:10]}
                )
                / 10
            )
    metrics = (
        training.compare_feedback_modes(spark, sample_dir)
        .toPandas()
        .set_index("method")
    )
    assert list(metrics.n_users) == [len(precisions)] * 3
    assert metrics.precision_at_10["popular"] == pytest.approx(np.mean(precisions))


def test_only_implicit_model_learns_preferences_from_interactions_alone(spark):
    rng = np.random.default_rng(0)
    rows = [
        (user, int(30 * (user % 4) + item), float(rng.integers(1, 9)), i >= 15)
        for user in range(120)
        for i, item in enumerate(rng.permutation(30)[:25])
    ]
    ratings = frame(
        spark, rows, "user_id int, item_id int, rating double, recent boolean"
    )
    metrics = compare_feedback_methods(ratings, F.col("recent"), FitSettings(rank=4))
    precision = dict(metrics.select("method", "precision_at_10").collect())
    assert (
        precision["implicit"]
        > 0.6
        > 0.3
        > max(precision["explicit"], precision["popular"])
    )


@on_sample_tables
def test_holdout_job(spark, data_dir):
    result = training.holdout_rmse_job(spark, data_dir)
    expected = run_sql(data_dir, PARSE_STRICT_LINES).drop_columns("line_id")
    assert_same_rows(result.select(*expected.column_names), expected)
    rows = result.toPandas()
    train = rows[rows.split_name == "train"]
    test = rows[rows.split_name == "test"]
    assert abs(len(train) - 0.8 * len(rows)) < 2 * np.sqrt(len(rows))
    assert (rows.prediction.notna() == is_covered(rows, train)).all()
    assert rows.test_rmse.unique() == pytest.approx([rmse(test)])
    assert rmse(train) ** 2 * len(train) < brute.item_mean_squared_error(train)


@on_sample_tables
def test_fit_and_export_job(spark, data_dir):
    result = training.fit_score_export_job(spark, data_dir)
    expected = run_sql(data_dir, PARSE_LENIENT_LINES).drop_columns("line_id")
    assert_same_rows(result.select(*expected.column_names), expected)
    rows = result.toPandas()
    assert (rows.groupby(["user_id", "item_id"]).prediction.nunique() == 1).all()
    assert rows.mse.unique() == pytest.approx([rmse(rows) ** 2])
    assert rows.mse.sum() < brute.item_mean_squared_error(rows)


@on_sample_tables
def test_cross_validation_predicts_out_of_fold(spark, data_dir):
    result = training.cross_validate(spark, data_dir)
    ratings = brute.usable_ratings(data_dir).drop(columns="batch_id")
    ratings["fold"] = hash_user_item_pairs(ratings) % 5
    assert_same_rows(result.select(*ratings.columns), ratings)
    rows = result.toPandas()
    for fold, held_out in rows.groupby("fold"):
        assert (
            held_out.prediction.notna() == is_covered(held_out, rows[rows.fold != fold])
        ).all()
        assert held_out.fold_rmse.unique() == pytest.approx([rmse(held_out)])
        assert len(rows) < 10_000 or rmse(held_out) < ratings.rating.std()


def test_tuning_selects_stronger_regularization(spark, sample_dir):
    trials = training.tune_rank_and_penalty(spark, sample_dir).toPandas()
    ratings = brute.usable_ratings(sample_dir)
    is_train = hash_user_item_pairs(ratings) % 100 < 80
    train = ratings[is_train]
    test = ratings[~is_train & is_covered(ratings, train)].assign(
        prediction=train.rating.mean()
    )
    assert set(zip(trials.n_train, trials.n_scored)) == {(len(train), len(test))}
    assert list(trials.baseline_rmse) == pytest.approx([rmse(test)] * 6)
    low_penalty_trials = trials[trials.penalty == "0.01"].sort_values("model_rank")
    assert low_penalty_trials.train_rmse.is_monotonic_decreasing
    [best] = trials[trials.is_best].itertuples()
    assert (best.penalty, best.test_rmse) == ("0.1", trials.test_rmse.min())
    assert best.train_rmse < best.test_rmse < best.baseline_rmse


@on_sample_tables
def test_backtest_trains_on_earlier_batches_only(spark, data_dir):
    trials = training.backtest_by_batch(spark, data_dir).orderBy("batch_id").collect()
    ratings = brute.usable_ratings(data_dir)
    assert [trial.batch_id for trial in trials] == sorted(ratings.batch_id.unique())[
        -3:
    ]
    for trial in trials:
        train = ratings[ratings.batch_id < trial.batch_id]
        batch = ratings[ratings.batch_id == trial.batch_id]
        test = batch[is_covered(batch, train)].assign(prediction=train.rating.mean())
        assert trial[1:4] == (len(train), len(test), len(batch) - len(test))
        assert trial.baseline_rmse == pytest.approx(rmse(test))
        assert (
            len(train) < 10_000
            or trial.train_rmse < trial.test_rmse < trial.baseline_rmse
        )


@on_sample_tables
def test_promotion_publishes_model_with_lower_rmse(spark, data_dir):
    [decision] = training.refit_and_promote(spark, data_dir).collect()
    ratings = brute.usable_ratings(data_dir)
    users, items = (
        brute.load_saved_vectors(data_dir, side) for side in ("user", "item")
    )
    is_latest_batch = ratings.batch_id == ratings.batch_id.max()
    in_saved_model = ratings.user_id.isin(list(users)) & ratings.item_id.isin(
        list(items)
    )
    held_out = ratings[
        is_latest_batch
        & in_saved_model
        & is_covered(ratings, ratings[~is_latest_batch])
    ]
    assert (decision.n_train, decision.n_compared) == (
        (~is_latest_batch).sum(),
        len(held_out),
    )
    saved_mse = brute.squared_error(held_out, users, items) / len(held_out)
    assert decision.saved_rmse == pytest.approx(np.sqrt(saved_mse))
    assert decision.published == (
        "refit" if decision.refit_rmse < decision.saved_rmse else "saved"
    )
    assert decision.published_rmse == pytest.approx(
        min(decision.refit_rmse, decision.saved_rmse)
    )
    assert len(ratings) < 10_000 or decision.refit_rmse < held_out.rating.std()


@on_sample_tables
def test_different_seeds_give_good_fits_with_different_recommendations(spark, data_dir):
    result = training.refit_stability(spark, data_dir).toPandas()
    ratings = brute.usable_ratings(data_dir)
    assert_counts(result, ratings)
    for column in ("features_a", "features_b"):
        assert_well_fitted(result, ratings, 0.01, column)
    top_a = get_top_items(result, column="features_a")
    top_b = get_top_items(result, column="features_b")
    users = result[result.side == "user"]
    assert top_a != top_b
    assert dict(zip(users.id, users.n_common)) == {
        user: len({*top_a[user]} & {*top_b[user]}) for user in top_a
    }
    assert result[result.side == "item"].n_common.isna().all()


@on_sample_tables
def test_stream_refit_trains_final_model_on_all_ratings(spark, data_dir):
    result = streams.stream_refit_job(spark, data_dir).toPandas()
    sources = [
        brute.load_accepted_ratings(data_dir, sql)
        for sql in (PARSED_HISTORY, PARSED_MESSAGES)
    ]
    ratings = pd.concat(sources, ignore_index=True)
    users, items = (brute.to_vector_dict(result, side) for side in ("user", "item"))
    assert_counts(result, ratings)
    assert_close(users, brute.solve(ratings, "user", items))
    assert brute.squared_error(ratings, users, items) < brute.item_mean_squared_error(
        ratings
    )
    assert_recommendations(result)


def assert_every_interval_is_listed(recommendations, data_dir, interval_seconds):
    valid_messages_sql = f"{PARSED_MESSAGES} WHERE reason IS NULL"
    batch_end_expr = f"(epoch_us(received_at) // {interval_seconds * 10**6} + 1) * {interval_seconds}"
    batch_ends = run_sql(
        data_dir,
        f"SELECT DISTINCT {batch_end_expr} FROM {valid_messages_sql} ORDER BY 1",
    )[0].to_pylist()
    assert sorted(recommendations.batch_end.unique()) == batch_ends
    for batch_end in batch_ends:
        history_sql = f"(FROM {PARSED_HISTORY} WHERE epoch(shipped_at) < {batch_end})"
        messages_sql = f"(FROM {PARSED_MESSAGES} WHERE {batch_end_expr} = {batch_end})"
        train = pd.concat(
            [
                brute.load_accepted_ratings(data_dir, sql)
                for sql in (history_sql, messages_sql)
            ]
        )
        batch = recommendations[recommendations.batch_end == batch_end]
        top_n = min(10, train.item_id.nunique())
        assert batch.user_id.value_counts().to_dict() == dict.fromkeys(
            train.user_id, top_n
        )
        assert batch.item_id.isin(train.item_id).all()


def test_daily_recommendations_use_history_to_date_and_same_day_messages(
    spark, sample_dir
):
    recommendations = streams.stream_refit_daily_lists(spark, sample_dir).toPandas()
    assert recommendations.batch_end.nunique() == 7
    assert_every_interval_is_listed(recommendations, sample_dir, DAY)


def test_recommends_for_each_six_second_window_with_valid_ratings(spark, tmp_path):
    def make_timestamp(offset_seconds):
        return datetime.fromtimestamp(6000 + offset_seconds, UTC)

    # The second and fourth messages are deliberately malformed and should be rejected.
    messages = [
        (1, "1,1,1"),
        (2, "none"),
        (5.999, "2,1,1"),
        (7, "none"),
        (12, "3,2,1"),
        (40, "4,3,1"),
    ]
    tables = {
        "topic_messages": [
            (i, make_timestamp(seconds), text)
            for i, (seconds, text) in enumerate(messages)
        ],
        "history_lines": [
            (0, "a", make_timestamp(6), "8,8,1"),
            (1, "a", make_timestamp(30), "9,9,1"),
        ],
    }
    for name, rows in tables.items():
        frame(spark, rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    recommendations = streams.stream_refit_daily_lists(
        spark, str(tmp_path), seconds=6
    ).toPandas()
    assert sorted(recommendations.batch_end.unique()) == [6006, 6018, 6042]
    assert recommendations.groupby("batch_end").user_id.agg(set).tolist() == [
        {1, 2},
        {3, 8},
        {4, 8, 9},
    ]
