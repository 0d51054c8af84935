"""Deterministic solves and refits, checked against brute-force least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.explaining import explain_best_item
from factorloom.operators.least_squares import solve_side
from factorloom.operators.training import refit
from factorloom.plans import solving, streams
from factorloom.plans.preparation_sql import DEDUPE_LATEST
from factorloom.settings import FitSettings
from factorloom.sources.tables import Tables
from tests import brute_force as brute
from tests.support import assert_same_rows, factors, frame, run_sql

RATINGS = "user_id long, item_id long, rating double"


def compute_fold_in_factors(data_dir):
    ratings = brute.usable_ratings(data_dir)
    items = brute.load_saved_vectors(data_dir, "item")
    latest_batch_id = run_sql(data_dir, "SELECT max(batch_id) FROM ratings")[0][
        0
    ].as_py()
    matched = ratings[ratings.item_id.isin(list(items))]
    affected_users = matched.user_id[matched.batch_id == latest_batch_id]
    return brute.solve(matched[matched.user_id.isin(affected_users)], "user", items)


def warm_iterations(data_dir):
    ratings = brute.usable_ratings(data_dir)
    saved = brute.load_saved_vectors(data_dir, "user")
    users = {user: saved.get(user, np.zeros(10)) for user in ratings.user_id.unique()}
    while True:
        items = brute.solve(ratings, "item", users)
        users = brute.solve(ratings, "user", items)
        yield ratings, users, items


@pytest.mark.parametrize(
    ("side", "query"),
    [("user", solving.solve_user_factors), ("item", solving.solve_item_factors)],
)
def test_solves_one_side_with_opposite_factors_fixed(spark, data_dir, side, query):
    id_col = f"{side}_id"
    other_side = brute.OPPOSITE_SIDE[side]
    ratings = brute.usable_ratings(data_dir)
    fixed = brute.load_saved_vectors(data_dir, other_side)
    expected = brute.explode_factors(brute.solve(ratings, side, fixed), id_col)
    counts = ratings[ratings[f"{other_side}_id"].isin(list(fixed))][
        id_col
    ].value_counts()
    expected.insert(2, "n_rows", expected[id_col].map(counts))
    assert_same_rows(query(spark, data_dir), expected)


def test_implicit_solve_treats_unrated_items_as_zero_preference(spark, data_dir):
    items = brute.load_saved_vectors(data_dir, "item")
    pairs = brute.positive_pairs(brute.usable_ratings(data_dir))
    expected = brute.explode_factors(
        brute.solve_implicit(pairs, "user", items), "user_id"
    )
    counts = pairs[pairs.item_id.isin(list(items))].user_id.value_counts()
    expected.insert(2, "n_positive", expected.user_id.map(counts))
    assert_same_rows(solving.solve_implicit_users(spark, data_dir), expected)


def test_explanation_reports_score_contributions_of_rated_items(spark, data_dir):
    ratings = brute.usable_ratings(data_dir)
    items = brute.load_saved_vectors(data_dir, "item")
    ids = np.array(list(items))
    matrix = brute.stacked(items, items)
    users = brute.solve(ratings, "user", items)
    rows = []
    for user, rated in ratings[ratings.item_id.isin(ids)].groupby("user_id"):
        unrated = ~np.isin(ids, rated.item_id)
        ranked, scores = brute.rank_candidates(
            users[user], ids[unrated], matrix[unrated]
        )
        for top_item, score in zip(ranked[:1], scores):
            design = brute.stacked(items, rated.item_id)
            influence = np.linalg.pinv(
                np.vstack([design, np.sqrt(0.01 * len(rated)) * np.eye(10)])
            )
            terms = (
                (rated.rating * (items[top_item] @ influence)[: len(rated)])
                .groupby(rated.item_id)
                .sum()
            )
            top_terms = sorted(
                terms.items(), key=lambda term: (-round(term[1], 11), term[0])
            )[:3]
            rows += [
                (user, top_item, score, i + 1, *term)
                for i, term in enumerate(top_terms)
            ]
    result = solving.explain_top_item(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns))


@pytest.mark.parametrize("implicit", [False, True])
def test_contributions_sum_to_score(spark, odd_dir, implicit):
    tables = Tables(spark, odd_dir)
    settings = FitSettings(implicit=implicit)
    contributions = explain_best_item(
        tables.usable_ratings(), tables.saved_factors("item"), settings, 99
    )
    totals = contributions.groupBy("user_id", "score").sum("contribution").collect()
    assert totals and [row[2] for row in totals] == pytest.approx(
        [row.score for row in totals]
    )


def test_fold_in_upserts_only_users_in_latest_batch(spark, data_dir):
    saved = brute.load_saved_vectors(data_dir, "user")
    updates = compute_fold_in_factors(data_dir)
    outcomes = dict.fromkeys(saved, "kept")
    outcomes |= {user: "updated" if user in saved else "inserted" for user in updates}
    expected = brute.explode_factors(saved | updates, "user_id")
    expected.insert(2, "outcome", expected.user_id.map(outcomes))
    assert set(outcomes.values()) == {"kept", "updated", "inserted"}
    assert_same_rows(solving.fold_in_upsert(spark, data_dir), expected)


def test_emits_only_changed_recommendations(spark, data_dir):
    saved = brute.load_saved_vectors(data_dir, "user")
    updates = compute_fold_in_factors(data_dir)
    items = brute.load_saved_vectors(data_dir, "item")
    old_lists, new_lists = (
        brute.top_n_matches(users, items, decimals=6)[["id", "match_id", "list_rank"]]
        for users in ({user: saved[user] for user in updates if user in saved}, updates)
    )
    joined = old_lists.merge(new_lists, "outer", on=["id", "match_id"])
    joined.columns = ["user_id", "item_id", "old_rank", "new_rank"]
    expected = joined[joined.old_rank != joined.new_rank]
    assert_same_rows(solving.refresh_changed_lists(spark, data_dir), expected)


def test_streaming_fold_in_matches_batch_solve_of_latest_ratings(spark, data_dir):
    saved = brute.load_saved_vectors(data_dir, "user")
    items = brute.load_saved_vectors(data_dir, "item")
    latest = run_sql(data_dir, DEDUPE_LATEST).to_pandas()
    latest = latest[latest.item_id.isin(list(items))]
    expected = brute.explode_factors(
        saved | brute.solve(latest, "user", items), "user_id"
    )
    expected.insert(
        2, "n_pairs", expected.user_id.map(latest.user_id.value_counts()).fillna(0)
    )
    assert_same_rows(streams.stream_fold_in(spark, data_dir), expected)


def test_warm_start_matches_six_reference_iterations(spark, data_dir):
    iterations = warm_iterations(data_dir)
    ratings, users, items = [next(iterations) for _ in range(6)][-1]
    expected_dfs = []
    for side, vectors in (("user", users), ("item", items)):
        side_df = brute.explode_factors(vectors, "id")
        side_df.insert(0, "side", side)
        side_df.insert(
            3, "n_rows", side_df.id.map(ratings[f"{side}_id"].value_counts())
        )
        expected_dfs.append(side_df)
    assert_same_rows(
        solving.warm_start_refit(spark, data_dir),
        pd.concat(expected_dfs),
        tolerance=1e-8,
    )


def test_refit_stops_when_loss_converges(spark, data_dir):
    rows = []
    for iteration, (ratings, users, items) in zip(
        range(1, 31), warm_iterations(data_dir)
    ):
        rmse = np.sqrt(brute.squared_error(ratings, users, items) / len(ratings))
        rows.append((iteration, brute.loss(ratings, users, items), rmse))
        if iteration > 1 and rows[-1][1] >= 0.999 * rows[-2][1]:
            break
    expected = pd.DataFrame(rows, columns=["round_no", "loss", "train_rmse"])
    assert expected.loss.is_monotonic_decreasing
    assert_same_rows(solving.refit_until_stable(spark, data_dir), expected)


def test_solve_includes_duplicate_user_item_ratings(spark, layout):
    ratings = frame(spark, [(0, 0, 5.0), (0, 0, 1.0)], RATINGS)
    solved = solve_side(
        ratings, "user", factors(spark, {0: [1]}), FitSettings(penalty=0.1)
    ).first()
    assert solved.n_rows == 2
    assert solved.features == pytest.approx([6 / (2 + 0.1 * 2)])


def test_solves_numerically_singular_system(spark):
    ratings = frame(spark, [(0, 0, 4.0)], RATINGS)
    solved = solve_side(ratings, "user", factors(spark, {0: [1e20, 1e20]})).first()
    assert np.dot(solved.features, [1e20, 1e20]) == pytest.approx(4.0)


def test_refit_rejects_initial_factors_with_mismatched_rank(spark):
    with pytest.raises(ValueError, match="rank"):
        refit(frame(spark, [(0, 0, 4.0)], RATINGS), factors(spark, {0: [1, 2]}))
