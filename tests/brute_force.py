"""Naive single-machine reference implementations of the linear algebra, for verifying results."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pandas as pd

from factorloom.plans.shared_sql import USABLE_RATINGS
from tests.support import run_sql

Vectors = dict[int, np.ndarray]

OPPOSITE_SIDE = {"user": "item", "item": "user"}


def usable_ratings(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"SELECT * EXCLUDE (ts) FROM {USABLE_RATINGS}").to_pandas()


def load_accepted_ratings(data_dir: str, parsed_relation: str) -> pd.DataFrame:
    statement = (
        f"SELECT user_id, item_id, rating FROM {parsed_relation} WHERE reason IS NULL"
    )
    return run_sql(data_dir, statement).to_pandas()


def load_saved_vectors(data_dir: str, side: str) -> Vectors:
    table = run_sql(data_dir, f"SELECT {side}_id AS id, features FROM {side}_factors")
    return to_vector_dict(table.to_pandas())


def to_vector_dict(
    table: pd.DataFrame, side: str | None = None, column: str = "features"
) -> Vectors:
    rows = table if side is None else table[table.side == side]
    return {
        key: np.asarray(vector, dtype=float)
        for key, vector in zip(rows.id, rows[column])
    }


def stacked(vectors: Vectors, ids: Collection[int]) -> np.ndarray:
    return np.array([vectors[key] for key in ids])


def solve_ridge(design: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Solve ridge regression as augmented least squares, avoiding the normal equations."""
    rank = design.shape[1]
    augmented = np.vstack([design, np.sqrt(penalty) * np.eye(rank)])
    return np.linalg.lstsq(augmented, np.concatenate([targets, np.zeros(rank)]))[0]


def solve(
    ratings: pd.DataFrame, side: str, fixed: Vectors, penalty: float = 0.01
) -> Vectors:
    fixed_id_col = f"{OPPOSITE_SIDE[side]}_id"
    matched_df = ratings[ratings[fixed_id_col].isin(list(fixed))]
    return {
        key: solve_ridge(
            stacked(fixed, rows[fixed_id_col]),
            rows.rating.to_numpy(),
            penalty * len(rows),
        )
        for key, rows in matched_df.groupby(f"{side}_id")
    }


def positive_pairs(ratings: pd.DataFrame) -> pd.DataFrame:
    return (
        ratings.groupby(["user_id", "item_id"], as_index=False)
        .rating.sum()
        .query("rating > 0")
    )


def solve_implicit(
    pairs: pd.DataFrame,
    side: str,
    fixed: Vectors,
    penalty: float = 0.01,
    confidence: float = 1.0,
) -> Vectors:
    fixed_id_col = f"{OPPOSITE_SIDE[side]}_id"
    fixed_ids = pd.Index(list(fixed))
    matrix = stacked(fixed, fixed)
    factors = {}
    for key, rows in pairs[pairs[fixed_id_col].isin(fixed_ids)].groupby(f"{side}_id"):
        ratings = np.zeros(len(fixed_ids))
        ratings[fixed_ids.get_indexer(rows[fixed_id_col])] = rows.rating
        sqrt_weights = np.sqrt(1 + confidence * ratings)
        factors[key] = solve_ridge(
            matrix * sqrt_weights[:, None],
            sqrt_weights * (ratings > 0),
            penalty * len(rows),
        )
    return factors


def predict_ratings(
    ratings: pd.DataFrame, users: Vectors, items: Vectors
) -> np.ndarray:
    return (stacked(users, ratings.user_id) * stacked(items, ratings.item_id)).sum(
        axis=1
    )


def squared_error(ratings: pd.DataFrame, users: Vectors, items: Vectors) -> float:
    return ((ratings.rating - predict_ratings(ratings, users, items)) ** 2).sum()


def sum_squared_norms(ratings: pd.DataFrame, users: Vectors, items: Vectors) -> float:
    return (
        stacked(users, ratings.user_id) ** 2 + stacked(items, ratings.item_id) ** 2
    ).sum()


def loss(
    ratings: pd.DataFrame, users: Vectors, items: Vectors, penalty: float = 0.01
) -> float:
    return squared_error(ratings, users, items) + penalty * sum_squared_norms(
        ratings, users, items
    )


def implicit_loss(
    pairs: pd.DataFrame, users: Vectors, items: Vectors, penalty: float
) -> float:
    all_pairs_loss = ((stacked(users, users) @ stacked(items, items).T) ** 2).sum()
    predicted = predict_ratings(pairs, users, items)
    corrections = ((1 + pairs.rating) * (1 - predicted) ** 2 - predicted**2).sum()
    return (
        all_pairs_loss + corrections + penalty * sum_squared_norms(pairs, users, items)
    )


def item_mean_squared_error(ratings: pd.DataFrame) -> float:
    """Return the sum of squared errors of a baseline that predicts each item's mean rating."""
    return (
        (ratings.rating - ratings.groupby("item_id").rating.transform("mean")) ** 2
    ).sum()


def rank_candidates(
    query: np.ndarray, ids: np.ndarray, matrix: np.ndarray, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ids and their scores by descending score, breaking ties by ascending id."""
    scores = sum(matrix[:, dim] * query[dim] for dim in range(len(query)))
    if decimals is not None:
        scores = (
            np.sign(scores)
            * np.floor(np.abs(scores) * 10**decimals + 0.5)
            / 10**decimals
        )
    order = np.lexsort((ids, -scores))
    return ids[order], scores[order]


def top_n_matches(
    queries: Vectors, candidates: Vectors, top_n: int = 10, decimals: int | None = None
) -> pd.DataFrame:
    ids = np.array(list(candidates))
    matrix = stacked(candidates, candidates)
    rows = [
        (query_id, rank, match_id, score)
        for query_id, query in queries.items()
        for rank, match_id, score in zip(
            range(1, top_n + 1), *rank_candidates(query, ids, matrix, decimals)
        )
    ]
    return pd.DataFrame(rows, columns=["id", "list_rank", "match_id", "score"])


def explode_factors(vectors: Vectors, id_col: str) -> pd.DataFrame:
    rows = [
        (key, dim, x) for key, vector in vectors.items() for dim, x in enumerate(vector)
    ]
    return pd.DataFrame(rows, columns=[id_col, "dim", "factor"])
