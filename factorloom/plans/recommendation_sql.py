"""DuckDB reference SQL for the `recommendation` queries, using brute-force scoring of all pairs."""

from factorloom.plans.shared_sql import SCORE, USABLE_RATINGS, rank_sql

_ALL_SCORES = (
    f"SELECT u.user_id, i.item_id, {SCORE} AS score FROM user_factors u, item_factors i"
)
_UNSEEN_SCORES = (
    f"FROM ({_ALL_SCORES}) ANTI JOIN {USABLE_RATINGS} USING (user_id, item_id)"
)
_BEST_ITEM = "score DESC, item_id"
_BEST_USER = "score DESC, user_id"
_RATERS = f"(SELECT item_id, count(DISTINCT user_id) AS n_raters FROM {USABLE_RATINGS} GROUP BY item_id)"


def _top_items_sql(scores: str) -> str:
    ranked = rank_sql(scores, "user_id", _BEST_ITEM)
    return (
        f"SELECT user_id, list_rank, item_id, score FROM {ranked} WHERE list_rank <= 10"
    )


def _top_users_sql(scores: str) -> str:
    ranked = rank_sql(scores, "item_id", _BEST_USER)
    return (
        f"SELECT item_id, list_rank, user_id, score FROM {ranked} WHERE list_rank <= 10"
    )


def _answers(side: str, partner: str, scores: str) -> str:
    requested_scores = f"FROM ({scores}) SEMI JOIN checked USING ({side}_id)"
    return f"""
    WITH checked AS (
        SELECT DISTINCT request_id, {side}_id, coalesce(top_n, 10) AS n,
               CASE WHEN {side}_id IS NULL OR n < 1 THEN 'bad_request'
                    WHEN features IS NULL THEN 'unknown_{side}' ELSE 'ok' END AS status
        FROM {side}_requests LEFT JOIN {side}_factors USING ({side}_id)
    )
    SELECT request_id, list_rank, status, {partner}_id, score
    FROM checked
    JOIN {rank_sql(requested_scores, f"{side}_id", f"score DESC, {partner}_id")} USING ({side}_id)
    WHERE status = 'ok' AND list_rank <= n
    UNION ALL
    SELECT request_id, 0, status, NULL, NULL FROM checked WHERE status <> 'ok'
    """


TOP_ITEMS_ONE_USER = _top_items_sql(f"{_ALL_SCORES} WHERE u.user_id = 2")

TOP_USERS_ONE_ITEM = _top_users_sql(
    f"{_ALL_SCORES} WHERE i.item_id = (SELECT min(item_id) FROM item_factors)"
)

TOP_ITEMS_ALL_USERS = _top_items_sql(_ALL_SCORES)

TOP_USERS_ALL_ITEMS = _top_users_sql(_ALL_SCORES)

TOP_UNSEEN_ITEMS = _top_items_sql(_UNSEEN_SCORES)

TOP_ITEMS_FOR_REQUESTS = _answers("user", "item", _ALL_SCORES)

AUDIENCE_FOR_ITEM_REQUESTS = _answers("item", "user", _UNSEEN_SCORES)

_OFFERS = f"""
    FROM (
        SELECT *, 'model' AS origin FROM ({_ALL_SCORES}) SEMI JOIN user_requests USING (user_id)
        UNION ALL
        SELECT user_id, item_id, n_raters, 'popular'
        FROM (SELECT user_id FROM user_requests EXCEPT SELECT user_id FROM user_factors), {_RATERS}
        WHERE user_id IS NOT NULL
    )
    ANTI JOIN {USABLE_RATINGS} USING (user_id, item_id)
"""

RECOMMEND_WITH_FALLBACK = f"""
SELECT user_id, list_rank, origin, item_id, score
FROM {rank_sql(_OFFERS, "user_id", _BEST_ITEM)} WHERE list_rank <= 10
"""

_CANDIDATE_SCORES = f"""
    SELECT c.request_id, c.item_id, c.place, {SCORE} AS score
    FROM (
        SELECT request_id, user_id, item_id, min(place) AS place
        FROM (
            SELECT request_id, user_id, unnest(candidates) AS item_id,
                   generate_subscripts(candidates, 1) AS place
            FROM user_requests
        )
        WHERE item_id IS NOT NULL GROUP BY ALL
    ) c
    LEFT JOIN user_factors u ON u.user_id = c.user_id
    LEFT JOIN item_factors i ON i.item_id = c.item_id
"""

RERANK_CANDIDATES = f"""
SELECT request_id, item_id, list_rank, score
FROM {rank_sql(_CANDIDATE_SCORES, "request_id", "score DESC NULLS LAST, place")}
"""

ITEM_EXPOSURE = f"""
SELECT item_id, count(list_rank) AS n_lists, count(*) FILTER (list_rank = 1) AS n_first,
       avg(list_rank) AS mean_rank, coalesce(any_value(n_raters), 0) AS n_raters
FROM item_factors
LEFT JOIN ({TOP_ITEMS_ALL_USERS}) USING (item_id)
LEFT JOIN {_RATERS} USING (item_id)
GROUP BY item_id
"""

_ITEM_COSINES = f"""
    WITH measured AS (
        SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS length
        FROM item_factors WHERE length > 0
    )
    SELECT u.item_id, i.item_id AS similar_item_id,
           round({SCORE} / (u.length * i.length), 9) AS cosine
    FROM measured u, measured i WHERE u.item_id <> i.item_id
"""

SIMILAR_ITEMS = f"""
SELECT item_id, list_rank, similar_item_id, cosine
FROM {rank_sql(_ITEM_COSINES, "item_id", "cosine DESC, similar_item_id")} WHERE list_rank <= 10
"""
