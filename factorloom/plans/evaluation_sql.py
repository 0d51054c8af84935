"""DuckDB reference SQL for the `evaluation` queries."""

from factorloom.plans.shared_sql import (
    PREDICTED,
    SCORE,
    SCORED,
    USABLE_RATINGS,
    rank_sql,
)

SCORE_PAIRS = f"""
SELECT p.user_id, p.item_id, {SCORE} AS prediction,
       CASE WHEN u.user_id IS NULL AND i.item_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' WHEN i.item_id IS NULL THEN 'item'
            ELSE 'none' END AS cold_side
FROM (SELECT DISTINCT user_id, item_id FROM ratings) p
LEFT JOIN user_factors u ON u.user_id = p.user_id
LEFT JOIN item_factors i ON i.item_id = p.item_id
WHERE p.user_id IS NOT NULL AND p.item_id IS NOT NULL
"""

RATES_AND_PREDS_EXPORT = f"""
SELECT user_id, item_id, rating, prediction, error * error AS sq_error FROM {SCORED}
"""

SCORES_SORTED = f"""
SELECT row_number() OVER (ORDER BY user_id DESC, item_id) AS row_no, user_id, item_id, prediction
FROM {SCORED} ORDER BY row_no
"""

MODEL_ERROR_METRICS = f"""
SELECT count(error) AS n_scored, count(*) - count(error) AS n_cold, avg(error * error) AS mse,
       sqrt(mse) AS rmse, avg(abs(error)) AS mae
FROM {PREDICTED}
"""

COLD_START_COUNTS = f"""
SELECT batch_id, count(prediction) AS n_scored,
       count(*) FILTER (cold_user AND NOT cold_item) AS n_cold_user,
       count(*) FILTER (cold_item AND NOT cold_user) AS n_cold_item,
       count(*) FILTER (cold_user AND cold_item) AS n_cold_both,
       count(DISTINCT user_id) FILTER (cold_user) AS n_unknown_users,
       count(DISTINCT item_id) FILTER (cold_item) AS n_unknown_items
FROM {PREDICTED} GROUP BY batch_id
"""

ERRORS_PER_ITEM = f"""
SELECT item_id, count(*) AS n_rows, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse,
       first(user_id ORDER BY abs(error) DESC, user_id) AS worst_user_id
FROM {SCORED} GROUP BY item_id
"""

ERRORS_BY_USER_ACTIVITY = f"""
SELECT pow(2, floor(log2(n + 0.5)))::BIGINT AS band, count(*) AS n_users, sum(n)::BIGINT AS n_rows,
       sqrt(sum(sq_error) / sum(n)) AS rmse, avg(sqrt(sq_error / n)) AS mean_user_rmse
FROM (SELECT count(*) AS n, sum(error * error) AS sq_error FROM {SCORED} GROUP BY user_id)
GROUP BY band
"""

_PENALTY = """(
    SELECT 0.01 * coalesce(sum(n * list_dot_product(features::DOUBLE[], features::DOUBLE[])), 0)
    FROM (SELECT {side}_id, count(*) AS n FROM scored GROUP BY 1)
    JOIN {side}_factors USING ({side}_id)
)"""

REGULARIZED_LOSS = f"""
WITH scored AS {SCORED}
SELECT *, sq_error + user_penalty + item_penalty AS loss
FROM (
    SELECT count(*) AS n_rows, coalesce(sum(error * error), 0) AS sq_error,
           {_PENALTY.format(side="user")} AS user_penalty,
           {_PENALTY.format(side="item")} AS item_penalty
    FROM scored
)
"""

PREDICTION_CALIBRATION = f"""
SELECT floor(prediction * 2) / 2 AS predicted_from, count(*) AS n_rows,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
       sqrt(avg(error * error)) AS rmse
FROM {SCORED} GROUP BY predicted_from
"""

_SCORES_OF_NEW_ITEMS = f"""
    SELECT u.user_id, i.item_id, {SCORE} AS score FROM user_factors u, item_factors i
    WHERE NOT EXISTS (FROM earlier e WHERE e.user_id = u.user_id AND e.item_id = i.item_id)
"""

RANKING_METRICS = f"""
WITH recent_loads AS (SELECT DISTINCT batch_id FROM ratings ORDER BY batch_id DESC LIMIT 7),
earlier AS (SELECT user_id, item_id FROM {USABLE_RATINGS} WHERE batch_id NOT IN (FROM recent_loads)),
relevant AS (
    SELECT user_id, item_id FROM {USABLE_RATINGS} WHERE batch_id IN (FROM recent_loads) AND rating >= 4
    EXCEPT FROM earlier
),
lists AS (
    FROM {rank_sql(_SCORES_OF_NEW_ITEMS, "user_id", "score DESC, item_id")} WHERE list_rank <= 10
)
SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
       n_hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(k + 1) FOR k IN generate_series(1, least(10, n_relevant))])
           AS ndcg_at_10
FROM (
    SELECT user_id, count(*) AS n_relevant, count(list_rank) AS n_hits,
           coalesce(sum(1 / log2(list_rank + 1)), 0) AS gain
    FROM relevant JOIN user_factors USING (user_id) LEFT JOIN lists USING (user_id, item_id)
    GROUP BY user_id
)
"""

FACTOR_SUMMARY = """
SELECT side, dim, count(*) AS n_ids, avg(factor) AS mean_factor, stddev_pop(factor) AS std_factor,
       min(factor) AS min_factor, max(factor) AS max_factor
FROM (
    SELECT side, (generate_subscripts(features, 1) - 1)::INTEGER AS dim,
           unnest(features)::DOUBLE AS factor
    FROM (
        SELECT 'user' AS side, features FROM user_factors
        UNION ALL SELECT 'item', features FROM item_factors
    )
)
GROUP BY side, dim
"""
