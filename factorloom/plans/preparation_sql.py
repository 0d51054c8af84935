"""DuckDB reference SQL for the `preparation` queries."""

from factorloom.plans.shared_sql import PARSED_HISTORY, USABLE_RATINGS, trim_sql

_PAIR = "PARTITION BY user_id, item_id"
_LATEST_FIRST = "ORDER BY ts DESC NULLS LAST, batch_id DESC, rating DESC"
_IS_LATEST = f"row_number() OVER ({_PAIR} {_LATEST_FIRST}) = 1"

_RATED_IDS = """(
    SELECT side, id, min(batch_id) AS first_batch
    FROM (
        SELECT 'user' AS side, user_id AS id, batch_id FROM ratings
        UNION ALL SELECT 'item', item_id, batch_id FROM ratings
    )
    WHERE id IS NOT NULL GROUP BY side, id
)"""

VALIDATE_RATINGS = """
SELECT batch_id,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN item_id IS NULL THEN 'no_item'
            WHEN rating IS NULL THEN 'no_rating' WHEN NOT isfinite(rating) THEN 'not_finite'
            ELSE 'ok' END AS status,
       count(*) AS n_rows
FROM ratings GROUP BY 1, 2
"""

DEDUPE_LATEST = f"""
SELECT user_id, item_id, rating, ts, count(*) OVER ({_PAIR}) AS n_rows
FROM {USABLE_RATINGS} QUALIFY {_IS_LATEST}
"""

DEDUPE_SUM = f"""
SELECT user_id, item_id, sum(rating) AS rating_sum, count(*) AS n_lines
FROM {PARSED_HISTORY} WHERE reason IS NULL GROUP BY user_id, item_id
"""

MERGE_RATING_BATCH = f"""
SELECT user_id, item_id, rating, ts, batch_id,
       CASE WHEN bool_and(is_new) OVER ({_PAIR}) THEN 'inserted' WHEN is_new THEN 'updated'
            WHEN bool_or(is_new) OVER ({_PAIR}) THEN 'stale' ELSE 'untouched' END AS outcome
FROM (SELECT *, batch_id = (SELECT max(batch_id) FROM ratings) AS is_new FROM {USABLE_RATINGS})
QUALIFY {_IS_LATEST}
"""

HASH_SPLIT = f"""
SELECT *, CASE WHEN hash_bucket < 80 THEN 'train' ELSE 'test' END AS split_name
FROM (
    SELECT user_id, item_id, count(*) AS n_rows,
           (('0x' || md5(user_id || ':' || item_id)[1:8])::BIGINT % 100)::INTEGER AS hash_bucket
    FROM {USABLE_RATINGS} GROUP BY user_id, item_id
)
"""

ID_INDEX = f"""
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INTEGER AS idx
FROM {_RATED_IDS}
"""

ID_INDEX_EXTEND = f"""
WITH stored AS (
    SELECT 'user' AS side, user_id AS id, NULL::BIGINT AS first_batch FROM user_factors
    UNION ALL SELECT 'item', item_id, NULL FROM item_factors
)
SELECT side, id,
       (row_number() OVER (PARTITION BY side ORDER BY first_batch NULLS FIRST, id) - 1)::INTEGER
           AS idx,
       first_batch
FROM (FROM stored UNION ALL FROM {_RATED_IDS} ANTI JOIN stored USING (side, id))
"""

ENCODE_TEXT_IDS = f"""
SELECT line_id, (dense_rank() OVER (ORDER BY user_text) - 1)::INTEGER AS user_idx,
       (dense_rank() OVER (ORDER BY item_text) - 1)::INTEGER AS item_idx, rating
FROM (
    SELECT line_id, rating, {trim_sql("f[1]")} AS user_text, {trim_sql("f[2]")} AS item_text
    FROM {PARSED_HISTORY}
)
WHERE user_text <> '' AND item_text <> '' AND isfinite(rating)
"""

RATING_MATRIX_PROFILE = f"""
WITH cells AS (SELECT count(*) AS n FROM {USABLE_RATINGS} GROUP BY user_id, item_id)
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs,
       (SELECT count(*) FROM cells WHERE n > 1) AS n_repeated_pairs,
       n_pairs / nullif(n_users::DOUBLE * n_items, 0) AS density,
       avg(rating) AS mean_rating, stddev_pop(rating) AS std_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM {USABLE_RATINGS}
"""

RATING_COUNTS_PER_ID = f"""
SELECT 'user' AS side, user_id AS id, count(*) AS n_rows, count(DISTINCT item_id) AS n_partners,
       avg(rating) AS mean_rating
FROM {USABLE_RATINGS} GROUP BY user_id
UNION ALL
SELECT 'item', item_id, count(*), count(DISTINCT user_id), avg(rating)
FROM {USABLE_RATINGS} GROUP BY item_id
"""
