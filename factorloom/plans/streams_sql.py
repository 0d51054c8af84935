"""DuckDB reference SQL for the final output of the `streams` queries over the recorded tables."""

from factorloom.plans.shared_sql import (
    EVENT_DAY,
    PARSED_MESSAGES,
    VALID_TS,
    PREDICTED,
    SCORE,
    USABLE_RATINGS,
    rank_sql,
)

STREAM_INGEST_MESSAGES = f"""
SELECT msg_offset, 'ok' AS status, user_id, item_id, rating, ts
FROM {PARSED_MESSAGES} WHERE reason IS NULL
UNION ALL
SELECT msg_offset, reason, NULL, NULL, NULL, NULL FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL
"""

STREAM_DAILY_COUNTS = f"""
SELECT {EVENT_DAY} AS event_day, count(*) AS n_ratings, sum(rating) AS rating_sum,
       count(*) FILTER (epoch_us(received_at) > (ts + 3600) * 1000000) AS n_late
FROM {PARSED_MESSAGES} WHERE reason IS NULL AND {VALID_TS} GROUP BY event_day
"""

STREAM_TOPIC_HEALTH = f"""
SELECT epoch(date_trunc('hour', received_at))::BIGINT AS hour_start,
       coalesce(reason, 'ok') AS status, count(*) AS n_messages
FROM {PARSED_MESSAGES} GROUP BY hour_start, status
"""

STREAM_LATEST_RATINGS = f"""
SELECT user_id, item_id, rating, ts, msg_offset FROM {PARSED_MESSAGES} WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, msg_offset DESC
) = 1
"""

STREAM_ERROR_MONITOR = f"""
SELECT ts // 3600 * 3600 AS hour_start, count(error) AS n_scored, count(*) - count(error) AS n_cold,
       sqrt(avg(error * error)) AS rmse
FROM {PREDICTED} WHERE {VALID_TS} GROUP BY hour_start
"""

_SCORES_UNSEEN_AT_REQUEST = f"""
    SELECT q.request_id, coalesce(q.top_n, 10) AS n, i.item_id, {SCORE} AS score
    FROM (SELECT DISTINCT request_id, requested_at, user_id, top_n FROM user_requests) q
    JOIN user_factors u ON u.user_id = q.user_id, item_factors i
    WHERE NOT EXISTS (
        FROM {USABLE_RATINGS} r
        WHERE r.user_id = q.user_id AND r.item_id = i.item_id
          AND r.ts <= epoch(date_trunc('second', q.requested_at))
    )
"""

STREAM_SERVE_REQUESTS = f"""
SELECT request_id, list_rank, item_id, score
FROM {rank_sql(_SCORES_UNSEEN_AT_REQUEST, "request_id", "score DESC, item_id")} WHERE list_rank <= n
"""

_ALL_SCORES = (
    f"SELECT u.user_id, i.item_id, {SCORE} AS score FROM user_factors u, item_factors i"
)

STREAM_LIST_UPTAKE = f"""
SELECT q.request_id, q.user_id, count(a.msg_offset) AS n_actions,
       count(DISTINCT l.item_id) AS n_hits, min(l.list_rank) AS best_rank
FROM (SELECT DISTINCT request_id, requested_at, user_id FROM user_requests) q
JOIN user_factors u ON u.user_id = q.user_id
LEFT JOIN (FROM {PARSED_MESSAGES} WHERE reason IS NULL) a
    ON a.user_id = q.user_id
   AND a.received_at > q.requested_at AND a.received_at <= q.requested_at + INTERVAL 24 HOUR
LEFT JOIN (FROM {rank_sql(_ALL_SCORES, "user_id", "score DESC, item_id")} WHERE list_rank <= 10) l
    ON l.user_id = a.user_id AND l.item_id = a.item_id
GROUP BY q.request_id, q.user_id
"""
