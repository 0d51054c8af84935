"""DuckDB reference SQL for the `ingest` queries."""

from factorloom.plans.shared_sql import (
    EVENT_DAY,
    MESSAGES,
    PARSED_HISTORY,
    PARSED_MESSAGES,
    parse_lines_sql,
    trim_sql,
)

_STRICT = parse_lines_sql("rating_lines", "::", strict=True)

PARSE_STRICT_LINES = f"""
SELECT line_id, user_id, item_id, rating, ts FROM {_STRICT} WHERE reason IS NULL
"""

PARSE_LENIENT_LINES = f"""
SELECT line_id, user_id, item_id, rating FROM {parse_lines_sql("rating_lines", "::")} WHERE reason IS NULL
"""

QUARANTINE_RATING_LINES = f"""
SELECT line_id, file_name, line, reason FROM {_STRICT} WHERE reason IS NOT NULL
"""

LOAD_HISTORY_FOLDER = f"""
SELECT user_id, item_id, rating, ts, {EVENT_DAY} AS event_day
FROM {PARSED_HISTORY} WHERE reason IS NULL
"""

HISTORY_FILE_COUNTS = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(reason) AS n_accepted,
       count(reason) AS n_rejected, count(*) - count(DISTINCT line) AS n_repeats
FROM {PARSED_HISTORY} GROUP BY file_name
"""

EXPORT_REPLAY_LINES = f"""
SELECT concat_ws(',', f[1], f[2], {trim_sql("f[3]")}, f[4]) AS line, count(*) AS n_copies
FROM {_STRICT} WHERE reason IS NULL GROUP BY 1
"""

UNION_HISTORY_TOPIC = f"""
SELECT 'history' AS origin, line_id AS record_id, user_id, item_id, rating
FROM {PARSED_HISTORY} WHERE reason IS NULL
UNION ALL
SELECT 'topic', msg_offset, user_id, item_id, rating FROM {PARSED_MESSAGES} WHERE reason IS NULL
"""

RECONCILE_TOPIC_HISTORY = f"""
WITH sent AS (SELECT msg_offset, received_at, {trim_sql("line")} AS text FROM {MESSAGES}),
shipped AS (
    SELECT {trim_sql("line")} AS text, count(*) AS n, min(shipped_at) AS first_shipped
    FROM history_lines GROUP BY 1
)
SELECT msg_offset, count(*) OVER (PARTITION BY text) AS n_topic, coalesce(n, 0) AS n_history,
       epoch_us(first_shipped) - epoch_us(received_at) AS lag_micros
FROM sent LEFT JOIN shipped USING (text) WHERE text <> ''
"""

TRAINING_COUNTS_PER_BATCH = f"""
WITH batches AS (
    SELECT (floor(epoch(date_trunc('second', received_at)) / 6) * 6)::BIGINT AS batch_start,
           count(*) AS n_messages, count(*) - count(reason) AS n_accepted
    FROM {PARSED_MESSAGES} GROUP BY 1
),
shipped AS (
    SELECT epoch_us(shipped_at) AS micros,
           sum(count(*)) OVER (ORDER BY shipped_at) AS n_lines,
           sum(count(*) - count(reason)) OVER (ORDER BY shipped_at) AS n_ratings
    FROM {PARSED_HISTORY} GROUP BY shipped_at
)
SELECT batch_start, n_messages, n_accepted, coalesce(n_lines, 0)::BIGINT AS n_history_lines,
       (coalesce(n_ratings, 0) + n_accepted)::BIGINT AS n_train, n_accepted > 0 AS refit_due
FROM batches ASOF LEFT JOIN shipped ON (batch_start + 6) * 1000000 > micros
"""
