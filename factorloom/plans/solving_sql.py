"""DuckDB reference SQL for the `solving` queries that do not require matrix inversion."""

from factorloom.plans.shared_sql import USABLE_RATINGS

NORMAL_EQUATIONS = f"""
SELECT user_id, a::INTEGER AS dim_a, b::INTEGER AS dim_b, count(*) AS n_rows,
       sum(features[a + 1]::DOUBLE * features[b + 1]) AS gram, sum(rating * features[a + 1]) AS rhs
FROM {USABLE_RATINGS} JOIN item_factors USING (item_id), range(10) AS dims_a(a), range(10) AS dims_b(b)
WHERE a <= b GROUP BY user_id, a, b
"""

_BIAS_UPDATES = ",".join(f"""
    items_{step} AS MATERIALIZED (
        SELECT item_id, count(*) AS n_rows, avg(centered - u.bias) / 1.01 AS bias
        FROM centered JOIN users_{step - 1} u USING (user_id) GROUP BY item_id
    ),
    users_{step} AS MATERIALIZED (
        SELECT user_id, count(*) AS n_rows, avg(centered - i.bias) / 1.01 AS bias
        FROM centered JOIN items_{step} i USING (item_id) GROUP BY user_id
    )""" for step in range(1, 7))

BIAS_BASELINE = f"""
WITH overall AS (SELECT avg(rating) AS global_mean FROM {USABLE_RATINGS}),
centered AS (SELECT user_id, item_id, rating - global_mean AS centered FROM {USABLE_RATINGS}, overall),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centered),
{_BIAS_UPDATES}
SELECT 'user' AS side, user_id AS id, n_rows, bias, global_mean FROM users_6, overall
UNION ALL SELECT 'item', item_id, n_rows, bias, global_mean FROM items_6, overall
"""
