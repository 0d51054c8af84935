"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

USABLE_RATINGS = """(
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
)"""

MESSAGES = (
    "(SELECT DISTINCT msg_offset, received_at, msg_value AS line FROM topic_messages)"
)

# Dot product of the factor vectors. Expects tables aliased as `u` and `i`.
SCORE = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

PREDICTED = f"""(
    SELECT r.*, u.user_id IS NULL AS cold_user, i.item_id IS NULL AS cold_item,
           {SCORE} AS prediction, r.rating - {SCORE} AS error
    FROM {USABLE_RATINGS} r
    LEFT JOIN user_factors u ON u.user_id = r.user_id
    LEFT JOIN item_factors i ON i.item_id = r.item_id
)"""

SCORED = f"(SELECT * FROM {PREDICTED} WHERE prediction IS NOT NULL)"

VALID_TS = "ts BETWEEN 1 AND 4102444799"
EVENT_DAY = f"CASE WHEN {VALID_TS} THEN DATE '1970-01-01' + (ts // 86400)::INTEGER END"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_lines_sql(source: str, delimiter: str, strict: bool = False) -> str:
    """Build SQL that parses each `line` into fields `f`, typed columns and a rejection `reason`."""

    def parse_int_sql(position: int, sql_type: str) -> str:
        field = f"f[{position}]" if strict else trim_sql(f"f[{position}]")
        is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
        return f"CASE WHEN {is_integer} THEN try_cast({field} AS {sql_type}) END"

    rating = trim_sql("f[3]")
    return rf"""(
        SELECT *, CASE
            WHEN line IS NULL OR len(f) {"<> 4" if strict else "< 3"} THEN 'arity'
            WHEN user_id IS NULL OR item_id IS NULL OR ({strict} AND ts IS NULL) THEN 'bad_int'
            WHEN {rating} = 'NaN' THEN 'nan'
            WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating'
        END AS reason
        FROM (
            SELECT *,
                {parse_int_sql(1, "INTEGER")} AS user_id,
                {parse_int_sql(2, "INTEGER")} AS item_id,
                CASE WHEN regexp_full_match(
                    {rating}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                ) THEN try_cast({rating} AS DOUBLE) END AS rating,
                {parse_int_sql(4, "BIGINT")} AS ts
            FROM (SELECT *, string_split(line, '{delimiter}') AS f FROM {source})
        )
    )"""


def rank_sql(query: str, partition_by: str, order_by: str) -> str:
    """Build SQL that adds `list_rank`, the row number within each window partition, to `query`."""
    rank = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER"
    )
    return f"(SELECT *, {rank} AS list_rank FROM ({query}))"


PARSED_HISTORY = parse_lines_sql("history_lines", ",")
PARSED_MESSAGES = parse_lines_sql(MESSAGES, ",")
