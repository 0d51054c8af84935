"""Small synthetic tables of edge cases for the tests.

The data is skewed: one user and one item each account for about a third of the rows. A third of the
vectors are duplicates, and the vectors use full precision, so sums depend on summation order.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
IDS = pa.list_(LONG)
COLUMNS = {
    "ratings": dict(
        user_id=LONG, item_id=LONG, rating=pa.float64(), ts=LONG, batch_id=LONG
    ),
    "rating_lines": dict(line_id=LONG, file_name=TEXT, line=TEXT),
    "history_lines": dict(line_id=LONG, file_name=TEXT, shipped_at=TIME, line=TEXT),
    "topic_messages": dict(
        msg_offset=LONG, received_at=TIME, msg_key=TEXT, msg_value=TEXT
    ),
    "user_factors": dict(user_id=LONG, features=VECTOR),
    "item_factors": dict(item_id=LONG, features=VECTOR),
    "user_requests": dict(
        request_id=LONG,
        requested_at=TIME,
        user_id=LONG,
        top_n=pa.int32(),
        candidates=IDS,
    ),
    "item_requests": dict(
        request_id=LONG, requested_at=TIME, item_id=LONG, top_n=pa.int32()
    ),
}

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
START = datetime(2024, 3, 10, 2, 30)
EPOCH = int(START.replace(tzinfo=UTC).timestamp())

USERS = [*range(36), -7, 2**31, 2**63 - 1, -(2**63)]
ITEMS = [*range(100, 146), 0, -3, 2**40, 2**53 + 1]
BATCH_IDS = [-4, 1, 2, 3, 5, 8, 13, 21, 34, 2**33]
EDGE_CASE_TIMESTAMPS = [None, 0, -5, EPOCH * 1000, 2**63 - 1]
FILES = ["a.log", "A.log", "", "_hidden", "ü/ber 50%.log"]
LIST_LENGTHS = [None, -1, 0, 1, 3, 10, 10, 10, 33, 2**31 - 1]

# Deliberately corrupted lines; '|' is a placeholder for the delimiter.
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        "\t",
        "|||",
        "user|item|rating|ts",
        "1|2",
        "1|2|3",
        "1|2|3|",
        "1|2|3|4|",
    ),
    *(
        "1|2|3|4|5|6",
        "1||3|4",
        "|2|3|4",
        "1|2||4",
        "1;2;3;4",
        "1:2:3:4",
        "1:|2|3|4",
        "x" * 5000,
    ),
    *("1|2|" + "9" * 400, " 1|2|3|4", "1| 2 |3|4", "1|2|\t3.5 |4", "1|2|3|4 "),
    *(
        "\x011|2\x1f|3\x00|4",
        "\x7f1|2|3|4",
        "\xa01|2|3|4",
        "\uff11|2|3|4",
        "1|2|\uff13|4",
    ),
    *("\xe9|2|3|4", "e\u0301|2|3|4", "\U0001f600|\uffee|3|4", "\uffee|\U0001f600|3|4"),
    *(
        "+1|-2|+3|-4",
        "001|0000000000000000000000002|03.50|004",
        "-0|2|-0.0|0",
        "+|2|3|4",
    ),
    *("1.0|2|3|4", "2147483647|-2147483648|1|9223372036854775807", "2147483648|2|3|4"),
    *(
        "1|2|3|9223372036854775808",
        "1|2|3.|4",
        "1|2|.5|4",
        "1|2|.|4",
        "1|2|1e1|4",
        "1|2|25E-1|4",
    ),
    *("1|2|1e|4", "1|2|1e999|4", "1|2|NaN|4", "1|2| NaN |4", "1|2|nan|4", "x|2|NaN|4"),
    *(
        "1|2|Infinity|4",
        "1|2|3d|4",
        "1|2|0x1p1|4",
        "1|2|3|4102444799",
        "1|2|3|4102444800",
    ),
    *("1|2|3|1", "1|2|3|4.5", '"1"|2|3|4', "1|2|1e-999|4"),
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    messages = [
        *_generate_lines(rng, ",", 200),
        None,
        "1,2,3,4\n",
        "1,2,3\r\n",
        "1\n,2,3,4",
        "1,2,3,4\nx",
    ]
    tables = {
        "ratings": _generate_rating_rows(rng),
        "rating_lines": [
            (i, rng.choice(FILES), line)
            for i, line in enumerate(_generate_lines(rng, "::", 900))
        ],
        "history_lines": [
            (i, rng.choice(FILES), _generate_timestamp(rng), line)
            for i, line in enumerate(_generate_lines(rng, ",", 600) + messages[:100])
        ],
        "topic_messages": _add_duplicates(
            rng,
            [
                (7 * i - 70, _generate_timestamp(rng), None, text)
                for i, text in enumerate(messages)
            ],
        ),
        "user_factors": _vectors(rng, [*USERS[:30], *USERS[-3:], 900, 901]),
        "item_factors": _vectors(rng, [*ITEMS[:38], *ITEMS[-3:], 900]),
        "user_requests": _add_duplicates(
            rng,
            [
                (*_generate_request(rng, i, USERS), _generate_candidates(rng))
                for i in range(120)
            ],
        ),
        "item_requests": _add_duplicates(
            rng, [_generate_request(rng, i, ITEMS) for i in range(60)]
        ),
    }
    return _write(output_dir, tables, parts=3)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(COLUMNS, []), parts=1)


def _write(output_dir: Path, tables: dict[str, list[tuple]], parts: int) -> str:
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(parts):
            records = [
                dict(zip(COLUMNS[name], row, strict=True)) for row in rows[part::parts]
            ]
            table = pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def _sample_skewed_id(rng: random.Random, ids: list[int]) -> int:
    return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)


def _generate_rating(rng: random.Random, user: int, item: int) -> float:
    return 1 + (user % 3) * (item % 3) * 0.75 + rng.choice([0, 0.5, 1])


def _generate_timestamp(rng: random.Random) -> datetime:
    seconds = 3 * rng.randrange(60)
    return START + timedelta(seconds=seconds, microseconds=rng.choice([-1, 0, 0, 1]))


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)


def _generate_rating_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        user, item = _sample_skewed_id(rng, USERS), _sample_skewed_id(rng, ITEMS)
        ts = rng.choice([EPOCH + 3 * rng.randrange(60)] * 12 + EDGE_CASE_TIMESTAMPS)
        rows.append(
            (user, item, _generate_rating(rng, user, item), ts, rng.choice(BATCH_IDS))
        )
    rows += [(1, item, 4.0, EPOCH + 3 * i, 2) for i, item in enumerate([*ITEMS, 900])]
    for batch_id in (BATCH_IDS[1], BATCH_IDS[-1]):
        rows += [
            (3, 101, value, EPOCH, batch_id)
            for value in (None, math.nan, math.inf, -math.inf)
        ]
        rows += [(None, 777, 3.0, EPOCH, batch_id), (778, None, 3.0, None, batch_id)]
        rows += [(None, None, None, 0, batch_id)]
    rows += [
        (5, 102, -9.0, EPOCH, 3),
        (779, 103, 0.0, EPOCH, BATCH_IDS[-1]),
        (4, 104, math.nan, 1, 55),
    ]
    return _add_duplicates(rng, rows)


def _generate_lines(rng: random.Random, delimiter: str, count: int) -> list[str]:
    lines = []
    for _ in range(count):
        user = _sample_skewed_id(rng, USERS[:37])
        item = _sample_skewed_id(rng, ITEMS[:48])
        ts = EPOCH - rng.choice([0, 3600, 86400]) + 3 * rng.randrange(60)
        lines.append(f"{user}|{item}|{_generate_rating(rng, user, item)}|{ts}")
    lines += lines[:1] * (count // 2) + EDGE_CASE_LINES * 2
    return [line.replace("|", delimiter) for line in lines]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    shared_vector = [rng.gauss(0.9, 0.3) for _ in range(10)]
    edge_cases = {
        0: shared_vector,
        3: shared_vector,
        6: shared_vector,
        4: [0.0] * 10,
        7: [-x for x in shared_vector],
    }
    return [
        (key, edge_cases.get(i % 9) or [rng.gauss(0.5, 0.5) for _ in range(10)])
        for i, key in enumerate(ids)
    ]


def _generate_request(rng: random.Random, index: int, ids: list[int]) -> tuple:
    request_id = (index * 37) % 127
    query_ids = [*ids, 1, 1, None, 555]
    return (
        request_id,
        _generate_timestamp(rng),
        _sample_skewed_id(rng, query_ids),
        rng.choice(LIST_LENGTHS),
    )


def _generate_candidates(rng: random.Random) -> list[int | None] | None:
    return rng.choice([None, [], [None], rng.choices([*ITEMS, None, 555], k=25)])
