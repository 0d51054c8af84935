"""Table-driven tests for each line format. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from factorloom.operators.parsing import (
    BEHAVIOR_LOG,
    LENIENT_RATINGS,
    STRICT_RATINGS,
    LineFormat,
    parse_lines,
    convert_delimiter,
)
from tests.support import frame, rows_of

CASES = {
    STRICT_RATINGS: {
        "7::42::3.5::1700000000": (7, 42, 3.5, 1700000000),
        "+7::042:: 35e-1 ::-1": (7, 42, 3.5, -1),
        "1::2::3": "arity",
        "1::2::3::4::": "arity",
        "1::2::3::4::5::6::7": "arity",
        "0:2:3:14": "arity",
        "": "arity",
        " 1::2::3::4": "bad_int",
        "3000000000::2::3::4": "bad_int",
        "1::2::NaN::soon": "bad_int",
        "1::2::NaN::4": "nan",
        "1::2::nan::4": "bad_rating",
        "1::2::1e999::4": "bad_rating",
        "1::2::::4": "bad_rating",
    },
    LENIENT_RATINGS: {
        "1::2::3": (1, 2, 3.0, None),
        " 1:: 2::3 ::4::5": (1, 2, 3.0, 4),
        "1::2::3::soon": (1, 2, 3.0, None),
        "0:2:3:14": "arity",
    },
    BEHAVIOR_LOG: {
        "53,1200000000,159,1500000000\r\n": (53, 1200000000, 159.0, 1500000000),
        "1,,3,4": "bad_int",
        "1 ,2,3,4": "bad_int",
        "1 ,2,3,4": "bad_int",
        "1,2,3d,4": "bad_rating",
        None: "arity",
    },
    LineFormat("|", strict=True): {"1|2|3|4": (1, 2, 3.0, 4)},
    LineFormat("\t", strict=False): {"1\t2\t3\t4": (1, 2, 3.0, 4)},
}


@pytest.mark.parametrize("line_format", CASES, ids=repr)
def test_lines_are_parsed_or_rejected_with_a_reason(spark, line_format):
    lines = frame(spark, [(line,) for line in CASES[line_format]], "line string")
    parsed = parse_lines(lines, line_format).collect()
    assert {row.line: row.reason or row[1:5] for row in parsed} == CASES[line_format]


def test_convert_delimiter_preserves_number_formatting(spark):
    lines = frame(spark, [("+7::042:: 3.50 ::9",), ("7::42",)], "line string")
    assert rows_of(convert_delimiter(lines, STRICT_RATINGS, BEHAVIOR_LOG)) == [
        ("+7,042,3.50,9",)
    ]
