"""Parse text fields as numbers. Malformed values become null.

Spark's casts alone are too permissive for log data: they accept `1d`, `0x1p3` and `inf` as numbers.
Each field is therefore validated against a regex first. Possessive quantifiers prevent
backtracking, so a malformed field of any length is rejected in linear time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))
_PADDING_PATTERN = r"[\x00-\x20]*+"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters from `text`."""
    return F.btrim(text, F.lit(_PADDING_CHARACTERS))


def is_finite(number: Column) -> Column:
    """Check that `number` is neither infinite nor NaN, which Spark orders above infinity."""
    return (number > -math.inf) & (number < math.inf)


def parse_integer(text: Column, sql_type: str, *, padded: bool = True) -> Column:
    """Parse optionally signed ASCII digits as `sql_type`; null if malformed or out of range."""
    return F.when(
        _matches_pattern(text, _INTEGER_PATTERN, padded), text.try_cast(sql_type)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional padding, decimal point and exponent. Overflows to infinity."""
    return F.when(
        _matches_pattern(text, _DECIMAL_PATTERN, padded=True), text.try_cast("double")
    )


def _matches_pattern(text: Column, pattern: str, padded: bool) -> Column:
    padding = _PADDING_PATTERN if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")
