"""Parse `user, item, rating, time` lines into typed ratings, with a rejection reason if invalid."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.fields import (
    parse_decimal,
    parse_integer,
    is_finite,
    trim_padding,
)

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


@dataclass(frozen=True)
class LineFormat:
    """The delimiter and validation mode for rating lines.

    Strict mode requires exactly four well-formed fields, and only the rating may be padded. Lenient
    mode requires only the first three fields, and any field may be padded. Both modes preserve
    empty fields, so later fields never shift into the wrong column.
    """

    delimiter: str
    strict: bool

    def fields(self, line: Column) -> Column:
        """Split a line into its first four fields, with any remainder as a fifth."""
        pattern = "".join(
            char if char.isalnum() else f"\\{char}" for char in self.delimiter
        )
        return F.split(line, pattern, len(RATING_COLUMNS) + 1)


STRICT_RATINGS = LineFormat("::", strict=True)
LENIENT_RATINGS = LineFormat("::", strict=False)
BEHAVIOR_LOG = LineFormat(",", strict=False)


def parse_lines(
    lines: DataFrame, line_format: LineFormat, text: str = "line"
) -> DataFrame:
    """Add `user_id`, `item_id`, `rating`, `ts` and `reason` to every row.

    `reason` is null for an accepted line. Otherwise it names the first failed check, in order:
    'arity' (wrong number of fields), 'bad_int', 'nan' or 'bad_rating'.
    """
    user, item, rating, ts = (F.get("_fields", i) for i in range(len(RATING_COLUMNS)))
    allow_padding = not line_format.strict
    parsed = lines.withColumn("_fields", line_format.fields(F.col(text))).withColumns(
        {
            "user_id": parse_integer(user, "int", padded=allow_padding),
            "item_id": parse_integer(item, "int", padded=allow_padding),
            "rating": parse_decimal(rating),
            "ts": parse_integer(ts, "long", padded=allow_padding),
        }
    )

    bad_int = F.isnull("user_id") | F.isnull("item_id")
    bad_arity = rating.isNull()
    if line_format.strict:
        bad_int |= F.isnull("ts")
        bad_arity |= F.size("_fields") != len(RATING_COLUMNS)
    reason = (
        F.when(bad_arity, "arity")
        .when(bad_int, "bad_int")
        .when(is_finite(F.col("rating")), None)
        .when(trim_padding(rating) == "NaN", "nan")
        .otherwise("bad_rating")
    )
    # Use a generator to block predicate pushdown. Catalyst would push a filter on a plain column
    # below the projections and split the line again for every field reference.
    return parsed.withColumn("reason", F.explode(F.array(reason))).drop("_fields")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("reason")).drop("reason")


def convert_delimiter(
    lines: DataFrame, source: LineFormat, target: LineFormat
) -> DataFrame:
    """Rewrite accepted lines with the target delimiter, preserving their number formatting."""
    accepted = filter_accepted(parse_lines(lines, source)).select(
        source.fields(F.col("line")).alias("fields")
    )
    fields = (trim_padding(F.get("fields", i)) for i in range(len(RATING_COLUMNS)))
    return accepted.select(F.concat_ws(target.delimiter, *fields).alias("line"))
