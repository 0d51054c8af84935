"""Load raw input into tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.operators.parsing import (
    BEHAVIOR_LOG,
    RATING_COLUMNS,
    STRICT_RATINGS,
    LineFormat,
    parse_lines,
    convert_delimiter,
)
from factorloom.operators.pruning import filter_k_core
from factorloom.operators.splitting import (
    TEST,
    TRAIN,
    TRAIN_PERCENT,
    random_split_label,
)
from factorloom.operators.validation import rejection_reason, filter_usable
from factorloom.sources.result_folder import replace_result
from factorloom.sources.store import VersionedStore, Version
from factorloom.sources.table_set import TableSet
from factorloom.sources.text import append_lines

RATINGS = "ratings"
QUARANTINE = "quarantine"


class BadLineError(ValueError):
    """Raised for a malformed input line when `fail_on_bad_lines` is set."""


def write_parsed_lines(
    result: TableSet,
    lines: DataFrame,
    line_format: LineFormat,
    *,
    fail_on_bad_lines: bool = False,
    route: Column | None = None,
    tables: Sequence[str] = (RATINGS,),
) -> None:
    """Write parsed ratings to the table selected by `route` and quarantine rejected lines."""
    route = F.lit(RATINGS) if route is None else route
    result.write_routed(
        parse_lines(lines, line_format),
        route_or_quarantine(route),
        {
            **dict.fromkeys(tables, RATING_COLUMNS),
            QUARANTINE: [*lines.columns, "reason"],
        },
    )
    if fail_on_bad_lines and (bad_row := result.read(QUARANTINE).first()):
        raise BadLineError(f"{bad_row.file_name}: {bad_row.reason}: {bad_row.line!r}")


def route_or_quarantine(table: Column | str) -> Column:
    """Route a row to `table`, or to the quarantine table if it has a rejection `reason`."""
    return F.when(F.isnull("reason"), table).otherwise(QUARANTINE)


def load_lines(
    lines: DataFrame,
    output: str,
    line_format: LineFormat = STRICT_RATINGS,
    fail_on_bad_lines: bool = False,
) -> Version:
    """Parse text lines and publish the `ratings` and `quarantine` tables."""
    with VersionedStore(lines.sparkSession, output).publish("load") as version:
        write_parsed_lines(
            version, lines, line_format, fail_on_bad_lines=fail_on_bad_lines
        )
    return version


def write_validated_ratings(version: Version, ratings: DataFrame) -> None:
    version.write_routed(
        ratings.withColumn("reason", rejection_reason()),
        route_or_quarantine(RATINGS),
        {RATINGS: ratings.columns, QUARANTINE: [*ratings.columns, "reason"]},
    )


def check_ratings(ratings: DataFrame, output: str) -> Version:
    """Publish valid rows as `ratings`, and invalid rows with a rejection reason as `quarantine`."""
    with VersionedStore(ratings.sparkSession, output).publish("check") as version:
        write_validated_ratings(version, ratings)
    return version


def split_ratings(
    ratings: DataFrame, output: str, seed: int = 0, train_percent: int = TRAIN_PERCENT
) -> Version:
    """Publish `train` and `test` splits, assigning each row to exactly one of them."""
    with VersionedStore(ratings.sparkSession, output).publish("split") as version:
        columns_by_split = dict.fromkeys((TRAIN, TEST), ratings.columns)
        version.write_routed(
            ratings, random_split_label(seed, train_percent), columns_by_split
        )
    return version


def read_split(version: Version) -> DataFrame:
    """Return the union of the stored train and test splits, labelled by `split_name`."""
    train, test = (
        version.read(split).withColumn("split_name", F.lit(split))
        for split in (TRAIN, TEST)
    )
    return train.unionByName(test)


def prune_ratings(ratings: DataFrame, output: str, min_degree: int) -> TableSet:
    """Overwrite `ratings` in `output` with the k-core of the valid rows (k = `min_degree`)."""
    with replace_result(ratings.sparkSession, output) as result:
        result.write(RATINGS, filter_k_core(filter_usable(ratings), min_degree))
    return result


def export_for_replay(lines: DataFrame, output: str) -> str:
    """Overwrite `output` with comma-delimited lines for topic replay and return their directory."""
    with replace_result(lines.sparkSession, output) as result:
        append_lines(
            convert_delimiter(lines, STRICT_RATINGS, BEHAVIOR_LOG), result.path("lines")
        )
    return result.path("lines")
