"""Compute global row numbers and running totals without moving all rows to a single partition.

The table is range partitioned and sorted. Each partition is processed independently, using one
summary row per partition to account for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.joins import lookup
from factorloom.settings import max_task_rows
from factorloom.workspace import checkpoint

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1
_KEY_BYTES = 64


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`, and return the rows in that order."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = checkpoint(
        _range_partition_and_sort(df, order_by).withColumn(output_col, position)
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    range_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(output_col, range_offset + F.col(output_col)).drop(
        "_range"
    )


def rank_within(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    output_col: str,
    max_rows_per_key: int,
) -> DataFrame:
    """Add row numbers starting at 1 within each `key`, which must be numeric and non-null.

    `max_rows_per_key` is an upper bound on group size. If it exceeds the task row limit, rows are
    counted per key and the hot keys are numbered using range partitioning.
    """
    task_limit = max_task_rows(df.sparkSession)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    if max_rows_per_key <= task_limit:
        return df.withColumn(output_col, row_number)
    df = checkpoint(df)
    hot_keys = checkpoint(
        df.groupBy(key).count().filter(F.col("count") > task_limit).select(key)
    )
    if not (key_bytes := hot_keys.count() * _KEY_BYTES):
        return df.withColumn(output_col, row_number)

    other_rows, hot_rows = (
        lookup(df, hot_keys, [key], how, table_bytes=key_bytes).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    numbered = add_row_numbers(hot_rows, [key, *order_by], output_col, start=1)
    key_offsets = numbered.groupBy(key).agg((F.min(output_col) - 1).alias("_earlier"))
    hot_ranked = lookup(numbered, key_offsets, [key], table_bytes=key_bytes).withColumn(
        output_col, (F.col(output_col) - F.col("_earlier")).cast("int")
    )
    return other_rows.withColumn(output_col, row_number).unionByName(
        hot_ranked.drop("_earlier")
    )


def running_totals(
    df: DataFrame, key: str, aggregates: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace columns with their inclusive running totals, ordered by the unique `key`.

    `aggregates` maps each column to a function that can merge its own results, such as `F.sum`.
    """
    partitioned = checkpoint(_range_partition_and_sort(df, [key]))
    range_window = Window.orderBy("_range")
    preceding_totals = (
        partitioned.groupBy("_range")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(
            {
                name: agg_fn(name).over(range_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .withColumns(
            {"_range": F.lead("_range").over(range_window), "_carried": F.lit(True)}
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(F.asc_nulls_last("_carried"), key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(preceding_totals, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(F.isnull("_carried"))
        .drop("_range", "_carried")
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range partition and sort. Checkpoint before use, as each evaluation resamples the bounds."""
    # Use the source partition as a tiebreaker so a long run of equal rows can span several ranges.
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
