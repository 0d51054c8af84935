"""Global prefix sums over a DataFrame, computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.kernels.arrays import lengths_to_offsets
from factorloom.llm.kernels.runs import running_sums
from factorloom.workspace import checkpoint


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], weight_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index (`position`) and exclusive prefix sum of `weight_col` (`offset`).

    Also return the total weight. `order_by` should order the rows uniquely, and `weight_col` must
    not be null. Range partitions are summed independently and exchange only their totals.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    schema = f"{partitioned.schema.toDDL()}, position long, offset long"
    # Range boundaries are resampled on each evaluation, so both uses must read the same checkpoint.
    local_sums = checkpoint(
        partitioned.mapInArrow(partial(running_sums, weight_col), schema)
    )
    totals = (
        local_sums.groupBy("_range")
        .agg(F.count("*").alias("n_rows"), F.sum(weight_col).alias("weight"))
        .toArrow()
        .sort_by("_range")
    )
    positions, offsets = (
        lengths_to_offsets(totals[name].to_numpy()) for name in ("n_rows", "weight")
    )
    partition_starts = pa.table(
        {
            "_range": totals["_range"],
            "_position": positions[:-1],
            "_offset": offsets[:-1],
        }
    )
    global_sums = local_sums.join(
        F.broadcast(df.sparkSession.createDataFrame(partition_starts)), "_range"
    ).select(
        *df.columns,
        (F.col("_position") + F.col("position")).alias("position"),
        (F.col("_offset") + F.col("offset")).alias("offset"),
    )
    return global_sums, int(offsets[-1])
