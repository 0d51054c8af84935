"""Wrap a batch text kernel as an Arrow UDF column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.llm.kernels.words import slice_batches


def apply_text_kernel(
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    **inputs: Column | str,
) -> Column:
    """Apply `kernel` to `inputs`, which must include `text`, and return a struct with `schema`."""
    names = list(inputs)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch(list(columns), names=names)])
        return pa.concat_batches([kernel(batch) for batch in batches]).to_struct_array()

    return F.arrow_udf(apply, schema)(*inputs.values())
