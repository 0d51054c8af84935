"""Topologically sort tool calls while preserving the logged order as far as possible.

A call's position (`place`) is a (turn, step) pair, initialized to its own turn and step 0. A call
that is not ordered after one of its dependencies moves to that dependency's turn and the next
step, which may cascade to its own dependents. Only updated calls take part in the next iteration.
Each also links directly to the call that originated its update (pointer jumping), so a chain
logged out of order converges in O(log n) iterations for length n. No conversation is ever
collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.workspace import checkpoint

CALL = ["conv_id", "call_id"]
_NEEDED = ["conv_id", "needed"]


def order_calls(calls: DataFrame) -> DataFrame:
    """Add `place`, `in_cycle` and `lacks_need` to unique calls with `turn` and `needs` columns.

    Dependencies that would create a cycle are ignored, and at least one call per cycle is flagged.
    """
    calls = checkpoint(
        calls.withColumn("place", F.struct("turn", F.lit(0).alias("step")))
    )
    dependencies = calls.selectExpr(
        *CALL, "turn", "explode(needs) AS needed", "array(call_id) AS via"
    )
    initial_positions = calls.select(*CALL, "place", F.array("call_id").alias("path"))
    updates = _settle(_propagate_to_dependents(dependencies, initial_positions))
    while not (frontier := updates.filter("is_fresh")).isEmpty():
        shortcut_edges = frontier.selectExpr(
            *CALL,
            "place.turn",
            "path[0] AS needed",
            "slice(path, 2, size(path)) AS via",
        )
        candidates = _propagate_to_dependents(dependencies, frontier).union(
            _propagate_to_dependents(shortcut_edges, updates)
        )
        updates = _settle(
            updates.withColumn("is_fresh", F.lit(False)).union(candidates)
        )

    missing_dependencies = dependencies.join(
        calls.select(*CALL).toDF(*_NEEDED), _NEEDED, "left_anti"
    )
    ordering_results = (
        updates.select(*CALL, F.col("place").alias("moved_to"), "in_cycle")
        .unionByName(
            missing_dependencies.select(*CALL, F.lit(True).alias("lacks_need")),
            allowMissingColumns=True,
        )
        .groupBy(*CALL)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("moved_to", "in_cycle", "lacks_need")
            )
        )
    )
    return (
        calls.join(ordering_results, CALL, "left")
        .withColumn("place", F.coalesce("moved_to", "place"))
        .fillna(False, ["in_cycle", "lacks_need"])
        .drop("moved_to")
    )


def _propagate_to_dependents(needs: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute candidate positions for the dependents of the calls in `positions`.

    Each dependency edge in `needs` has a `via` array of any intermediate calls followed by the
    dependent itself. `path` records the chain of calls an update propagated through.
    """
    upstream_positions = positions.select(
        "conv_id", F.col("call_id").alias("needed"), "place", "path"
    )
    in_cycle = F.arrays_overlap("path", "via")
    candidate_position = F.struct(
        "place.turn", (F.col("place.step") + F.size("via")).alias("step")
    )
    return (
        needs.join(upstream_positions, _NEEDED)
        .filter(
            (F.col("place.turn") >= F.col("turn")) & ~(in_cycle & (F.size("via") > 1))
        )
        .select(
            *CALL,
            F.when(~in_cycle, candidate_position).alias("place"),
            F.concat("path", "via").alias("path"),
            (~in_cycle).alias("is_fresh"),
            in_cycle.alias("in_cycle"),
        )
    )


def _settle(updates: DataFrame) -> DataFrame:
    """Keep each call's maximum position, setting `is_fresh` only if no prior iteration found it."""
    sort_key = F.struct("place", (~F.col("is_fresh")).alias("is_known"), "path")
    return checkpoint(
        updates.groupBy(*CALL)
        .agg(F.max(sort_key).alias("last"), F.max("in_cycle").alias("in_cycle"))
        .withColumn("is_fresh", ~F.col("last.is_known"))
        .select(*CALL, "last.place", "last.path", "is_fresh", "in_cycle")
    )
