"""Connected components of an edge list, by repeated graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.kernels.overlaps import local_components
from factorloom.operators.joins import lookup
from factorloom.workspace import checkpoint

_EDGE_BYTES = 64


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return (node, component) for every endpoint of `edges`, given as two non-null id columns.

    A component is identified by its lowest node id. Each task merges its own edges locally. Only
    nodes with conflicting labels across tasks produce edges for the next level, so a hub shrinks
    to one row per task before any shuffle, and a chain shrinks by a constant factor per level.
    """
    labelled = checkpoint(
        edges.mapInArrow(local_components, "node long, label long")
        .groupBy("node")
        .agg(F.min("label").alias("component"), F.collect_set("label").alias("labels"))
    )
    components = labelled.select("node", "component")
    conflicts = labelled.select("component", F.explode("labels").alias("label")).filter(
        F.col("component") != F.col("label")
    )
    n_conflicts = conflicts.count()
    if n_conflicts == 0:
        return components

    # Partition each edge by one of its endpoints, chosen by a hash salted with the level.
    partition_key = F.least(
        *(F.xxhash64(endpoint, F.lit(level)) for endpoint in conflicts.columns)
    )
    # Sort within partitions so that a retried task produces the same labels.
    next_edges = (
        conflicts.distinct()
        .repartition(partition_key)
        .sortWithinPartitions(*conflicts.columns)
    )
    merged = connected_components(next_edges, level + 1).toDF("component", "merged")
    return lookup(
        components, merged, ["component"], "left", table_bytes=n_conflicts * _EDGE_BYTES
    ).select("node", F.coalesce("merged", "component").alias("component"))
