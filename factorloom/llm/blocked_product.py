"""Blocked product of an incidence matrix and its transpose, pruned to tiles that may have links.

Rows are sorted so that similar rows are adjacent, then split into blocks of bounded size. A row is
sent to the tile for its own block and another block only if their prefixes share a column that
passes the positional filter. Every pair belongs to exactly one tile, so a large cluster of
near-duplicates is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.components import connected_components
from factorloom.llm.kernels.overlaps import link_tile
from factorloom.llm.kernels.shingles import CLASS_SHIFT
from factorloom.llm.prefix_sums import with_prefix_sums
from factorloom.operators.joins import lookup
from factorloom.settings import partitions_for_scores
from factorloom.workspace import checkpoint

_ID_BYTES, _ROUTE_BYTES = 32, 80
_SHINGLES_PER_ROW = 1024


class BlockedProduct:
    """Links sets (doc_id, n_shingles, n_copies, prefix) whose `texts` meet a Jaccard threshold."""

    def __init__(
        self,
        texts: DataFrame,
        sets: DataFrame,
        width: int,
        percent: int,
        block_rows: int,
    ) -> None:
        self._width = width
        self._percent = percent
        self._block_rows = block_rows
        ids = sets.select("doc_id")
        id_bytes = sets.count() * _ID_BYTES
        self._texts = checkpoint(
            lookup(texts, ids, ["doc_id"], "left_semi", table_bytes=id_bytes)
        )
        self._blocked = self._in_blocks(
            sets.withColumn("prefix", _with_max_partner_size(percent))
        )

    def count_links(self) -> DataFrame:
        """Return (doc_id, component, n_links) for the linked sets, evaluating all tiles."""
        match_all = F.array(F.lit(0))
        linked = self._multiply(
            _entries(self._blocked), seeks=match_all, found_by=match_all
        )
        degrees = linked.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        return _compute_components(linked).join(degrees, "doc_id")

    def find_components(self) -> DataFrame:
        """Return (doc_id, component) for the linked sets, skipping redundant tiles.

        The first pass evaluates tiles of adjacent blocks, which connects most of a large cluster.
        In the second, rows in a column's largest component are only matched to rows outside it.
        """
        block = F.col("block")
        neighbors = F.sequence(block - 1, block + 1)
        linked = self._multiply(
            _entries(self._blocked), seeks=neighbors, found_by=F.array(block)
        )
        partial_components = checkpoint(_compute_components(linked))
        unresolved = _filter_unresolved_prefixes(self._blocked, partial_components)
        if unresolved.isEmpty():
            return partial_components

        is_main = F.col("is_main")
        main_key = F.lit(0)
        other_key = F.lit(1)
        reblocked = self._in_blocks(unresolved, F.element_at("prefix", -1)["is_main"])
        linked = self._multiply(
            _entries(reblocked),
            seeks=F.array(F.when(is_main, main_key).otherwise(other_key)),
            found_by=F.when(is_main, F.array(other_key)).otherwise(
                F.array(main_key, other_key)
            ),
        )
        return _compute_components(
            linked.select("doc_id", "lowest").union(partial_components)
        )

    def _in_blocks(self, sets: DataFrame, *order: Column) -> DataFrame:
        """Add a `block` column, sorting sets by `order` and their most frequent prefix column."""
        last = F.element_at("prefix", -1)["column"]
        top_class = F.shiftleft(F.shiftright(last, CLASS_SHIFT), CLASS_SHIFT)
        anchor = F.array_min(
            F.filter("prefix.column", lambda column: column >= top_class)
        )
        # Count a long document as several rows, so the number of entries per block is also bounded.
        weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW)
        weighted = sets.withColumns({"anchor": anchor, "room": weight})
        offsets, _ = with_prefix_sums(
            weighted, [*order, "anchor", "n_shingles", "doc_id"], "room"
        )
        return offsets.selectExpr(
            *sets.columns, f"offset DIV {self._block_rows} AS block"
        )

    def _multiply(
        self, entries: DataFrame, seeks: Column, found_by: Column
    ) -> DataFrame:
        """Return (doc_id, lowest, n_links) for each set and each tile in which it has a link.

        Two entries of a column match if the probe keys (`seeks`) of one overlap the index keys
        (`found_by`) of the other. This relation must be symmetric.
        """
        routes = _routes(entries, seeks, found_by)
        route_bytes = (
            routes.agg(F.sum(_ROUTE_BYTES + 8 * F.size("others"))).first()[0] or 0
        )
        width, percent = self._width, self._percent
        return checkpoint(
            lookup(self._texts, routes, ["doc_id"], table_bytes=route_bytes)
            .select(
                "doc_id",
                "text",
                "n_copies",
                "block",
                F.explode("others").alias("other"),
            )
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .repartition(partitions_for_scores(entries.sparkSession), "low", "high")
            .groupBy("low", "high")
            .applyInArrow(
                lambda rows: link_tile(width, percent, rows),
                "doc_id long, lowest long, n_links long",
            )
        )


def _with_max_partner_size(percent: int) -> Column:
    """Pair each prefix `column` with `reach`, the maximum size of a set first matched on it.

    The overlap of two sets is bounded by the number of columns from their first common one onward.
    """
    min_overlap = f"(n_shingles * {percent} + 99) DIV 100"
    max_overlap = f"(size(prefix) - place - 1 + {min_overlap})"
    max_size = f"{max_overlap} * {100 + percent} DIV {percent} - n_shingles"
    return F.expr(
        f"transform(prefix, (one, place) -> struct(one AS column, {max_size} AS reach))"
    )


def _entries(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.inline("prefix")).drop("prefix")


def _routes(entries: DataFrame, seeks: Column, found_by: Column) -> DataFrame:
    """Return, for each set, the blocks (`others`) that contain a candidate match."""
    inverted_index = (
        entries.withColumn("sign", F.explode(found_by))
        .groupBy("column", "sign", F.col("block").alias("other"))
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.when(F.count("*") == 1, F.min("doc_id")).alias("sole_holder"),
        )
    )
    return checkpoint(
        lookup(
            entries.withColumn("sign", F.explode(seeks)),
            inverted_index,
            ["column", "sign"],
        )
        .filter(
            "smallest <= reach AND n_shingles <= farthest AND NOT (sole_holder <=> doc_id)"
        )
        .groupBy("doc_id", "n_copies", "block")
        .agg(F.collect_set("other").alias("others"))
    )


def _filter_unresolved_prefixes(blocked: DataFrame, components: DataFrame) -> DataFrame:
    """Keep only the prefix columns that span multiple components and non-adjacent blocks."""
    entries = _entries(
        blocked.join(components, "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )
    )
    columns = (
        entries.groupBy("column", "component")
        .agg(
            *map(
                F.expr,
                ("count(*) AS n_sets", "min(block) AS low", "max(block) AS high"),
            )
        )
        .groupBy("column")
        .agg(
            F.max_by("component", F.struct("n_sets", "component")).alias("main"),
            F.expr("count(*) > 1 AND max(high) - min(low) > 1 AS is_open"),
        )
        .filter("is_open")
    )
    entry = F.struct(
        "column", "reach", (F.col("component") == F.col("main")).alias("is_main")
    )
    columns = checkpoint(columns.select("column", "main"))
    return checkpoint(
        lookup(
            entries, columns, ["column"], table_bytes=columns.count() * 2 * _ID_BYTES
        )
        .groupBy("doc_id", "n_shingles", "n_copies")
        .agg(F.sort_array(F.collect_list(entry)).alias("prefix"))
    )


def _compute_components(linked: DataFrame) -> DataFrame:
    return connected_components(linked.select("doc_id", "lowest")).toDF(
        "doc_id", "component"
    )
