"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

Pairwise document overlaps are the product of the document-by-shingle incidence matrix with its
transpose. Most of that product is never computed:

1. Documents with identical shingle sets are deduplicated into one row.
2. Prefix filtering: columns are ordered by corpus frequency. Two sufficiently similar rows must
   share a column in their prefixes, the rarest columns of each, whose lengths depend on the set
   sizes. A row that shares no prefix column is discarded.
3. The remaining rows are multiplied block by block, only where their prefixes overlap. Each tile
   keeps the overlaps that meet the threshold for the two set sizes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.blocked_product import BlockedProduct
from factorloom.llm.corpus import select_texts_with_id, deduplicate_by_id
from factorloom.llm.kernels.shingles import (
    MAX_BUCKETS,
    ShingleExchange,
    compute_prefixes,
    take_census,
)
from factorloom.operators.joins import lookup
from factorloom.settings import max_task_rows
from factorloom.workspace import checkpoint

_MAX_HOT_TAGS = 2**18
_SHINGLE_STATS_SCHEMA = "doc_id long, n_shingles long, digest array<long>, frequent array<struct<tag:int,count:long>>"
_PACKED_SHINGLES_SCHEMA = "bucket int, steps array<long>"


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_rows: int = 1024,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each document (doc_id, text).

    A document's shingles are its distinct `width`-word n-grams, after splitting on ASCII whitespace
    and lowercasing A-Z. A shorter text yields one shingle. Two documents are linked if their
    Jaccard similarity is at least `percent` percent (inclusive). `component_id` is the lowest id in
    the connected component, and `n_links` counts direct neighbors, including exact duplicates.

    Counting processes every link between distinct sets, which is quadratic in the size of a
    near-duplicate cluster. If `count_links` is false, `n_links` is omitted and the same components
    are found without comparing most documents that are already known to be connected.

    A text that is null or has no words has an empty set and no links. Rows are deduplicated by id,
    keeping the text that sorts last, and rows without an id are dropped. Shingles are compared by
    64-bit hashes. `block_rows` limits the block size of the product and never changes the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"Need width >= 1 and 0 < percent <= 100, got {width} and {percent}"
        )
    texts = deduplicate_by_id(select_texts_with_id(documents))
    stats = checkpoint(
        texts.mapInArrow(partial(take_census, width), _SHINGLE_STATS_SCHEMA)
    )
    digests = stats.drop("frequent")
    sets = checkpoint(
        digests.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )

    prefixes = _build_prefixes(texts, sets, _plan_exchange(stats, width), percent)
    product = BlockedProduct(texts, prefixes, width, percent, block_rows)
    linked = product.count_links() if count_links else product.find_components()

    components = (
        sets.join(linked, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .drop("doc_id", "n_shingles")
    )
    columns = ["doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"]
    if count_links:
        columns.append("coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links")
    return lookup(
        digests, components, ["digest"], "left", skewed_like=stats
    ).selectExpr(*columns)


def _plan_exchange(stats: DataFrame, width: int) -> ShingleExchange:
    """Pick a bucket count that bounds bucket size, and find hot shingles.

    Both affect only partitioning.
    """
    bucket_entries = max(1, max_task_rows(stats.sparkSession) // 2)
    n_entries = stats.agg(F.sum("n_shingles")).first()[0] or 0
    hot_tags = (
        stats.select(F.inline("frequent"))
        .groupBy("tag")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > bucket_entries // 1000)
        .orderBy(F.desc("count"), "tag")
        .limit(_MAX_HOT_TAGS)
        .toArrow()
    )
    return ShingleExchange(
        width, min(n_entries // bucket_entries + 1, MAX_BUCKETS), hot_tags
    )


def _build_prefixes(
    texts: DataFrame, sets: DataFrame, exchange: ShingleExchange, percent: int
) -> DataFrame:
    """Return the candidate sets, each with the shared columns of its `prefix`, rarest first."""
    shared_columns = (
        texts.mapInArrow(exchange.send, f"{_PACKED_SHINGLES_SCHEMA}, values array<int>")
        .groupBy("bucket")
        .applyInArrow(
            lambda packed: exchange.answer(packed),
            f"{_PACKED_SHINGLES_SCHEMA}, values array<long>",
        )
    )
    doc_bucket = exchange.home_of(F.col("doc_id")).cast("int")
    return checkpoint(
        sets.select(doc_bucket.alias("bucket"), "doc_id", "n_shingles", "n_copies")
        .groupBy("bucket")
        .cogroup(shared_columns.groupBy("bucket"))
        .applyInArrow(
            lambda bucket_sets, packed: compute_prefixes(percent, bucket_sets, packed),
            "doc_id long, n_shingles long, n_copies long, prefix array<long>",
        )
    )
