"""Detect benchmark items in training documents, including edited or reworded copies.

Document passages are joined to items on word n-grams (seeds). Smith-Waterman alignment then scores
each passage against its item: 2 for a matching word, -1 for a substitution, insertion or deletion.
The corpus is tokenized once; later stages process only seed hits and candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.corpus import select_texts_with_id
from factorloom.llm.kernels.alignment import (
    MATCH,
    align_candidates,
    find_seeds,
    split_items,
)
from factorloom.operators.joins import lookup
from factorloom.workspace import checkpoint

# Cap the Bloom filter at 16 MiB. Above a million seeds, more false positives reach the exact join.
_MAX_FILTER_BITS = 2**27
_FILTER_BITS_PER_SEED = 128
_ROW_BYTES = 64
_ALIGNMENT_SCHEMA = (
    "doc_id long, item_id long, score long, similarity double, start_word long, end_word long, "
    "beyond_instructions boolean"
)


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and search parameters for contamination detection.

    A passage matches if its score is at least `least_similarity` times that of a verbatim copy, or
    at least that of `excerpt_words` verbatim words. Items shorter than `fewest_words` words are
    ignored because they are too likely to match by chance.

    An excerpt containing only instructions is not a match. Instructions are runs of `excerpt_words`
    words shared by more than `rare_items` items, unless the text shared that widely reaches
    `least_similarity` by itself. They still count towards the similarity.

    A seed has `seed_words` words and is used no matter how many items or documents contain it.
    `rare_hits` affects only performance, never the result. Seeds with more corpus hits than this
    are looked up only for documents matched by another seed, provided no candidate is lost.
    """

    least_similarity: float = 0.5
    excerpt_words: int = 13
    fewest_words: int = 6
    seed_words: int = 3
    rare_items: int = 8
    rare_hits: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.fewest_words:
            raise ValueError("seed_words must be above 0 and below fewest_words")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per document (doc_id, text) and benchmark item (item_id, text) found in it.

    `score` is that of the best match, with ties going to the earliest. `similarity` is its ratio to
    a verbatim copy's score, and `start_word` and `end_word` are its word offsets in the document.
    Case, punctuation and layout are ignored. Items with identical words are reported under their
    lowest id, or null if none has an id. Null and empty texts never match. Duplicate rows count
    once, and documents without an id are dropped.
    """
    texts = select_texts_with_id(documents)
    items = _deduplicate_items(benchmark, settings)
    n_item_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    benchmark_bytes = n_item_words * _ROW_BYTES

    seeds = checkpoint(_build_seed_index(items, settings, benchmark_bytes))
    search = partial(
        find_seeds, settings.seed_words, _build_bloom_filter(seeds, n_item_words)
    )
    hits = checkpoint(texts.mapInArrow(search, "doc_id long, seed long, at long"))
    item_hits = _join_hits_to_seeds(hits, seeds, settings, benchmark_bytes)
    candidates = checkpoint(_select_candidates(item_hits, items, benchmark_bytes))

    candidate_bytes = candidates.agg(F.sum("n_bytes")).first()[0] or 0
    passages = lookup(
        texts, candidates.drop("n_bytes"), ["doc_id"], table_bytes=candidate_bytes
    )
    alignment = F.struct("score", "similarity", "start_word", "end_word")
    is_excerpt = (F.col("score") >= MATCH * settings.excerpt_words) & F.col(
        "beyond_instructions"
    )
    return (
        passages.mapInArrow(align_candidates, _ALIGNMENT_SCHEMA)
        .filter((F.col("similarity") >= settings.least_similarity) | is_excerpt)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min_by(
                alignment, F.struct(-F.col("score"), "start_word", "end_word")
            ).alias("copy")
        )
        .select("doc_id", "item_id", "copy.*")
    )


def _deduplicate_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return (item, item_id, words, seeds) per distinct item; `item` is a hash of the words."""
    tokenize = partial(split_items, settings.seed_words)
    return checkpoint(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(tokenize, "item_id long, words array<long>, seeds array<long>")
        .filter(F.size("words") >= settings.fewest_words)
        .groupBy(F.xxhash64("words").alias("item"), "words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )


def _build_seed_index(
    items: DataFrame, settings: MatchSettings, n_bytes: int
) -> DataFrame:
    """Return (seed, item, place, n_words, fewest_hits, is_instruction) for every item's seeds."""
    seeds = items.select(
        "item",
        F.size("words").alias("n_words"),
        F.posexplode("seeds").alias("place", "seed"),
    )
    distinct_item_seeds = items.select(
        F.explode(F.array_distinct("seeds")).alias("seed")
    )
    item_counts = distinct_item_seeds.groupBy("seed").count()
    item_window = Window.partitionBy("item")
    is_distinctive = F.col("count") <= F.greatest("fewest", F.lit(settings.rare_items))
    # Long items get more hits by chance, but their threshold must still admit an excerpt.
    excerpt_seeds = max(1, settings.excerpt_words - settings.seed_words + 1)
    min_hits = F.expr(
        f"least(greatest(2, n_seeds DIV 16), 6, n_seeds, {excerpt_seeds})"
    )
    seeds = (
        lookup(seeds, item_counts, ["seed"], table_bytes=n_bytes)
        .withColumn("fewest", F.min("count").over(item_window))
        .withColumn("distinctive", F.when(is_distinctive, F.col("seed")))
        .withColumn("n_seeds", F.size(F.collect_set("distinctive").over(item_window)))
        .select(*seeds.columns, min_hits.alias("fewest_hits"))
    )
    positions = F.explode(
        F.sequence("start", F.col("start") + excerpt_seeds - 1)
    ).alias("place")
    instruction_flags = (
        _find_shared_instructions(items, settings, n_bytes)
        .select("item", positions, F.lit(True).alias("is_instruction"))
        .distinct()
    )
    flagged = lookup(
        seeds, instruction_flags, ["item", "place"], "left", table_bytes=n_bytes
    )
    return flagged.fillna({"is_instruction": False})


def _find_shared_instructions(
    items: DataFrame, settings: MatchSettings, n_bytes: int
) -> DataFrame:
    """Return (item, start) for widely shared excerpts that cover too little of an item to match."""
    width = settings.excerpt_words
    hashes = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, width))
    )
    excerpts = items.select(
        "item",
        F.size("words").alias("n_words"),
        F.posexplode(hashes).alias("start", "excerpt"),
    ).filter(F.col("start") + width <= F.col("n_words"))
    shared = (
        excerpts.groupBy("excerpt")
        .agg(F.count_distinct("item").alias("n_items"))
        .filter(F.col("n_items") > settings.rare_items)
    )
    # Instructions are more frequent than a shared passage they precede, so measure them without it.
    frequency_window = Window.partitionBy("item").orderBy(F.desc("n_items"))
    positions = F.collect_list(F.sequence("start", F.col("start") + width - 1))
    covered = F.array_distinct(
        F.flatten(F.collect_list("places").over(frequency_window))
    )
    return (
        lookup(excerpts, shared, ["excerpt"], table_bytes=n_bytes)
        .groupBy("item", "n_words", "n_items")
        .agg(
            F.collect_list("start").alias("starts"),
            F.flatten(positions).alias("places"),
        )
        .withColumn("share", F.size(covered) / F.col("n_words"))
        .filter(F.col("share") < settings.least_similarity)
        .select("item", F.explode("starts").alias("start"))
    )


def _build_bloom_filter(seeds: DataFrame, max_seeds: int) -> np.ndarray:
    """Build a Bloom filter as a byte array, setting one bit per 32-bit half of each seed hash."""
    n_bits = min(_FILTER_BITS_PER_SEED << max_seeds.bit_length(), _MAX_FILTER_BITS)
    halves = F.array("seed", F.shiftright("seed", 32))
    bitmasks = (
        seeds.select(F.explode(halves).alias("half"))
        .select(F.col("half").bitwiseAND(n_bits - 1).cast("int").alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, dtype="<i8")
    bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bits.view(np.uint8)


def _join_hits_to_seeds(
    hits: DataFrame, seeds: DataFrame, settings: MatchSettings, n_bytes: int
) -> DataFrame:
    """Join hits to seeds, keeping all hits for each document-item pair that can be a candidate.

    A candidate must hit `fewest_hits` positions of its item, so the `fewest_hits - 1` positions
    with the most frequent seeds can be deferred until another has paired the item with a document.
    """
    counts = hits.groupBy("seed").count().join(seeds.select("seed").distinct(), "seed")
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("count"), "place")
    )
    is_deferred = (F.col("count") > settings.rare_hits) & (rank < F.col("fewest_hits"))
    matched_seeds = lookup(seeds, counts, ["seed"], table_bytes=n_bytes)
    matched_seeds = checkpoint(
        matched_seeds.select(*seeds.columns, is_deferred.alias("waits"))
    )
    rare = matched_seeds.filter(~F.col("waits"))
    frequent = matched_seeds.filter("waits")

    rare_hits = lookup(hits, rare, ["seed"], table_bytes=n_bytes)
    pairs = rare_hits.select("doc_id", "item").distinct()
    probes = lookup(pairs, frequent, ["item"], table_bytes=n_bytes)
    deferred = lookup(
        hits, frequent.select("seed"), ["seed"], "left_semi", table_bytes=n_bytes
    )
    return rare_hits.unionByName(
        probes.join(deferred.hint("merge"), ["doc_id", "seed"])
    )


def _select_candidates(
    item_hits: DataFrame, items: DataFrame, n_bytes: int
) -> DataFrame:
    """Return, per document, the items with enough seed hits and their approximate start offsets."""
    band = F.floor((F.col("at") - F.col("place")) / F.col("n_words"))
    content_positions = F.collect_set(F.when(~F.col("is_instruction"), F.col("place")))
    pairs = (
        item_hits.groupBy("doc_id", "item", "fewest_hits")
        .agg(
            F.collect_set(band).alias("bands"),
            F.size(F.collect_set("place")).alias("n_hit"),
            (F.size(content_positions) >= F.col("fewest_hits")).alias(
                "beyond_instructions"
            ),
        )
        .filter(F.col("n_hit") >= F.col("fewest_hits"))
    )
    candidate = F.struct("item_id", "words", "bands", "beyond_instructions")
    return (
        lookup(pairs, items.drop("seeds"), ["item"], table_bytes=n_bytes)
        .groupBy("doc_id")
        .agg(
            F.collect_list(candidate).alias("candidates"),
            F.sum(2 * _ROW_BYTES + 9 * (F.size("words") + F.size("bands"))).alias(
                "n_bytes"
            ),
        )
    )
