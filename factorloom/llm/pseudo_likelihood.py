"""Score documents by the probability of each word given its left and right context.

The sum of these conditional log-probabilities is the masked pseudo-log-likelihood (Salazar et al.,
2020). The model is a window network, trained on the whole corpus by parameter averaging: each task
trains a replica on its own partition, and Spark averages the replicas, weighted by token count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.kernels.vocabulary import N_SUFFIXES, Vocabulary, count_words
from factorloom.llm.kernels.window_network import (
    MaskedModel,
    WindowNetwork,
    add_chunks,
    mean_weights,
)
from factorloom.operators.joins import lookup
from factorloom.workspace import checkpoint

_WEIGHT_CHUNKS_SCHEMA = "chunk long, n_tokens long, weighted array<double>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, log_likelihood double, unlisted array<long>"
)
_COUNT_BYTES = 64


@dataclass(frozen=True)
class CorpusModel:
    """A `masked` model that is serialized with each task, and a DataFrame of rare word counts.

    `rare_counts` holds (word, count) for every out-of-vocabulary word seen more than once.
    """

    masked: MaskedModel
    rare_counts: DataFrame


def fit_masked_model(
    documents: DataFrame, epochs: int = 1, listed_words: int = 2**18, seed: int = 0
) -> CorpusModel:
    """Build a vocabulary, then train on every word of every `text`. Rows are not deduplicated.

    Every word keeps its own count. At most `listed_words` of the most frequent words are shipped to
    the tasks, and the rest are looked up with a join. Network replicas are averaged after each
    epoch, so the weights depend slightly on the partitioning. If the corpus has no words, the model
    assigns all words the same probability.
    """
    texts = documents.select("text")
    vocabulary, rare_counts = _count_vocabulary(texts, listed_words)
    model = MaskedModel(
        vocabulary, WindowNetwork.untrained(vocabulary.symbol_counts, seed).weights
    )
    for epoch in range(epochs):
        replicas = texts.mapInArrow(
            partial(model.train_copy, seed + epoch), _WEIGHT_CHUNKS_SCHEMA
        )
        chunk_sums = (
            replicas.repartition("chunk")
            .mapInArrow(add_chunks, _WEIGHT_CHUNKS_SCHEMA)
            .toArrow()
        )
        if len(chunk_sums):
            model = MaskedModel(vocabulary, mean_weights(chunk_sums))
    return CorpusModel(model, rare_counts)


def score_documents(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return (doc_id, n_tokens, log_likelihood, perplexity) for each (doc_id, text) row.

    Tokens are lowercased, whitespace-delimited words, and unseen tokens get a count of 1. A text
    that is null or has no words gets 0 tokens, log-likelihood 0 and a null perplexity. Duplicate
    rows and rows with a null id are scored like any other, and identical texts get the same score
    up to rounding.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    scored = texts.mapInArrow(model.masked.score, _SCORES_SCHEMA)
    scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
    oov_words = scored.select("row", F.explode("unlisted").alias("word"))
    lookup_bytes = model.rare_counts.count() * _COUNT_BYTES
    corrections = (
        lookup(oov_words, model.rare_counts, ["word"], table_bytes=lookup_bytes)
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("gain"))
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
    )


def _count_vocabulary(
    texts: DataFrame, listed_words: int
) -> tuple[Vocabulary, DataFrame]:
    counts = checkpoint(
        texts.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    suffix = F.pmod("word", F.lit(N_SUFFIXES)).alias("ending")
    suffix_counts = counts.groupBy(suffix).agg(F.sum("count").alias("count"))
    # Derive the frequency cutoff from a histogram of the counts. Sorting the words instead would
    # make every partition send a full vocabulary's worth of rows.
    histogram = counts.groupBy("count").agg(F.count("*").alias("n_words"))
    histogram = histogram.orderBy(F.desc("count")).limit(listed_words + 1).toArrow()
    exceeds_limit = np.cumsum(histogram["n_words"].to_numpy()) > listed_words
    cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    vocabulary = Vocabulary(
        counts.filter(F.col("count") > cutoff).toArrow(), suffix_counts.toArrow()
    )
    return vocabulary, counts.filter(F.col("count").between(2, cutoff))
