"""A quality classifier with pairwise interactions between word, structure and metadata features.

A factorization machine gives each feature a short latent vector, so it can learn, for example, that
word repetition matters less in a long text, without a separate weight for every feature pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.columns import apply_text_kernel
from factorloom.llm.kernels.factorization_machine import FactorizationMachine
from factorloom.llm.kernels.learning import sigmoid
from factorloom.llm.kernels.quality_features import N_FEATURES, sparse_rows

Metadata = Sequence[Column | str]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Metadata = (),
    sample_rows: int = 8000,
    rank: int = 8,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a quality model on `documents` (doc_id, text) and `labels` (doc_id, quality).

    `metadata` lists extra document columns, treated as categorical with null as its own category.
    Training uses at most `sample_rows` labelled documents, sampled by `doc_id` and `seed`. Labels
    other than 0 and 1 are ignored, and multiple labels for a document are averaged. Documents are
    deduplicated by `doc_id`. With no labels, every text that contains a word scores 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(sample_rows)
    )
    schema = "features array<int>, values array<float>"
    features = apply_text_kernel(sparse_rows, schema, text="text", metadata="metadata")
    sample = (
        documents.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features.alias("row"))
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "label", "row.*")
        .toArrow()
    )
    model = FactorizationMachine(N_FEATURES, rank)
    if len(sample):
        model.learn(pa.concat_batches(sample.sort_by("doc_id").to_batches()), seed)
    return model


def predict_quality(
    text: Column | str, model: FactorizationMachine, metadata: Metadata = ()
) -> Column:
    """Return the probability of label 1, given the full text and the `metadata` used in training.

    Null, empty and whitespace-only texts score 0.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_word = pc.match_substring_regex(batch["text"], r"[^ \t-\r]").fill_null(
            False
        )
        probs = sigmoid(model.margins(sparse_rows(batch)))
        return pa.record_batch({"score": pc.if_else(has_word, probs, 0.0)})

    return apply_text_kernel(
        score_batch, "score double", text=text, metadata=_hash_metadata(metadata)
    )["score"]


def _hash_metadata(metadata: Metadata) -> Column:
    hashes = (F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    return F.array(*hashes).cast("array<long>")
