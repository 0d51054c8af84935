"""Predefined queries. Each takes a Spark session and a directory of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.corpus import read_table
from factorloom.llm.decontamination import find_contamination
from factorloom.llm.html_extraction import (
    fit_extractor,
    extract_main_text,
    generate_synthetic_pages,
)
from factorloom.llm.inner_product_search import top_inner_products
from factorloom.llm.jaccard_join import jaccard_join
from factorloom.llm.language_id import fit_language_classifier, predict_language
from factorloom.llm.pseudo_likelihood import fit_masked_model, score_documents
from factorloom.llm.quality import fit_quality_model, predict_quality
from factorloom.llm.sentence_pieces import encode, load_codec
from factorloom.llm.sharding import assign_shards

MIN_QUALITY = 0.3
N_SHARDS = 8


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is held out of training to measure accuracy."""
    documents = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_classifier(documents.filter(~F.col("held_out")))
    predictions = documents.withColumn("found", predict_language("text", model))
    return predictions.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's quality score and label. A fifth of the labels is held out."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    model = fit_quality_model(documents, labels, quality_metadata())
    score = predict_quality("text", model, quality_metadata())
    return documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood and perplexity under a corpus-wide model."""
    documents = read_table(spark, corpus_dir, "documents")
    return score_documents(documents, fit_masked_model(documents))


def embedding_neighbors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th vector, after quantizing to 1/64."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(64 * component.cast("double"))
        )

    vectors = read_table(spark, corpus_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find documents with a verbatim or edited copy of a benchmark item, and the match location."""
    documents = read_table(spark, corpus_dir, "documents")
    return find_contamination(documents, read_table(spark, corpus_dir, "benchmark"))


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokenize each document and report whether its token ids round-trip to the original text."""
    return encode(
        read_table(spark, corpus_dir, "documents"), load_codec(default_tokenizer())
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by at least 80% Jaccard similarity of 5-word shingles."""
    documents = read_table(spark, corpus_dir, "documents")
    return jaccard_join(documents, width=5, percent=80, count_links=False)


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by size in bytes.

    Adding a shard recomputes all boundaries with no stability guarantee, so `grown_shard` is null.
    """
    return assign_shards(read_table(spark, corpus_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    text = extract_main_text("html", fit_extractor(generate_synthetic_pages(spark)))
    pages = read_table(spark, corpus_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_metadata() -> list[Column]:
    """Return the quality model's metadata features: the recorded text length, in log2 buckets."""
    return [F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))]


def default_tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
