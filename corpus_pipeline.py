"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input schema, regardless of column names.
The first stage drops documents whose text is null or contains no letters. Every stage accepts
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.corpus import deduplicate_by_id, read_table, exclude_documents
from factorloom.llm.decontamination import find_contamination
from factorloom.llm.jaccard_join import jaccard_join
from factorloom.llm.language_id import fit_language_classifier, predict_language
from factorloom.llm.quality import fit_quality_model, predict_quality
from factorloom.llm.queries import MIN_QUALITY, default_tokenizer, quality_metadata
from factorloom.llm.sentence_pieces import encode, load_codec
from factorloom.workspace import scratch_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the labelled languages."""
    return docs.filter(
        ~predict_language("text", fit_language_classifier(docs))["ambiguous"]
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on `labels`. Without labels, drop only blank texts."""
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels"), quality_metadata()
    )
    return docs.filter(
        predict_quality("text", model, quality_metadata()) >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row for the lowest doc_id in each cluster.

    Rows with a null doc_id are not clustered and are always retained.
    """
    clusters = jaccard_join(docs, width=5, percent=80, count_links=False)
    duplicates = clusters.filter(F.col("component_id") != F.col("doc_id"))
    return exclude_documents(deduplicate_by_id(docs), duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a `benchmark` item.

    Rows with a null doc_id are also checked, using a hash of their text as the key.
    """
    doc_key = F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))
    texts = docs.select(doc_key.alias("doc_id"), "text")
    contaminated = find_contamination(texts, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contaminated, doc_key)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check that the encoding round-trips."""
    return encode(docs, load_codec(default_tokenizer()))


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
