"""Test sharding invariants: completeness, contiguity, balance and consistency across layouts."""

from __future__ import annotations

import zlib
from itertools import accumulate

import pyarrow.parquet as pq

from factorloom.llm.prefix_sums import with_prefix_sums
from factorloom.llm.queries import document_shards
from factorloom.llm.sharding import assign_shards, write_shards
from tests.llm.texts import make_documents_df, prose
from tests.support import frame, simulate_executor_loss, rows_of

DISTINCT_TEXTS = [f"{i} {prose(i, i * 7 % 50, 'ru')}" for i in range(300)]


def assert_balanced_and_contiguous(shards_pdf, n_shards):
    shard_sizes = (
        shards_pdf.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0)
    )
    assert shard_sizes.sum() == shards_pdf["size"].sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= shards_pdf["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards_pdf.groupby("shard").slot
    )


def test_prefix_sums_span_partitions_and_survive_executor_loss(spark, layout):
    input_df = spark.range(1000).selectExpr("id", "id % 7 AS weight").repartition(5)
    result_df, total = with_prefix_sums(input_df, ["id"], "weight")
    simulate_executor_loss(spark)
    *offsets, expected_total = accumulate((i % 7 for i in range(1000)), initial=0)
    assert [row[2:] for row in rows_of(result_df)] == list(enumerate(offsets))
    assert total == expected_total


def test_assigns_shard_by_document_midpoint_offset(spark, layout):
    sizes = [len(text.encode()) + 1 for text in DISTINCT_TEXTS]
    midpoints = (end - size / 2 for size, end in zip(sizes, accumulate(sizes)))
    shards = [int(7 * midpoint // sum(sizes)) for midpoint in midpoints]
    assert rows_of(assign_shards(make_documents_df(spark, DISTINCT_TEXTS), 7)) == [
        (i, sizes[i], zlib.crc32(text.encode()), shards[i], i - shards.index(shards[i]))
        for i, text in enumerate(DISTINCT_TEXTS)
    ]


def test_colocates_small_duplicate_groups_and_splits_skewed_group(spark, layout):
    texts = [*[f"copy {i}" for i in range(200)] * 5, *["hot " * 9] * 500, "long " * 20]
    shards_pdf = assign_shards(make_documents_df(spark, texts), 16).toPandas()
    assert_balanced_and_contiguous(shards_pdf, 16)
    n_shards_per_text = shards_pdf.groupby("text_crc32").shard.nunique()
    assert list(n_shards_per_text[n_shards_per_text > 1].index) == [
        zlib.crc32(b"hot " * 9)
    ]


def test_assign_shards_handles_edge_case_rows(spark):
    documents_df = make_documents_df(spark, [None, "", "é" * 2_000_000])
    null_id_df = documents_df.withColumn("doc_id", documents_df.doc_id + None)
    actual = rows_of(
        assign_shards(documents_df.union(documents_df).union(null_id_df), 8)
    )
    assert actual[:2] == [(0, 1, 0, 0, 0), (1, 1, 0, 0, 1)]
    assert [(row[1], *row[3:]) for row in actual[2:]] == [(4_000_001, 4, 0)]
    assert assign_shards(make_documents_df(spark, []), 8).isEmpty()


def test_write_shards_preserves_document_order(spark, layout, tmp_path):
    write_shards(make_documents_df(spark, DISTINCT_TEXTS), 3, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ] == DISTINCT_TEXTS


def test_assigns_and_writes_all_distinct_texts_with_same_id(spark, tmp_path):
    rows = sorted((doc_id, text) for doc_id in (1, 2) for text in DISTINCT_TEXTS[:40])
    documents_df = frame(spark, rows * 2, "doc_id long, text string")
    assert_balanced_and_contiguous(assign_shards(documents_df, 3).toPandas(), 3)
    write_shards(documents_df, 3, f"{tmp_path}/shards")
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"))
        == rows
    )


def test_query_produces_eight_balanced_shards(spark, sample_dir):
    shards_pdf = document_shards(spark, sample_dir).toPandas()
    assert_balanced_and_contiguous(shards_pdf, 8)
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    assert sorted(shards_pdf.doc_id) == sorted(documents["doc_id"].to_pylist())
    assert set(shards_pdf.law) == {"bytes"} and shards_pdf.grown_shard.isna().all()
