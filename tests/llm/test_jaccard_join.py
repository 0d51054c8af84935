"""Test the Jaccard join and connected components against brute-force implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from factorloom.llm import blocked_product
from factorloom.llm.components import connected_components
from factorloom.llm.jaccard_join import jaccard_join
from factorloom.llm.kernels.overlaps import IncidenceBlock, overlap_counts
from factorloom.llm.queries import near_duplicate_groups
from factorloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from factorloom.settings import TASK_ROWS
from tests.llm.texts import (
    BLANK_TEXTS,
    make_documents_df,
    perturb_text,
    prose,
    run_corpus_sql,
)
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    frame,
    simulate_executor_loss,
    rows_of,
    session_options,
)


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_jaccard_clusters(texts, width=5, percent=80):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    labels = brute_force_components(range(len(shingle_sets)), edges)
    degrees = [0] * len(shingle_sets)
    for node in (node for edge in edges for node in edge):
        degrees[node] += 1
    return [
        (i, len(shingles), labels[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    chain = prose(1, 400).split()
    shared_prefix = prose(2, 60)
    hot_text = prose(3, 100)
    distinct_words = [f"w{i}" for i in range(14)]
    texts = [
        *BLANK_TEXTS * 2,
        *(
            "one",
            "ONE\n",
            "one two",
            "two one",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "a a a a a",
            "a " * 9,
        ),
        # Sets of 10, 8 and 7 shingles: the first two are exactly at the similarity threshold.
        *(" ".join(distinct_words[:n_words]) for n_words in (14, 12, 11)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{shared_prefix} {prose(10 + i, i)}" for i in range(30)),
        *(
            perturb_text(hot_text, interval, suffix)
            for interval in range(25, 70, 2)
            for suffix in "xy"
        ),
        *[hot_text] * 80,
        *(prose(100 + i, 40) for i in range(20)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 45), (1, 100)])
def test_join_matches_brute_force(spark, texts, width, percent):
    result_df = jaccard_join(make_documents_df(spark, texts), width, percent)
    assert rows_of(result_df) == brute_force_jaccard_clusters(texts, width, percent)


def test_handles_small_blocks_hot_shingles_and_executor_loss(spark, texts):
    with session_options(spark, TINY_LIMITS | {TASK_ROWS: "2000"}):
        result_df = jaccard_join(make_documents_df(spark, texts), block_rows=9)
        simulate_executor_loss(spark)
        assert rows_of(result_df) == brute_force_jaccard_clusters(texts)


@pytest.mark.parametrize("block_rows", [2, 9])
def test_components_are_unchanged_when_link_counting_is_disabled(
    spark, texts, block_rows
):
    rng = random.Random(1)
    words = prose(4, 60).split()
    # Variants of one text that differ enough for most edges to connect distant blocks.
    variants = [
        " ".join(word if rng.random() > 0.03 else "x" for word in words)
        for _ in range(150)
    ]
    result_df = jaccard_join(
        make_documents_df(spark, texts + variants), 5, 80, False, block_rows
    )
    assert rows_of(result_df) == [
        row[:3] for row in brute_force_jaccard_clusters(texts + variants)
    ]


def test_tile_replication_is_bounded_for_near_duplicates(spark, monkeypatch):
    def routes_spy(*args, original_routes=blocked_product._routes):
        routes_df = original_routes(*args)
        tile_counts.extend(len(row.others) for row in routes_df.collect())
        return routes_df

    tile_counts, text = [], prose(5, 100)
    monkeypatch.setattr(blocked_product, "_routes", routes_spy)
    documents_df = make_documents_df(spark, [f"{text} {i}" for i in range(1000)])
    result_df = jaccard_join(documents_df, count_links=False, block_rows=20)
    assert {row.component_id for row in result_df.collect()} == {0} and sum(
        tile_counts
    ) <= 3 * 1000


def test_deduplicates_rows_and_drops_null_ids(spark, texts):
    documents_df = make_documents_df(spark, texts).select("doc_id", "text")
    null_id_df = documents_df.selectExpr("NULL", "text")
    input_df = documents_df.union(documents_df.filter("doc_id < 99")).union(null_id_df)
    assert rows_of(jaccard_join(input_df)) == brute_force_jaccard_clusters(texts)


def test_duplicate_id_uses_last_text_in_sort_order(spark):
    first, last = sorted([prose(1, 50), prose(2, 30)])
    rows = [(0, first), (1, None), (1, last), (1, first), (2, f"{last} more")]
    result_df = jaccard_join(frame(spark, rows, "doc_id long, text string"))
    assert rows_of(result_df) == brute_force_jaccard_clusters(
        [first, last, f"{last} more"]
    )


def test_supports_full_int64_id_range(spark):
    ids = [2**63 - 1, -(2**63), 5, -(2**62)]
    rows = [(doc_id, f"{prose(i % 2, 50)} {i}") for i, doc_id in enumerate(ids)]
    result_df = jaccard_join(frame(spark, rows, "doc_id long, text string").coalesce(1))
    components = dict(result_df.select("doc_id", "component_id").collect())
    assert [components[doc_id] for doc_id in ids] == [5, -(2**63)] * 2


def test_compares_long_texts_without_truncation(spark):
    long_text = prose(1, 100_000)
    texts = [
        long_text,
        perturb_text(long_text, 100),
        long_text[: len(long_text) // 2] + prose(2, 50_000),
    ]
    assert rows_of(
        jaccard_join(make_documents_df(spark, texts))
    ) == brute_force_jaccard_clusters(texts)


@pytest.mark.parametrize("texts", [[], BLANK_TEXTS])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert rows_of(
        jaccard_join(make_documents_df(spark, texts))
    ) == brute_force_jaccard_clusters(texts)


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 900)) < np.geomspace(1e-3, 1, 900) for n_rows in (150, 90)
    )
    blocks = (
        IncidenceBlock(matrix.sum(axis=1), np.nonzero(matrix)[1], 900)
        for matrix in (left, right)
    )
    assert np.array_equal(overlap_counts(*blocks), left.astype(int) @ right.T)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 450)),
        (900, 900),
    ]
    random.Random(1).shuffle(edges)
    with session_options(spark, TINY_LIMITS):
        components_df = connected_components(
            frame(spark, edges, "a long, b long").repartition(8)
        )
        assert dict(rows_of(components_df)) == brute_force_components(
            {*np.ravel(edges).tolist()}, edges
        )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, NEAR_DUPLICATE_GROUPS)
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)
