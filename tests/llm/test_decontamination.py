"""Tests for alignment against reference Smith-Waterman, and for detecting injected contamination."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.decontamination import MatchSettings, find_contamination
from factorloom.llm.kernels.alignment import smith_waterman
from factorloom.llm.queries import benchmark_copies
from tests.llm.texts import (
    BLANK_TEXTS,
    make_documents_df,
    perturb_text,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, rows_of

BENCHMARK_TEXT = prose(1, 40)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(frame(spark, rows, "item_id long, text string"))


def within_prose(passage, seed=0):
    return f"{prose(500 + seed, 70)} {passage} {prose(900 + seed, 30)}"


def best_local_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            match_score = 2 if item_word == passage_word else -1
            row.append(
                max(0, prev_row[i] + match_score, prev_row[i + 1] - 1, row[i] - 1)
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(1, 4), min_size=1, max_size=15)] * 2)
def test_alignment_returns_optimal_score_and_span(item, passage):
    [score], [start], [end] = smith_waterman(np.array([item]), np.array([passage]))
    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


def test_detects_verbatim_and_edited_copies_without_false_positives(spark, layout):
    words = BENCHMARK_TEXT.split()
    copies = [
        BENCHMARK_TEXT,
        "”,\n“".join(words).upper(),
        perturb_text(BENCHMARK_TEXT, 4),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(
            f"{word} indeed" if i % 5 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:23]),
    ]
    clean = [" ".join(words[:8]), " ".join(reversed(words)), "yes or no", prose(2, 40)]
    documents = make_documents_df(
        spark, [*map(within_prose, copies + clean), *BLANK_TEXTS]
    )
    items = [
        (7, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT.title()),
        (8, "yes or no"),
        *((1, text) for text in BLANK_TEXTS),
    ]
    matches = rows_of(
        find_contamination(documents.union(documents), make_benchmark_df(spark, items))
    )
    assert [row[:2] for row in matches] == [
        (doc_id, 7) for doc_id in range(len(copies))
    ]
    assert matches[0][2:] == matches[1][2:] == (80, 1.0, 70, 110)
    assert matches[2][2] == best_local_alignment_score(
        words, within_prose(copies[2]).split()
    )


def test_detects_item_leaked_into_many_documents(spark):
    documents = make_documents_df(
        spark,
        [within_prose(perturb_text(BENCHMARK_TEXT, 9), seed) for seed in range(60)],
    )
    benchmark = make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    assert (
        find_contamination(documents, benchmark, MatchSettings(rare_hits=2)).count()
        == 60
    )


def test_detects_excerpt_leaked_into_many_documents(spark):
    item = prose(6, 59)
    n_copies = MatchSettings().rare_hits + 1
    excerpt = " ".join(item.split()[20:33])
    documents = make_documents_df(
        spark, [f"page {i} {excerpt}" for i in range(n_copies)]
    )
    matches = rows_of(
        find_contamination(documents, make_benchmark_df(spark, [(1, item)]))
    )
    assert matches == [(doc_id, 1, 26, 13 / 59, 2, 15) for doc_id in range(n_copies)]


def test_frequent_seed_counts_towards_match(spark, layout):
    # Synthetic data: the edited copy has only two seed n-grams, and one is a frequent phrase.
    documents = make_documents_df(spark, ["a b c x e f g", *["a b c"] * 5])
    benchmark = make_benchmark_df(spark, [(1, "a b c d e f g")])
    matches = rows_of(
        find_contamination(documents, benchmark, MatchSettings(rare_hits=2))
    )
    assert matches == [(0, 1, 11, 11 / 14, 0, 7)]


def test_detects_excerpt_with_single_repeated_seed(spark):
    excerpt = " ".join(["0"] * 13)
    benchmark = make_benchmark_df(spark, [(1, f"{BENCHMARK_TEXT} {excerpt}")])
    matches = rows_of(
        find_contamination(make_documents_df(spark, [excerpt]), benchmark)
    )
    assert matches == [(0, 1, 26, 13 / 53, 0, 13)]


def test_shared_instructions_are_not_used_as_seeds(spark):
    instructions = prose(3, 15, "de")
    items = [(i, f"{instructions} {prose(10 + i, 20)}") for i in range(30)]
    documents = make_documents_df(
        spark, [within_prose(instructions), within_prose(items[4][1])]
    )
    matches = rows_of(find_contamination(documents, make_benchmark_df(spark, items)))
    assert [row[:2] for row in matches] == [(1, 4)]


def test_detects_passage_shared_by_many_items(spark, layout):
    passage = prose(7, 100)
    n_items = MatchSettings().rare_items + 1
    items = [(i, f"{passage} {prose(10 + i, 10, 'de')}") for i in range(n_items)]
    documents = make_documents_df(spark, [passage, " ".join(passage.split()[40:53])])
    matches = rows_of(find_contamination(documents, make_benchmark_df(spark, items)))
    assert matches == [
        (doc_id, item_id, 2 * n_words, n_words / 110, 0, n_words)
        for doc_id, n_words in enumerate([100, 13])
        for item_id in range(n_items)
    ]


def test_instructions_before_shared_passage_are_not_flagged(spark):
    instructions = prose(3, 15, "de")
    passages = [prose(7, 40), prose(7, 40, "ru")]
    items = [(i, f"{instructions} {passages[i // 9]} {i}") for i in range(18)]
    documents = make_documents_df(spark, [instructions, passages[0]])
    matches = rows_of(find_contamination(documents, make_benchmark_df(spark, items)))
    assert [row[:2] for row in matches] == [(1, item_id) for item_id in range(9)]


def test_detects_template_with_substituted_word(spark):
    prefix, suffix = prose(8, 10), prose(9, 9)
    items = [(i, f"{prefix} {i} {suffix}") for i in range(9)]
    documents = make_documents_df(spark, [f"{prefix} 99 {suffix}"])
    matches = rows_of(find_contamination(documents, make_benchmark_df(spark, items)))
    assert matches == [(0, item_id, 37, 37 / 40, 0, 20) for item_id in range(9)]


def test_detects_copy_when_only_instructions_are_verbatim(spark):
    instructions = prose(3, 15, "de")
    items = [(i, f"{instructions} {i} {prose(10 + i, 20)}") for i in range(30)]
    # Perturb the text so that no word trigram after the instructions is left intact.
    edited_copy = f"{instructions} 99 {perturb_text(prose(14, 20), 3)}"
    matches = rows_of(
        find_contamination(
            make_documents_df(spark, [edited_copy]), make_benchmark_df(spark, items)
        )
    )
    score = best_local_alignment_score(items[4][1].split(), edited_copy.split())
    assert [row[:3] for row in matches] == [(0, 4, score)]


def test_detects_copies_at_both_ends_of_long_text_and_in_unspaced_script(spark):
    unspaced = prose(4, 12, "zh").replace(" ", "")
    documents = make_documents_df(
        spark,
        [f"{BENCHMARK_TEXT} {prose(5, 300_000, 'fi')} {BENCHMARK_TEXT} 我{unspaced}"],
    )
    matches = find_contamination(
        documents, make_benchmark_df(spark, [(1, BENCHMARK_TEXT), (None, unspaced)])
    )
    assert rows_of(matches.select("item_id", "similarity", "start_word")) == [
        (None, 1.0, 300_081),
        (1, 1.0, 0),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, BENCHMARK_TEXT)]), ([BENCHMARK_TEXT], [])]
)
def test_empty_tables(spark, texts, items):
    assert find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    ).isEmpty()


def test_query_finds_documents_containing_benchmark_items(spark, sample_dir):
    expected_sql = """
    SELECT doc_id, item_id FROM documents d JOIN benchmark b
    ON contains(replace(d.text, chr(10), ' '), replace(b.text, chr(10), ' '))
    """
    matches = benchmark_copies(spark, sample_dir).select("doc_id", "item_id")
    assert_same_rows(matches, run_corpus_sql(sample_dir, expected_sql))
