"""Tests that filtering and deduplicating documents preserves their columns."""

from __future__ import annotations

from factorloom.llm.corpus import deduplicate_by_id, exclude_documents
from tests.support import frame, rows_of

ROWS = [
    ("a", 1, 0, ""),
    ("a", 1, 0, ""),
    ("b", 2, 0, ""),
    ("c", None, 0, ""),
    ("d", None, 0, ""),
]
SCHEMA = "`odd.name` string, doc_id long, count int, text string"


def test_exclude_drops_matching_ids_and_keeps_null_ids(spark, layout):
    documents = frame(spark, ROWS, SCHEMA)
    assert (
        rows_of(exclude_documents(documents, documents.filter("doc_id = 1")))
        == ROWS[2:]
    )


def test_deduplicate_keeps_one_row_per_id(spark, layout):
    assert rows_of(deduplicate_by_id(frame(spark, ROWS, SCHEMA))) == ROWS[1:]


def test_deduplicate_keeps_row_with_max_text(spark, layout):
    rows = [
        ("a", 1, 0, None),
        ("b", 1, 1, "z"),
        ("c", 1, 2, "y"),
        *[("d", 2, 3, None)] * 2,
    ]
    assert rows_of(deduplicate_by_id(frame(spark, rows, SCHEMA))) == [rows[1], rows[3]]
