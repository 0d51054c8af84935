"""Test that each pipeline stage filters out exactly the expected documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from factorloom.llm.corpus import SCHEMAS, read_table
from tests.llm.texts import BLANK_TEXTS, perturb_text, prose, with_conflicting_columns
from tests.support import frame, rows_of

BENCHMARK_TEXT = prose(999, 30)
CLEAN_ROWS = [
    (prose(i, 60 + i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 12)
]
CLEAN_ROWS += [(prose(50, 100_000), None)]
# Texts that each filtering stage should drop. The low-quality samples are synthetic.
REJECTED_TEXTS_BY_STAGE = {
    "language_id": [*BLANK_TEXTS, "123 456"],
    "quality": ["!!! ".join(prose(100 + i, 9).upper().split() * 9) for i in range(12)],
    "near_duplicates": [
        CLEAN_ROWS[0][0],
        CLEAN_ROWS[0][0],
        perturb_text(CLEAN_ROWS[33][0], 80),
    ],
    "decontamination": [
        f"{prose(200, 50)} {BENCHMARK_TEXT}",
        f"{perturb_text(BENCHMARK_TEXT, 7)} {prose(201, 50)}",
    ],
}
ROWS = CLEAN_ROWS + [
    (text, "en") for texts in REJECTED_TEXTS_BY_STAGE.values() for text in texts
]
EXPECTED_DROP_STAGES = [None] * len(CLEAN_ROWS) + [
    stage for stage, texts in REJECTED_TEXTS_BY_STAGE.items() for _ in texts
]


def write_corpus(spark, output_dir, **tables):
    for name, rows in tables.items():
        frame(spark, rows, SCHEMAS[name]).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(i, text, lang, None, None) for i, (text, lang) in enumerate(ROWS)],
        labels=[
            (i, int(drop_stage != "quality"), None)
            for i, drop_stage in enumerate(EXPECTED_DROP_STAGES)
            if i % 4
        ],
        benchmark=[(1, BENCHMARK_TEXT)],
    )


def test_each_stage_preserves_schema_and_drops_only_expected_rows(
    spark, corpus_dir, tmp_path
):
    docs_df = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    docs_df, expected_dtypes, expected_ids = (
        docs_df.union(docs_df),
        docs_df.dtypes,
        set(range(len(ROWS))),
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected_ids -= {
            i for i, drop_stage in enumerate(EXPECTED_DROP_STAGES) if drop_stage == name
        }
        assert docs_df.dtypes == expected_dtypes
        assert set(rows_of(docs_df.select("doc_id", "text", "score"))) == {
            (doc_id, ROWS[doc_id][0], "taken") for doc_id in expected_ids
        }
    assert docs_df.count() == len(CLEAN_ROWS)


def test_pipeline_encodes_exactly_the_clean_documents(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "round_trip")
    assert rows_of(encoded_df) == [(doc_id, True) for doc_id in range(len(CLEAN_ROWS))]


def test_drops_contaminated_documents_with_null_ids(spark, corpus_dir):
    texts = [CLEAN_ROWS[0][0], None, *REJECTED_TEXTS_BY_STAGE["decontamination"]]
    docs_df = frame(spark, [(None, text) for text in texts], "doc_id long, text string")
    clean_df = corpus_pipeline.drop_contaminated(spark, docs_df, corpus_dir)
    assert rows_of(clean_df) == [(None, None), (None, CLEAN_ROWS[0][0])]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
