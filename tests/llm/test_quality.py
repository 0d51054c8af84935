"""Test factorization machine correctness and quality classifier accuracy on held-out data."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm.corpus import read_table
from factorloom.llm.kernels.factorization_machine import FactorizationMachine
from factorloom.llm.quality import fit_quality_model, predict_quality
from factorloom.llm.queries import document_quality
from tests.llm.texts import BLANK_TEXTS, make_documents_df, prose
from tests.support import frame, rows_of

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(seed, n_words):
    """Generate synthetic low-quality text from repeated uppercase words."""
    return "!! ".join(prose(seed, 5).upper().split() * (n_words // 5))


def collect_scores(documents_df, model, metadata_cols=()):
    scores_df = documents_df.select(
        "doc_id", predict_quality("text", model, metadata_cols)
    )
    return [row[1] for row in rows_of(scores_df)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(shouted, prose)[i % 2](i, 20 + 7 * i) for i in range(80)] + list(
        BLANK_TEXTS
    )
    labels = [(i, i % 2) for i in range(83)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    documents_df = make_documents_df(spark, texts)
    return fit_quality_model(
        documents_df.union(documents_df),
        frame(spark, labels, LABELS_SCHEMA),
        sample_rows=60,
    )


def test_margins_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(20, 3)
    for weights in (fm.bias, fm.weights, fm.factors):
        weights[:] = rng.normal(size=weights.shape)
    rows = [
        {},
        {4: 2.0},
        dict(zip(rng.permutation(20)[:9].tolist(), rng.normal(size=9))),
    ]
    batch = pa.record_batch(
        {
            "features": [list(row) for row in rows],
            "values": [list(row.values()) for row in rows],
        }
    )
    expected = [
        fm.bias[0]
        + sum(fm.weights[feature] * row[feature] for feature in row)
        + sum(
            fm.factors[a] @ fm.factors[b] * row[a] * row[b]
            for a, b in combinations(row, 2)
        )
        for row in rows
    ]
    assert fm.margins(batch) == pytest.approx(expected)


def test_learns_nonlinear_feature_interactions(spark):
    rows = [(i, ("sun", "moon")[i % 2], ("day", None)[i // 2 % 2]) for i in range(40)]
    documents_df = frame(spark, rows, "doc_id long, text string, time string")
    labels = [(i, int(i % 2 == i // 2 % 2)) for i in range(40)]
    model = fit_quality_model(
        documents_df, frame(spark, labels, LABELS_SCHEMA), ["time"]
    )
    assert collect_scores(documents_df, model, ["time"]) == pytest.approx(
        [label for _, label in labels], abs=0.1
    )


def test_separates_unseen_high_and_low_quality_texts(spark, model):
    texts = [prose(900, 90), prose(900, 90), shouted(901, 90)]
    prose_score, duplicate_score, spam_score = collect_scores(
        make_documents_df(spark, texts), model
    )
    assert spam_score < 0.1 < 0.9 < prose_score == duplicate_score <= 1


def test_scores_long_text_without_truncation(spark, model):
    assert (
        collect_scores(
            make_documents_df(spark, [prose(1, 2000) + shouted(2, 300_000)]), model
        )[0]
        < 0.3
    )


def test_blank_texts_score_zero(spark, model):
    assert collect_scores(make_documents_df(spark, BLANK_TEXTS), model) == [0.0] * 3


def test_empty_training_set_produces_neutral_model(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), frame(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert collect_scores(make_documents_df(spark, ["word", ""]), model) == [0.5, 0.0]
    assert collect_scores(make_documents_df(spark, []), model) == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_df = document_quality(spark, str(tmp_path)).where("held_out")
    result_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert (result_pdf.predicted == (result_pdf.score >= 0.3)).all()
    assert (result_pdf.predicted == result_pdf.quality).groupby(
        result_pdf.quality
    ).mean().min() > 0.9
