"""Test language identification accuracy on held-out data."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorloom.llm.corpus import read_table
from factorloom.llm.kernels.output_codes import LanguageClassifier, build_codewords
from factorloom.llm.language_id import fit_language_classifier, predict_language
from factorloom.llm.queries import document_languages
from tests.llm.texts import (
    SYLLABLES,
    BLANK_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, rows_of

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(12)]
    rows += [(prose(0, 60), "en")] * 100 + [
        (prose(1, 9), None),
        (None, "xx"),
        ("123", "yy"),
    ]
    labelled_df = frame(
        spark, [(i, *row) for i, row in enumerate(rows)], LABELLED_SCHEMA
    )
    return fit_language_classifier(
        with_conflicting_columns(labelled_df), per_language=10
    )


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", predict_language("text", model)
    )
    return [row[1] for row in rows_of(predictions_df)]


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 33])
def test_codewords_differ_in_over_half_of_their_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert all((a != b).mean() > 0.5 for a, b in combinations(codewords, 2))
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors():
    classifier = LanguageClassifier(list("abcd"))
    for language, codeword in enumerate(classifier.code):
        margins = 5 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (classifier.decode(margins).argmax(axis=1) == language).all()


def test_lower_bit_weight_reduces_mismatch_penalty():
    clf = LanguageClassifier(list("abcd"))
    margins = np.where(
        np.cumsum(clf.code[0] != clf.code[1]) <= 2, clf.code[0], clf.code[1]
    )
    baseline = clf.decode(margins[None])[0]
    clf.trust[1, margins != clf.code[1]] = 0.5
    assert (
        baseline[0] == pytest.approx(baseline[1])
        and clf.decode(margins[None]).argmax() == 1
    )


def test_classifies_unseen_texts_in_eight_languages(spark, model):
    langs = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [prose(100 + i, 12, lang).upper() for i, lang in enumerate(langs)]
    predictions = predict_languages(spark, model, texts)
    assert [pred.lang_pred for pred in predictions] == langs
    assert all(0.5 < pred.score <= 1 and not pred.ambiguous for pred in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(predict_languages(spark, model, [*BLANK_TEXTS, "12 + 3 — 🙂"])) == {
        ("und", 0.0, True)
    }


def test_unknown_script_is_ambiguous(spark, model):
    [prediction] = predict_languages(spark, model, ["שלום"])
    assert prediction.ambiguous and prediction.lang_pred in SYLLABLES


def test_long_text_is_not_truncated_and_rows_are_scored_independently(spark, model):
    short_text = prose(1, 3, "es")
    predictions = predict_languages(
        spark,
        model,
        [short_text, prose(1, 3000, "de") + prose(2, 300_000, "fr"), short_text],
    )
    assert predictions[1].lang_pred == "fr" and predictions[0].score == pytest.approx(
        predictions[2].score
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, False)), ([(1, "word", "en")], ("en", 1.0, False))],
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_language_classifier(frame(spark, rows, LABELLED_SCHEMA))
    assert (
        predict_languages(spark, model, ["text"]) == [expected]
        and predict_languages(spark, model, []) == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents_df = read_table(spark, sample_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    masked_df = documents_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_pdf = (
        document_languages(spark, str(tmp_path)).join(documents_df, "doc_id").toPandas()
    )
    assert len(result_pdf) == documents_df.count() and "xx" not in set(
        result_pdf.lang_pred
    )
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.99
