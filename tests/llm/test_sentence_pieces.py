"""Test encoding against SentencePiece and exhaustive search, and verify lossless round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from factorloom.llm.corpus import read_table
from factorloom.llm.kernels.piece_table import PieceTable
from factorloom.llm.kernels.viterbi import PieceCodec
from factorloom.llm.queries import default_tokenizer, document_tokens
from factorloom.llm.sentence_pieces import decode, encode, load_codec
from tests.llm.texts import SYLLABLES, make_documents_df, prose
from tests.support import frame, rows_of

DETERMINISTIC_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
UNIGRAMS = {
    " ": -2.1,
    "a": -1.3,
    "b": -1.7,
    " a": -3.9,
    "ab": -2.2,
    "ba": -2.9,
    "abab": -4.1,
}


@pytest.fixture(scope="module")
def codec():
    return load_codec(default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_tokenizer())


def best_segmentation_score(text):
    prefixes = (piece for piece in UNIGRAMS if text.startswith(piece))
    return max(
        (
            UNIGRAMS[piece] + best_segmentation_score(text[len(piece) :])
            for piece in prefixes
        ),
        default=0.0,
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("ab ", min_size=1, max_size=12), max_size=5))
def test_unigram_model_returns_most_probable_segmentation(texts):
    scores = [0.0] * 256 + list(UNIGRAMS.values())
    piece_to_id = {piece: 256 + i for i, piece in enumerate(UNIGRAMS)}
    codec = PieceCodec(PieceTable(piece_to_id, scores, range(256), merged=False))
    ids = codec.encode(pa.array([f"{text}é" for text in texts], pa.string()))
    assert codec.decode(ids).to_pylist() == [f"{text}é" for text in texts]
    actual = [
        sum(scores[piece_id] for piece_id in piece_ids) for piece_ids in ids.to_pylist()
    ]
    assert actual == pytest.approx(
        [best_segmentation_score(f" {text}") for text in texts]
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.none() | st.text() | st.text(" ▁\n\r\0a<s>"), max_size=5))
def test_round_trip_is_lossless(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_bpe_encoding_matches_sentencepiece(codec, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        *(
            "".join(rng.choices(pieces[:limit], k=5))
            for limit in (200, 3000, None) * 3000
        ),
        *(char * length for char in " a=-" for length in range(70)),
        *(prose(0, 200, lang) for lang in SYLLABLES),
        "<s> \t🙂𐍈 1234.5\r\n",
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_word_encoding_matches_sentencepiece(codec, library):
    dna_sequence = "".join(random.Random(0).choices("ACGT", k=50_000))
    texts = [dna_sequence, "a" * 50_001, " " * 5000, "的" * 2000, "🙂" * 2000]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_handles_edge_case_rows(spark, codec, library):
    texts = [None, "", " ", "same", "same", prose(1, 300_000), "x" * 3000]
    documents_df = make_documents_df(spark, texts)
    expected = [None if text is None else library.encode(text) for text in texts]
    assert rows_of(encode(documents_df.union(documents_df), codec)) == [
        (doc_id, ids, len(ids or []), True)
        for doc_id, ids in enumerate(expected)
        for _ in range(2)
    ]
    assert encode(make_documents_df(spark, []), codec).isEmpty()


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(
    spark, codec, library
):
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi there"), None, -1, 10**6, 2],
        [3 + 0xFF],
    ]
    ids_df = frame(spark, list(enumerate(id_lists)), "at int, ids array<long>")
    texts = [row[1] for row in rows_of(ids_df.select("at", decode("ids", codec)))]
    assert texts == [None, "", "Hi there", "\N{REPLACEMENT CHARACTER}"]


def test_query_matches_sentencepiece_for_all_documents(spark, sample_dir, library):
    texts = [row[1] for row in rows_of(read_table(spark, sample_dir, "documents"))]
    actual = rows_of(document_tokens(spark, sample_dir))
    assert [row[1] for row in actual] == library.encode(texts) and all(
        row[3] for row in actual
    )
