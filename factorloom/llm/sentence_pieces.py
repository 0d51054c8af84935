"""SentencePiece encoding with a batched Viterbi search, and decoding.

The lattices of equal-length words are processed together. Substring hashes are looked up in the
sorted piece keys, and a vectorized argmax stores one backpointer per position. For a unigram model,
the best path is the most probable one. For a BPE model, whose scores are only merge ranks, adjacent
pieces that merging could not produce are forbidden, which reproduces the model's own ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from factorloom.llm.kernels.piece_table import PieceTable
from factorloom.llm.kernels.viterbi import PieceCodec
from factorloom.llm.kernels.words import slice_batches

_SPACE_MARK = "▁"
# Each distinct word is encoded once per slice, so larger slices gain more from deduplication.
_SLICE_BYTES = 2**21


def load_codec(path: str) -> PieceCodec:
    """Load a codec from a SentencePiece model with byte fallback. Executors don't need the file.

    If all scores are integers, they are treated as BPE merge ranks. Texts get the usual leading
    space but are not normalized, so encoding is lossless.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    scores = [model.get_score(piece_id) for piece_id in ids]
    is_bpe = all(score.is_integer() for score in scores)
    return PieceCodec(PieceTable(pieces, scores, byte_ids, is_bpe))


def encode(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, round_trip) per (doc_id, text) row, keeping duplicates.

    `round_trip` is true if decoding the ids restores the text. A null text gets null ids and an
    empty text an empty list; both have 0 tokens. Characters without a piece use byte fallback, as
    does a literal U+2581, which would otherwise decode as a space. Ties between unigram paths go to
    the one with the shorter last piece. No shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_bytes=_SLICE_BYTES):
            ids = codec.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "n_tokens": ids.value_lengths().fill_null(0),
                    "round_trip": pc.equal(codec.decode(ids), batch["text"]).fill_null(
                        True
                    ),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>, n_tokens int, round_trip boolean",
    )


def decode(token_ids: Column | str, codec: PieceCodec) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids, unknown ids and null elements are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return F.arrow_udf(decode_batch, "string")(token_ids)
