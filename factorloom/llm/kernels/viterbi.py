"""Batched Viterbi encoding of texts to piece ids, and decoding back to text."""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import (
    get_list_lengths,
    lengths_to_offsets,
    to_list_array,
)
from factorloom.llm.kernels.piece_table import (
    FORBIDDEN_SCORE,
    NO_PIECE,
    PieceTable,
    extend_hashes,
)
from factorloom.llm.kernels.runs import mark_run_starts
from factorloom.llm.kernels.words import wrap_texts, to_binary, to_utf8_buffers

_WORDS_PER_CHUNK = 2**13
# A vectorized step costs as much as many scalar steps, which doesn't pay off for a few long words.
_LONG_WORD_BYTES, _FEWEST_LONG_WORDS = 1024, 32


class PieceCodec:
    def __init__(self, table: PieceTable) -> None:
        self._table = table
        data, offsets = to_utf8_buffers(table.spellings)
        inner_positions = np.setdiff1d(np.arange(1, len(data)), offsets)
        # A byte pair that occurs in no piece is a safe word boundary, since no piece can span it.
        self._is_border = np.ones(2**16, dtype=bool)
        self._is_border[_byte_pairs(data)[inner_positions - 1]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece ids. Words are deduplicated and batched by length for the search."""
        prefixed = pc.if_else(pc.equal(texts, ""), "", wrap_texts(texts, " ", ""))
        data, text_offsets = to_utf8_buffers(prefixed)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._is_border[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(to_binary(data, boundaries))
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids)
        piece_bytes = self._table.spellings
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(piece_bytes))
        )
        data, offsets = to_utf8_buffers(
            piece_bytes.take(pc.if_else(is_known, flat_ids, None))
        )
        joined = to_binary(
            data, offsets[lengths_to_offsets(get_list_lengths(ids))]
        ).to_pylist()
        texts = [
            content.decode(errors="replace").removeprefix(" ") for content in joined
        ]
        return pa.array(texts, pa.string(), mask=ids.is_null())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words)
        lengths = np.diff(offsets)
        order = np.argsort(lengths, kind="stable")
        chunk_starts = np.flatnonzero(
            mark_run_starts(lengths[order], np.arange(len(order)) // _WORDS_PER_CHUNK)
        )
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for chunk in np.split(order, chunk_starts)[1:]:
            byte_matrix = data[offsets[chunk] + np.arange(lengths[chunk[0]])[:, None]]
            if len(byte_matrix) > _LONG_WORD_BYTES and len(chunk) < _FEWEST_LONG_WORDS:
                encoded += [
                    self._best_long_path(word.tobytes()) for word in byte_matrix.T
                ]
            else:
                encoded.append(_trace_back(*self._best_paths(byte_matrix)))
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _best_paths(self, byte_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass on equal-length words. `byte_matrix[i]` is byte i of each.

        Return the last piece of the best path and its start, for each end position and word.
        """
        table, (length, n_words) = self._table, byte_matrix.shape
        word_ids = np.arange(n_words)
        scores = np.zeros((length + 1, n_words))
        last_pieces = np.full((length + 1, n_words), NO_PIECE)
        backpointers = np.zeros((length + 1, n_words), dtype=np.int64)
        # Active substrings end at the current position and are a prefix of some piece.
        active_words = word_ids[:0]
        starts = word_ids[:0]
        hashes = np.empty(0, dtype=np.uint64)

        for end, byte_values in enumerate(byte_matrix, start=1):
            active_words = np.concatenate((active_words, word_ids))
            starts = np.concatenate((starts, np.full(n_words, end - 1)))
            hashes = extend_hashes(
                np.append(hashes, np.zeros(n_words, np.uint64)),
                byte_values[active_words],
            )
            is_prefix, pieces = table.probe(hashes)

            # One row of candidates per width of the last piece. Row 0 is the byte fallback.
            matches = np.flatnonzero(pieces != NO_PIECE)
            prev_cells = starts[matches] * n_words + active_words[matches]
            cells = (end - starts[matches]) * n_words + active_words[matches]
            candidate_scores = np.full((end - starts[0] + 1, n_words), FORBIDDEN_SCORE)
            candidate_scores.put(
                cells,
                scores.take(prev_cells)
                + table.gains(last_pieces.take(prev_cells), pieces[matches]),
            )
            candidate_ids = np.empty(candidate_scores.shape, dtype=np.int64)
            candidate_ids.put(cells, pieces[matches])
            widths = candidate_scores.argmax(axis=0)
            candidate_scores[0], candidate_ids[0] = (
                scores[end - 1] + table.byte_score,
                table.byte_ids[byte_values],
            )

            best_cells = widths * n_words + word_ids
            scores[end], last_pieces[end] = candidate_scores.take(
                best_cells
            ), candidate_ids.take(best_cells)
            backpointers[end] = end - np.maximum(widths, 1)
            active = np.flatnonzero(is_prefix)
            active_words = active_words[active]
            starts = starts[active]
            hashes = hashes[active]
        return last_pieces, backpointers

    def _best_long_path(self, word: bytes) -> pa.ListArray:
        """Run scalar Viterbi with memoized lookups on one long word, such as a gene sequence."""
        table = self._table
        probe = cache(table.probe_one)
        transition_score = cache(
            lambda *pair: table.gains(*np.array(pair)[:, None]).item()
        )
        scores = array("d", [0])
        last_pieces = array("i", [NO_PIECE])
        backpointers = array("i", [0])
        starts: list[int] = []
        for end, byte in enumerate(word, start=1):
            matches = {start: probe(word[start:end]) for start in (*starts, end - 1)}
            starts = [start for start, piece in matches.items() if piece is not None]
            candidates = (
                (
                    scores[start]
                    + transition_score(last_pieces[start], matches[start]),
                    start,
                    matches[start],
                )
                for start in starts
                if matches[start] != NO_PIECE
            )
            best = max(candidates, default=(FORBIDDEN_SCORE,))
            if best[0] == FORBIDDEN_SCORE:
                best = scores[-1] + table.byte_score, end - 1, table.byte_ids[byte]
            for buffer, value in zip((scores, backpointers, last_pieces), best):
                buffer.append(value)

        path, end = [], len(word)
        while end:
            path.append(last_pieces[end])
            end = backpointers[end]
        return pa.array([path[::-1]], pa.list_(pa.int32()))


def _trace_back(last_pieces: np.ndarray, backpointers: np.ndarray) -> pa.ListArray:
    on_path = np.zeros(last_pieces.shape, dtype=bool)
    word_ids = np.arange(last_pieces.shape[1])
    ends = np.full(len(word_ids), len(last_pieces) - 1)
    while len(word_ids):
        on_path[ends, word_ids] = True
        ends = backpointers[ends, word_ids]
        word_ids = word_ids[ends > 0]
        ends = ends[ends > 0]
    return to_list_array(on_path.sum(axis=0), last_pieces.T[on_path.T].astype(np.int32))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
