"""N-gram seed matching and batched Smith-Waterman alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import (
    get_list_lengths,
    flatten_lists,
    lengths_to_offsets,
    to_list_array,
)
from factorloom.llm.kernels.runs import expand_runs
from factorloom.llm.kernels.words import Words, slice_batches

MATCH, MISMATCH, GAP = 2, -1, -1

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
# For non-ASCII text, each Han or kana character is a token and all punctuation is a separator.
_UNICODE_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{N}\p{M}\x00-\x7f]"
)
_CELLS_PER_CHUNK = 2**16
_SCORE_UNIT = 2**32


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens so matching ignores layout and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    return Words(normalized, _SEPARATORS)


def split_items(
    seed_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = tokenize_normalized(batch["text"])
        seeds, offsets = words.grams(seed_length)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": to_list_array(words.counts, words.hashes.view(np.int64)),
                "seeds": to_list_array(np.diff(offsets), seeds.view(np.int64)),
            }
        )


def find_seeds(
    seed_length: int, bloom_filter: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams that pass the Bloom filter, probing it with both halves of each hash."""
    index_mask = 8 * len(bloom_filter) - 1

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes & index_mask
        return (
            bloom_filter[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)

    for batch in slice_batches(batches):
        ngrams, offsets = tokenize_normalized(batch["text"]).grams(seed_length)
        seeds = ngrams.view(np.int64)
        hits = np.flatnonzero(is_bit_set(seeds))
        hits = hits[is_bit_set(seeds[hits] >> 32)]
        rows = np.searchsorted(offsets, hits, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "seed": seeds[hits],
                "at": hits - offsets[rows],
            }
        )


def align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each text with its `candidates`, each holding an item's words and the bands to search.

    For an item of n words, band b covers start positions in [b * n, (b + 1) * n). The aligned
    passage spans any match starting there, padded by n / 2 words on each side for insertions.
    """
    for batch in slice_batches(batches):
        words = tokenize_normalized(batch["text"])
        candidates = pc.list_flatten(batch["candidates"])
        item_ids, item_words, bands = map(
            candidates.field, ("item_id", "words", "bands")
        )
        candidate_idx, _ = expand_runs(get_list_lengths(bands))
        rows = expand_runs(get_list_lengths(batch["candidates"]))[0][candidate_idx]
        lengths = get_list_lengths(item_words)[candidate_idx]
        item_starts = lengths_to_offsets(get_list_lengths(item_words))[candidate_idx]
        item_hashes = flatten_lists(item_words).view(np.uint64)
        passage_starts = flatten_lists(bands) * lengths - lengths // 2

        alignments = np.zeros((3, len(candidate_idx)), dtype=np.int64)
        for n_words in np.unique(lengths):
            same_length = np.flatnonzero(lengths == n_words)
            n_chunks = min(
                len(same_length), 1 + len(same_length) * 3 * n_words // _CELLS_PER_CHUNK
            )
            for chunk in np.array_split(same_length, n_chunks):
                positions = passage_starts[chunk, None] + np.arange(3 * n_words)
                in_bounds = (positions >= 0) & (
                    positions < words.counts[rows[chunk], None]
                )
                passages = words.hashes.take(
                    words.offsets[rows[chunk], None] + positions, mode="clip"
                )
                items = item_hashes[item_starts[chunk, None] + np.arange(n_words)]
                alignments[:, chunk] = smith_waterman(items, passages * in_bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "item_id": item_ids.take(candidate_idx),
                "score": alignments[0],
                "similarity": alignments[0] / (MATCH * lengths),
                "start_word": passage_starts + alignments[1],
                "end_word": passage_starts + alignments[2],
                "beyond_instructions": candidates.field("beyond_instructions").take(
                    candidate_idx
                ),
            }
        )


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the best local alignment of each row of `items` with the same row of `passages`.

    Returns the scores and the start and end positions in the passages. Each DP cell packs the score
    into its high bits and the start into its low bits, so a single maximum propagates both.
    """
    columns = np.arange(passages.shape[1] + 1)
    gap = GAP * _SCORE_UNIT
    cells = np.tile(columns, (len(items), 1))
    best = cells.copy()
    for word in items.T:
        scores = np.where(
            passages == word[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        cells[:, 1:] = np.maximum(cells[:, :-1] + scores, cells[:, 1:] + gap)
        np.maximum(cells, columns, out=cells)
        # With a linear gap penalty, one running maximum covers all gap lengths along the passage.
        cells = np.maximum.accumulate(cells - gap * columns, axis=1) + gap * columns
        np.maximum(best, cells, out=best)
    ends = (best // _SCORE_UNIT).argmax(axis=1)
    return *np.divmod(best[np.arange(len(items)), ends], _SCORE_UNIT), ends
