"""Map words to network symbols. Frequent words get their own; the rest share suffix buckets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import coalesce_batches, to_list_array
from factorloom.llm.kernels.runs import SortedHashIndex, reduce_runs
from factorloom.llm.kernels.words import Words, slice_batches, mix64

N_SYMBOLS = 4096
N_SUFFIXES = 512

_WORDS_PER_CHUNK = 2**22


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each lowercased word, and the offsets of each text's words.

    The low bits of a hash hold the suffix bucket, derived from the word's last two bytes.
    """
    words = Words(pc.utf8_lower(texts))
    last = words.starts + words.lengths - 1
    second_last = np.maximum(last - 1, words.starts)
    suffixes = words.data[last].astype(np.uint64) << 8 | words.data[second_last]
    suffix_mask = np.uint64(N_SUFFIXES - 1)
    return words.hashes & ~suffix_mask | mix64(suffixes) & suffix_mask, words.offsets


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_batches = (
        pa.record_batch({"word": word_keys(batch["text"])[0]})
        for batch in slice_batches(batches)
    )
    for chunk in coalesce_batches(word_batches, _WORDS_PER_CHUNK):
        words, counts = np.unique(chunk["word"].to_numpy(), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


class EncodedTexts(NamedTuple):
    """Each word's symbol and log P(word | symbol), and each text's out-of-vocabulary words."""

    symbols: np.ndarray
    log_shares: np.ndarray
    offsets: np.ndarray
    unlisted: pa.ListArray


class Vocabulary:
    """Word-to-symbol mapping built from in-vocabulary (word, count) and corpus (ending, count) rows.

    P(word) = P(symbol) * P(word | symbol), where the latter is the word's fraction of the symbol's
    count. Each suffix bucket reserves a pseudocount of one for an unseen word, and every
    out-of-vocabulary (OOV) word gets that word's conditional probability.
    """

    def __init__(self, word_counts: pa.Table, suffix_counts: pa.Table) -> None:
        word_counts = word_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        words = word_counts["word"].to_numpy()
        counts = word_counts["count"].to_numpy()
        suffix_symbols = words % N_SUFFIXES
        word_symbols = N_SUFFIXES + np.arange(len(words))
        suffix_totals = np.bincount(
            suffix_counts["ending"].to_numpy(),
            suffix_counts["count"].to_numpy(),
            N_SUFFIXES,
        )

        symbols = np.where(word_symbols < N_SYMBOLS, word_symbols, suffix_symbols)
        totals = np.bincount(symbols, counts, N_SYMBOLS).astype(np.float64)
        totals[:N_SUFFIXES] += (
            1 + suffix_totals - np.bincount(suffix_symbols, counts, N_SUFFIXES)
        )
        self.symbol_counts = totals
        self._keys = SortedHashIndex(words.view(np.uint64))
        # One entry per suffix bucket, followed by one per in-vocabulary word.
        self._symbols = np.concatenate((np.arange(N_SUFFIXES), symbols))
        conditional_probs = (
            np.concatenate((np.ones(N_SUFFIXES), counts)) / totals[self._symbols]
        )
        self._log_shares = np.log(conditional_probs)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        keys, offsets = word_keys(texts)
        indices = self._keys.find(keys)
        words = keys.view(np.int64)
        is_oov = indices < 0
        entries = np.where(is_oov, words & (N_SUFFIXES - 1), N_SUFFIXES + indices)
        oov_words = to_list_array(
            reduce_runs(is_oov, offsets, dtype=np.int64), words[is_oov]
        )
        return EncodedTexts(
            self._symbols[entries], self._log_shares[entries], offsets, oov_words
        )
