"""Test word hashing and hash lookups against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.kernels.runs import SortedHashIndex
from factorloom.llm.kernels.words import Words, slice_batches

DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.none() | st.text("ab\0é \n\xa0", max_size=40), max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_match_iff_words_match(texts, width):
    hashes, offsets = Words(pa.array(["skipped", *texts], pa.string())[1:]).grams(width)
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams_by_text = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in ngrams_by_text]
    all_ngrams = [ngram for ngrams in ngrams_by_text for ngram in ngrams]
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    words = ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    words += ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words(pa.array(words)).hashes)) == len(words)


@DETERMINISTIC_SETTINGS
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_hash_index_matches_linear_search(keys, extra_probes):
    keys = list(keys)
    probes = [*keys, *extra_probes, 0, 2**64 - 1]
    indices = SortedHashIndex(np.array(keys, dtype=np.uint64)).find(
        np.array(probes, dtype=np.uint64)
    )
    assert indices.tolist() == [
        keys.index(probe) if probe in keys else -1 for probe in probes
    ]


def test_slice_batches_preserves_rows_and_limits_size_excluding_last_text():
    texts = [None, "", "a" * 500, *["b" * 30] * 20, None]
    batches = list(slice_batches([pa.record_batch({"text": texts})], n_bytes=100))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len("".join(filter(None, batch["text"].to_pylist()[:-1]))) < 100
        for batch in batches
    )
