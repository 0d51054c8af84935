"""Encode each text as a sparse vector of hashed words, structural statistics and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import (
    get_list_lengths,
    flatten_lists,
    lengths_to_offsets,
    to_list_array,
)
from factorloom.llm.kernels.runs import expand_runs, reduce_runs, count_values_per_run
from factorloom.llm.kernels.words import Words, is_any_of, to_utf8_buffers

_WORD_BUCKETS, _METADATA_BUCKETS = 2**15, 2**10
_MOST_STATISTICS, _KNOTS = 32, 12
N_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _MOST_STATISTICS * _KNOTS

_SENTENCE_TERMINATORS = b".?!"
_PROSE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION,
    string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    string.ascii_letters.encode() + bytes(range(128, 256)),
)


def sparse_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the sparse `features` and `values` lists from `text` and hashed `metadata`."""
    words = Words(pc.utf8_lower(batch["text"]))
    buckets, counts, offsets = count_values_per_run(
        words.hashes % _WORD_BUCKETS, words.offsets
    )
    word_rows, _ = expand_runs(np.diff(offsets))
    metadata_rows, _ = expand_runs(get_list_lengths(batch["metadata"]))
    metadata = _WORD_BUCKETS + flatten_lists(batch["metadata"]) % _METADATA_BUCKETS

    # Interpolate each statistic between adjacent knots so the model can fit a nonlinear effect.
    positions = np.sqrt(_compute_text_stats(batch["text"], words).clip(0, 1)) * (
        _KNOTS - 1
    )
    lower_knots = np.minimum(positions.astype(np.int64), _KNOTS - 2)
    stat_rows, stat_idx = np.indices(positions.shape).reshape(2, -1)
    knot_features = (
        _WORD_BUCKETS + _METADATA_BUCKETS + stat_idx * _KNOTS + lower_knots.ravel()
    )
    upper_weights = (positions - lower_knots).ravel()

    parts = (
        (word_rows, buckets.view(np.int64), np.sqrt(counts / words.counts[word_rows])),
        (metadata_rows, metadata, np.ones(len(metadata))),
        (stat_rows, knot_features, 1 - upper_weights),
        (stat_rows, knot_features + 1, upper_weights),
    )
    rows, features, values = (
        np.concatenate(column) for column in zip(*parts, strict=True)
    )
    order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows, minlength=len(batch))
    return pa.record_batch(
        {
            "features": to_list_array(lengths, features[order].astype(np.int32)),
            "values": to_list_array(lengths, values[order].astype(np.float32)),
        }
    )


def _compute_text_stats(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of statistics per text, with most values in [0, 1]."""
    data, byte_offsets = to_utf8_buffers(texts)
    lines = Words(texts, b"\r\n")
    _, word_counts, distinct_offsets = count_values_per_run(words.hashes, words.offsets)
    equals_next = np.append(words.hashes[1:] == words.hashes[:-1], False)[
        : len(words.hashes)
    ]
    equals_next[lengths_to_offsets(words.counts[words.counts > 0])[1:] - 1] = False
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            *(
                _mean_per_run(is_any_of(data, charset), byte_offsets)
                for charset in _BYTE_CLASSES
            ),
            (np.log2(n_words) / 16) ** 2,
            (_mean_per_run(words.lengths, words.offsets) / 16) ** 2,
            _mean_per_run(words.lengths <= 3, words.offsets),
            _mean_per_run(words.lengths > 20, words.offsets),
            _mean_per_run(equals_next, words.offsets),
            reduce_runs(word_counts, distinct_offsets, np.maximum) / n_words,
            1 - np.diff(distinct_offsets) / n_words,
            _duplicate_fraction(*words.grams(2)),
            _duplicate_fraction(*words.grams(5)),
            _duplicate_fraction(lines.hashes, lines.offsets),
            lines.counts / n_words,
            _mean_per_run(
                is_any_of(
                    data[lines.starts + lines.lengths - 1], _SENTENCE_TERMINATORS
                ),
                lines.offsets,
            ),
        ]
    )


def _mean_per_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_runs(values, offsets, dtype=np.int32) / np.maximum(
        np.diff(offsets), 1
    )


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_total = np.diff(offsets)
    n_distinct = np.diff(count_values_per_run(hashes, offsets)[2])
    return (n_total - n_distinct) / np.maximum(n_total, 1)
