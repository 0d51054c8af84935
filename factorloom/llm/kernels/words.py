"""Compute 64-bit hashes of words and word n-grams directly from the bytes of a text batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import lengths_to_offsets
from factorloom.llm.kernels.runs import mark_run_starts, expand_runs, reduce_runs

SLICE_BYTES = 2**20
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that working memory scales with `n_bytes` plus the longest text."""
    for batch in filter(len, batches):
        # Workers are reused across tasks and would otherwise retain memory from earlier batches.
        pa.default_memory_pool().release_unused()
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(mark_run_starts(byte_offsets // n_bytes)).tolist()
        for start, end in zip(
            slice_starts, [*slice_starts[1:], len(batch)], strict=True
        ):
            yield batch[start:end]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(bytearray(data).translate(table), dtype=bool)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans, eight bytes at a time."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    run_ids, chunk_indices = expand_runs(n_tail_chunks)
    spans = long_spans[run_ids]
    chunk_offsets = 8 * (chunk_indices + 1)
    tail_hashes = hash_chunks(
        starts[spans] + chunk_offsets, lengths[spans] - chunk_offsets
    )
    hashes[long_spans] += reduce_runs(tail_hashes, lengths_to_offsets(n_tail_chunks))
    return hashes


class Words:
    """Separator-delimited words of a text batch. Text i has words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.data, text_offsets = to_utf8_buffers(texts)
        in_word = ~is_any_of(self.data, separators)
        continues_word = np.zeros(len(in_word) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.hashes = hash_spans(self.data, self.starts, self.lengths)
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word n-grams within each text, and per-text offsets."""
        n_words = len(self.hashes)
        padded = np.concatenate((self.hashes, np.zeros(width, dtype=np.uint64)))
        ngrams = np.zeros(n_words, dtype=np.uint64)
        in_bounds = np.ones(n_words, dtype=bool)
        for shift in range(width):
            ngrams += padded[shift : shift + n_words]
            ngrams *= GOLDEN_RATIO_64
        for shift in range(1, width):
            in_bounds[self.offsets[1:][self.counts >= shift] - shift] = False
        return ngrams[in_bounds], lengths_to_offsets(
            np.maximum(self.counts - width + 1, 0)
        )
