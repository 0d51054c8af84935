"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one logistic regression per bit is trained on byte n-grams.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.kernels.learning import AdaGrad, sigmoid, softmax, sum_rows
from factorloom.llm.kernels.runs import mark_run_starts
from factorloom.llm.kernels.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    wrap_texts,
    to_utf8_buffers,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4, 5)
_BUCKET_BITS = 17
_BLOCK_BYTES = 2**14
_MAX_EXHAUSTIVE_LANGUAGES = 6
_STEPS, _STEP_SNIPPETS = 240, 128
_CALIBRATION_SNIPPETS = 500

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    value if value > 127 or chr(value) in string.ascii_letters else _SPACE
    for value in range(256)
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language. Any two codewords differ in over half of their bits.

    Uses an exhaustive code for a small number of languages, and Hadamard matrix rows otherwise.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 2 ** max(n_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (n_languages - 1).bit_length()) & language_ids
        )
    return np.where(bits & 1, 1.0, -1.0)


class LanguageClassifier:
    """ECOC model with one binary classifier per bit and per-language decoding weights (`trust`)."""

    def __init__(self, languages: Sequence[str]) -> None:
        self.languages = list(languages)
        self.code = build_codewords(len(languages))
        self.weights = np.zeros((2**_BUCKET_BITS, self.code.shape[1]), dtype=np.float32)
        self.trust = np.ones_like(self.code)

    def learn(self, snippets: pa.Array, labels: np.ndarray, seed: int) -> None:
        """Fit the classifiers on class-balanced mini-batches. `labels` index into `languages`."""
        rng = np.random.default_rng(seed)
        rows_by_label = [
            np.flatnonzero(labels == label) for label in range(len(self.languages))
        ]
        optimizer = AdaGrad(self.weights, rate=0.3, damping=0.01)
        n_per_label = -(-_STEP_SNIPPETS // len(rows_by_label))
        for _ in range(_STEPS):
            sampled = np.concatenate(
                [rng.choice(rows, n_per_label) for rows in rows_by_label]
            )
            self._step(optimizer, snippets.take(sampled), self.code[labels[sampled]])
        for label, rows in enumerate(rows_by_label):
            margins = self.margins(
                snippets.take(rng.choice(rows, _CALIBRATION_SNIPPETS))
            )
            n_correct = (margins * self.code[label] > 0).sum(axis=0) + 1
            self.trust[label] = n_correct / n_correct.mean()

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each bit, which scale with the square root of the text length."""
        sums = np.zeros((len(texts), self.code.shape[1]))
        lengths = np.ones(len(texts))
        for text_idx, buckets in _iter_ngram_blocks(texts):
            run_starts = np.flatnonzero(mark_run_starts(text_idx))
            scores = self.weights.take(buckets, axis=0).sum(axis=0)
            sums[text_idx[run_starts]] += np.add.reduceat(
                scores.astype(np.float64), run_starts
            )
            lengths[text_idx[run_starts]] += np.diff(run_starts, append=len(text_idx))
        return sums / np.sqrt(lengths)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability from the weighted logistic loss of its codeword."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        losses = loss_if_set @ (self.trust * (self.code > 0)).T
        losses += loss_if_clear @ (self.trust * (self.code < 0)).T
        # The bits that distinguish two codewords are redundant, so scale them to count as one.
        return softmax(-losses / ((self.code.shape[1] + 1) / 2), axis=1)

    def identify(self, min_prob_gap: float, batch: pa.RecordBatch) -> pa.RecordBatch:
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
        ambiguous = ~has_letter.to_numpy(zero_copy_only=False)
        predictions = np.full(len(batch), len(self.languages))
        scores = np.zeros(len(batch))
        if self.languages:
            rows = np.flatnonzero(~ambiguous)
            probs = self.decode(self.margins(batch["text"].take(rows)))
            second_best, best = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
            predictions[rows], scores[rows] = probs.argmax(axis=1), best
            ambiguous[rows] = best - second_best < min_prob_gap
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.record_batch(
            {"lang_pred": names, "score": scores, "ambiguous": ambiguous}
        )

    def _step(
        self, optimizer: AdaGrad, snippets: pa.Array, targets: np.ndarray
    ) -> None:
        text_idx, buckets = (
            np.hstack(parts)
            for parts in zip(*_iter_ngram_blocks(snippets), strict=True)
        )
        scales = (1 + np.bincount(text_idx, minlength=len(snippets)))[:, None] ** -0.5
        scores = self.weights.take(buckets, axis=0).sum(axis=0)
        margins = sum_rows(text_idx, scores, len(snippets)) * scales
        gradients = (-targets * sigmoid(-targets * margins) * scales)[text_idx]
        rows, inverse = np.unique(buckets, return_inverse=True)
        optimizer.step(
            sum(sum_rows(indices, gradients, len(rows)) for indices in inverse), rows
        )


def _iter_ngram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte position's text index and hash bucket per n-gram size, in bounded blocks."""
    # Pad with trailing spaces so that n-grams do not cross text boundaries.
    data, offsets = to_utf8_buffers(
        wrap_texts(pc.utf8_lower(texts), " ", " " * max(_NGRAM_SIZES))
    )
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), dtype=np.uint8)
    windows = sliding_uint64(letters)[: max(len(letters) - 1, 0)]
    masks = LOW_BYTE_MASKS[list(_NGRAM_SIZES), None]
    for start in range(0, len(windows), _BLOCK_BYTES):
        block = windows[start : start + _BLOCK_BYTES].copy()
        positions = np.flatnonzero(block & LOW_BYTE_MASKS[2] != _SPACE * 0x101)
        if len(positions):
            buckets = (block[positions] & masks) * GOLDEN_RATIO_64 >> (
                64 - _BUCKET_BITS
            )
            yield np.searchsorted(
                offsets, start + positions, side="right"
            ) - 1, buckets.view(np.int64)
