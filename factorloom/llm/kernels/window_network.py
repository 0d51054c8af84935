"""A small neural network that predicts a masked word from two context words on each side."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import from_matrix, lengths_to_offsets, to_matrix
from factorloom.llm.kernels.learning import AdaGrad, softmax, sum_rows
from factorloom.llm.kernels.runs import expand_runs, reduce_runs
from factorloom.llm.kernels.vocabulary import N_SYMBOLS, Vocabulary
from factorloom.llm.kernels.words import slice_batches

_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_PAD_SYMBOL = N_SYMBOLS
_EMBEDDED, _HIDDEN = 8, 32
# Hierarchical softmax: predict one of 64 groups, then one of that group's 64 members.
_SOFTMAX_BRANCHING = math.isqrt(N_SYMBOLS)
_LAYER_SHAPES = (
    (N_SYMBOLS + 1, _EMBEDDED),
    (len(_CONTEXT_OFFSETS) * _EMBEDDED, _HIDDEN),
    (_SOFTMAX_BRANCHING, _HIDDEN),
    (_SOFTMAX_BRANCHING, _SOFTMAX_BRANCHING, _HIDDEN),
)
_LAYER_OFFSETS = lengths_to_offsets([math.prod(shape) for shape in _LAYER_SHAPES])
_CHUNK_SIZE = 4096
_N_CHUNKS = math.ceil(_LAYER_OFFSETS[-1] / _CHUNK_SIZE)
_FEWEST_WINDOWS, _MOST_WINDOWS = 128, 8192


class WindowNetwork:
    """Context embeddings, one hidden layer, and a two-level hierarchical softmax.

    All layers are views of the flat `weights` vector. The first hidden unit is a bias fixed at 1.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        parts = np.split(weights, _LAYER_OFFSETS)[1:-1]
        layers = (
            part.reshape(shape)
            for part, shape in zip(parts, _LAYER_SHAPES, strict=True)
        )
        self.embeddings, self.hidden, self.groups, self.members = layers

    @classmethod
    def untrained(cls, symbol_counts: np.ndarray, seed: int) -> WindowNetwork:
        """Initialize a network that predicts the unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        network = cls(np.zeros(_N_CHUNKS * _CHUNK_SIZE, dtype=np.float32))
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.hidden[:] = rng.normal(0, 0.2, network.hidden.shape)
        counts = symbol_counts.reshape(_SOFTMAX_BRANCHING, _SOFTMAX_BRANCHING) + 1e-3
        network.groups[:, 0] = np.log(counts.sum(axis=1) / counts.sum())
        network.members[:, :, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: WindowNetwork | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each target given its row of context symbols.

        If provided, `gradient` receives the gradient of the total negative log-likelihood.
        """
        order = np.argsort(
            (targets // _SOFTMAX_BRANCHING).astype(np.uint8), kind="stable"
        )
        contexts, (groups, members) = contexts.take(order, axis=0), np.divmod(
            targets[order], _SOFTMAX_BRANCHING
        )
        offsets = lengths_to_offsets(np.bincount(groups)).tolist()
        spans = [
            (i, slice(*offsets[i : i + 2])) for i in np.flatnonzero(np.diff(offsets))
        ]
        windows = np.arange(len(targets))

        inputs = self.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        activations = np.tanh(inputs @ self.hidden)
        activations[:, 0] = 1
        group_probs = softmax(self.groups @ activations.T, axis=0)
        member_probs = np.empty_like(group_probs)
        for group, span in spans:
            np.matmul(
                self.members[group], activations[span].T, out=member_probs[:, span]
            )
        softmax(member_probs, axis=0)
        probs = np.empty(len(targets))
        probs[order] = (
            group_probs[groups, windows].astype(np.float64)
            * member_probs[members, windows]
        )

        if gradient is not None:
            group_probs[groups, windows] -= 1
            member_probs[members, windows] -= 1
            gradient.groups[:] = group_probs @ activations
            hidden_grad = group_probs.T @ self.groups
            for group, span in spans:
                np.matmul(
                    member_probs[:, span],
                    activations[span],
                    out=gradient.members[group],
                )
                hidden_grad[span] += member_probs[:, span].T @ self.members[group]
            hidden_grad *= 1 - activations * activations
            gradient.hidden[:] = inputs.T @ hidden_grad
            context_grads = np.vsplit(
                self.hidden @ hidden_grad.T, len(_CONTEXT_OFFSETS)
            )
            for symbols, context_grad in zip(
                contexts.T.copy(), context_grads, strict=True
            ):
                gradient.embeddings += sum_rows(symbols, context_grad.T, N_SYMBOLS + 1)
        return np.log(np.maximum(probs, np.finfo(np.float32).tiny))


class MaskedModel:
    """A masked language model: a vocabulary and the weights of a network over its symbols."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.weights = weights

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's log-likelihood, assuming a count of 1 for OOV (`unlisted`) words."""
        network = WindowNetwork(self.weights)
        for batch in slice_batches(batches):
            symbols, log_probs, offsets, oov_words = self.vocabulary.encode(
                batch["text"]
            )
            sequence, positions = _concat_with_padding(symbols, offsets)
            for start in range(0, len(positions), _MOST_WINDOWS):
                span = slice(start, start + _MOST_WINDOWS)
                contexts = sequence[positions[span, None] + _CONTEXT_OFFSETS]
                log_probs[span] += network.log_probabilities(contexts, symbols[span])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "log_likelihood": reduce_runs(log_probs, offsets),
                    "unlisted": oov_words,
                }
            )

    def train_copy(
        self, seed: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Train a replica on a partition for one epoch; yield weight chunks scaled by token count."""
        rng = np.random.default_rng(seed)
        network = WindowNetwork(self.weights.copy())
        optimizer = AdaGrad(network.weights, rate=0.1, damping=1)
        n_tokens = 0
        for batch in slice_batches(batches):
            symbols, _, offsets, _ = self.vocabulary.encode(batch["text"])
            sequence, positions = _concat_with_padding(symbols, offsets)
            rng.shuffle(positions)
            while len(positions):
                # Start with small minibatches so that small partitions still get enough updates.
                minibatch_size = min(_FEWEST_WINDOWS + n_tokens // 64, _MOST_WINDOWS)
                minibatch = positions[:minibatch_size]
                positions = positions[minibatch_size:]
                gradient = WindowNetwork(np.zeros_like(self.weights))
                network.log_probabilities(
                    sequence[minibatch[:, None] + _CONTEXT_OFFSETS],
                    sequence[minibatch],
                    gradient,
                )
                optimizer.step(gradient.weights)
                n_tokens += len(minibatch)
        if n_tokens:
            scaled_weights = n_tokens * network.weights.astype(np.float64).reshape(
                _N_CHUNKS, _CHUNK_SIZE
            )
            yield _to_chunk_batch(scaled_weights, np.full(_N_CHUNKS, n_tokens))


def add_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each chunk's scaled weights and token counts across replicas in one streaming pass."""
    sums = np.zeros((_N_CHUNKS, _CHUNK_SIZE))
    n_tokens = np.zeros(_N_CHUNKS, dtype=np.int64)
    for batch in batches:
        np.add.at(
            sums, batch["chunk"].to_numpy(), to_matrix(batch["weighted"], _CHUNK_SIZE)
        )
        np.add.at(n_tokens, batch["chunk"].to_numpy(), batch["n_tokens"].to_numpy())
    yield _to_chunk_batch(sums, n_tokens).filter(n_tokens > 0)


def mean_weights(chunks: pa.Table) -> np.ndarray:
    chunks = chunks.sort_by("chunk")
    means = (
        to_matrix(chunks["weighted"], _CHUNK_SIZE)
        / chunks["n_tokens"].to_numpy()[:, None]
    )
    return means.ravel().astype(np.float32)


def _to_chunk_batch(scaled_weights: np.ndarray, n_tokens: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "chunk": np.arange(_N_CHUNKS),
            "n_tokens": n_tokens,
            "weighted": from_matrix(scaled_weights),
        }
    )


def _concat_with_padding(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with padding around each. Return the sequence and each word's position."""
    pad_width = _CONTEXT_OFFSETS.max()
    positions = np.arange(len(symbols)) + pad_width * (
        1 + expand_runs(np.diff(offsets))[0]
    )
    sequence = np.full(len(symbols) + pad_width * len(offsets), _PAD_SYMBOL)
    sequence[positions] = symbols
    return sequence, positions
