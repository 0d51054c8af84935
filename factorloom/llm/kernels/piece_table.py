"""An array-backed SentencePiece vocabulary holding piece hashes, scores and merge ranks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from factorloom.llm.kernels.runs import SortedHashIndex
from factorloom.llm.kernels.words import GOLDEN_RATIO_64

NO_PIECE = -1
FORBIDDEN_SCORE = -np.inf

_BYTE_PENALTY = 10.0


def extend_hashes(hashes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one byte. The empty string hashes to 0."""
    return (hashes + next_bytes + 1) * GOLDEN_RATIO_64


class PieceTable:
    """Vocabulary arrays indexed by piece id, with a trailing sentinel entry for `NO_PIECE`.

    `pieces` maps the text of each normal piece to its id, and `byte_ids` holds the ids of the 256
    byte-fallback pieces. If `merged` is true, the scores rank byte-pair encoding (BPE) merges,
    highest first; otherwise they are the log-probabilities of a unigram model.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        merged: bool,
    ) -> None:
        self.byte_ids = np.array(byte_ids)
        self.byte_score = 0.0 if merged else min(scores) - _BYTE_PENALTY
        self._scores = np.append(scores, FORBIDDEN_SCORE)
        self._hashes = np.zeros(len(scores) + 1, dtype=np.uint64)

        piece_bytes = [b""] * len(scores)
        for value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([value])
        prefixes: dict[int, int] = {}
        for text, piece_id in pieces.items():
            piece_bytes[piece_id] = text.encode()
            _, *prefix_hashes, full_hash = accumulate(
                piece_bytes[piece_id], _extend_hash, initial=0
            )
            for prefix_hash in prefix_hashes:
                prefixes.setdefault(prefix_hash, NO_PIECE)
            prefixes[full_hash], self._hashes[piece_id] = piece_id, full_hash

        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self._keys = SortedHashIndex(np.array(list(prefixes), dtype=np.uint64))
        self._ids = np.array([*prefixes.values(), NO_PIECE])
        self._shifts = GOLDEN_RATIO_64 ** np.array(
            [*map(len, piece_bytes), 0], dtype=np.uint64
        )
        self._merges = _MergeTable(pieces, self._scores) if merged else None

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hash matches a piece prefix, and its piece id or `NO_PIECE`."""
        indices = self._keys.find(hashes)
        return indices >= 0, self._ids[indices]

    def probe_one(self, piece_bytes: bytes) -> int | None:
        """Return the piece id for an exact match, `NO_PIECE` for a prefix-only match, or None."""
        [is_prefix], [piece] = self.probe(
            np.array([reduce(_extend_hash, piece_bytes, 0)], np.uint64)
        )
        return int(piece) if is_prefix else None

    def gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the score gain from appending each piece to a path ending in `previous`.

        A piece sequence is the BPE encoding of its text if and only if every adjacent pair is.
        Forbidding all other pairs leaves a single path, the one BPE merging would produce.
        """
        if self._merges is None:
            return self._scores[pieces]
        gains = np.where(self._merges.is_reachable[pieces], 0.0, FORBIDDEN_SCORE)
        pairs = np.flatnonzero(self._merges.is_reachable[previous])
        gains[pairs[self._merge_across(previous[pairs], pieces[pairs])]] = (
            FORBIDDEN_SCORE
        )
        return gains

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether a merge would cross the boundary of two pieces before both are complete.

        Undo their merges in reverse order. At each step, the two parts at the boundary must not
        form a piece that outranks the merge just undone. Ties go to the leftmost merge.
        """
        merges = self._merges
        crosses_boundary = np.zeros(len(left), dtype=bool)
        pairs = np.arange(len(left))
        rank_limits = merges.ranks[NO_PIECE]
        while len(pairs):
            _, joined = self.probe(
                self._hashes[left] * self._shifts[right] + self._hashes[right]
            )
            crosses_boundary[pairs] = outranks = merges.ranks[joined] < rank_limits
            left_ranks = merges.made_at[left]
            right_ranks = merges.made_at[right]
            pending = np.flatnonzero(
                ~outranks & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            undo_left = left_ranks > right_ranks
            pairs = pairs[pending]
            rank_limits = np.maximum(left_ranks, right_ranks + 1)[pending]
            left = np.where(undo_left, merges.right_parts[left], left)[pending]
            right = np.where(undo_left, right, merges.left_parts[right])[pending]
        return crosses_boundary


class _MergeTable:
    """For each piece reachable by BPE, the rank at which it is formed and its two parts."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray) -> None:
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.is_reachable = np.zeros(len(scores), dtype=bool)
        self.made_at, self.left_parts, self.right_parts = np.full(
            (3, len(scores)), NO_PIECE
        )
        ranks = self.ranks.tolist()
        for text, piece_id in pieces.items():
            parts, max_rank, last_pair = list(text), -1, ("", "")
            while candidates := [
                (ranks[pieces[a + b]], pos)
                for pos, (a, b) in enumerate(pairwise(parts))
                if a + b in pieces
            ]:
                rank, pos = min(candidates)
                max_rank = max(max_rank, rank)
                last_pair = parts[pos : pos + 2]
                parts[pos : pos + 2] = ["".join(last_pair)]
            if len(parts) == 1:
                self.is_reachable[piece_id], self.made_at[piece_id] = True, max_rank
                self.left_parts[piece_id] = pieces.get(last_pair[0], NO_PIECE)
                self.right_parts[piece_id] = pieces.get(last_pair[1], NO_PIECE)


def _extend_hash(value: int, next_byte: int) -> int:
    return (value + next_byte + 1) * int(GOLDEN_RATIO_64) % 2**64
