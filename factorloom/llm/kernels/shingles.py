"""Build sets of hashed word shingles and shuffle them to find shingles shared across documents.

For counting, a shingle is identified by its bucket and its tag (the low 31 bits of its hash).
Collisions only overestimate frequencies, so they never cause a missed match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.kernels.arrays import (
    from_matrix,
    coalesce_batches,
    get_list_lengths,
    flatten_lists,
    lengths_to_offsets,
    positions_in_runs,
    to_list_array,
)
from factorloom.llm.kernels.runs import (
    SortedHashIndex,
    mark_run_starts,
    reduce_runs,
    count_values_per_run,
)
from factorloom.llm.kernels.words import (
    GOLDEN_RATIO_64,
    Words,
    slice_batches,
    mix64,
    hash_spans,
)

# An incidence matrix column id packs the frequency class, bucket and tag into one integer.
CLASS_SHIFT = 56
MAX_BUCKETS = 2**24

_HOT_CLASS = 64
_LOCAL_FREQUENCY_THRESHOLD = 4
_PACKED_ENTRIES = 2**20
# A multiplicative congruential generator, which breaks up patterns in ids without overflowing.
_PRIME, _MULTIPLIER = 2**31 - 1, 742_938_285

Ids = TypeVar("Ids")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their offsets.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    ngrams, offsets = words.grams(width)
    is_short = (words.counts > 0) & (words.counts < width)
    short_text_hashes = hash_spans(
        words.hashes.view(np.uint8),
        8 * words.offsets[:-1][is_short],
        8 * words.counts[is_short],
    )
    ngrams = np.insert(ngrams, offsets[:-1][is_short], short_text_hashes)
    shingles, _, offsets = count_values_per_run(
        ngrams, offsets + lengths_to_offsets(is_short)
    )
    return shingles, offsets


def take_census(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size and a 128-bit digest of each document's shingle set.

    The first row of each slice also lists the tags that are frequent within the slice.
    """
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        digests = [
            reduce_runs(mix64(shingles + salt), offsets)
            for salt in (np.uint64(0), GOLDEN_RATIO_64)
        ]
        tags, counts = np.unique(_tags(shingles), return_counts=True)
        frequent = counts >= _LOCAL_FREQUENCY_THRESHOLD
        tag_counts = pa.StructArray.from_arrays(
            [tags[frequent], counts[frequent]], ["tag", "count"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": from_matrix(np.column_stack(digests).view(np.int64)),
                "frequent": to_list_array(
                    (np.arange(len(batch)) == 0) * len(tag_counts), tag_counts
                ),
            }
        )


class ShingleExchange:
    """Hash-partitions shingles into buckets for counting, packing each bucket's entries together.

    Hot tags are already counted, so their entries are partitioned by document id instead. This
    avoids the skew of one bucket receiving every document that contains a common phrase.
    """

    def __init__(self, width: int, n_buckets: int, hot_tags: pa.Table) -> None:
        self._width = width
        self._n_buckets = n_buckets
        self._hot = SortedHashIndex(_multiplicative_hash(hot_tags["tag"].to_numpy()))
        self._hot_classes = _HOT_CLASS + _frequency_class(hot_tags["count"].to_numpy())

    def home_of(self, doc_ids: Ids) -> Ids:
        """Return the bucket that collects each document's results. Accepts an array or a column."""
        return (doc_ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % self._n_buckets

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(
            map(self._entries, slice_batches(batches)), _PACKED_ENTRIES
        ):
            yield self._pack(*(column.to_numpy() for column in entries.columns))

    def answer(self, packed: pa.Table) -> pa.Table:
        """Find a bucket's columns shared by multiple documents and rebucket them by document id."""
        doc_ids, tags = _unpack(packed)
        encoded = pc.dictionary_encode(pa.array(tags))
        distinct_tags = encoded.dictionary.to_numpy()
        tag_idx = encoded.indices.to_numpy()
        counts = np.bincount(tag_idx)
        high_bits = (
            _frequency_class(counts) << CLASS_SHIFT | packed["bucket"][0].as_py() << 32
        )
        hot_idx = self._hot.find(_multiplicative_hash(distinct_tags))
        high_bits[hot_idx >= 0] = (
            self._hot_classes[hot_idx[hot_idx >= 0]] << CLASS_SHIFT
        )

        shared = np.flatnonzero(((counts > 1) | (hot_idx >= 0))[tag_idx])
        columns = (high_bits | distinct_tags)[tag_idx[shared]]
        return pa.table(
            self._pack(self.home_of(doc_ids[shared]), doc_ids[shared], columns)
        )

    def _entries(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch["text"], self._width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        tags = _tags(shingles)
        is_hot = self._hot.find(_multiplicative_hash(tags)) >= 0
        buckets = ((shingles >> 32) * np.uint64(self._n_buckets) >> 32).astype(np.int32)
        buckets[is_hot] = self.home_of(doc_ids[is_hot])
        return pa.record_batch({"bucket": buckets, "doc_id": doc_ids, "tag": tags})

    def _pack(
        self, buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Pack `values` into one row per bucket, with delta-encoded document ids in `steps`.

        Values are non-negative, so each document's first value is marked by inverting its bits.
        """
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self._n_buckets)), kind="stable"
        )
        buckets = buckets[order]
        doc_ids = doc_ids[order]
        values = values[order]
        runs = np.flatnonzero(mark_run_starts(buckets, doc_ids))
        values[runs] = ~values[runs]
        bucket_starts = np.flatnonzero(mark_run_starts(buckets[runs]))
        deltas = np.diff(doc_ids[runs], prepend=0)
        deltas[bucket_starts] = doc_ids[runs[bucket_starts]]
        return pa.record_batch(
            {
                "bucket": buckets[runs[bucket_starts]].astype(np.int32),
                "steps": to_list_array(
                    np.diff(bucket_starts, append=len(runs)), deltas
                ),
                "values": to_list_array(
                    np.diff(runs[bucket_starts], append=len(values)), values
                ),
            }
        )


def compute_prefixes(
    threshold_pct: int, sets: pa.Table, shared_shingles: pa.Table
) -> pa.Table:
    """Filter a bucket's `sets` to match candidates and append each one's `prefix` of shared columns.

    Prefix filtering: a match needs an overlap of at least k = size * threshold_pct / 100, so the
    pair's rarest common column cannot be among the last k - 1 columns of either set.
    """
    sets = sets.drop_columns("bucket")
    doc_ids, columns = _unpack(shared_shingles)
    rows = pc.index_in(doc_ids, sets["doc_id"]).fill_null(len(sets)).to_numpy()
    min_overlaps = -(-threshold_pct * sets["n_shingles"].to_numpy() // 100)
    lengths = np.bincount(rows, minlength=len(sets) + 1)[:-1] - min_overlaps + 1

    limits = np.append(lengths, 0)
    entries = np.flatnonzero(limits[rows] > 0)
    entries = entries[np.lexsort((columns[entries], rows[entries]))]
    entries = entries[
        positions_in_runs(mark_run_starts(rows[entries])) < limits[rows[entries]]
    ]
    prefixes = to_list_array(lengths[lengths > 0], columns[entries])
    return sets.filter(lengths > 0).append_column("prefix", prefixes)


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = flatten_lists(packed["values"])
    n_runs = get_list_lengths(packed["steps"])
    sums = lengths_to_offsets(flatten_lists(packed["steps"]))
    doc_ids = sums[1:] - np.repeat(sums[lengths_to_offsets(n_runs)[:-1]], n_runs)
    return doc_ids[np.cumsum(values < 0) - 1], np.maximum(values, ~values)


def _tags(shingles: np.ndarray) -> np.ndarray:
    return shingles.astype(np.int32) & (2**31 - 1)


def _multiplicative_hash(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64) * GOLDEN_RATIO_64


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(2 * np.log2(counts), _HOT_CLASS - 1).astype(np.int64)
