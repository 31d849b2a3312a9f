"""Executor-side construction of positional index shards and intersection of their posting lists.

Word positions start at 0 and run consecutively across all documents in a shard. A term's posting
list holds its positions in ascending order as little-endian 32-bit integers. The row for the empty
term holds the shard's document metadata: the document ``ids`` and their ``lengths`` in words.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from pairloom.llm.batches import (
    binary_array,
    limit_batch_bytes,
    get_string_buffers,
    lengths_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
    split_words,
)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CANDIDATES_PER_STEP = 1 << 20
NO_POSITION = np.iinfo(np.int64).max


def index_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index (``id``, ``text``) rows into shards of about ``shard_bytes`` of text each."""
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, batch in enumerate(
        limit_batch_bytes(batches, shard_bytes), first_shard_id
    ):
        words, lengths = split_words(pc.ascii_lower(batch["text"]), SEPARATORS)
        term_ids = words.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
        counts = np.bincount(term_ids + 1, minlength=1)
        metadata_offsets = pa.array(
            np.minimum(np.arange(len(counts) + 1), 1) * len(batch), pa.int32()
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(counts), shard_id),
                "term": pa.concat_arrays(
                    [pa.array([""]), words.dictionary.cast(pa.string())]
                ),
                "postings": binary_array(positions, 4 * counts).cast(pa.binary()),
                "ids": pa.ListArray.from_arrays(metadata_offsets, batch["id"]),
                "lengths": pa.ListArray.from_arrays(
                    metadata_offsets, pa.array(lengths, pa.int64())
                ),
            }
        )


class Shard:
    """A subset of a shard's posting lists, plus its document metadata. Term ids are row indices."""

    def __init__(self, rows: pa.StructArray):
        data, offsets = get_string_buffers(rows.field("postings"))
        self.counts = np.diff(offsets) // 4
        self.firsts = offsets[:-1] // 4
        self.positions = data.view("<u4").astype(np.int64)
        self.keys = np.append(
            parent_indices(self.counts) << 32 | self.positions, NO_POSITION
        )
        self.ids = rows.field("ids").flatten()
        self.bounds = lengths_to_offsets(rows.field("lengths").flatten().to_numpy())

    def next_at(self, term_ids: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``least``, or a value past the shard end if none."""
        return self.keys[np.searchsorted(self.keys, (term_ids << 32) + least)] - (
            term_ids << 32
        )


def search_shard(
    key: tuple[pa.Scalar, ...],
    batches: Iterable[pa.RecordBatch],
    window: int,
    slop: int,
) -> Iterator[pa.RecordBatch]:
    """Match a benchmark shard against a corpus shard using the postings of their shared terms."""
    shared_terms = pa.Table.from_batches(batches)
    corpus, benchmark = (
        Shard(shared_terms[side].combine_chunks()) for side in ("corpus", "tests")
    )
    item_idx, phrases = _distinct_windows(benchmark, window)
    term_freqs = np.where(phrases >= 0, corpus.counts[phrases], NO_POSITION)
    for chunk in slices_by_size(
        term_freqs.min(axis=1) * (slop + 1), CANDIDATES_PER_STEP
    ):
        phrase_idx, start = _intersect_postings(
            corpus, phrases[chunk], np.argsort(term_freqs[chunk], axis=1), slop
        )
        phrase_idx, start, end = _filter_ordered_matches(
            corpus, phrases[chunk], phrase_idx, start, slop
        )
        slot = np.searchsorted(corpus.bounds, start, "right") - 1
        yield pa.record_batch(
            {
                "shard": np.full(len(slot), key[0].as_py()),
                "slot": slot.astype(np.int32),
                "id": corpus.ids.take(slot),
                "item": benchmark.ids.take(item_idx[chunk][phrase_idx]),
                "start": start - corpus.bounds[slot],
                "end": end - corpus.bounds[slot],
                "exact": end - start == (phrases[chunk] >= 0).sum(axis=1)[phrase_idx],
            }
        ).filter(end <= corpus.bounds[slot + 1])


def _distinct_windows(benchmark: Shard, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and term ids of each distinct window.

    Windows with a term missing from the corpus shard are skipped. Items shorter than ``window``
    are padded with -1.
    """
    term_ids = np.full(benchmark.bounds[-1] + window, -1)
    term_ids[benchmark.positions] = parent_indices(benchmark.counts)
    lengths = np.diff(benchmark.bounds)
    window_counts = np.minimum(lengths, np.maximum(lengths - window + 1, 1))
    item_idx = parent_indices(window_counts)
    starts = concat_ranges(benchmark.bounds[:-1], window_counts)
    widths = np.minimum(lengths, window)[item_idx]
    missing_cumsum = lengths_to_offsets(term_ids < 0)
    is_complete = missing_cumsum[starts + widths] == missing_cumsum[starts]
    offsets = np.arange(window)
    phrases = np.where(
        offsets < widths[is_complete, None],
        term_ids[starts[is_complete, None] + offsets],
        -1,
    )
    unique_windows = np.unique(
        np.column_stack([item_idx[is_complete], phrases]), axis=0
    )
    return unique_windows[:, 0], unique_windows[:, 1:]


def _intersect_postings(
    corpus: Shard, phrases: np.ndarray, offsets_by_freq: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase indices and starts where each term is at its offset or up to ``slop`` later."""
    rarest_terms = np.take_along_axis(phrases, offsets_by_freq[:, :1], axis=1)[:, 0]
    phrase_idx = parent_indices(corpus.counts[rarest_terms])
    start = corpus.positions[
        concat_ranges(corpus.firsts[rarest_terms], corpus.counts[rarest_terms])
    ]
    start = (start - offsets_by_freq[phrase_idx, 0])[:, None] - np.arange(slop + 1)
    phrase_idx, start = np.divmod(
        np.unique((phrase_idx[:, None] << 32 | start)[start >= 0]), 1 << 32
    )
    for offsets in offsets_by_freq.T[1:]:
        term_ids = phrases[phrase_idx, offsets[phrase_idx]]
        expected = start + offsets[phrase_idx]
        is_match = (term_ids < 0) | (
            corpus.next_at(np.maximum(term_ids, 0), expected) <= expected + slop
        )
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
    return phrase_idx, start


def _filter_ordered_matches(
    corpus: Shard,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates whose terms appear in order, each with its earliest end position."""
    end = start
    for offset, column in enumerate(phrases.T):
        term_ids = column[phrase_idx]
        last_pos = np.where(
            term_ids < 0, end - 1, corpus.next_at(np.maximum(term_ids, 0), end)
        )
        is_match = last_pos <= start + offset + (slop if offset else 0)
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
        end = last_pos[is_match] + 1
    return phrase_idx, start, end
