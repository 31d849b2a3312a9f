"""Task-local helpers that split texts into runs of suffixes and radix-sort each bucket.

A *piece* is a span of a document (``doc``, ``tag``) beginning at byte ``start``. It represents all
suffixes whose first ``window`` bytes lie within its ``text``. These suffixes share an *anchor*
(minimizer): the minimum hash of any short substring of those bytes. Equal windows have equal
anchors, so partitioning by anchor co-locates them, and adjacent suffixes share shuffled bytes.

A piece that is a known duplicate has its text cleared and its length stored in ``covered``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from pairloom.llm.batches import (
    binary_array,
    get_string_buffers,
    lengths_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_starts,
    mix_hash64,
)

NUMERIC_COLUMNS = ("doc", "tag", "start", "covered", "lane")
# Suffixes per sort batch; small enough to fit in the CPU cache and allow wide radix digits.
LANE_SUFFIXES = 1 << 15
# Maximum suffixes per piece. The anchor never changes in periodic text, and splitting it at this
# interval yields few distinct pieces.
PIECE_SUFFIXES = 256


def split_into_pieces(
    texts: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split texts of at least ``window`` bytes into pieces, with the anchor hash in ``lane``."""
    data, offsets = get_string_buffers(texts["text"])
    anchors = _compute_anchors(data, window, anchor_bytes)
    last_starts = offsets[1:] - window
    boundaries = np.sort(
        np.concatenate([run_starts(anchors), offsets[:-1], last_starts + 1])
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    rows = np.searchsorted(offsets, starts, "right") - 1
    piece_counts = np.where(
        starts <= last_starts[rows], -(-counts // PIECE_SUFFIXES), 0
    )
    run_ids = parent_indices(piece_counts)
    run_offsets = (
        concat_ranges(np.zeros_like(piece_counts), piece_counts) * PIECE_SUFFIXES
    )
    starts = starts[run_ids] + run_offsets
    rows = rows[run_ids]
    lengths = np.minimum(counts[run_ids] - run_offsets, PIECE_SUFFIXES) + window - 1
    return pa.record_batch(
        {
            "doc": texts["doc"].take(rows),
            "tag": texts["tag"].take(rows),
            "start": texts["start"].to_numpy()[rows] + starts - offsets[rows],
            "covered": np.zeros(len(rows), np.int64),
            "lane": (mix_hash64(anchors[starts]) >> np.uint64(1)).astype(np.int64),
            "text": binary_array(data[concat_ranges(starts, lengths)], lengths),
        }
    )


def deduplicate_pieces(batches: list[pa.RecordBatch], num_lanes: int) -> pa.RecordBatch:
    """Clear the text of pieces that duplicate a piece from an earlier document.

    Duplicates are redistributed across the ``num_lanes`` lanes of their bucket, so a passage that
    appears in many documents does not skew a single lane.
    """
    pieces = pa.concat_batches(batches)
    doc, covered, lane = (
        pieces[name].to_numpy() for name in ("doc", "covered", "lane")
    )
    lengths = pc.binary_length(pieces["text"]).to_numpy()
    text_ids = pieces["text"].dictionary_encode().indices.to_numpy()
    earliest_doc = np.full(len(text_ids), np.iinfo(np.int64).max)
    np.minimum.at(earliest_doc, text_ids, doc)
    is_duplicate = (doc > earliest_doc[text_ids]) & (lengths > 0)
    salted_lane = (
        lane
        - lane % num_lanes
        + (mix_hash64(doc) % np.uint64(num_lanes)).astype(np.int64)
    )
    return pa.record_batch(
        {
            **{name: pieces[name] for name in ("doc", "tag", "start")},
            "covered": np.where(is_duplicate, lengths, covered),
            "lane": np.where(is_duplicate, salted_lane, lane),
            "text": pc.if_else(
                is_duplicate, pa.scalar(b"", pa.large_binary()), pieces["text"]
            ),
        }
    )


def pack_pieces(pieces: pa.RecordBatch, num_lanes: int) -> pa.RecordBatch:
    """Serialize pieces into one compressed row per ``bucket`` of ``num_lanes`` lanes."""
    buckets = pieces["lane"].to_numpy() // num_lanes
    order = np.argsort(buckets, kind="stable")
    data, offsets = get_string_buffers(pieces["text"].take(order))
    numbers = np.stack(
        [
            *(pieces[name].to_numpy()[order] for name in NUMERIC_COLUMNS),
            np.diff(offsets),
        ],
        1,
    )
    starts = run_starts(buckets[order])
    bounds = list(zip(starts, [*starts[1:], len(order)]))
    compress = zstandard.ZstdCompressor(level=1).compress
    # Group bytes by significance (byte shuffle) so the high-order bytes compress well.
    byte_planes = [
        compress(numbers[start:end].view(np.uint8).T.tobytes()) for start, end in bounds
    ]
    texts = [
        compress(data[offsets[start] : offsets[end]].tobytes()) for start, end in bounds
    ]
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "numbers": byte_planes, "texts": texts}
    )


def unpack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each row produced by ``pack_pieces`` into a batch of pieces."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for numbers, texts in zip(batch["numbers"], batch["texts"]):
            byte_planes = np.frombuffer(decompress(numbers.as_py()), np.uint8)
            table = (
                byte_planes.reshape(8 * (len(NUMERIC_COLUMNS) + 1), -1)
                .T.copy()
                .view(np.int64)
            )
            *columns, lengths = table.T.copy()
            text = binary_array(
                np.frombuffer(decompress(texts.as_py()), np.uint8), lengths
            )
            yield pa.record_batch([*columns, text], [*NUMERIC_COLUMNS, "text"])


def repeats(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans (``start``, ``end``) covered by windows that occur in earlier documents.

    ``pieces`` must be deduplicated. Equal pieces that still have their text then belong to the
    same document, so only one of them needs to be sorted.
    """
    pieces = pieces.take(np.argsort(pieces["lane"].to_numpy()))
    start = pieces["start"].to_numpy()
    covered = pieces["covered"].to_numpy()
    text_ids = pieces["text"].dictionary_encode().indices.to_numpy()
    distinct = pieces.take(run_starts(np.maximum.accumulate(text_ids)))
    run_text_ids, offsets, lengths = _find_duplicate_runs(distinct, window)
    counts = np.bincount(run_text_ids, minlength=len(distinct))
    rows = parent_indices(counts[text_ids])
    runs = concat_ranges(lengths_to_offsets(counts)[text_ids], counts[text_ids])
    covered_rows = np.flatnonzero(covered)
    starts = np.concatenate([start[rows] + offsets[runs], start[covered_rows]])
    ends = starts + np.concatenate([lengths[runs], covered[covered_rows]])
    doc_keys = pieces.select(["doc", "tag"]).take(np.concatenate([rows, covered_rows]))
    return pa.record_batch(
        [*doc_keys.columns, starts, ends], ["doc", "tag", "start", "end"]
    )


def group_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Group suffixes by their first ``depth`` bytes using an MSD radix sort.

    Returns the suffixes with a non-unique prefix, in sorted order, and their group ids. Each pass
    sorts every group by its next digit and drops singletons. A digit uses as many bytes as fit in
    a 64-bit word alongside the group id and the suffix index.
    """
    sort_keys = _uint64_sort_keys(data)
    group_ids = np.zeros(len(suffixes), np.int64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        index_bits = len(suffixes).bit_length()
        width = min(
            (64 - index_bits - int(group_ids[-1]).bit_length()) // 8,
            depth - sorted_bytes,
        )
        if width < 1:
            raise OverflowError(
                f"{len(suffixes)} suffixes with one anchor are too many for a task"
            )
        keys = sort_keys[sorted_bytes:][suffixes] >> np.uint64(64 - 8 * width)
        keys |= group_ids.view(np.uint64) << np.uint64(8 * width)
        keys <<= np.uint64(index_bits)
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        digits = keys >> np.uint64(index_bits)
        ties = np.concatenate([[False], digits[1:] == digits[:-1], [False]])
        tied_indices = np.flatnonzero(ties[1:] | ties[:-1])
        suffixes = suffixes[keys[tied_indices].view(np.int64) & (1 << index_bits) - 1]
        group_ids = np.cumsum(~ties[tied_indices]) - 1
        sorted_bytes += width
    return suffixes, group_ids


def _find_duplicate_runs(pieces: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the piece index, offset and length of each run of windows seen in an earlier document.

    ``pieces`` must be ordered by lane. Suffixes are sorted a few lanes at a time.
    """
    doc, (data, offsets) = pieces["doc"].to_numpy(), get_string_buffers(pieces["text"])
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    lane_bounds = np.append(run_starts(pieces["lane"].to_numpy()), len(pieces))
    duplicates = []
    for lane_slice in slices_by_size(
        np.diff(lengths_to_offsets(counts)[lane_bounds]), LANE_SUFFIXES // 2
    ):
        start = lane_bounds[lane_slice.start]
        end = lane_bounds[lane_slice.stop]
        local_offsets = offsets[start:end] - offsets[start]
        suffixes = concat_ranges(local_offsets, counts[start:end])
        suffixes, group_ids = group_by_prefix(
            data[offsets[start] : offsets[end]], suffixes, window
        )
        suffix_docs = doc[start:end][
            np.searchsorted(local_offsets, suffixes, "right") - 1
        ]
        is_duplicate = (
            suffix_docs
            > np.minimum.reduceat(suffix_docs, run_starts(group_ids))[group_ids]
        )
        duplicates.append(offsets[start] + np.sort(suffixes[is_duplicate]))
    duplicates = np.concatenate(duplicates)
    runs = run_starts(duplicates - np.arange(len(duplicates)))
    rows = np.searchsorted(offsets, duplicates[runs], "right") - 1
    return (
        rows,
        duplicates[runs] - offsets[rows],
        np.diff(runs, append=len(duplicates)) + window - 1,
    )


def _uint64_sort_keys(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64 to keep lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def _compute_anchors(data: np.ndarray, window: int, width: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash of any ``width`` consecutive bytes in it."""
    sort_keys = _uint64_sort_keys(data)
    hashes = np.full(len(data) - width + 1, width, np.uint64)
    for offset in range(0, width, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - width, 0))
        hashes = mix_hash64(
            hashes + (sort_keys[offset : offset + len(hashes)] >> excess_bits)
        )
    span, hashes_per_window = 1, window - width + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
