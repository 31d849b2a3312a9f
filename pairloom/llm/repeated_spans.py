"""Remove passages that duplicate an earlier document, using a depth-limited suffix sort.

Suffixes are sorted on their first ``window`` bytes only, by most-significant-digit radix passes.
The groups still tied at that depth are exactly the repeated windows: comparisons use the actual
bytes, and hashes are used only for partitioning.

Spark partitions the suffixes, stored as pieces of text (see ``suffixes``), into buckets of bounded
size. Pieces are deduplicated before each shuffle, and a hot anchor with too many distinct pieces is
split by full window. No shuffle fans out to more than ``FAN_OUT`` buckets; a larger corpus takes
an additional pass.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm import suffixes
from pairloom.llm.batches import (
    binary_array,
    limit_batch_bytes,
    get_string_buffers,
    lengths_to_offsets,
    parent_indices,
)
from pairloom.llm.columns import named
from pairloom.plans.limits import (
    BROADCAST_ROWS,
    Limit,
    get_parallelism,
    clamp_task_count,
)
from pairloom.plans.scratch import materialize, eager_shuffle_cleanup
from pairloom.plans.skew import ensure_parallelism

# Suffixes sorted by one task at a time, and the maximum sub-buckets per bucket in one shuffle.
BUCKET_SUFFIXES = Limit("spark.pairloom.bucketSuffixes", 6_000_000)
FAN_OUT = Limit("spark.pairloom.suffixFanOut", 1_024)
# Long texts are split into overlapping segments so memory use is independent of text length.
SEGMENT_BYTES = 1 << 16
# Batch sizes in bytes for deduplicating and packing pieces, and for removing spans from texts.
PIECE_BATCH_BYTES = 32 << 20
TEXT_BATCH_BYTES = 8 << 20
# Fraction of segments sampled to detect hot anchors.
SAMPLE_FRACTION = 0.02

PACKED_SCHEMA = "bucket long, numbers binary, texts binary"
Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns each row's integer id, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    ``end``, in UTF-8 bytes) and the ``kept`` bytes, which may end in the middle of a character.
    Substrings are matched against the original input, never cross documents, and may overlap. Null
    text is treated as empty. Rows that share an id do not affect each other, and repeats within a
    document are preserved. Rows with a null id are left intact and do not affect other rows.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two bytes, got {window}")
    text = F.coalesce(named(text_column).cast("binary"), F.lit(b""))
    texts = docs.select(named(id_column).cast("long").alias("doc"), text.alias("text"))
    total_bytes, has_duplicate_ids = texts.selectExpr(
        "nvl(sum(length(text)), 0)", "count(doc) > count(DISTINCT doc)"
    ).first()
    texts = texts.withColumn(
        "tag", F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")
    )
    spans = _find_repeated_spans(
        _split_segments(ensure_parallelism(texts, "doc"), window), window, total_bytes
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        spans_by_doc = materialize(
            spans.groupBy("doc", "tag").agg(
                F.collect_list(F.struct("start", "end")).alias("found")
            )
        )
    schema = "doc long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    joined = texts.join(spans_by_doc, ["doc", "tag"], "left")
    return joined.mapInArrow(_remove_spans, schema).withColumnRenamed("doc", id_column)


@dataclass(frozen=True)
class _Routing:
    """Assigns windows to ``lanes`` (hash partitions). Affects load balance, never the result."""

    window: int
    anchor_bytes: int
    lanes: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def loads(self, batches: Batches) -> Batches:
        """Count the suffixes per anchor across the distinct pieces of each batch."""
        for buffered in _buffer_batches(self._anchored(batches)):
            distinct = (
                pa.Table.from_batches(buffered).group_by(["lane", "text"]).aggregate([])
            )
            suffix_counts = pc.subtract(
                pc.binary_length(distinct["text"]), self.window - 1
            )
            by_anchor = pa.table(
                {"lane": distinct["lane"], "size": suffix_counts}
            ).group_by("lane")
            yield from by_anchor.aggregate([("size", "sum")]).select(
                ["lane", "size_sum"]
            ).to_batches()

    def pieces(self, batches: Batches) -> Batches:
        """Split segments into pieces and assign each piece to a lane."""
        hot_anchors = np.append(np.sort(self.crowded), -1)
        for pieces in self._anchored(batches):
            anchors = pieces["lane"].to_numpy()
            is_hot = hot_anchors[np.searchsorted(hot_anchors[:-1], anchors)] == anchors
            if is_hot.any():
                window_pieces = suffixes.split_into_pieces(
                    pieces.filter(is_hot), self.window, self.window
                )
                pieces = pa.concat_batches([pieces.filter(~is_hot), window_pieces])
            lanes = pa.array(pieces["lane"].to_numpy() % self.lanes)
            yield pieces.set_column(
                pieces.schema.get_field_index("lane"), "lane", lanes
            )

    def _anchored(self, batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, SEGMENT_BYTES):
            yield suffixes.split_into_pieces(batch, self.window, self.anchor_bytes)


def _split_segments(texts: DataFrame, window: int) -> DataFrame:
    starts = f"explode(sequence(0L, length(text) - {window}, {SEGMENT_BYTES})) AS start"
    segment = f"substring(text, start + 1, {SEGMENT_BYTES + window - 1}) AS text"
    return (
        texts.filter(f"doc IS NOT NULL AND length(text) >= {window}")
        .selectExpr("*", starts)
        .selectExpr("doc", "tag", "start", segment)
    )


def _find_repeated_spans(
    segments: DataFrame, window: int, total_bytes: int
) -> DataFrame:
    """Find the possibly overlapping spans covered by windows that occur in earlier documents."""
    num_buckets = max(
        get_parallelism(segments), math.ceil(total_bytes / BUCKET_SUFFIXES.of(segments))
    )
    widths = [max(1, math.ceil(total_bytes / num_buckets / suffixes.LANE_SUFFIXES))]
    num_lanes = num_buckets * widths[0]
    fan_out = max(2, FAN_OUT.of(segments))
    while widths[0] * fan_out < num_lanes:
        widths.insert(0, widths[0] * fan_out)
    # Short anchors give long pieces, which shuffle cheaply; a larger corpus needs rarer anchors.
    routing = _Routing(
        window, min(window // 2, max(8, num_lanes.bit_length() * 3 // 4)), num_lanes
    )
    if total_bytes > BUCKET_SUFFIXES.of(segments):
        routing = replace(routing, crowded=_find_hot_anchors(segments, routing))

    def find_bucket_repeats(batches: Batches) -> Batches:
        pending = []
        for buffered in _buffer_batches(
            suffixes.unpack_pieces(batches), 2 * PIECE_BATCH_BYTES
        ):
            for previous in pending:
                is_covered = pc.greater(previous["covered"], 0)
                buffered.append(previous.filter(pc.invert(is_covered)))
                if is_covered.true_count:
                    yield suffixes.repeats(previous.filter(is_covered), window)
            pending = [suffixes.deduplicate_pieces(buffered, widths[-1])]
            buffered.clear()
        yield suffixes.repeats(pending.pop(), window)

    tasks = clamp_task_count(segments, num_buckets)
    packed = segments.mapInArrow(
        lambda batches: _bucket_pieces(routing.pieces(batches), num_lanes, widths[0]),
        PACKED_SCHEMA,
    )
    for input_width, output_width in zip(widths, widths[1:]):
        packed = _repartition_buckets(
            packed,
            input_width,
            output_width,
            shares=input_width // widths[-1],
            tasks=tasks,
        )
    # Buckets take equal work, so assign them to tasks round-robin. Hashing would introduce skew.
    assigned = packed.withColumn("task", (F.col("bucket") % tasks).cast("int"))
    grouped = assigned.repartitionById(tasks, "task").groupBy("task", "bucket")
    return grouped.applyInArrow(
        find_bucket_repeats, "doc long, tag long, start long, end long"
    )


def _find_hot_anchors(segments: DataFrame, routing: _Routing) -> np.ndarray:
    """Return the top anchors estimated, from a sample, to each exceed a quarter of a bucket."""
    sample = segments.sample(SAMPLE_FRACTION, seed=0)
    suffix_counts = sample.mapInArrow(routing.loads, "lane long, size_sum long")
    hot_anchors = (
        suffix_counts.groupBy("lane")
        .agg(F.sum("size_sum").alias("size"))
        .filter(F.col("size") > BUCKET_SUFFIXES.of(segments) * SAMPLE_FRACTION / 4)
        .orderBy(F.desc("size"), "lane")
        .limit(BROADCAST_ROWS.of(segments))
    )
    return hot_anchors.toArrow()["lane"].to_numpy()


def _repartition_buckets(
    packed: DataFrame, input_width: int, output_width: int, shares: int, tasks: int
) -> DataFrame:
    """Split buckets from ``input_width`` to ``output_width`` lanes, salting each ``shares`` ways."""

    def rebucket(batches: Batches) -> Batches:
        return _bucket_pieces(
            suffixes.unpack_pieces(batches), input_width, output_width
        )

    salted = packed.withColumn("share", F.pmod(F.xxhash64("numbers"), F.lit(shares)))
    groups = salted.repartition(tasks, "bucket", "share").groupBy("bucket", "share")
    return groups.applyInArrow(rebucket, PACKED_SCHEMA)


def _bucket_pieces(pieces: Batches, input_width: int, output_width: int) -> Batches:
    for buffered in _buffer_batches(pieces):
        yield suffixes.pack_pieces(
            suffixes.deduplicate_pieces(buffered, input_width), output_width
        )


def _buffer_batches(
    pieces: Iterable[pa.RecordBatch], flush_bytes: int = PIECE_BATCH_BYTES
) -> Iterator[list]:
    buffered, buffered_bytes = [], 0
    for batch in pieces:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's ``found`` intervals into maximal spans and remove them from the text."""
    for batch in limit_batch_bytes(batches, TEXT_BATCH_BYTES):
        data, offsets = get_string_buffers(batch["text"])
        rows = parent_indices(batch["found"].value_lengths().fill_null(0).to_numpy())
        # Leave a one-byte gap between texts so spans from different rows are never merged.
        bases = offsets[:-1] + np.arange(len(batch))
        intervals = batch["found"].flatten()
        starts, ends = (
            np.sort(bases[rows] + bound.to_numpy()) for bound in intervals.flatten()
        )
        is_span_start = starts > np.concatenate([[-1], ends])[:-1]
        rows = rows[is_span_start]
        starts = starts[is_span_start] - bases[rows]
        ends = ends[np.roll(is_span_start, -1)] - bases[rows]
        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_bytes = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_offsets = lengths_to_offsets(
            np.bincount(rows, minlength=len(batch))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": binary_array(
                    data[keep_mask], np.diff(offsets) - removed_bytes
                ).cast(pa.binary()),
            }
        )
