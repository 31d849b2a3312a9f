"""Exact self-join of texts within a maximum edit distance.

Of any ``max_edits + 1`` disjoint segments of the shorter text, at least one is unedited and appears
at nearly the same position in the longer text. Only texts that share such a segment are compared
(Li et al., "Pass-Join: A Partition-based Method for Similarity Joins").
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once, suffix_columns
from pairloom.functions.edits import bounded_edit_distance
from pairloom.operators.duplicates import MatchGraph, group_duplicates, with_leaders
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import KeyCounts, skew_join

# Spark's levenshtein takes quadratic time even with a threshold, so longer texts use a Python UDF.
LONG_TEXT_LENGTH = 1_000
# Texts with a hot-key segment are split into this many times more segments.
REFINEMENT_FACTOR = 3

# One bit per character, set if it occurs an odd number of times. An edit flips at most two.
CHAR_PARITY_SQL = (
    "aggregate(split(text, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, hash(c) & 63))"
)


def edit_distance_join(
    table: DataFrame, id_column: str, text_column: str, max_edits: int
) -> DataFrame:
    """Return pairs ``id_a < id_b`` of non-empty texts with edit ``distance`` up to ``max_edits``."""
    if max_edits < 0:
        raise ValueError(f"the edit limit must not be negative, got {max_edits}")
    rows = table.select(id_column, text_column).toDF("id", "text").filter("text != ''")
    groups = group_duplicates(rows, ["text"])
    texts = materialize(
        groups.leaders.selectExpr(
            "*", "length(text) AS length", f"{CHAR_PARITY_SQL} AS parity"
        )
    )
    raw_candidates = _find_candidates(texts, groups.count, max_edits)
    candidates, metrics = materialize_with_metrics(
        raw_candidates.distinct(), longest=F.max("shorter")
    )

    def verify_candidates(
        pairs: DataFrame, leaders: DataFrame, distance: Column
    ) -> DataFrame:
        return (
            with_leaders(pairs, groups.described_by(leaders))
            .select(
                "id_a",
                "id_b",
                "members_a",
                "members_b",
                evaluate_once(distance).alias("distance"),
            )
            .filter("distance >= 0")
        )

    is_long = F.col("shorter") > LONG_TEXT_LENGTH
    links = verify_candidates(
        candidates.filter(~is_long), texts, F.levenshtein("text_a", "text_b", max_edits)
    )
    if metrics.longest > LONG_TEXT_LENGTH:
        long_texts = texts.filter(F.col("length") > LONG_TEXT_LENGTH)
        links = links.union(
            verify_candidates(
                candidates.filter(is_long), long_texts, _long_text_distance(max_edits)
            )
        )
    return MatchGraph(groups, links).pairs(distance=F.lit(0))


def _find_candidates(texts: DataFrame, num_texts: int, max_edits: int) -> DataFrame:
    index = _index_segments(texts, max_edits + 1)
    probes = _probe_segments(texts, max_edits + 1, max_edits)
    hot_keys = KeyCounts.crowded(index, "piece")
    if not hot_keys.largest:
        return _join_segments(
            index, probes, max_edits, own_rows=num_texts * (max_edits + 1)
        )

    # A very frequent segment, such as a common prefix, is not selective. Split those texts into
    # smaller segments and join on the rarest ones instead.
    (index, hot_index), (probes, hot_probes) = hot_keys.split(index), hot_keys.split(
        probes
    )
    num_segments = REFINEMENT_FACTOR * (max_edits + 1)
    refined_index = _index_segments(
        texts.join(hot_index, "id", "left_semi"), num_segments
    )
    with_counts = KeyCounts.of(refined_index, "piece").attach(refined_index, how="left")
    rarest = top_n_per_group(
        with_counts, ["id"], [F.expr("width = 0"), "holders", "piece"], max_edits + 1
    )
    refined_probes = _probe_segments(
        texts.join(hot_probes, "id", "left_semi"), num_segments, max_edits
    )
    return _join_segments(
        materialize(index.union(rarest.select(*index.columns))),
        probes.union(refined_probes),
        max_edits,
    )


def _join_segments(
    index: DataFrame, probes: DataFrame, max_edits: int, own_rows: int | None = None
) -> DataFrame:
    join_condition = (
        "(length_a < length_b OR (length_a = length_b AND id_a < id_b))"
        f" AND bit_count(parity_a ^ parity_b) <= {2 * max_edits}"
    )
    sides = suffix_columns(index, "a", "piece"), suffix_columns(probes, "b", "piece")
    candidates = skew_join(*sides, ["piece"], join_condition, own_rows)
    return candidates.selectExpr("id_a", "id_b", "length_a AS shorter")


def _index_segments(texts: DataFrame, num_segments: int) -> DataFrame:
    """Split each text into ``num_segments`` segments of roughly equal length."""
    return _explode_segments(texts, num_segments, gaps="array(0)", shifts="array(0)")


def _probe_segments(texts: DataFrame, num_segments: int, max_edits: int) -> DataFrame:
    """Generate the segments that a matching text may have if it is ``gap`` characters shorter."""
    # Edits before a segment shift it; edits after it must cover the remaining length difference.
    shifts = f"sequence(-(({max_edits} - gap) div 2), ({max_edits} + gap) div 2)"
    if num_segments == max_edits + 1:
        # With all segments indexed, some unedited one has no more edits than segments on each side.
        segments_after = f"({max_edits} - part)"
        shifts = f"sequence(greatest(-part, gap - {segments_after}), least(part, gap + {segments_after}))"
    return _explode_segments(
        texts, num_segments, f"sequence(0, least({max_edits}, length - 1))", shifts
    )


def _explode_segments(
    texts: DataFrame, num_segments: int, gaps: str, shifts: str
) -> DataFrame:
    start, end = (
        f"int(bigint(length - gap) * {n} div {num_segments})"
        for n in ("part", "(part + 1)")
    )
    return (
        texts.selectExpr("*", f"explode({gaps}) AS gap")
        .selectExpr("*", f"explode(sequence(0, {num_segments - 1})) AS part")
        .selectExpr("*", f"{end} - {start} AS width", f"explode({shifts}) AS shift")
        .selectExpr(
            "id",
            "length",
            "parity",
            "width",
            f"xxhash64(length - gap, part, substring(text, {start} + shift + 1, width)) AS piece",
        )
    )


def _long_text_distance(max_edits: int) -> Column:
    """Compute the distance of ``text_a`` and ``text_b`` in linear time; -1 if over ``max_edits``."""

    @F.arrow_udf("int")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [bounded_edit_distance(a, b, max_edits) for a, b in text_pairs], pa.int32()
        )

    return distance("text_a", "text_b")
