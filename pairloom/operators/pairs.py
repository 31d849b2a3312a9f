"""Exhaustive pairing, for jobs that need every pair or a score that cannot be bounded."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import (
    evaluate_once,
    require_columns_absent,
    suffix_columns,
)
from pairloom.operators.records import Records, assign_bucket_slots, index_records
from pairloom.plans.layouts import (
    DEFAULT_GROUPS,
    GroupedLayout,
    Layout,
    NaiveLayout,
    layout_for,
)
from pairloom.plans.limits import TASK_ROWS, TILE_ROWS, get_parallelism
from pairloom.plans.primes import prime_at_least
from pairloom.plans.scratch import materialize
from pairloom.plans.skew import tile_self_join, tile_triangle

Scorer = Callable[[Column, Column], Column]

# Every output pair is scored or written, so a task handles fewer pairs than it could filter out.
OUTPUT_PAIRS_PER_TASK = 400_000
# Tiles are hash-partitioned. Once all cores have enough tasks, extra tasks would mostly be empty.
TILES_PER_TASK = 4
TASKS_PER_CORE = 16
# Parquet bit-packs values in groups of eight, so only runs of whole groups repeat byte for byte.
PACKED_VALUES = 8
SHUFFLE_STEPS = 4


def pair_records(records: Records, layout: Layout) -> DataFrame:
    """Return every pair of records once, with ``pos_a < pos_b`` and its owning key ``k1, k2``.

    All columns of both records are kept, with the suffixes ``_a`` and ``_b``.
    """
    rows, restore_names = _alias_passthrough_columns(records.rows, "pos")
    records = Records(rows, records.count)
    if isinstance(layout, NaiveLayout):
        # Key (i, j) holds only records i and j. Tiling avoids shuffling a copy per pair.
        return restore_names(
            _self_join_single_bucket(records).selectExpr(
                "pos_a AS k1", "pos_b AS k2", "*"
            )
        )
    if layout.replication == 0:
        return restore_names(
            _self_join_single_bucket(records).selectExpr("1L AS k1", "1L AS k2", "*")
        )
    members = assign_bucket_slots(records, layout).withColumn(
        "home", F.expr(layout.is_home)
    )
    if isinstance(layout, GroupedLayout):
        owned_pairs = _join_group_pairs(members.drop("turn"), layout)
    else:
        bucket_rows = records.count * layout.replication / layout.keys
        pairs = _self_join_buckets(
            members.drop("turn"), ["k1", "k2"], bucket_rows, layout.keys
        )
        owned_pairs = pairs.where("cell_a != cell_b OR home_a")
    return restore_names(owned_pairs.drop("cell_a", "cell_b", "home_a", "home_b"))


def all_pairs(
    table: DataFrame,
    id_column: str,
    scheme: str = "affine",
    groups: int = DEFAULT_GROUPS,
    prime: int | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return every row pair once, with ``id_a < id_b``, both rows' columns and the owning key.

    The ``naive``, ``grouped`` and ``affine`` schemes give the same pairs. ``grid`` is rejected.
    The default ``prime`` is the smallest whose buckets fit in a task and keep all cores busy.
    Each row's pairs are emitted in runs sorted by the ``cluster_by`` columns. This does not change
    the pairs, but values derived by comparing those columns compress far better.
    """
    rows, restore_names = _alias_passthrough_columns(
        _rename_id_column(table, id_column), "id"
    )
    records = index_records(rows, "id")
    if cluster_by:
        sort_columns = [rows.columns[table.columns.index(name)] for name in cluster_by]
        records = Records(
            records.rows.sortWithinPartitions(*sort_columns), records.count
        )
    if prime is None:
        lower_bound = max(
            records.count / TASK_ROWS.of(table), math.sqrt(get_parallelism(table))
        )
        prime = prime_at_least(math.ceil(lower_bound))
    layout = layout_for(scheme, records.count, groups, prime)
    return restore_names(pair_records(records, layout).drop("pos_a", "pos_b"))


def pairs_within(table: DataFrame, id_column: str, key: str) -> DataFrame:
    """Return every row pair with the same non-null ``key``. Large groups are split into tiles."""
    rows, restore_names = _alias_passthrough_columns(
        _rename_id_column(table, id_column).where(F.isnotnull(key)), "id", key
    )
    pairs = tile_self_join(rows.withColumnRenamed(key, "shared"), ["shared"]).join(
        F.expr("id_a < id_b")
    )
    return restore_names(pairs).withColumnRenamed("shared", key)


def similarity_join(
    table: DataFrame,
    id_column: str,
    features_column: str,
    scorer: Scorer,
    threshold: float,
    scheme: str = "affine",
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` where ``scorer(features_a, features_b) >= threshold``.

    ``scorer`` is any function of two columns, including a pandas UDF. Rows with null features and
    pairs with null or NaN scores never match.
    """
    rows = table.select(id_column, F.col(features_column).alias("features")).where(
        "features IS NOT NULL"
    )
    score = scorer(F.col("features_a"), F.col("features_b")).cast("double")
    scored = all_pairs(rows, id_column, scheme).select(
        "id_a", "id_b", evaluate_once(score).alias("score")
    )
    return scored.where((F.col("score") >= threshold) & ~F.isnan("score"))


def sample_pairs(
    table: DataFrame, id_column: str, sample_size: int, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` distinct pairs uniformly, or return all pairs if there are fewer.

    The pairs of ``n`` positions map to a grid indexed by a position on an odd-length ring
    (``seat``) and an offset to the other position (``gap``). A Feistel network permutes the grid,
    so its first ``sample_size`` cells are a sample without replacement, and the remaining pairs are
    never enumerated.
    """
    rows, restore_names = _alias_passthrough_columns(
        _rename_id_column(table, id_column), "id"
    )
    records = index_records(rows.select("id"), "id")
    ring_size = max(1, records.count - 1 + records.count % 2)
    num_offsets = max(1, records.count // 2)
    cells = table.sparkSession.range(
        min(sample_size, math.comb(records.count, 2))
    ).selectExpr(f"id % {ring_size} AS seat", f"id div {ring_size} AS gap")
    for step in range(SHUFFLE_STEPS):
        for target, source, modulus in (
            ("gap", "seat", num_offsets),
            ("seat", "gap", ring_size),
        ):
            shift = f"pmod(xxhash64({seed}L, {step}, '{target}', {source}), {modulus})"
            cells = cells.withColumn(
                target, evaluate_once(F.expr(f"({target} + {shift}) % {modulus}"))
            )
    # With an even record count, the last record is outside the ring; the largest offset maps to it.
    other_pos = (
        f"if(gap < {ring_size // 2}, (seat + gap + 1) % {ring_size}, {ring_size})"
    )
    pair_positions = cells.selectExpr(
        f"least(seat, {other_pos}) + 1 AS pos_a",
        f"greatest(seat, {other_pos}) + 1 AS pos_b",
    )
    # Only ids are indexed. The other columns are joined back for the sampled rows only.
    sampled_positions = pair_positions.selectExpr("explode(array(pos_a, pos_b)) AS pos")
    sampled_rows = materialize(
        rows.join(
            materialize(records.rows.join(sampled_positions, "pos", "left_semi")), "id"
        )
    )
    pairs = pair_positions.join(suffix_columns(sampled_rows, "a"), "pos_a").join(
        suffix_columns(sampled_rows, "b"), "pos_b"
    )
    return restore_names(pairs.drop("pos_a", "pos_b"))


def _rename_id_column(table: DataFrame, id_column: str) -> DataFrame:
    require_columns_absent(table.drop(id_column), "id")
    return table.withColumnRenamed(id_column, "id")


def _alias_passthrough_columns(
    table: DataFrame, *exclude: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Alias all columns not in ``exclude`` to avoid collisions with internal column names.

    Returns the aliased table and a function that restores the names on both sides of a pair.
    """
    aliases = [
        name if name in exclude else f"carried{n}"
        for n, name in enumerate(table.columns)
    ]
    original_names = {
        f"{new}_{side}": f"{old}_{side}"
        for new, old in zip(aliases, table.columns)
        for side in "ab"
    }
    return table.toDF(*aliases), lambda pairs: pairs.toDF(
        *[original_names.get(n, n) for n in pairs.columns]
    )


def _self_join_single_bucket(records: Records) -> DataFrame:
    members = records.rows.selectExpr(
        "*", "pos AS slot", f"{records.count}L AS bucket_size"
    )
    return _self_join_buckets(members, [], records.count, buckets=1)


def _self_join_buckets(
    members: DataFrame, join_keys: list[str], bucket_rows: float, buckets: int
) -> DataFrame:
    """Self-join evenly sized buckets, using enough small tiles to keep the cluster busy."""
    num_strips = math.ceil(
        max(
            bucket_rows / TILE_ROWS.of(members),
            math.sqrt(4 * get_parallelism(members) / buckets),
        )
    )
    strip_rows = (
        math.ceil(bucket_rows / num_strips) // PACKED_VALUES + 1
    ) * PACKED_VALUES
    num_tasks = _estimate_task_count(
        members, buckets * bucket_rows**2 / 2, buckets * math.comb(num_strips + 1, 2)
    )
    return tile_triangle(members, join_keys, strip_rows, num_tasks).join(
        F.expr("pos_a < pos_b")
    )


def _join_group_pairs(members: DataFrame, layout: GroupedLayout) -> DataFrame:
    """Cross-join the two groups of each key, and self-join each group only under its home key.

    Groups are aligned to strip boundaries, so a key owns either all pairs in a tile or none.
    """
    group_size = layout.group_size
    num_strips = math.ceil(
        max(
            group_size / TILE_ROWS.of(members),
            math.sqrt(4 * get_parallelism(members)) / layout.groups,
        )
    )
    strip_rows = math.ceil(group_size / num_strips)
    padded_size = num_strips * strip_rows
    slot = F.expr(f"(pos - 1) % {group_size} + 1 + if(cell = k1, 0, {padded_size})")
    aligned = members.withColumns({"slot": slot, "bucket_size": F.lit(2 * padded_size)})
    num_tasks = _estimate_task_count(
        members, layout.records**2 / 2, math.comb(layout.groups * num_strips + 1, 2)
    )
    is_owned = f"home OR (strip_a < {num_strips} AND strip_b >= {num_strips})"
    tiles = tile_triangle(aligned, ["k1", "k2"], strip_rows, num_tasks, is_owned)
    return tiles.join(F.expr("pos_a < pos_b"))


def _estimate_task_count(members: DataFrame, num_pairs: float, num_tiles: int) -> float:
    max_tasks = max(
        num_tiles / TILES_PER_TASK, TASKS_PER_CORE * get_parallelism(members)
    )
    return min(num_pairs / OUTPUT_PAIRS_PER_TASK, max_tasks)
