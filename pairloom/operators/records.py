"""Index records, replicate them to the keys of a layout, and collect the replicas into buckets.

Input columns are preserved. A function raises an error if a column it would add already exists.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import unique_column_name, require_columns_absent
from pairloom.plans.layouts import DEFAULT_GROUPS, GroupedLayout, Layout, layout_for
from pairloom.plans.limits import TASK_ROWS, TILE_ROWS, clamp_task_count
from pairloom.plans.ordering import add_cumulative_sum
from pairloom.plans.skew import ROWS_PER_TASK

# Parquet bit-packs up to 504 values per run, so repeated strips of that length encode identically.
STOPS_PER_STRIP = 504


@dataclass(frozen=True)
class Records:
    """A DataFrame whose ``pos`` column numbers its rows ``1..count`` without gaps."""

    rows: DataFrame
    count: int


def index_records(df: DataFrame, *key: str) -> Records:
    """Number the rows of ``df`` by ascending ``key``, which must be unique."""
    return Records(*add_cumulative_sum(df, key, F.lit(1), "pos"))


def canonicalize_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add the two ids in sorted order as ``k1 < k2``. Drop rows with a null id or equal ids."""
    require_columns_absent(df, "k1", "k2")
    valid_pairs = df.filter(F.col(left_col) != F.col(right_col))
    return valid_pairs.withColumns(
        {"k1": F.least(left_col, right_col), "k2": F.greatest(left_col, right_col)}
    )


def assign_groups(records: Records, num_groups: int = DEFAULT_GROUPS) -> DataFrame:
    """Add ``grp``, which splits the records into ``num_groups`` contiguous ranges of equal size."""
    require_columns_absent(records.rows, "grp")
    return records.rows.withColumn(
        "grp", F.expr(GroupedLayout(records.count, num_groups).cell)
    )


def assign_grid(records: Records, prime: int | None = None) -> DataFrame:
    """Add the grid's ``prime`` and each record's ``grid_row`` and ``grid_col``.

    Raises ``NoFittingPrime`` if no prime is given and none fits the record count.
    """
    require_columns_absent(records.rows, "prime", "grid_row", "grid_col")
    prime = layout_for("grid", records.count, prime=prime).prime
    return records.rows.selectExpr(
        "*",
        f"{prime}L AS prime",
        f"pos div {prime} AS grid_row",
        f"pos % {prime} AS grid_col",
    )


def balance_groups(
    df: DataFrame, key: str, weight_col: str, num_groups: int = DEFAULT_GROUPS
) -> DataFrame:
    """Add ``grp``, which splits the rows into contiguous key ranges of about equal total weight.

    A group exceeds its target by less than the weight of its last row. Weights must be positive.
    """
    require_columns_absent(df, "grp")
    cumulative_col = unique_column_name(df, "weight_so_far")
    cumulative_df, total_weight = add_cumulative_sum(
        df, [key], F.col(weight_col), cumulative_col
    )
    target_weight = GroupedLayout(total_weight, num_groups).group_size
    group_id = F.expr(f"({cumulative_col} - `{weight_col}`) div {target_weight} + 1")
    return cumulative_df.withColumn("grp", group_id).drop(cumulative_col)


def replicate(records: Records, layout: Layout) -> DataFrame:
    """Return one row per replica: the record's columns, ``cell``, ``turn`` and key ``k1, k2``."""
    require_columns_absent(records.rows, "k1", "k2", "cell", "turn")
    with_cell = records.rows.withColumn("cell", F.expr(layout.cell))
    return replicate_cells(with_cell, layout, count=records.count)


def replicate_cells(
    df: DataFrame, layout: Layout, turns: range | None = None, count: int | None = None
) -> DataFrame:
    """Replicate rows that already have a ``cell`` to that cell's keys.

    ``turns`` restricts the output to a range of replica indices. ``count`` is the number of input
    rows, if it is less than the layout's record count.
    """
    turns = range(layout.replication) if turns is None else turns
    bounds = f"{turns.start}L, {turns.stop - 1}L"
    tile_rows = TILE_ROWS.of(df)
    if not turns:
        replicas = df.selectExpr("*", "0L AS turn").limit(0)
    elif len(turns) <= tile_rows:
        replicas = df.selectExpr("*", f"explode(sequence({bounds})) AS turn")
    else:
        # Split a large fan-out into two steps so that no row or task holds all of a record's replicas.
        num_tasks = clamp_task_count(
            df, (count or layout.records) * len(turns) / ROWS_PER_TASK
        )
        replicas = _replicate_in_strips(
            df, layout, min(tile_rows, STOPS_PER_STRIP), num_tasks
        )
        replicas = replicas.filter(F.col("turn").between(turns.start, turns.stop - 1))
    k1, k2 = layout.key
    return replicas.selectExpr(f"{k1} AS k1", f"{k2} AS k2", "*")


def assign_bucket_slots(records: Records, layout: Layout) -> DataFrame:
    """Return one row per replica, with its ``slot`` in its key's bucket and the ``bucket_size``."""
    require_columns_absent(records.rows, "slot", "bucket_size")
    return replicate(records, layout).selectExpr(
        "*", f"{layout.slot} AS slot", f"{layout.bucket_size} AS bucket_size"
    )


def gather(
    records: Records, layout: Layout, columns: Sequence[str], page_rows: int = 1_000
) -> DataFrame:
    """Collect the given columns of each key's replicas into a ``members`` array, in slot order.

    A bucket can hold a fifth of the table, so it is split into pages of ``page_rows`` members,
    numbered from 0 in ``page``. A record replicated to the same key twice appears twice.
    """
    if page_rows < 1:
        raise ValueError(f"a page needs at least one row, got {page_rows}")
    members_df = records.rows.select("pos", F.struct(*columns).alias("member"))
    if isinstance(layout, GroupedLayout) and layout.group_size >= page_rows:
        return _gather_groups(members_df, layout, page_rows)
    page = F.expr(f"(slot - 1) div {page_rows}").alias("page")
    entry = F.struct("slot", "member")
    return (
        assign_bucket_slots(Records(members_df, records.count), layout)
        .groupBy("k1", "k2", "bucket_size", page)
        .agg(F.sort_array(F.collect_list(entry))["member"].alias("members"))
    )


def sample_rows(
    df: DataFrame, count: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(count)


def _replicate_in_strips(
    df: DataFrame, layout: Layout, strip_size: int, num_tasks: int
) -> DataFrame:
    """Replicate rows to every stop of the layout in strips of ``strip_size``, adding ``turn``.

    The rows are shuffled once, partitioned by cell hash. Each task cross joins one row partition
    with a range of strips, one strip at a time, so its output keys repeat and compress well.
    """
    first_stop_col = unique_column_name(df, "first_stop")
    stop_col = unique_column_name(df, "stop")
    strip_partitions = min(math.isqrt(num_tasks), math.ceil(layout.stops / strip_size))
    row_partitions = math.ceil(num_tasks / strip_partitions)
    strips = df.sparkSession.range(0, layout.stops, strip_size, strip_partitions).toDF(
        first_stop_col
    )
    last_stop_sql = f"least({first_stop_col} + {strip_size}, {layout.stops}) - 1"
    return (
        df.repartitionById(
            row_partitions, F.expr(f"int(pmod(xxhash64(cell), {row_partitions}))")
        )
        # One task per partition pair. A broadcast would put a row partition's replicas in one task.
        .crossJoin(strips.hint("shuffle_replicate_nl"))
        .sortWithinPartitions(first_stop_col, "cell")
        .selectExpr(
            "*", f"explode(sequence({first_stop_col}, {last_stop_sql})) AS {stop_col}"
        )
        .withColumn("turn", F.expr(layout.turn_at(stop_col)))
        .drop(first_stop_col, stop_col)
    )


def _gather_groups(
    members_df: DataFrame, layout: GroupedLayout, page_rows: int
) -> DataFrame:
    """Implement ``gather`` for groups of at least one page by paginating before replicating.

    A group either starts a bucket or follows one full group, so it has only two paginations.
    Only the page spanning the boundary between a key's two groups has to be merged per key.
    """
    group_size = layout.group_size
    num_tasks = clamp_task_count(
        members_df, 2 * layout.records / TASK_ROWS.of(members_df)
    )
    pages = (
        members_df.selectExpr(
            "*", f"{layout.cell} AS cell", "explode(array(false, true)) AS follows"
        )
        .selectExpr(
            "*",
            f"((pos - 1) % {group_size} + if(follows, {group_size}, 0)) div {page_rows} AS page",
        )
        .repartition(num_tasks, "cell", "follows", "page")
        .groupBy("cell", "follows", "page")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "member")))["member"].alias(
                "members"
            )
        )
    )
    replicas = replicate_cells(pages, layout).filter("follows = (cell = k2)")
    replicas = replicas.withColumn("bucket_size", F.expr(layout.bucket_size))
    keys = ["k1", "k2", "bucket_size", "page"]
    is_boundary = (F.col("page") == group_size // page_rows) & F.lit(
        group_size % page_rows > 0
    )
    page_parts = F.sort_array(F.collect_list(F.struct("follows", "members")))["members"]
    boundary_pages = (
        replicas.filter(is_boundary)
        .groupBy(*keys)
        .agg(F.flatten(page_parts).alias("members"))
    )
    return replicas.filter(~is_boundary).select(*keys, "members").union(boundary_pages)
