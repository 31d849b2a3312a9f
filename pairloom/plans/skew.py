"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits partitions by size in bytes. It cannot detect a key that is
small in bytes but produces a quadratic number of pairs, so many-to-many joins are split here. On
both sides, the rows of a skewed key are salted into buckets called *strips*. Each *tile*, a left
strip paired with a right strip, becomes its own join key. Every pair of rows belongs to exactly one
tile, so no pair is lost or duplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import suffix_columns, uniform
from pairloom.plans.limits import (
    BROADCAST_ROWS,
    TASK_ROWS,
    TILE_ROWS,
    get_parallelism,
    clamp_task_count,
)
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.sources.folders import Folder

# Only the most skewed keys are split, which caps the size of the broadcast splits table. Any other
# key is joined unsplit and accounts for less than 1 / MAX_SKEWED_KEYS of the work.
MAX_SKEWED_KEYS = 100_000
# Expected number of sampled rows per full strip; determines the sampling rate.
SAMPLES_PER_STRIP = 50
# Target workload per task.
PAIRS_PER_TASK = 4_000_000
ROWS_PER_TASK = 2_000_000
BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class Tiles:
    """Two join inputs co-partitioned on ``keys``, with a bounded amount of work per key."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def join(self, condition: Column) -> DataFrame:
        """Return the pairs of rows that share a tile and satisfy ``condition``."""
        joined = self.left.join(self.right.hint("merge"), self.keys)
        return joined.filter(condition).drop("strip_a", "strip_b")


@dataclass(frozen=True)
class KeyCounts:
    """A materialized ``table`` of row counts (``holders``) for each value of ``key``.

    ``keys`` is the number of values in the table, and ``largest`` is an upper bound on the counts.
    """

    table: DataFrame
    key: str
    largest: int
    keys: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, least: int = 2) -> "KeyCounts":
        """Count rows per key, keeping the keys that occur ``least`` or more times."""
        counts = rows.groupBy(key).agg(F.count("*").alias("holders"))
        return cls._store(counts.filter(F.col("holders") >= least), key)

    @classmethod
    def crowded(cls, rows: DataFrame, key: str) -> "KeyCounts":
        """Use a sample to estimate row counts for skewed keys that would fill several strips."""
        tile_rows = TILE_ROWS.of(rows)
        sample_weight = max(1, tile_rows // SAMPLES_PER_STRIP)
        sample = rows.filter(uniform("id", seed=0) < 1 / sample_weight)
        counts = sample.groupBy(key).agg(
            (F.count("*") * sample_weight).alias("holders")
        )
        return cls._store(counts.filter(F.col("holders") > 2 * tile_rows), key)

    @classmethod
    def read(cls, table: DataFrame, key: str) -> "KeyCounts":
        """Load the counts from a table written by a previous run."""
        max_count, num_keys = table.agg(F.max("holders"), F.count("*")).first()
        return cls(table, key, max_count or 0, num_keys)

    @classmethod
    def _store(cls, counts: DataFrame, key: str) -> "KeyCounts":
        table, metrics = materialize_with_metrics(counts, largest=F.max("holders"))
        return cls(table, key, metrics.largest, metrics.rows)

    def commonest(self, max_keys: int, max_dropped_count: float) -> "KeyCounts | None":
        """Keep at most ``max_keys`` of the most frequent keys.

        Return None if that would drop a key with more than ``max_dropped_count`` rows.
        """
        rare_keys = self.table.filter(F.col("holders") <= max_dropped_count)
        remaining = self.keys
        if remaining <= max_keys:
            return self
        for frequency, num_keys in sorted(
            rare_keys.groupBy("holders").count().collect()
        ):
            remaining -= num_keys
            if remaining <= max_keys:
                return replace(
                    self,
                    table=self.table.filter(F.col("holders") > frequency),
                    keys=remaining,
                )
        return None

    def attach(
        self, rows: DataFrame, how: str = "inner", salt_by: str = "id"
    ) -> DataFrame:
        """Join each key's row count (``holders``) to ``rows``."""
        count_kwargs = {"count": "holders", "largest": self.largest}
        return salted_lookup(
            rows, self.table, [self.key], **count_kwargs, salt_by=salt_by, how=how
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key is not in this table, and the distinct ids of the rest."""
        with_counts = self.attach(rows, how="left")
        matched_ids = self.attach(rows).select("id").distinct()
        return with_counts.filter("holders IS NULL").select(*rows.columns), materialize(
            matched_ids
        )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition before expensive per-row work if the input files cannot keep all cores busy."""
    files = df.inputFiles()
    if not 0 < len(files) < get_parallelism(df):
        return df
    total_bytes = sum(Folder(df.sparkSession, unquote(file)).size() for file in files)
    return (
        df
        if total_bytes >= get_parallelism(df) * BYTES_PER_TASK
        else df.repartition(get_parallelism(df), key)
    )


def tile_triangle(
    members: DataFrame,
    on: Sequence[str],
    strip_rows: int,
    tasks: float,
    tile_filter: str = "true",
) -> Tiles:
    """Build upper-triangular tiles that pair each member of a key (``_a``) with later ones (``_b``).

    ``members`` have a ``slot`` from 1 to their key's ``bucket_size``. Strips are contiguous slot
    ranges, so they are evenly sized and tiles below the diagonal are never generated. A member is
    only replicated to the tiles ``strip_a, strip_b`` for which it satisfies ``tile_filter``.
    """
    own_strip, last_strip = (
        f"({name} - 1) div {strip_rows}" for name in ("slot", "bucket_size")
    )
    other_columns = "* EXCEPT (slot, bucket_size)"
    keys = [*on, "strip_a", "strip_b"]
    left = members.selectExpr(
        other_columns,
        f"{own_strip} strip_a",
        f"explode(sequence({own_strip}, {last_strip})) strip_b",
    )
    right = members.selectExpr(
        other_columns,
        f"explode(sequence(0L, {own_strip})) strip_a",
        f"{own_strip} strip_b",
    )
    left = left.filter(tile_filter)
    right = right.filter(tile_filter)
    return _copartition(
        suffix_columns(left, "a", *keys), suffix_columns(right, "b", *keys), keys, tasks
    )


def tile_skewed_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], strip_rows: int | None = None
) -> Tiles:
    """Build tiles for a join, splitting only the keys with too many pairs for one tile.

    The inputs must have ``id_a`` and ``id_b`` respectively. They are read twice, so they should be
    cheap to compute. The first pass samples only to estimate key sizes; the tiles include all rows.

    A strip can be larger when the other side has few rows, because the join only streams it.
    Callers that load a tile into memory should fix the strip size with ``strip_rows``.
    """
    splits, tasks = _estimate_tile_splits(left, right, on, strip_rows)
    if splits is None:
        return _copartition(left, right, list(on), tasks)
    return _split_into_tiles(left, right, on, splits, tasks)


def tile_self_join(rows: DataFrame, on: Sequence[str]) -> Tiles:
    """Apply ``tile_skewed_join`` to a self-join of rows with an ``id``, suffixed ``_a``/``_b``."""
    return tile_skewed_join(
        suffix_columns(rows, "a", *on), suffix_columns(rows, "b", *on), on
    )


def materialize_for_join(
    rows: DataFrame, left_filter: str = "true"
) -> tuple[DataFrame, int | None]:
    """Materialize rows that include their key's count (``holders``) and count the left-side rows.

    The returned count is meant for ``skew_join``. It is None if many left rows have hot keys, where
    a few rows can produce so many pairs that only tiling distributes them across the cluster.
    """
    tile_rows = TILE_ROWS.of(rows)
    table, metrics = materialize_with_metrics(
        rows,
        left=F.expr(f"count_if({left_filter})"),
        common=F.expr(f"count_if(({left_filter}) AND holders > {tile_rows})"),
    )
    return table, metrics.left if metrics.common <= tile_rows else None


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: str,
    max_left_rows: int | None,
) -> DataFrame:
    """Run a many-to-many join of two inputs with fixed-width rows, filtered by ``condition``.

    ``max_left_rows`` is an upper bound on the left row count, if known. A small left side is
    broadcast, so the right side is not shuffled and the work is distributed regardless of key skew.
    Otherwise both sides are tiled.
    """
    if max_left_rows is not None and max_left_rows <= BROADCAST_ROWS.of(left):
        return right.join(F.broadcast(left), list(on)).filter(condition)
    return tile_skewed_join(left, right, on).join(F.expr(condition))


def skew_self_join(
    rows: DataFrame,
    on: Sequence[str],
    condition: str,
    left_filter: str = "true",
    max_left_rows: int | None = None,
) -> DataFrame:
    """Join the rows matching ``left_filter`` (``_a``) to all rows (``_b``), as in ``skew_join``.

    Only skewed keys are replicated across tiles. The rest use one shuffle that both sides read.
    """

    def build_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return suffix_columns(df.filter(left_filter), "a", *on), suffix_columns(
            df, "b", *on
        )

    if max_left_rows is not None and max_left_rows <= BROADCAST_ROWS.of(rows):
        return skew_join(*build_join_sides(rows), on, condition, max_left_rows)
    splits, tasks = _estimate_tile_splits(*build_join_sides(rows), on)
    non_skewed, skewed = (
        (rows, None) if splits is None else _separate_skewed_rows(rows, splits, on)
    )
    # A generator blocks predicate pushdown and column pruning, so both sides reuse one exchange.
    pushdown_barrier = F.inline(F.array(F.struct(*rows.drop(*on).columns)))
    partitioned = non_skewed.repartition(clamp_task_count(rows, tasks), *on).select(
        *on, pushdown_barrier
    )
    pairs = Tiles(*build_join_sides(partitioned), list(on)).join(F.expr(condition))
    if splits is None:
        return pairs
    return pairs.unionByName(
        _split_into_tiles(*build_join_sides(skewed), on, splits, tasks).join(
            F.expr(condition)
        )
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    count: str,
    largest: int,
    salt_by: str = "id",
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting the skewed keys.

    ``count`` names the table's column of row counts per key; ``largest`` is its upper bound.
    """
    max_task_rows = TASK_ROWS.of(rows)
    if largest <= max_task_rows:
        return rows.join(table, list(on), how)
    splits = _select_top_skewed_keys(
        table.select(
            F.xxhash64(*on).alias("key_hash"),
            F.ceil(F.col(count) / max_task_rows).alias("strips_a"),
            F.lit(1).alias("strips_b"),
        )
    )
    return _join_salted(rows, table, on, splits, salt_by, how)


def auto_salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    salt_by: str,
    bound: int | None = None,
    gauge: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join like ``salted_lookup``, estimating the unknown key counts from a sample.

    ``bound`` is an upper bound on the rows per key. Unless it is small, ``rows`` is read twice and
    should be cheap to compute. To sample another table with the same keys, pass it as ``gauge``.
    """
    splits = _estimate_key_splits(rows if gauge is None else gauge, key, bound)
    if splits is None:
        return rows.join(table, key, how)
    return _join_salted(rows, table, [key], splits, salt_by, how)


def aggregate_by_key(
    rows: DataFrame, key: str, *aggregates: Column, bound: int | None = None
) -> DataFrame:
    """Aggregate materialized rows by key when the ``aggregates`` are wider than the input rows.

    The rows of a small key rarely share a task, so map-side aggregation would only increase the
    shuffle size. They are shuffled unaggregated, and only skewed keys are pre-aggregated. ``bound``
    is an upper bound on the rows per key.
    """
    splits = _estimate_key_splits(rows, key, bound)
    non_skewed, skewed = (
        (rows, None) if splits is None else _separate_skewed_rows(rows, splits, [key])
    )
    aggregated = non_skewed.repartition(key).groupBy(key).agg(*aggregates)
    return (
        aggregated
        if splits is None
        else aggregated.union(skewed.groupBy(key).agg(*aggregates))
    )


def narrow_lookup(
    rows: DataFrame, table: DataFrame, key: str, *, salt_by: str, sizes: tuple[int, int]
) -> DataFrame:
    """Run a lookup join on two inputs with fixed-width rows; ``sizes`` bounds their row counts.

    If either side is small, broadcast it and only scan the other. Otherwise fall back to
    ``auto_salted_lookup``.
    """
    if min(sizes) > BROADCAST_ROWS.of(rows):
        return auto_salted_lookup(rows, table, key, salt_by=salt_by, bound=sizes[0])
    if sizes[0] < sizes[1]:
        return F.broadcast(rows).join(table, key)
    return rows.join(F.broadcast(table), key)


def with_both_sides(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame | None = None,
    bound: int | None = None,
) -> DataFrame:
    """Look up each pair's ``id_a`` and ``id_b`` in tables keyed by ``id``, salting skewed ids.

    ``bound`` is an upper bound on the pairs per id. If it is unknown or large, ``pairs`` is
    materialized first.
    """
    right = left if right is None else right
    if bound is None or bound > TASK_ROWS.of(pairs):
        pairs, metrics = materialize_with_metrics(pairs)
        bound = metrics.rows
    lookup_kwargs = {"bound": bound, "gauge": pairs}
    with_left = auto_salted_lookup(
        pairs, suffix_columns(left, "a"), "id_a", salt_by="id_b", **lookup_kwargs
    )
    return auto_salted_lookup(
        with_left, suffix_columns(right, "b"), "id_b", salt_by="id_a", **lookup_kwargs
    )


def left_join_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a narrow ``table`` with one row per key, broadcasting if small and salting if not."""
    if table.count() <= BROADCAST_ROWS.of(table):
        return rows.join(F.broadcast(table), key, "left")
    counts = KeyCounts.of(rows, key, least=1)
    enriched_counts = replace(counts, table=counts.table.join(table, key, "left"))
    return enriched_counts.attach(rows, how="left").drop("holders")


def join_one_to_many(
    rows: DataFrame,
    details: DataFrame,
    on: str,
    *,
    count: str,
    largest: int,
    salt_by: str,
    strip_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to all ``details`` with the same key, salting large keys into strips.

    ``count`` names a column on both sides with the number of detail rows per key; ``largest`` is
    its maximum.
    """
    rows_per_strip = strip_rows or TILE_ROWS.of(rows)
    if largest <= rows_per_strip:
        return rows.join(details.drop(count), on, how)
    num_strips = F.ceil(F.col(count) / rows_per_strip)
    replicated = rows.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), num_strips - 1))
    )
    salted = details.withColumn("strip", F.pmod(F.xxhash64(salt_by), num_strips)).drop(
        count
    )
    tasks = clamp_task_count(rows, largest / max(rows_per_strip, TILE_ROWS.default))
    return (
        replicated.repartition(tasks, on, "strip")
        .join(salted, [on, "strip"], how)
        .drop("strip")
    )


def _estimate_key_splits(
    rows: DataFrame, key: str, bound: int | None
) -> DataFrame | None:
    """Estimate splits for keys with too many rows for one task; None if sampling finds none."""
    max_task_rows = TASK_ROWS.of(rows)
    if bound is not None and bound <= max_task_rows:
        return None
    sample_weight = max(1.0, max_task_rows / SAMPLES_PER_STRIP)
    strip_counts, metrics = materialize_with_metrics(
        rows.select(F.xxhash64(key).alias("key_hash"))
        .sample(1 / sample_weight, seed=0)
        .groupBy("key_hash")
        .agg(
            F.ceil(F.count("*") * sample_weight / max_task_rows).alias("strips_a"),
            F.lit(1).alias("strips_b"),
        )
        .filter("strips_a > 1")
    )
    return _select_top_skewed_keys(strip_counts) if metrics.rows else None


def _estimate_tile_splits(
    left: DataFrame, right: DataFrame, on: Sequence[str], strip_rows: int | None = None
) -> tuple[DataFrame | None, float]:
    """Estimate splits for any keys with too many pairs for one tile, and the join's task count."""
    tile_rows = strip_rows or TILE_ROWS.of(left)
    sample_weight = max(1.0, tile_rows / SAMPLES_PER_STRIP)
    key = F.xxhash64(*on).alias("key_hash")
    margin = strip_rows or sample_weight
    strip_counts, metrics = materialize_with_metrics(
        left.select(key, F.lit(sample_weight).alias("a"), F.lit(0.0).alias("b"))
        .union(right.select(key, F.lit(0.0), F.lit(sample_weight)))
        .sample(1 / sample_weight, seed=0)
        .groupBy("key_hash")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .selectExpr(
            "*",
            f"ceil(a * least(b + {margin}, {tile_rows}) / {tile_rows**2}) AS strips_a",
            f"ceil(b * least(a + {margin}, {tile_rows}) / {tile_rows**2}) AS strips_b",
        ),
        sides=F.expr("sum(a + b)"),
        pairs=F.expr("sum(a * b)"),
        most=F.expr("max(greatest(strips_a, strips_b))"),
    )
    tasks = max(
        metrics.sides / ROWS_PER_TASK,
        metrics.pairs / max(PAIRS_PER_TASK, 4 * tile_rows**2),
    )
    return _select_top_skewed_keys(strip_counts) if metrics.most > 1 else None, tasks


def _split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    splits: DataFrame,
    tasks: float,
) -> Tiles:
    return _copartition(
        _salt_and_replicate(_add_strip_counts(left, splits, on), "a", "id_a"),
        _salt_and_replicate(_add_strip_counts(right, splits, on), "b", "id_b"),
        [*on, "strip_a", "strip_b"],
        tasks,
    )


def _separate_skewed_rows(
    rows: DataFrame, splits: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Return ``[non_skewed, skewed]`` rows, where a key is skewed if it appears in ``splits``."""
    hashed = rows.withColumn("key_hash", F.xxhash64(*on))
    broadcast_splits = F.broadcast(splits)
    return [
        hashed.join(broadcast_splits, "key_hash", how).drop("key_hash")
        for how in ("left_anti", "left_semi")
    ]


def _join_salted(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    splits: DataFrame,
    salt_by: str,
    how: str,
) -> DataFrame:
    salted = _salt_and_replicate(_add_strip_counts(rows, splits, on), "a", salt_by)
    replicated = _salt_and_replicate(_add_strip_counts(table, splits, on), "b", on[0])
    return salted.join(replicated, [*on, "strip_a", "strip_b"], how).drop(
        "strip_a", "strip_b"
    )


def _select_top_skewed_keys(strip_counts: DataFrame) -> DataFrame:
    """Materialize a small table of the most skewed keys that need more than one tile."""
    return materialize(
        strip_counts.selectExpr(
            "key_hash",
            "greatest(strips_a, 1) AS strips_a",
            "greatest(strips_b, 1) AS strips_b",
        )
        .filter("strips_a > 1 OR strips_b > 1")
        .orderBy(F.expr("double(strips_a) * strips_b").desc())
        .limit(MAX_SKEWED_KEYS)
        # Keys whose hashes collide share splits; two rows per hash would duplicate joined rows.
        .groupBy("key_hash")
        .agg(F.max("strips_a").alias("strips_a"), F.max("strips_b").alias("strips_b"))
    )


def _add_strip_counts(
    rows: DataFrame, splits: DataFrame, on: Sequence[str]
) -> DataFrame:
    hashed = rows.withColumn("key_hash", F.xxhash64(*on))
    joined = hashed.join(F.broadcast(splits), "key_hash", "left").drop("key_hash")
    return joined.fillna(1, ["strips_a", "strips_b"])


def _salt_and_replicate(rows: DataFrame, side: str, salt_by: str) -> DataFrame:
    """Hash each row into one strip of ``side`` and replicate it for each strip of the other side."""
    other_side = "b" if side == "a" else "a"
    return rows.selectExpr(
        "*",
        f"pmod(xxhash64(`{salt_by}`), strips_{side}) AS strip_{side}",
        f"explode(sequence(0L, strips_{other_side} - 1L)) AS strip_{other_side}",
    ).drop("strips_a", "strips_b")


def _copartition(
    left: DataFrame, right: DataFrame, keys: list[str], tasks: float
) -> Tiles:
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    num_partitions = clamp_task_count(left, tasks)
    return Tiles(
        left.repartition(num_partitions, *keys),
        right.repartition(num_partitions, *keys),
        keys,
    )
