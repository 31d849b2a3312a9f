"""Row numbering and running totals that never sort a whole table or a large group in one task.

Rows are range-partitioned into *slices* at sampled boundaries. A window runs within each slice, and
a small table of per-slice totals provides the offsets for later slices. The boundaries are literals
in the query plan, so a retried task assigns every row to the same slice.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pairloom.functions.columns import unique_column_name, require_columns_absent
from pairloom.plans.limits import TASK_ROWS, get_parallelism, clamp_task_count
from pairloom.plans.scratch import materialize

MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20


def add_cumulative_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the cumulative sum of an integer ``weight``; return the DataFrame and the grand total.

    The ``order_by`` columns must uniquely identify a row. A weight of 1 gives 1-based row numbers.
    """
    require_columns_absent(df, output_col)
    slice_col = unique_column_name(df, "slice")
    sliced = _assign_slices(df, order_by, slice_col)
    totals = dict(sliced.groupBy(slice_col).agg(F.sum(weight)).collect())
    slice_totals = [totals.get(index, 0) for index in range(max(totals, default=0) + 1)]
    offsets = list(itertools.accumulate(slice_totals, initial=0))
    offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{slice_col}]"
    )
    window = (
        Window.partitionBy(slice_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use one task per slice. Spark would otherwise coalesce narrow rows into a few partitions,
    # and the next step often multiplies the row count.
    partitioned = sliced.repartitionById(
        clamp_task_count(df, len(slice_totals)), slice_col
    )
    return (
        partitioned.withColumn(output_col, offset + F.sum(weight).over(window)).drop(
            slice_col
        ),
        offsets[-1],
    )


def add_running_aggregates(
    df: DataFrame,
    by: str | Sequence[str],
    order_by: Sequence[str],
    *,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    largest: int,
) -> DataFrame:
    """Add running sums and maxima, including the current row, within each ``by`` group.

    ``largest`` is an upper bound on group size. Groups are sliced only if it exceeds ``TASK_ROWS``.
    """
    by = [by] if isinstance(by, str) else by
    agg_specs = [
        (name, F.sum, value, _add_offset) for name, value in (sums or {}).items()
    ]
    agg_specs += [
        (name, F.max, value, F.greatest) for name, value in (maxima or {}).items()
    ]

    def build_window_columns(*keys: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: agg_fn(value).over(window) for name, agg_fn, value, _ in agg_specs
        }

    if largest <= TASK_ROWS.of(df):
        return df.withColumns(build_window_columns(*by))

    slice_col = unique_column_name(df, "slice")
    prior_col = unique_column_name(df, "carried")
    sliced = _assign_slices(materialize(df), [*by, *order_by], slice_col)
    preceding = (
        Window.partitionBy(*by)
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = [
        agg_fn(name).over(preceding).alias(name) for name, agg_fn, _, _ in agg_specs
    ]
    # Only a slice's first group can start in an earlier slice, so this has at most MAX_SLICES rows.
    prior_totals = (
        sliced.groupBy(*by, slice_col)
        .agg(*[agg_fn(value).alias(name) for name, agg_fn, value, _ in agg_specs])
        .select(
            *by,
            slice_col,
            F.when(F.count("*").over(preceding) > 0, F.struct(*totals)).alias(
                prior_col
            ),
        )
        .filter(F.isnotnull(prior_col))
    )
    return (
        sliced.withColumns(build_window_columns(*by, slice_col))
        .join(F.broadcast(prior_totals), [*by, slice_col], "left")
        .withColumns(
            {
                name: merge(name, f"{prior_col}.{name}")
                for name, _, _, merge in agg_specs
            }
        )
        .drop(slice_col, prior_col)
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit before the shuffle, so even a very large group shuffles at most ``n``
    rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _add_offset(own: str, carried: str) -> Column:
    return F.col(own) + F.coalesce(carried, F.lit(0))


def _assign_slices(df: DataFrame, order_by: Sequence[str], slice_col: str) -> DataFrame:
    """Add ``slice_col``, a slice index that is non-decreasing when sorted by ``order_by``."""
    num_rows = df.count()
    num_slices = min(
        max(get_parallelism(df), math.ceil(num_rows / TASK_ROWS.of(df))), MAX_SLICES
    )
    keys = df.select(F.struct(*order_by).alias("key"))
    sample = keys.sample(
        min(1.0, SAMPLES_PER_SLICE * num_slices / max(num_rows, 1)), seed=0
    )
    is_boundary = f"(key, i) -> i % {SAMPLES_PER_SLICE} = 0"
    bounds_expr = f"filter(sort_array(collect_list(key)), {is_boundary})"
    bounds = sample.selectExpr(
        f"transform({bounds_expr}, key -> to_json(key))"
    ).first()[0]
    # Binary search with one projection per level, because Spark has no codegen for lambdas.
    sliced = df.withColumn(slice_col, F.lit(0))
    level_type = ArrayType(keys.schema["key"].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        level = ",".join(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        is_above = F.struct(*order_by) >= F.get(
            F.from_json(F.lit(f"[{level}]"), level_type), slice_col
        )
        sliced = sliced.withColumn(
            slice_col, 2 * F.col(slice_col) + F.when(is_above, 1).otherwise(0)
        )
    return sliced
