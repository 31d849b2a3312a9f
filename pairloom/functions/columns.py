"""Helpers for column expressions, names and types."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Force ``expr`` to be evaluated only once per row.

    Spark inlines a plain alias into every filter that references it, and from there into lambdas.
    Generator output is never inlined. Use this at the top level of a ``select``.
    """
    return F.explode(F.array(expr))


def uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so task retries are deterministic."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**53)) / 2.0**53


def suffix_columns(df: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    """Suffix every column except ``shared_cols`` with its side of a pair, ``_a`` or ``_b``."""
    return df.toDF(
        *[name if name in shared_cols else f"{name}_{suffix}" for name in df.columns]
    )


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as written in a DDL schema string."""
    return df.schema[name].dataType.simpleString()


def require_columns_absent(df: DataFrame, *reserved_names: str) -> None:
    """Raise ``ValueError`` if a column of ``df`` collides with a name reserved for the output."""
    collisions = [name for name in df.columns if name.lower() in reserved_names]
    if collisions:
        raise ValueError(
            f"the result has its own {', '.join(collisions)}; rename that column first"
        )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := base_name + "_" * n) not in existing
    )


def to_wide_decimal(count: Column | str) -> Column:
    """Cast an integer to ``decimal(38, 0)``, which stays exact well beyond 64 bits."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")


def checked_long(count: Column, label: str) -> Column:
    """Cast a ``to_wide_decimal`` count to ``long``, failing with a descriptive error on overflow."""
    message = F.concat_ws(" ", F.lit(f"{label} overflows 64 bits:"), count)
    return F.when(
        count >= to_wide_decimal(F.lit(str(2**63))), F.raise_error(message)
    ).otherwise(count.cast("long"))
