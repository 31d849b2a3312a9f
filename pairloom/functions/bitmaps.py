"""256-bit feature bitmaps, stored in four ``long`` columns, for cheaply pruning candidate pairs.

Each feature sets one bit. A bit set on only one side implies a feature that the other side lacks,
so bitmap bounds cause no false negatives. They cost a few instructions in the join's generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")
WORD_BITS = 64
BITMAP_BITS = WORD_BITS * len(BITMAP_COLUMNS)
BITMAP_SCHEMA = ", ".join(f"{word} bigint" for word in BITMAP_COLUMNS)


def bitmap_aggregates(hash_expr: str) -> dict[str, Column]:
    """Return aggregate expressions that build the bitmap columns from one feature hash per row."""
    return {
        word: F.expr(f"bit_or({_feature_bit_sql(hash_expr, index)})")
        for index, word in enumerate(BITMAP_COLUMNS)
    }


def bitmap_from_hashes(hashes_expr: str) -> dict[str, Column]:
    """Build the bitmap columns from a row's array of feature hashes."""
    return {
        word: F.expr(
            f"aggregate({hashes_expr}, 0L, (bits, one) -> bits | {_feature_bit_sql('one', index)})"
        )
        for index, word in enumerate(BITMAP_COLUMNS)
    }


def bitmask_from_positions(positions: Column) -> Column:
    """Return a ``long`` bitmask with a bit set at each of the ``positions``, modulo 64."""
    one = F.lit(1).cast("long")
    bits = F.transform(
        positions, lambda pos: F.call_function("shiftleft", one, pos.cast("int"))
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))


def hamming_distance_sql() -> str:
    """Return SQL for the Hamming distance between the bitmaps of sides ``a`` and ``b``."""
    return _bit_count_sql("{0}_a ^ {0}_b")


def overlap_bound_sql(count_col: str) -> str:
    """Return SQL for an upper bound on shared features, given ``count_col`` features per bitmap."""
    only_a = _bit_count_sql("{0}_a & ~{0}_b")
    only_b = _bit_count_sql("{0}_b & ~{0}_a")
    return f"least({count_col}_a - {only_a}, {count_col}_b - {only_b})"


def folded_overlap_bound_sql(count_col: str) -> str:
    """Like ``overlap_bound_sql``, but either bitmap may have been OR-folded into a single word."""
    a, b = (
        "(" + " | ".join(f"{word}_{side}" for word in BITMAP_COLUMNS) + ")"
        for side in "ab"
    )
    return f"least({count_col}_a - bit_count({a} & ~{b}), {count_col}_b - bit_count({b} & ~{a}))"


def _feature_bit_sql(hash_expr: str, word_index: int) -> str:
    """Return SQL for the bit that a feature hash sets in the given bitmap word, or 0 if none."""
    return f"if((shiftright({hash_expr}, 6) & 3) = {word_index}, shiftleft(1L, int({hash_expr} & 63)), 0L)"


def _bit_count_sql(template: str) -> str:
    return (
        "("
        + " + ".join(f"bit_count({template.format(word)})" for word in BITMAP_COLUMNS)
        + ")"
    )
