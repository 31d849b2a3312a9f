"""Variable-width bitmaps for sets large enough to saturate a fixed-width bitmap.

A bitmap has two to four bits per token. Widths are powers of two, so a wider bitmap can be
OR-folded to match a narrower one. A bit set on only one side then implies a token the other lacks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def wide_bitmap(tokens: Column | str) -> Column:
    """Build the bitmap of a token set as a binary column."""

    @F.arrow_udf("binary")
    def build_bitmaps(sets: pa.Array) -> pa.Array:
        def pack_bitmap(hashes: np.ndarray) -> bytes:
            bits = np.zeros(max(8, 2 << len(hashes).bit_length()), dtype=bool)
            bits[hashes % len(bits)] = True
            return np.packbits(bits).tobytes()

        return pa.array(
            [pack_bitmap(row.values.to_numpy()) for row in sets], pa.binary()
        )

    return build_bitmaps(F.transform(tokens, lambda token: F.hash(token)))


def overlap_upper_bound(bitmap: str, size: str) -> Column:
    """Compute an upper bound on the overlap of sides ``a`` and ``b``; null if a bitmap is null."""

    @F.arrow_udf("bigint")
    def compute_bounds(
        a: pa.Array, b: pa.Array, sizes_a: pa.Array, sizes_b: pa.Array
    ) -> pa.Array:
        def fold_bitmap(bits: bytes, width: int) -> int:
            folded = 0
            for start in range(0, len(bits), width):
                folded |= int.from_bytes(bits[start : start + width], "little")
            return folded

        def bound(
            left: bytes | None, right: bytes | None, size_a: int, size_b: int
        ) -> int | None:
            if left is None or right is None:
                return None
            x = fold_bitmap(left, len(right))
            y = fold_bitmap(right, len(left))
            return min(size_a - (x & ~y).bit_count(), size_b - (y & ~x).bit_count())

        columns = (column.to_pylist() for column in (a, b, sizes_a, sizes_b))
        return pa.array(list(map(bound, *columns)), pa.int64())

    return compute_bounds(f"{bitmap}_a", f"{bitmap}_b", f"{size}_a", f"{size}_b")
