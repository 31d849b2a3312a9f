"""Locality-sensitive hashing (LSH): keys that are likely to collide only for similar rows."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairloom.functions.bitmaps import (
    BITMAP_COLUMNS,
    BITMAP_BITS,
    BITMAP_SCHEMA,
    WORD_BITS,
)
from pairloom.functions.kernels import to_list_array, to_unit_matrix, combine_chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH_SCHEMA = f"keys array<bigint>, {BITMAP_SCHEMA}"


def required_hash_tables(hash_match_prob: float, width: int, miss_rate: float) -> int:
    """Return the number of tables needed to keep the false negative rate at most ``miss_rate``,
    given keys of ``width`` hashes that each match with probability ``hash_match_prob``.
    """
    p_collision = hash_match_prob**width
    return (
        1
        if p_collision >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
    )


def min_hash_keys(
    tokens: Column | str, tables: int, width: int, seed: int, cutoff: int
) -> Column:
    """Return a struct of a non-empty set's LSH ``keys`` (``width`` MinHashes each) and its bitmap.

    Both are shuffled once per table, so they are designed to compress well: a key is its table
    index plus 32 random bits, and a set of at most ``cutoff`` tokens uses a single-word bitmap.
    """
    factors = np.random.default_rng(seed).integers(
        2**63, size=(tables, width), dtype=np.uint64
    )
    factors = factors * 2 + 1

    @F.arrow_udf(SKETCH_SCHEMA)
    def build_sketches(sets: pa.Array) -> pa.Array:
        sets = combine_chunks(sets)
        hashes = sets.flatten().to_numpy().view(np.uint64)
        sizes = sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((len(sets), tables), dtype=np.uint64)
        for (table, _), factor in np.ndenumerate(factors):
            keys[:, table] += np.minimum.reduceat(hashes * factor, starts)
        bits = np.zeros((len(sets), BITMAP_BITS), dtype=bool)
        num_bits = np.where(sizes <= cutoff, WORD_BITS, BITMAP_BITS).astype(np.uint64)
        bits[
            np.repeat(np.arange(len(sets)), sizes), hashes % np.repeat(num_bits, sizes)
        ] = True
        return _pack_sketch(
            keys.astype(np.uint32) + (np.arange(tables, dtype=np.int64) << 32), bits
        )

    return build_sketches(F.transform(tokens, lambda token: F.xxhash64(token)))


def hyperplane_keys(vector: Column | str, tables: int, width: int, seed: int) -> Column:
    """Return a struct of a vector's LSH ``keys`` (``width`` random-hyperplane sign bits each) and
    a bitmap of sign bits from additional hyperplanes."""

    @F.arrow_udf(SKETCH_SCHEMA)
    def build_sketches(vectors: pa.Array) -> pa.Array:
        matrix = to_unit_matrix(vectors)
        shape = (matrix.shape[1], BITMAP_BITS + tables * width)
        signs = matrix @ np.random.default_rng(seed).standard_normal(shape) > 0
        codes = signs[:, BITMAP_BITS:].reshape(-1, tables, width) @ (
            1 << np.arange(width)
        )
        return _pack_sketch(
            codes + (np.arange(tables) << width), signs[:, :BITMAP_BITS]
        )

    return build_sketches(vector)


def quantize_direction(vector: Column | str) -> Column:
    """Quantize a vector's direction to one byte per element."""

    @F.arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        matrix = to_unit_matrix(vectors)
        codes = np.rint(
            127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
        ).astype(np.int8)
        return pa.array([code.tobytes() for code in codes], pa.binary())

    return quantize(vector)


def cosine_upper_bound(a: Column | str, b: Column | str) -> Column:
    """Compute an upper bound on cosine similarity from two ``quantize_direction`` outputs."""

    @F.arrow_udf("double")
    def compute_bounds(left: pa.Array, right: pa.Array) -> pa.Array:
        (unit_a, error_a), (unit_b, error_b) = _dequantize(left), _dequantize(right)
        angle = np.arccos(np.einsum("ij,ij->i", unit_a, unit_b).clip(-1, 1))
        return pa.array(np.cos(np.maximum(angle - error_a - error_b, 0)))

    return compute_bounds(a, b)


def _dequantize(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded unit vectors and the maximum angular quantization error of each."""
    packed = b"".join(codes.to_numpy(zero_copy_only=False))
    matrix = np.frombuffer(packed, np.int8).reshape(len(codes), -1).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    error = math.sqrt(matrix.shape[1]) / 2 / norms
    return matrix / norms[:, None], np.where(
        error < 1, np.arcsin(error.clip(max=1)), np.pi
    )


def _pack_sketch(keys: np.ndarray, bits: np.ndarray) -> pa.StructArray:
    words = np.packbits(bits, axis=1).view(np.int64).T
    return pa.StructArray.from_arrays(
        [to_list_array(keys), *map(pa.array, words)], ["keys", *BITMAP_COLUMNS]
    )
