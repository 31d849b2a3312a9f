"""Rank the tokens within each row's set, using a small frequency table sent to every task."""

import itertools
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
from pairloom.functions.kernels import combine_chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANKED_SCHEMA = (
    f"array<struct<token_hash bigint, holders bigint, rest int, {BITMAP_SCHEMA}>>"
)
# Number of tokens ranked at once, which bounds memory use for batches of large sets.
TOKENS_PER_CHUNK = 100_000


def ranked_tokens(
    tokens: Column | str, min_rank: Column, token_counts: pa.Table
) -> Column:
    """Return a set's tokens by descending frequency, starting at rank ``min_rank``.

    Each element holds ``token_hash``, ``holders`` (document frequency, or null if not in
    ``token_counts``), ``rest`` (1-based rank) and the bitmap of all tokens up to that rank.
    Ties are broken by ascending hash.
    """
    token_counts = token_counts.sort_by("token_hash")
    known_hashes = token_counts["token_hash"].to_numpy()
    frequencies = token_counts["holders"].to_numpy()

    @F.arrow_udf(RANKED_SCHEMA)
    def rank(sets: pa.Array, least: pa.Array) -> pa.Array:
        sets, least = (
            combine_chunks(sets),
            combine_chunks(least).fill_null(0).to_numpy(),
        )
        chunk_ids = np.cumsum(_sizes(sets)) // TOKENS_PER_CHUNK
        spans = itertools.pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(sets)]
        )
        return pa.concat_arrays(
            [
                _rank_token_batch(sets[a:b], least[a:b], known_hashes, frequencies)
                for a, b in spans
            ]
        )

    return rank(F.transform(tokens, lambda token: F.xxhash64(token)), min_rank)


def _rank_token_batch(
    sets: pa.Array, least: np.ndarray, known_hashes: np.ndarray, counts: np.ndarray
) -> pa.Array:
    sizes = _sizes(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    unique_hashes, token_ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    frequencies = np.zeros(len(unique_hashes), dtype=np.int64)
    if len(known_hashes):
        positions = np.searchsorted(known_hashes, unique_hashes).clip(
            max=len(known_hashes) - 1
        )
        frequencies = np.where(
            known_hashes[positions] == unique_hashes, counts[positions], 0
        )
    order = np.argsort(-frequencies, kind="stable")
    sort_offset = set_ids * len(unique_hashes)
    token_ids = order[np.sort(sort_offset + np.argsort(order)[token_ids]) - sort_offset]

    set_starts = (np.cumsum(sizes) - sizes)[set_ids]
    ranks = np.arange(1, len(token_ids) + 1) - set_starts
    selected = np.flatnonzero(ranks >= least[set_ids])
    # Only a bit's first occurrence in a set flips it, so a running XOR gives the set's running OR.
    bits = unique_hashes[token_ids] % BITMAP_BITS
    first_indices = np.unique(set_ids * BITMAP_BITS + bits, return_index=True)[1]
    flips = np.zeros((len(BITMAP_COLUMNS), len(token_ids) + 1), dtype=np.int64)
    flips[bits[first_indices] // WORD_BITS, first_indices + 1] = 1 << (
        bits[first_indices] % WORD_BITS
    )
    running_xor = np.bitwise_xor.accumulate(flips, axis=1)
    words = running_xor[:, selected + 1] ^ running_xor[:, set_starts[selected]]

    selected_freqs = frequencies[token_ids[selected]]
    columns = (
        unique_hashes[token_ids[selected]],
        pa.array(selected_freqs, mask=selected_freqs == 0),
        ranks[selected].astype(np.int32),
    )
    names = ["token_hash", "holders", "rest", *BITMAP_COLUMNS]
    offsets = np.searchsorted(set_ids[selected], np.arange(len(sets) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([*columns, *words], names)
    )


def _sizes(sets: pa.Array) -> np.ndarray:
    return sets.value_lengths().fill_null(0).to_numpy()
