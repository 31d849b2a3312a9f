"""NumPy views of the Arrow batches that a task receives."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# The odd integer nearest to 2**64 divided by the golden ratio, as used in multiplicative hashing.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    product = values.astype(np.uint64, copy=False) * GOLDEN_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes of ``text`` each; a single text may exceed the limit.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a contiguous byte buffer and value lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII ``separators``; return the flattened words and the count per text."""
    data, offsets = get_string_buffers(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    mid_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=mid_word[1:-1])
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word > mid_word[:-1])
    ends = np.flatnonzero(in_word > mid_word[1:])
    words = binary_array(data[in_word], ends - starts + 1).view(pa.large_string())
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))
