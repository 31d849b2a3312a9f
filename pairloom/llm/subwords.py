"""Task-local feature hashing of word and character n-grams for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairloom.llm.batches import (
    WHITE_SPACE,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix_hash64,
    split_words,
)

# Two buckets are reserved: one for the end-of-text marker and one for word trigrams repeated within
# a text. Averaging only the other n-grams cannot distinguish a text from ten copies of it.
END_BUCKET = 0
REPEAT_BUCKET = 1
RESERVED_BUCKETS = 2
# Bits that encode a text's index in the batch when detecting repeated trigrams.
TEXT_BITS = 20


@dataclass(frozen=True)
class Subwords:
    """Hashed n-grams for a batch of texts. Subword n-grams are stored once per distinct word."""

    texts: int
    token_text: np.ndarray
    token_word: np.ndarray
    gram_word: np.ndarray
    gram_bucket: np.ndarray
    phrase_text: np.ndarray
    phrase_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int, ngram_lengths: range) -> "Subwords":
        """Extract n-grams, keeping case and punctuation and wrapping words in ``<`` and ``>``."""

        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            scaled = (hashes >> np.uint64(32)) * np.uint64(
                num_buckets - RESERVED_BUCKETS
            )
            return (scaled >> np.uint64(32)).astype(np.int32) + RESERVED_BUCKETS

        tokens, counts = split_words(texts, WHITE_SPACE)
        word_hashes, gram_word, gram_hashes = _hash_words(
            tokens.dictionary, ngram_lengths
        )
        token_text = parent_indices(counts)
        token_word = tokens.indices.to_numpy()
        unigrams = word_hashes[token_word]
        bigrams = mix_hash64(mix_hash64(unigrams[:-1]) + unigrams[1:])
        same_text = token_text[:-1] == token_text[1:]
        trigrams = mix_hash64(bigrams[:-1] + unigrams[2:]) >> np.uint64(TEXT_BITS)
        trigrams |= token_text[2:].astype(np.uint64) << np.uint64(64 - TEXT_BITS)
        trigrams = np.sort(trigrams[token_text[:-2] == token_text[2:]])
        repeats = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> np.uint64(
            64 - TEXT_BITS
        )
        marker_buckets = np.repeat(
            [REPEAT_BUCKET, END_BUCKET], [len(repeats), len(texts)]
        )
        return cls(
            len(texts),
            token_text,
            token_word,
            gram_word,
            to_buckets(gram_hashes),
            np.concatenate(
                [token_text[1:][same_text], repeats.astype(np.int64), range(len(texts))]
            ),
            np.concatenate([to_buckets(bigrams[same_text]), marker_buckets]),
        )

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean n-gram vector, given ``vectors`` with one row per bucket."""

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(self.gram_word, values[self.gram_bucket])
            subword_sums = np.bincount(
                self.token_text, word_sums[self.token_word], self.texts
            )
            return subword_sums + np.bincount(
                self.phrase_text, values[self.phrase_bucket], self.texts
            )

        sums = np.column_stack(
            [sum_per_text(column.astype(np.float64)) for column in vectors.T]
        )
        return sums / sum_per_text(np.ones(len(vectors)))[:, None]

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of n-grams as distinct buckets and their relative frequencies."""
        buckets_by_word = self.gram_bucket[np.argsort(self.gram_word, kind="stable")]
        sizes = np.bincount(self.gram_word)
        starts = lengths_to_offsets(sizes)[self.token_word]
        sizes = sizes[self.token_word]
        subword_keys = (
            np.repeat(self.token_text << 32, sizes)
            | buckets_by_word[concat_ranges(starts, sizes)]
        )
        keys = np.sort(
            np.concatenate([subword_keys, self.phrase_text << 32 | self.phrase_bucket])
        )
        key_starts = run_starts(keys)
        text_boundaries = run_starts(keys[key_starts] >> 32)[1:]
        counts = np.split(
            np.diff(key_starts, append=len(keys)).astype(np.float32), text_boundaries
        )
        buckets = np.split(keys[key_starts].astype(np.int32), text_boundaries)
        return [
            (bucket_ids, count / count.sum())
            for bucket_ids, count in zip(buckets, counts)
        ]


def _hash_words(words: pa.Array, ngram_lengths: range) -> tuple[np.ndarray, ...]:
    """Return word hashes, n-gram word indices and n-gram hashes. Whole words count as n-grams."""
    wrapped = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    lengths = pc.utf8_length(wrapped).to_numpy()
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(wrapped)], wrapped), ""
    )[0].as_py()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_ids = parent_indices(lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
    char_hashes = mix_hash64(mix_hash64(code_points | positions << np.uint64(32)))
    word_hashes = np.add.reduceat(char_hashes, lengths_to_offsets(lengths)[:-1])
    gram_words = [np.arange(len(words))]
    gram_hashes = [word_hashes]
    rolling_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, ngram_lengths.stop):
        rolling_hashes = mix_hash64(rolling_hashes[:-1] + code_points[length - 1 :])
        if length in ngram_lengths:
            same_word = word_ids[length - 1 :] == word_ids[: len(rolling_hashes)]
            gram_words.append(word_ids[length - 1 :][same_word])
            gram_hashes.append(rolling_hashes[same_word])
    return word_hashes, np.concatenate(gram_words), np.concatenate(gram_hashes)
