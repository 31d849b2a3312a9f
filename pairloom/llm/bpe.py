"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each word is merged using a priority queue of merge ranks over a doubly linked list of symbols,
in O(n log n) time for any word length. Rows are encoded within their partition, so encoding needs
no shuffle, and each worker keeps a bounded cache of token ids for short words.

Normalization and pre-tokenization follow the file's configuration and are delegated to the
``tokenizers`` package, because they depend on its Unicode tables, which differ from Python's.
"""

import heapq
import itertools
import json
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairloom.functions.columns import get_column_type
from pairloom.llm.batches import (
    WHITE_SPACE,
    limit_batch_bytes,
    lengths_to_offsets,
    split_words,
)
from pairloom.llm.columns import select_id_and_text
from pairloom.sources.folders import Folder

# The split pattern and normalizers of vocabularies that drop whitespace. None of them operates
# across whitespace, so each whitespace-delimited segment can be encoded independently.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACELESS_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
# Bytes that byte-level vocabularies map to themselves; the rest map to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")

# Size limits for a worker's cache of words and token ids, and for each batch of text to encode.
CACHE_BYTES = 48 << 20
TEXT_BATCH_BYTES = 2 << 20


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged: list[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    ``ranks[left][right]`` is the rank of a pair and ``merged[rank]`` is the resulting symbol. The
    heap uses lazy deletion: entries invalidated by an adjacent merge are skipped when popped,
    because their rank no longer matches the pair at their position.
    """
    count, symbols = len(symbols), symbols.copy()
    prev_pos = list(range(-1, count))
    next_pos = list(range(1, count + 1))
    pair_ranks = [
        *(ranks[left].get(right) for left, right in itertools.pairwise(symbols)),
        None,
    ]
    heap = sorted(
        [rank * count + pos for pos, rank in enumerate(pair_ranks) if rank is not None]
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), count)
        if pair_ranks[pos] != rank:
            continue
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[pos] = next_pos[removed]
        prev_pos[right] = pos
        symbol = symbols[pos] = merged[rank]
        symbols[removed] = pair_ranks[removed] = pair_ranks[pos] = None
        if right < count:
            rank = pair_ranks[pos] = ranks[symbol].get(symbols[right])
            if rank is not None:
                heapq.heappush(heap, rank * count + pos)
        if left >= 0:
            rank = pair_ranks[left] = ranks[symbols[left]].get(symbol)
            if rank is not None:
                heapq.heappush(heap, rank * count + left)
    return [symbol for symbol in symbols if symbol is not None]


class BytePairCodec:
    """Byte-level BPE encoder and decoder whose vocabulary is broadcast to the executors.

    Token ids match the output of the ``tokenizers`` library without added special tokens, padding
    or truncation. A special token that appears literally in the text is encoded as its own id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = spark.sparkContext.broadcast(
            _parse_tokenizer_spec(json.loads(Folder(spark, path).read_text()))
        )

    def encode(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        round_trip: bool = False,
    ) -> DataFrame:
        """Return each row's id and the ``token_ids`` of its text (empty for null or empty text).

        ``round_trip`` also decodes the tokens into a ``decoded`` column in the same pass. Rows with
        null or duplicate ids are encoded like any other.
        """
        tables = self._tables
        texts = select_id_and_text(docs, id_column, text_column)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Cache the encoder in the broadcast value, which outlives the task in a reused worker.
            encoder = tables.value.setdefault("encoder", _Encoder(tables.value))
            for batch in limit_batch_bytes(batches, TEXT_BATCH_BYTES):
                columns = {"id": batch["id"], "token_ids": encoder.texts(batch["text"])}
                if round_trip:
                    columns["decoded"] = _decode_tokens(
                        columns["token_ids"], tables.value
                    )
                yield pa.record_batch(columns)

        schema = f"id {get_column_type(texts, 'id')}, token_ids array<int>"
        if round_trip:
            schema += ", decoded string"
        return texts.mapInArrow(encode_batches, schema).withColumnRenamed(
            "id", id_column
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids by concatenating their vocabulary strings, skipping null and unknown ids.

        If the file specifies no decoder, the raw token strings are joined with spaces.
        """
        tables = self._tables
        return F.arrow_udf(lambda rows: _decode_tokens(rows, tables.value), "string")(
            token_ids
        )


class _EncodingCache:
    """Memoizes a function from strings to token id lists, up to the cache size limit."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self.compute = compute
        self.keys = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, strings: pa.DictionaryArray, counts: Sequence[int]) -> pa.Array:
        """Return the token ids of ``strings``, joined into rows of ``counts`` strings each."""
        distinct = strings.dictionary.cast(pa.string())
        indices = pc.index_in(self.keys, distinct)
        rows = np.full(len(distinct), -1)
        rows[indices.drop_null().to_numpy()] = pc.indices_nonzero(
            indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(rows < 0)
        rows[misses] = len(self.keys) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self.ids, self.compute(distinct.take(misses).to_pylist())]
        )
        if self.keys.nbytes + ids.nbytes <= CACHE_BYTES:
            self.keys, self.ids = (
                pa.concat_arrays([self.keys, distinct.take(misses)]),
                ids,
            )
        encoded = ids.take(rows).take(strings.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(lengths_to_offsets(counts)), encoded.values
        )


class _Encoder:
    """Splits texts into segments, then into words and special tokens, and applies BPE merges."""

    def __init__(self, tables: dict):
        self.tables = tables
        tokenizer = Tokenizer.from_str(tables["steps"])
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        special_pattern = "|".join(
            map(re.escape, sorted(tables["special"], key=len, reverse=True))
        )
        self.split_special = re.compile(f"({special_pattern or '(?!)'})").split
        self.known_runs, self.known_words = _EncodingCache(self._runs), _EncodingCache(
            self._words
        )

    def texts(self, texts: pa.Array) -> pa.Array:
        if self.tables["spaceless"]:
            return self.known_runs(*split_words(texts, WHITE_SPACE))
        return self._runs(texts.to_pylist())

    def _runs(self, segments: list[str]) -> pa.Array:
        words, offsets = [], [0]
        for text in segments:
            for is_special, part in zip(
                itertools.cycle([False, True]), self.split_special(text)
            ):
                if is_special:
                    # Words never contain spaces, so a leading space marks a special token.
                    words.append(" " + part)
                else:
                    words += [
                        word for word, _ in self.split_words(self.normalize(part))
                    ]
            offsets.append(len(words))
        return self.known_words(
            pa.array(words, pa.string()).dictionary_encode(), np.diff(offsets)
        )

    def _words(self, words: list[str]) -> pa.Array:
        names = ("special", "inner", "final", "ranks", "made")
        special, inner, final, ranks, merged = (self.tables[name] for name in names)

        def encode_word(word: str) -> list[int]:
            if word[0] == " ":
                return [special[word[1:]]]
            return merge_symbols(
                [*map(inner.get, word[:-1]), final[word[-1]]], ranks, merged
            )

        return pa.array(map(encode_word, words), pa.list_(pa.int32()))


def _decode_tokens(rows: pa.Array, tables: dict) -> pa.Array:
    ids = rows.flatten().fill_null(-1).to_numpy()
    valid = (ids >= 0) & (ids < len(tables["strings"]))
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(~valid), offsets)
    tokens = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tables["strings"].take(ids[valid])
    )
    joined = pc.binary_join(tokens, tables["glue"]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _parse_tokenizer_spec(spec: dict) -> dict:
    """Parse a tokenizer spec into plain lookup tables and settings for encoding and decoding."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pre_tokenizers = _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
    decoders = [
        step["type"] for step in _get_pipeline_steps(spec["decoder"], "decoders")
    ]
    if (
        model["type"] != "BPE"
        or [step["type"] for step in pre_tokenizers[-1:]] != ["ByteLevel"]
        or decoders not in ([], ["ByteLevel"])
        or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
        or any(
            token[flag] for token in added_tokens for flag in UNSUPPORTED_TOKEN_FLAGS
        )
    ):
        raise ValueError(
            "a vocabulary other than plain byte-level BPE is not supported"
        )

    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    alphabet = {chr(byte): bytes([byte]) for byte in PRINTABLE_BYTES}
    alphabet |= {
        chr(code): bytes([byte]) for code, byte in enumerate(non_printable, 256)
    }
    byte_decoder = alphabet if decoders else {}
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    special = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: b"".join(byte_decoder.get(char) or char.encode() for char in token)
        for token, token_id in (vocab | special).items()
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    ranks = [{} for _ in id_to_bytes]
    for rank, (left, right) in enumerate(pairs):
        ranks[vocab[left]][vocab[right]] = rank
    split_config = {
        "pattern": {"Regex": SPACELESS_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    empty_vocab_spec = {
        "model": model | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    normalizers = _get_pipeline_steps(spec["normalizer"], "normalizers")
    return {
        "steps": json.dumps(spec | empty_vocab_spec),
        "spaceless": split_config.items() <= pre_tokenizers[0].items()
        and all(step in SPACELESS_NORMALIZERS for step in normalizers),
        "special": special,
        "inner": {char: vocab[char] for char in alphabet},
        "final": {char: vocab[char + suffix] for char in alphabet},
        "ranks": ranks,
        "made": [vocab[left + right] for left, right in pairs],
        "strings": pa.array(
            [id_to_bytes[i] for i in range(len(id_to_bytes))], pa.binary()
        ),
        "glue": b"" if decoders else b" ",
    }


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
