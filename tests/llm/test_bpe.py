"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairloom.llm import queries
from pairloom.llm.bpe import BytePairCodec, merge_symbols
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    sha256_hex,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_round_trip(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (
            doc_id,
            encoding.ids,
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def test_merges_lowest_rank_first_then_leftmost():
    ranks = [{}, {2: 0, 1: 1}, {}, {}, {3: 2}, {}]
    merged_ids = [3, 4, 5]
    assert merge_symbols([1, 1, 1], ranks, merged_ids) == [4, 1]
    assert merge_symbols([1, 1, 2], ranks, merged_ids) == [1, 3]
    assert merge_symbols([1, 1, 1, 2], ranks, merged_ids) == [5]
    assert merge_symbols([], ranks, merged_ids) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip_matches_reference_on_edge_cases(spark, name):
    codec = BytePairCodec(spark, get_tokenizer_path(name))
    rows = [*make_edge_case_rows(), (1, "ab" * 100_000)]
    encoded_df = codec.encode(make_documents_df(spark, rows))
    assert_same_rows(
        encoded_df.select("*", codec.decode("token_ids")),
        reference_round_trip(name, rows),
    )


def test_encoding_matches_reference_across_unicode_code_points(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    rows = [
        (
            start,
            "".join(
                f"a{chr(code_point)}\u0323b "
                for code_point in code_points[start : start + 500]
            ),
        )
        for start in range(0, len(code_points), 500)
    ]
    actual = dict(
        collect_rows(
            queries.load_word_codec(spark).encode(make_documents_df(spark, rows))
        )
    )
    expected = reference_round_trip("word_bpe_49k.json", rows)
    assert [
        hex(code_points[doc_id]) for doc_id, ids, _ in expected if actual[doc_id] != ids
    ] == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,), ([],)], "ids array<int>"
    )
    assert collect_rows(
        ids_df.select(queries.load_word_codec(spark).decode("ids"))
    ) == [("a b",), ("",), ("",)]


def test_empty_input_returns_no_rows(spark):
    codec = queries.load_word_codec(spark)
    assert (
        codec.encode(make_documents_df(spark, []))
        .select(codec.decode(F.col("token_ids")))
        .count()
        == 0
    )


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    spec = json.loads(Path(get_tokenizer_path("word_bpe_49k.json")).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Digits"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec(spark, str(tmp_path / "other.json"))


def test_round_trip_query_matches_reference_on_sample_data(spark, data_dir):
    rows = read_rows(data_dir / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in reference_round_trip("word_bpe_49k.json", rows)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, str(data_dir / "sf0.01")), expected)
