"""Test repeated span removal against a reference that indexes every byte window."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairloom.llm import queries
from pairloom.llm.repeated_spans import BUCKET_SUFFIXES, FAN_OUT, remove_repeated_spans
from pairloom.llm.suffixes import group_by_prefix
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    sha256_hex,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def reference_span_removal(rows: list[tuple], window: int) -> list[tuple]:
    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
    result = []
    for doc_id, data in rows:
        keep_mask = bytearray([1]) * len(data)
        for offset in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[offset : offset + window]] < doc_id:
                keep_mask[offset : offset + window] = bytes(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        result.append(
            (doc_id, len(data), spans, bytes(itertools.compress(data, keep_mask)))
        )
    return result


@given(st.text("ab\0", min_size=30, max_size=300), st.integers(1, 30))
def test_group_by_prefix_returns_repeated_windows_in_sorted_order(text, depth):
    data = text.encode() * 2
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    offsets, group_ids = group_by_prefix(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == repeated
    assert list(group_ids) == [
        sorted(set(repeated)).index(window) for window in repeated
    ]


def test_span_removal_handles_shared_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(5, 60)
    long_text = generate_text(1, 40_000)
    rows = make_edge_case_rows() + [
        (1, passage),
        (2, f"{generate_text(6, 30)} {passage} {generate_text(7, 30)} {passage}"),
        (3, f"#{passage.encode()[:49].decode(errors='ignore')}#"),
        (4, "x" * 25 + "y" * 24),
        (5, "y" + "z" * 60),
        (6, "x" * 25 + "y" * 25),
        (7, generate_text(8, 40) * 3),
        (8, "á" + "é" * 30),
        (9, "é" * 30 + "á"),
        (-9, generate_text(3, 70)[:200]),
        (2**40, long_text[60_000:140_000] + "a" * 50),
        (None, passage),
    ]
    assert_same_rows(
        remove_repeated_spans(make_documents_df(spark, rows)),
        reference_span_removal(rows, 50),
    )


@pytest.mark.parametrize("window", [2, 9, 17])
def test_span_removal_handles_overlaps_in_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 150))))
        for doc_id in range(80)
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, rows), window=window)
    assert_same_rows(result_df, reference_span_removal(rows, window))


def test_skewed_anchors_and_multiple_shuffles_match_reference(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_SUFFIXES.setting, "6000")
    session.conf.set(FAN_OUT.setting, "3")
    boilerplate = "all rights reserved by nobody"
    passage = generate_text(9, 15)
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {boilerplate} {generate_text(n % 50, 9)} {passage * (n % 3)}",
        )
        for n in range(300)
    ]
    assert_same_rows(
        remove_repeated_spans(make_documents_df(session, rows)),
        reference_span_removal(rows, 50),
    )


def test_span_removal_scales_to_long_periodic_texts(spark):
    size = 30_000_000
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", f"id || repeat('la ', {size // 3}) AS text"
    )
    result_df = remove_repeated_spans(docs_df).selectExpr(
        "doc_id", "spans", "length(kept)"
    )
    assert_same_rows(
        result_df, [(0, [], size + 1), (1, [{"start": 1, "end": size + 1}], 1)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_span_removal_handles_empty_null_and_short_input(spark, rows):
    assert_same_rows(
        remove_repeated_spans(make_documents_df(spark, rows)),
        reference_span_removal(rows, 50),
    )


def test_span_removal_query_matches_reference_on_sample_data(spark, data_dir):
    expected = reference_span_removal(
        read_rows(data_dir / "sf0.01", "documents", "doc_id", "text"), 50
    )
    assert_same_rows(
        queries.repeated_span_removal(spark, str(data_dir / "sf0.01")),
        [
            (doc_id, size, size - len(retained), len(spans), sha256_hex(retained))
            for doc_id, size, spans, retained in expected
        ],
    )
