"""End-to-end tests on a synthetic corpus with low-quality text, duplicates, benchmark leaks and secrets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pairloom.plans.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    sha256_hex,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_quality_classifier import make_labelled_rows

LABELLED_ROWS = make_labelled_rows(range(120))
BENCHMARK_TEXT = generate_text(500, 30)
# The credential is a fake test value.
SECRET_TEMPLATE = f'{generate_text(501, 200)} token = "%s" {generate_text(502, 200)}'
INJECTED_ROWS = [
    (200, generate_text(503, 4_000)),
    (201, generate_text(503, 4_000)),
    (202, generate_text(503, 4_000) + " fiba"),
    (203, f"{generate_text(504, 90)} {BENCHMARK_TEXT} {generate_text(505, 90)}"),
    (204, SECRET_TEMPLATE % "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents = [row[:2] for row in LABELLED_ROWS] + INJECTED_ROWS
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in documents
        ],
        "labels": [
            {"doc_id": doc_id, "quality": label} for doc_id, _, label in LABELLED_ROWS
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_TEXT}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_encodes_only_clean_deduplicated_redacted_documents(spark, folder):
    clean_rows = [row[:2] for row in LABELLED_ROWS if row[2]] + [
        INJECTED_ROWS[0],
        (204, SECRET_TEMPLATE % "[SECRET]"),
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text), ids)
        for doc_id, ids, text in reference_round_trip("word_bpe_49k.json", clean_rows)
    ]
    assert_same_rows(corpus_pipeline.run(spark, folder), expected)


def test_redaction_updates_length_column(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows = collect_rows(corpus_pipeline.redact_secrets(spark, docs_df, folder))
    assert len(rows) == docs_df.count() and all(
        len(text) == length for _, text, length in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    docs_df = materialize(
        make_documents_df(
            spark, [row[:2] for row in LABELLED_ROWS] + make_edge_case_rows()
        )
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
    assert {1, -5, None, 9009} <= {
        doc_id for (doc_id,) in collect_rows(result_df.select("doc_id"))
    }
    assert (
        collect_rows(stage(spark, materialize(make_documents_df(spark, [])), folder))
        == []
    )
