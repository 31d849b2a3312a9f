"""Tests for classifier predictions on held-out texts and for features against hand-computed counts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pairloom.llm import queries
from pairloom.llm.quality_classifier import QualityModel, TrainingConfig
from pairloom.llm.subwords import END_BUCKET, REPEAT_BUCKET, Subwords
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

FAST_TRAINING = TrainingConfig(min_steps=2_000)


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    """Generate labelled synthetic texts, corrupting every third one in one of three ways."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper(),
        lambda text: text[:60] * 12,
    ]
    texts = {n: generate_text(n, 60 + n % 50) for n in doc_ids}
    return [
        (n, text, 1) if n % 3 else (n, corruptions[n // 3 % 3](text), 0)
        for n, text in texts.items()
    ]


def fit(
    spark, rows: list[tuple], training: TrainingConfig = FAST_TRAINING
) -> QualityModel:
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows], "doc_id long, quality int"
    )
    return QualityModel.fit(
        make_documents_df(spark, [row[:2] for row in rows]),
        labels_df,
        training=training,
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    edge_cases = [
        (900, None, 0),
        (901, "x", None),
        (902, "y", 7),
        (None, "z", 1),
        *make_labelled_rows(range(2)),
    ]
    return fit(spark, make_labelled_rows(range(150)) + edge_cases)


def test_features_include_words_bigrams_subwords_repeats_and_end_marker():
    [(buckets, weights)] = Subwords.of(
        pa.array(["é b c é b c"]), 1 << 20, range(2, 4)
    ).bags()
    total = 6 + 5 + 6 * (2 + 1) + 1 + 1
    counts = dict(zip(buckets, np.round(weights * total)))
    assert (counts[END_BUCKET], counts[REPEAT_BUCKET], len(counts)) == (
        1,
        1,
        3 + 3 + 9 + 2,
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS[1:], [""], ["a"]])
def test_scoring_and_training_use_same_mean_embedding(texts):
    embeddings = np.random.default_rng(0).normal(size=(500, 3))
    bags = [Subwords.of(pa.array([text]), 500, range(1, 6)).bags()[0] for text in texts]
    means = Subwords.of(pa.array(texts), 500, range(1, 6)).averages(embeddings)
    assert np.allclose(
        means, [weights @ embeddings[buckets] for buckets, weights in bags], atol=1e-5
    )


def test_filter_drops_unseen_low_quality_rows_and_preserves_columns(spark, model):
    rows = make_labelled_rows(range(1000, 1090))
    filtered_df = model.keep(make_documents_df(spark, [row[:2] for row in rows]), 0.7)
    assert_same_rows(
        filtered_df,
        [(doc_id, text, *CONFLICTING_COLUMNS) for doc_id, text, label in rows if label],
    )


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scores = collect_rows(model.scores(make_documents_df(spark, make_edge_case_rows())))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001]
    assert model.scores(make_documents_df(spark, [])).count() == 0


def test_scoring_does_not_truncate_long_texts(spark, model):
    clean_text = generate_text(1, 20_000)
    rows = [
        (1, clean_text),
        (2, clean_text + " " + generate_text(2, 90_000).replace(" ", "### ")),
    ]
    scores = dict(collect_rows(model.scores(make_documents_df(spark, rows))))
    assert scores[2] < 0.7 < scores[1]


def test_training_sample_is_bounded_and_independent_of_ids(spark):
    rows = make_labelled_rows(range(60))
    config = TrainingConfig(max_texts=20, min_steps=100)
    model_a = fit(spark, rows, config)
    model_b = fit(spark, [(-doc_id, *rest) for doc_id, *rest in rows], config)
    assert model_a.examples == 20 and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )
    assert (
        0
        < fit(spark, rows, TrainingConfig(max_bytes=6_000, min_steps=100)).examples
        < 20
    )


def test_model_without_labels_gives_neutral_score_and_keeps_rows(spark):
    untrained_model = fit(spark, [])
    docs_df = make_documents_df(spark, [(1, "any text")])
    assert (
        collect_rows(untrained_model.scores(docs_df)) == [(1, 0.5)]
        and untrained_model.keep(docs_df, 0.7).count() == 1
    )


def test_reloaded_model_produces_same_scores(spark, model, tmp_path):
    model.write(spark, str(tmp_path / "model"))
    docs_df = make_documents_df(spark, [(1, generate_text(1, 9))])
    reloaded_model = QualityModel.read(spark, str(tmp_path / "model"))
    assert collect_rows(reloaded_model.scores(docs_df)) == collect_rows(
        model.scores(docs_df)
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = dict(read_rows(data_dir / "sf0.01", "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, str(data_dir / "sf0.01")))
    assert len(rows) == len(read_rows(data_dir / "sf0.01", "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
            score >= 0.7,
        )
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0
