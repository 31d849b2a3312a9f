"""Tests for training on repeatedly labelled pairs and for the similarity features used."""

import itertools
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.functions.scores import jaccard, shingle_jaccard
from pairloom.functions.text import shingles, normalize_words
from pairloom.operators import verdicts
from pairloom.operators.blended import with_cosine
from pairloom.operators.sparse_joins import prepare_sparse_vectors
from pairloom.plans.skew import with_both_sides
from tests.compare import assert_same_rows, collect_rows
from tests.effort import shuffled, create_no_broadcast_session


def test_duplicate_labels_are_all_counted_but_looked_up_once(spark):
    items = spark.range(4).selectExpr(
        "id", "array('a', string(id div 3)) AS tokens", "'t' title"
    )
    entries = spark.range(4).selectExpr("id", "'f' AS feature", "1D AS weight")
    labelled_pairs = spark.range(60_000).selectExpr(
        "id % 2 * 2 AS id_a",
        "id % 2 * 2 + 1 AS id_b",
        "(id % 2 = 0) = (id % 10 > 1) AS is_match",
    )
    candidates = spark.createDataFrame([(0, 1), (2, 3)], "id_a long, id_b long")
    with mock.patch.object(
        verdicts, "with_both_sides", wraps=with_both_sides
    ) as lookup_spy:
        actual = sorted(
            collect_rows(
                verdicts.predict_match_probabilities(
                    candidates, labelled_pairs, items, entries
                )
            )
        )
    assert lookup_spy.call_args.args[0].count() == 6
    assert [row[2] for row in actual] == pytest.approx([0.8, 0.2], abs=0.01)


def test_titles_are_shuffled_as_strings_not_shingles(spark):
    session = create_no_broadcast_session(spark)
    title_expr = "array_join(transform(sequence(1, 10), n -> md5(concat(id, '-', n))), ' ') AS title"
    items = session.range(2000).selectExpr("id", "array('a') AS tokens", title_expr)
    entries = session.range(2).selectExpr("id", "'f' AS feature", "1D AS weight")
    candidates = session.range(1999).selectExpr("id AS id_a", "id + 1 AS id_b")
    labelled_pairs = candidates.filter("id_a = 0").withColumn("is_match", F.lit(True))
    with shuffled(session) as shuffle_metrics:
        actual = collect_rows(
            verdicts.predict_match_probabilities(
                candidates, labelled_pairs, items, entries
            )
        )
    assert_same_rows(actual, [(n, n + 1, 2 / 3) for n in range(1999)])
    assert shuffle_metrics.bytes < 4 * 2000 * 330


def test_shingle_jaccard_matches_jaccard_of_shingle_sets(spark):
    titles = [
        None,
        "",
        "abc",
        "ABCD!",
        "abcd abcd",
        "Straße, 12",
        "straße-13",
        "𝒜𝒜𝒜𝒜b",
        "𝒜𝒜𝒜b",
    ]
    df = spark.createDataFrame([(title,) for title in titles], "a string")
    shingles_a, shingles_b = (F.array_distinct(shingles(name, 4)) for name in "ab")
    expected = F.when(
        (F.size(shingles_a) > 0) & (F.size(shingles_b) > 0),
        jaccard(shingles_a, shingles_b),
    )
    actual = shingle_jaccard(normalize_words("a"), normalize_words("b"), 4)
    scores = collect_rows(df.crossJoin(df.toDF("b")).select(actual, expected))
    assert len(scores) == 81 and all(
        score == expected_score for score, expected_score in scores
    )


def test_with_cosine_handles_short_long_identical_and_null_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(5, 150))
    matrix[0, 3:] = matrix[1, 9:] = matrix[2, :140] = 0
    scales = [1e200, 1e-200, 1, 1, 1]
    rows = [
        (n, feature, float(x) * scales[n]) for (n, feature), x in np.ndenumerate(matrix)
    ]
    vectors = prepare_sparse_vectors(
        spark.createDataFrame(rows, "id long, feature long, weight double")
    )
    id_pairs = list(itertools.product([None, *range(5)], repeat=2)) * 2
    pairs = spark.createDataFrame(id_pairs, "vector_a long, vector_b long")
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        (a, b, None if None in (a, b) else float(unit_vectors[a] @ unit_vectors[b]))
        for a, b in id_pairs
    ]
    assert_same_rows(with_cosine(pairs, vectors), expected)
