"""Test similarity joins on small, known inputs at thresholds the built-in queries do not use."""

import itertools
import logging
import math
import random
import time
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairloom.functions import kernels
from pairloom.functions.edits import bounded_edit_distance
from pairloom.functions.text import shingles, words
from pairloom.operators import approximate, set_joins
from pairloom.operators.approximate import estimate_match_counts
from pairloom.operators.blended import blended_join
from pairloom.operators.blocking import rule_candidates
from pairloom.operators.cosine import cosine_join
from pairloom.operators.dense_joins import (
    approx_neighbours,
    dense_cosine_between,
    exact_neighbours,
)
from pairloom.operators.edit_join import edit_distance_join
from pairloom.operators.features import explode_entries, sets_of
from pairloom.operators.prefixes import (
    TokenOrder,
    find_candidate_pairs,
    build_unordered_postings,
)
from pairloom.operators.set_joins import (
    jaccard_graph,
    jaccard_join,
    compute_jaccard_scores,
    find_top_pairs,
)
from pairloom.operators.sparse_joins import (
    build_cosine_graph,
    build_weighted_jaccard_graph,
)
from pairloom.operators.vector_groups import cluster_vectors
from pairloom.plans.limits import BROADCAST_ROWS
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.effort import shuffled, create_no_broadcast_session

VECTORS = [[3.0, 4, 0], [6.0, 8, 0], [1.0, 0, 0], [0.0, 0, 2], [-3.0, -4, 0]]


def make_sets_df(spark, token_lists):
    df = spark.createDataFrame(enumerate(token_lists), "n long, tokens array<string>")
    return sets_of(df, "n", "tokens")


def make_array_vectors_df(spark, vectors):
    rows = [
        (n, vector and [float(value) for value in vector])
        for n, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "id long, vector array<double>")


def make_map_vectors_df(spark, vectors):
    rows = [
        (n, {i: float(x) for i, x in enumerate(vector) if x})
        for n, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "id long, vector map<int, double>")


def generate_random_sets(count: int, vocab_size: int) -> dict[int, frozenset]:
    rng = random.Random(count)
    tokens = [str(n) for n in range(vocab_size)]
    return {n: frozenset(rng.sample(tokens, rng.randint(1, 8))) for n in range(count)}


def generate_topic_vectors(count: int, topics: int, width: int) -> np.ndarray:
    """Generate vectors of varying sparsity, with disjoint features per topic and skewed weights."""
    rng = np.random.default_rng(count)
    nonzero_mask = rng.random((count, width)) < rng.random((count, 1)) ** 2
    nonzero_mask[:, 0] = True
    weights = (
        nonzero_mask
        * rng.normal(1, 0.6, (count, width))
        / np.arange(1, width + 1) ** 0.7
    )
    matrix = np.zeros((count, topics, width))
    matrix[np.arange(count), np.arange(count) % topics] = weights
    return matrix.reshape(count, -1)


def cosine_pairs(matrix: np.ndarray, threshold: float) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    scores = normalized @ normalized.T
    similar_pairs = np.argwhere(np.triu(scores.round(9) >= threshold, 1)).tolist()
    return [(a, b, float(scores[a, b])) for a, b in similar_pairs]


@pytest.mark.parametrize("vocabulary", [12, 64, 150])
def test_jaccard_scores_all_pairs_regardless_of_token_frequency(spark, vocabulary):
    sets = generate_random_sets(120, vocabulary)
    expected = [
        (a, b, len(sets[a] & sets[b]), s) for a, b, s in brute.jaccard_pairs(sets, 0)
    ]
    assert_same_rows(
        compute_jaccard_scores(make_sets_df(spark, map(sorted, sets.values()))),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.0, 0.01, 1 / 3, 0.55, 1.0])
def test_jaccard_pruning_preserves_all_matches(tight, threshold):
    sets = generate_random_sets(80, 12)
    matches_df = jaccard_join(
        make_sets_df(tight, map(sorted, sets.values())), threshold
    )
    assert_same_rows(matches_df, brute.jaccard_pairs(sets, threshold))


def test_jaccard_threshold_is_inclusive(spark):
    tokens = [f"t{n}" for n in range(100)]
    assert collect_rows(
        jaccard_join(make_sets_df(spark, [tokens, tokens[:55]]), 0.55)
    ) == [(0, 1, 0.55)]


@pytest.mark.parametrize("threshold", [0, -1, 80, math.nan])
def test_jaccard_graph_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError):
        jaccard_graph(make_sets_df(spark, [["a"]]), threshold)


@pytest.mark.parametrize("threshold", [1.5, math.nan])
def test_joins_reject_threshold_above_one_or_nan(spark, threshold):
    with pytest.raises(ValueError):
        jaccard_join(make_sets_df(spark, [["a"]]), threshold, "naive")
    for vectors_df in (
        make_array_vectors_df(spark, VECTORS),
        make_map_vectors_df(spark, VECTORS),
    ):
        with pytest.raises(ValueError):
            cosine_join(vectors_df, "id", "vector", threshold)


@pytest.mark.parametrize("count", [1, 40, 5_000])
def test_find_top_pairs_lowers_threshold_as_needed(tight, count):
    sets = generate_random_sets(30, 60)
    non_identical_pairs = [
        pair for pair in brute.jaccard_pairs(sets, 1e-9) if pair[2] < 1
    ]
    expected = [
        (n + 1, *pair)
        for n, pair in enumerate(brute.sort_by_score_desc(non_identical_pairs)[:count])
    ]
    assert_same_rows(
        find_top_pairs(make_sets_df(tight, map(sorted, sets.values())), count), expected
    )


@pytest.mark.parametrize("threshold", [0.9, 0.6, 0.0, -1.0])
def test_dense_and_sparse_cosine_agree(spark, threshold):
    normalized = np.array(VECTORS) / np.linalg.norm(VECTORS, axis=1, keepdims=True)
    scored_pairs = [
        (a, b, float(normalized[a] @ normalized[b]))
        for a, b in itertools.combinations(range(5), 2)
    ]
    expected = [pair for pair in scored_pairs if round(pair[2], 9) >= threshold]
    dirty_vectors = VECTORS + [[0, 0, 0], [math.nan, 0, 0], [math.inf, 1, 0]]
    for vectors_df in (
        make_array_vectors_df(spark, dirty_vectors + [None, []]),
        make_map_vectors_df(spark, dirty_vectors),
    ):
        assert_same_rows(cosine_join(vectors_df, "id", "vector", threshold), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.9])
def test_cosine_graph_matches_packed_vectors_with_long_vectors(tight, threshold):
    matrix = generate_topic_vectors(60, topics=2, width=20)
    graph = build_cosine_graph(
        explode_entries(make_map_vectors_df(tight, matrix.tolist())), threshold
    )
    assert_same_rows(graph.pairs(), cosine_pairs(matrix, threshold))


@pytest.mark.parametrize("threshold", [0.05, 0.8, 0.95, 1.0])
def test_sparse_dimension_folding_preserves_all_matches(threshold):
    matrix = generate_topic_vectors(900, topics=6, width=100)
    entries = [[(int(i), row[i]) for i in np.flatnonzero(row)] for row in matrix]
    ids = np.arange(len(matrix))
    vectors = pa.array(entries, pa.map_(pa.int32(), pa.float64()))
    work_unit = pa.table({"id": ids, "cell": ids, "home": ids < 0, "vector": vectors})
    actual = [
        row
        for batch in kernels.unit_matches(work_unit, threshold)
        for row in collect_rows(batch)
    ]
    assert_same_rows(actual, cosine_pairs(matrix, threshold))


def test_cosine_join_rejects_mismatched_dimensions(spark):
    with pytest.raises(ValueError, match="from 1 to 2"):
        cosine_join(make_array_vectors_df(spark, [[1], [1, 2]]), "id", "vector", 0.5)


@pytest.mark.parametrize("threshold", [0.99, 0.9, -0.5])
def test_cosine_join_finds_pairs_across_cell_boundaries(tight, threshold):
    matrix = np.random.default_rng(1).standard_normal((400, 3))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    scores = normalized @ normalized.T
    similar_pairs = np.argwhere(np.triu(scores >= threshold, 1)).tolist()
    matches_df = cosine_join(
        make_array_vectors_df(tight, matrix.tolist()), "id", "vector", threshold
    )
    assert_same_rows(
        matches_df, [(a, b, float(scores[a, b])) for a, b in similar_pairs]
    )


def test_weighted_jaccard_uses_magnitudes_and_ignores_negative_weights(spark):
    entries_df = explode_entries(
        make_map_vectors_df(
            spark, [[1, 2, -5], [1, 2, 0], [2, 4, 0], [-1, 0, 0], [-1, 0, 0]]
        )
    )
    matches_df = build_weighted_jaccard_graph(entries_df, 0.5).pairs()
    assert_same_rows(matches_df, [(0, 1, 1.0), (0, 2, 0.5), (1, 2, 0.5)])


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_edit_distance_join_finds_all_matches_with_common_prefix(tight, limit):
    rng = random.Random(limit)
    suffixes = ["".join(rng.choices("abc", k=rng.randrange(7))) for _ in range(120)]
    texts = {
        n: "common beginning/"[n % 3 :] + suffix for n, suffix in enumerate(suffixes)
    }
    texts_df = tight.createDataFrame(texts.items(), "n long, text string")
    assert_same_rows(
        edit_distance_join(texts_df, "n", "text", limit),
        brute.edit_distance_pairs(texts, limit),
    )


@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 5))
def test_bounded_edit_distance_matches_reference(a, b, limit):
    distance = brute.edit_distance(a, b, limit)
    assert bounded_edit_distance(a, b, limit) == (distance if distance <= limit else -1)


def test_megabyte_texts_are_compared_in_full(spark):
    text = "".join(random.Random(0).choices("abcd", k=1 << 20))
    texts_df = spark.createDataFrame(
        enumerate([text, text[1:] + "x", text + "wxyz"]), ["n", "text"]
    )
    assert collect_rows(edit_distance_join(texts_df, "n", "text", 3)) == [(0, 1, 2)]


def test_words_and_shingles_count_code_points(spark):
    text = F.lit("  ÉTÉ,\t7\U00020000_b ")
    row = spark.range(1).select(words(text), shingles(text, 7)).first()
    assert tuple(row) == (
        ["été", "7\U00020000", "b"],
        ["été 7\U00020000 ", "té 7\U00020000 b"],
    )


def test_tokenization_is_independent_of_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        actual = spark.range(1).select(words(F.lit("TITLE é"))).first()[0]
    finally:
        locale.setDefault(original_locale)
    assert actual == ["title", "é"]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_sample_prefixes_find_all_matches_in_unindexed_table(spark, threshold):
    sets = generate_random_sets(300, 14)
    sets_df = make_sets_df(spark, map(sorted, sets.values()))
    sample_df = sets_df.filter("id % 10 = 0")
    probes_df = TokenOrder.learn(sample_df).postings(
        sample_df, threshold, counted=False
    )
    candidates = set(
        collect_rows(
            find_candidate_pairs(
                probes_df, build_unordered_postings(sets_df), left_rows=240
            )
        )
    )
    matches = {
        (a, b) for a, b, _ in brute.jaccard_pairs(sets, threshold) if a % 10 == 0
    }
    assert matches and matches <= candidates and len(candidates) < 30 * 300 / 2


def test_match_count_estimate_scales_to_large_near_duplicate_group(spark):
    count = 40_000
    sets_df = spark.range(count).selectExpr(
        "id", "array_append(sequence(-9L, -1L), id) AS tokens"
    )
    assert collect_rows(estimate_match_counts(sets_df, [80])) == [
        (80, math.comb(count, 2))
    ]


def test_match_counts_are_estimated_from_sample_without_indexing_table(
    spark, monkeypatch
):
    monkeypatch.delattr("pairloom.operators.approximate.prepare_groups")
    near_duplicates_df = spark.range(30_000).selectExpr(
        "id", "sequence(id div 3 * 100 + id % 3, id div 3 * 100 + id % 3 + 9) AS tokens"
    )
    estimates = dict(
        collect_rows(
            estimate_match_counts(near_duplicates_df, (50, 80), first_sample=8_000)
        )
    )
    assert estimates != {50: 30_000, 80: 20_000}
    assert estimates == pytest.approx({50: 30_000, 80: 20_000}, rel=0.1)


def test_approx_neighbours_maintains_recall_on_unclustered_data(spark):
    matrix = np.random.default_rng(0).standard_normal((900, 24))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    true_neighbours = np.argsort(-normalized @ normalized.T, axis=1)[:, 1:4]
    actual = collect_rows(
        approx_neighbours(make_array_vectors_df(spark, matrix.tolist()), 3)
    )
    assert (
        sum(neighbour in true_neighbours[id_] for id_, _, neighbour, _ in actual)
        > 0.85 * true_neighbours.size
    )


def test_clustering_is_independent_of_row_order(spark):
    vectors_df = make_array_vectors_df(
        spark, np.random.default_rng(0).standard_normal((200, 4)).tolist()
    )
    reordered_df = vectors_df.orderBy(F.hash("id")).repartition(3)
    assert_same_rows(
        cluster_vectors(reordered_df, 5), collect_rows(cluster_vectors(vectors_df, 5))
    )


@pytest.mark.parametrize(
    "vectors", [[[1, 0]], [[1, 0], [2, 0]], [[1, 0], [-1, 0], [0, 1], [0, -1]]]
)
def test_clustering_and_neighbour_search_handle_tiny_inputs_and_opposite_vectors(
    spark, vectors
):
    vectors_df = make_array_vectors_df(spark, vectors)
    assert [
        row[2] for row in collect_rows(cluster_vectors(vectors_df, 30))
    ] == pytest.approx([1] * len(vectors))
    assert approx_neighbours(vectors_df, 5).count() == len(vectors) * (len(vectors) - 1)


def test_blocking_rules_emit_each_candidate_pair_once(spark):
    rows = [(1, "x", "p"), (2, "x", "p"), (3, None, "p"), (4, None, "x")]
    items_df = spark.createDataFrame(rows, "id long, a string, b string")
    pairs_df = rule_candidates(items_df, {"by a": F.col("a"), "by b": F.col("b")})
    assert_same_rows(pairs_df, [(1, 2, "by a"), (1, 3, "by b"), (2, 3, "by b")])


def test_clustering_raises_when_not_converged(spark):
    vectors_df = make_array_vectors_df(
        spark, np.random.default_rng(0).standard_normal((300, 4)).tolist()
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_vectors(vectors_df, 8, max_iterations=2)


def test_packed_vector_scoring_is_not_much_slower_than_paged_scoring(spark):
    def time_scoring(length: int) -> float:
        entries_df = spark.range(30 * length).selectExpr(
            "id % 30 AS id", "id div 30 AS feature", "2 + sin(id) / 9 AS weight"
        )
        start_time = time.perf_counter()
        assert build_cosine_graph(entries_df, 0.99).pairs().count() == math.comb(30, 2)
        return time.perf_counter() - start_time

    paged_seconds = time_scoring(10_001)
    assert time_scoring(10_000) < 2 * paged_seconds


def test_cosine_scores_are_exact_above_and_below_scan_length_limit(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((12, 130)) * (
        rng.random((12, 130)) < np.linspace(0.6, 0.95, 12)[:, None]
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        (a, b, float(normalized[a] @ normalized[b]))
        for a, b in itertools.combinations(range(12), 2)
    ]
    assert_same_rows(
        cosine_join(make_map_vectors_df(spark, matrix.tolist()), "id", "vector", 0.1),
        expected,
    )


def test_cell_pruning_is_exact_and_reduces_comparisons_on_clustered_vectors(
    tight, caplog
):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((40, 8)).repeat(15, axis=0) + rng.normal(
        0, 0.02, (600, 8)
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    vectors_df = make_array_vectors_df(tight, matrix.tolist())
    with caplog.at_level(logging.INFO, "pairloom.operators.dense_joins"):
        neighbours_df = exact_neighbours(vectors_df, 3)
        matches_df = dense_cosine_between(vectors_df, vectors_df, 0.999).pairs()
    ranked = np.ndenumerate(np.argsort(-cosines, axis=1)[:, 1:4])
    assert_same_rows(
        neighbours_df,
        [(a, n + 1, int(b), float(cosines[a, b])) for (a, n), b in ranked],
    )
    similar_pairs = np.argwhere(cosines >= 0.999).tolist()
    assert_same_rows(
        matches_df, [(a, b, float(cosines[a, b])) for a, b in similar_pairs]
    )
    comparison_ratios = [
        r.args[0] / r.args[1] for r in caplog.records if r.msg.startswith("cells leave")
    ]
    assert len(comparison_ratios) == 2 and max(comparison_ratios) < 0.25


def test_dissimilar_large_sets_are_pruned_before_fetching_tokens(spark, monkeypatch):
    rng = random.Random(0)
    tokens = [str(n) for n in range(5000)]
    token_lists = [
        rng.sample(tokens, size) for size in [10, 150, *range(1000, 1200, 5)]
    ]
    token_lists += [
        token_list[: len(token_list) * 4 // 5] for token_list in token_lists
    ]
    candidate_counts = []
    original_matching_links = set_joins.matching_links

    def matching_links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_matching_links(candidates_df, *args)

    monkeypatch.setattr(set_joins, "matching_links", matching_links_spy)
    matches_df = jaccard_join(make_sets_df(spark, token_lists), 0.8)
    assert_same_rows(matches_df, [(n, n + 42, 0.8) for n in range(42)])
    assert candidate_counts == [42]


def test_join_of_unclustered_tables_avoids_per_tile_shuffle(tight):
    rng = np.random.default_rng(1)
    left = rng.standard_normal((300, 48))
    right = left + rng.normal(0, 0.5, left.shape)
    input_dfs = make_array_vectors_df(tight, left.tolist()), make_array_vectors_df(
        tight, right.tolist()
    )
    with shuffled(tight) as shuffle_metrics:
        actual = collect_rows(dense_cosine_between(*input_dfs, 0.9).pairs())
    similar_pairs = cosine_pairs(np.vstack([left, right]), 0.9)
    assert_same_rows(
        actual, [(a, b - 300, score) for a, b, score in similar_pairs if a < 300 <= b]
    )
    assert 0 < shuffle_metrics.rows < 10 * 600


def test_float32_rounding_does_not_affect_matches_near_threshold():
    cosines = 0.9 + np.arange(-600, 600) * 1e-9
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((48, 2)))[0].T
    right_vectors = np.column_stack([cosines, np.sqrt(1 - cosines**2)]) @ basis
    left = pa.table({"id_a": [0], "vector_a": kernels.to_list_array(basis[:1])})
    right = pa.table(
        {"id_b": range(1200), "vector_b": kernels.to_list_array(right_vectors)}
    )
    assert kernels.matches_between(left, right, 0.9)["id_b"].to_pylist() == [
        *range(600, 1200)
    ]


def test_vectors_are_fetched_only_for_lsh_candidates_near_threshold(spark, monkeypatch):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal(48) + rng.normal(0, 0.6, (300, 48))
    fetched_pairs = []
    original_with_leaders = approximate.with_leaders

    def with_leaders_spy(candidates_df, groups):
        fetched_pairs.extend(collect_rows(candidates_df))
        return original_with_leaders(candidates_df, groups)

    monkeypatch.setattr(approximate, "with_leaders", with_leaders_spy)
    graph = approximate.approx_cosine_graph(
        make_array_vectors_df(spark, matrix.tolist()), 0.85, 1e-9
    )
    assert_same_rows(graph.pairs(), cosine_pairs(matrix, 0.85))
    assert fetched_pairs and set(fetched_pairs) <= {
        (a, b) for a, b, _ in cosine_pairs(matrix, 0.83)
    }


@pytest.mark.parametrize("bins", [1, 7, 40, 400])
def test_histogram_counts_each_assigned_pair_once_with_bounded_memory(bins):
    rng = np.random.default_rng(bins)
    matrix = rng.choice([-2.0, -1.0, 1.0, 2.0], (1500, 4))
    cell_ids = rng.integers(5, size=len(matrix))
    work_unit = pa.table(
        {
            "cell": cell_ids,
            "home": cell_ids == 2,
            "vector": kernels.to_list_array(matrix),
        }
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assigned_mask = np.triu((cell_ids[:, None] != cell_ids) | (cell_ids == 2), 1)
    quantized_scores = (
        np.rint((normalized @ normalized.T)[assigned_mask] * 10**9).astype(np.int64)
        + 10**9
    )
    expected = np.bincount(
        np.minimum(quantized_scores * bins // (2 * 10**9), bins - 1), minlength=bins
    )
    assert (
        kernels.unit_histogram(work_unit, bins)["pairs"].to_pylist()
        == expected.tolist()
    )
    tracemalloc.start()
    kernels.unit_histogram(work_unit, bins)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3_000_000


def test_exact_neighbours_avoids_per_tile_replication_on_unclustered_data(tight):
    matrix = np.random.default_rng(2).standard_normal((600, 48))
    matrix[:20] = matrix[0] * 2.0 ** np.arange(20)[:, None]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 3 * np.eye(600)
    neighbours_df = exact_neighbours(make_array_vectors_df(tight, matrix.tolist()), 3)
    with shuffled(tight) as shuffle_metrics:
        actual = collect_rows(neighbours_df)
    ranked = np.ndenumerate(np.argsort(-cosines.round(9), axis=1, kind="stable")[:, :3])
    assert_same_rows(
        actual, [(a, n + 1, int(b), float(cosines[a, b])) for (a, n), b in ranked]
    )
    assert 0 < shuffle_metrics.rows < 30 * 600


@pytest.mark.parametrize("counted", [True, False])
def test_in_row_and_join_based_token_ranking_produce_same_postings(spark, counted):
    join_session = spark.newSession()
    join_session.conf.set(BROADCAST_ROWS.setting, "1")
    tokens_expr = "transform(sequence(0, id % 300), n -> pmod(hash(id, n), 1 + n * n))"
    results = []
    for session in (spark, join_session):
        sets_df = sets_of(
            session.range(900, numPartitions=1), "id", F.expr(tokens_expr)
        )
        postings_df = TokenOrder.learn(sets_df).postings(sets_df, 0.7, counted=counted)
        results.append(
            set(collect_rows(postings_df.select(*sorted(postings_df.columns))))
        )
    assert results[0] == results[1] != set()


def test_token_order_limited_to_most_frequent_tokens_preserves_all_matches(spark):
    session = spark.newSession()
    sets = generate_random_sets(400, 150)
    session.conf.set(BROADCAST_ROWS.setting, "40")
    sets_df = make_sets_df(session, map(sorted, sets.values()))
    assert 0 < TokenOrder.learn(sets_df).counts.table.count() <= 40
    assert_same_rows(jaccard_join(sets_df, 0.3), brute.jaccard_pairs(sets, 0.3))


def test_minhash_keys_for_small_sets_shuffle_few_bytes_per_row(spark):
    tokens_expr = "transform(sequence(1, 20), n -> hash(if(n > 1, id % 5000, id), n))"
    sets_df = sets_of(spark.range(5100), "id", F.expr(tokens_expr))
    # With many tasks, a set's keys land in different partitions, each with a copy of the bitmap.
    with mock.patch("pairloom.plans.skew.ROWS_PER_TASK", 2000), shuffled(
        spark
    ) as shuffle_metrics:
        actual = collect_rows(approximate.approx_jaccard_graph(sets_df, 0.6).pairs())
    assert_same_rows(actual, [(n, n + 5000, 19 / 21) for n in range(100)])
    assert shuffle_metrics.bytes < 32 * shuffle_metrics.rows


def test_minhash_finds_matches_between_small_and_large_sets(spark):
    sets = {n: frozenset(map(str, range(n + 1))) for n in range(70)}
    graph = approximate.approx_jaccard_graph(
        make_sets_df(spark, map(sorted, sets.values())), 0.6, 1e-9
    )
    assert_same_rows(graph.pairs(), brute.jaccard_pairs(sets, 0.6))


def test_blended_join_shuffles_each_distinct_set_once(spark):
    session = create_no_broadcast_session(spark)
    tokens_expr = (
        "transform(sequence(1, 50), n -> sha2(concat(id div 10, '-', n), 512))"
    )
    sets_df = sets_of(session.range(1000), "id", F.expr(tokens_expr))
    entries_df = session.range(1, 1000).selectExpr(
        "id", "id div 2 AS feature", "1D + id % 3 weight"
    )
    with shuffled(session) as shuffle_metrics:
        actual = collect_rows(blended_join(sets_df, entries_df, 0.8))
    assert_same_rows(actual, [(n, n + 1, 1.0, 1.0, 1.0) for n in range(2, 1000, 2)])
    assert shuffle_metrics.bytes < 1000 * 50 * 128
