"""Test match graph algorithms on long chains, tied scores and sparsely linked clusters."""

import itertools
import random
from unittest import mock

import pytest

from pairloom.operators import assignment, clusters
from pairloom.operators.assignment import match_one_to_one
from pairloom.operators.clumps import jaccard_connections
from pairloom.operators.clusters import (
    match_communities,
    match_components,
    fill_missing_labels,
    strongest_links,
)
from pairloom.operators.connectivity import split_components
from pairloom.operators.duplicates import MatchGraph, group_duplicates
from pairloom.operators.set_joins import jaccard_between
from pairloom.plans.limits import TASK_ROWS
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.effort import shuffled, create_no_broadcast_session


@pytest.fixture(params=["spark", "tight"])
def session(request):
    """Cover both paths: finishing a small remainder in one task, and distributed passes only."""
    return request.getfixturevalue(request.param)


def make_match_graph(spark, num_nodes: int, edges: list[tuple]) -> MatchGraph:
    groups = group_duplicates(
        spark.range(num_nodes).selectExpr("id", "id AS value"), ["value"]
    )
    links_df = spark.createDataFrame(
        edges, "id_a long, id_b long, score double"
    ).selectExpr("id_a", "id_b", "1L AS members_a", "1L AS members_b", "score")
    return MatchGraph(groups, links_df)


def test_long_chain_forms_one_connected_component(session):
    node_ids = list(range(300)) + random.Random(0).sample(range(300, 600), 300)
    chain = [(*sorted(pair), 0.9) for pair in itertools.pairwise(node_ids)]
    components_df = match_components(
        make_match_graph(session, 601, chain), session.range(602)
    )
    assert_same_rows(
        components_df, [(n, 0, 600) for n in node_ids] + [(600, 600, 1), (601, 601, 1)]
    )


def test_spanning_forest_selects_edges_by_score_then_id(session):
    rng = random.Random(1)
    pairs = rng.sample(list(itertools.combinations(range(150), 2)), 260)
    edges = [(a, b, rng.choice([0.5, 0.6, 0.9])) for a, b in pairs]
    assert_same_rows(
        strongest_links(make_match_graph(session, 150, edges)),
        brute.build_spanning_forest(edges)[0],
    )


def test_label_propagation_breaks_ties_by_smallest_label(session):
    chain = [(n, n + 1, 0.9) for n in range(12)]
    labels = dict.fromkeys(range(14)) | {0: 9, 12: 4}
    labels_df = session.createDataFrame(labels.items(), "id long, label long")
    filled_df = fill_missing_labels(make_match_graph(session, 14, chain), labels_df)
    assert_same_rows(filled_df, brute.propagate_labels(labels, chain))


def test_cliques_joined_by_bridges_form_separate_communities(spark):
    cliques = [range(0, 24, 3), range(1, 24, 3), range(2, 24, 3)]
    edges = [
        (*pair, 0.9) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [(0, 4, 0.9), (22, 24, 0.9), (24, 25, 0.9), (23, 25, 0.9)]
    rows = collect_rows(
        match_communities(make_match_graph(spark, 26, edges), spark.range(26))
    )
    community_by_id = {id_: label for id_, label, _ in rows}
    assert [{community_by_id[id_] for id_ in clique} for clique in cliques] == [
        {0},
        {1},
        {2},
    ]


def test_one_to_one_matching_with_interleaved_ties_matches_greedy_assignment(session):
    rng = random.Random(2)
    offers = {
        n: frozenset(rng.choice(["abcd", "abcd", "abcde", "abcdz"])) for n in range(8)
    }
    items = {n: frozenset(rng.choice(["abcde", "abcdf"])) for n in range(7)}
    left_df, right_df = (
        session.createDataFrame(
            [(n, sorted(tokens)) for n, tokens in sets.items()], ["id", "tokens"]
        )
        for sets in (offers, items)
    )
    expected = brute.greedy_assignment(brute.jaccard_pairs(offers, 0.6, items))
    assert_same_rows(
        match_one_to_one(jaccard_between(left_df, right_df, 0.6)), expected
    )


def test_one_to_one_matching_scales_to_large_tied_groups(spark):
    count = 120_000
    offers_df = spark.range(count).selectExpr("id", "sequence(1L, 4L) AS tokens")
    items_df = spark.range(count).selectExpr(
        "id", "array(1L, 2, 3, 4, 5 + id % 2) AS tokens"
    )
    assert (
        match_one_to_one(jaccard_between(offers_df, items_df, 0.8))
        .filter("id_a = id_b")
        .count()
        == count
    )


def test_community_detection_iterates_until_convergence(spark):
    # Each node joins the first pair's community only after its predecessor has joined.
    chain = [(n, n + 1, 30.0 - 2 * n) for n in range(9)]
    with pytest.raises(RuntimeError, match="did not converge"):
        match_communities(
            make_match_graph(spark, 10, chain), spark.range(10), max_passes=4
        )
    communities_df = match_communities(
        make_match_graph(spark, 10, chain), spark.range(10)
    )
    assert_same_rows(communities_df, [(n, 0, 10) for n in range(10)])


def test_independent_tied_chains_are_resolved_in_one_pass(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.setting, "100")
    node_ids = [chain * 100 + offset for chain in range(12) for offset in range(30)]
    ids_df = session.createDataFrame([(n,) for n in node_ids], "id long")
    left_df, right_df = (
        ids_df.selectExpr(
            "id", f"sequence(2 * id + {shift}, 2 * id + {shift} + 9) AS tokens"
        )
        for shift in (0, 1)
    )
    with mock.patch.object(
        assignment, "split_components", wraps=split_components
    ) as split_spy:
        matched_df = match_one_to_one(jaccard_between(left_df, right_df, 0.8))
    assert split_spy.call_count == 1
    assert_same_rows(matched_df.drop("score"), [(n, n) for n in node_ids])

    graph = make_match_graph(
        session, 1_200, [(n - 1, n, 0.9) for n in node_ids if n % 100]
    )
    with mock.patch.object(
        clusters, "split_components", wraps=split_components
    ) as split_spy:
        filled_df = fill_missing_labels(
            graph, ids_df.selectExpr("id", "if(id % 100 = 0, id, NULL) AS label")
        )
    assert split_spy.call_count == 1
    assert_same_rows(filled_df, [(n, n - n % 100, n % 100) for n in node_ids])


def test_large_near_duplicate_cluster_is_connected_with_few_edges(spark):
    count = 20_000
    sets_df = spark.range(count + 1).selectExpr(
        "id",
        f"if(id < {count}, concat(sequence(-20L, -1L), array(id % 200, 200 + id div 200)),"
        " concat(sequence(-17L, -1L), array(7L, 207L))) AS tokens",
    )
    graph = jaccard_connections(sets_df, 0.8).materialized()
    assert graph.links.count() < 10 * count
    components_df = match_components(graph, sets_df.select("id")).drop("id").distinct()
    assert collect_rows(components_df) == [(0, count + 1)]


def test_pivot_pruning_preserves_connectivity_in_sparse_clusters(spark):
    rng = random.Random(3)
    sets = {
        n: frozenset(rng.sample(range(n % 2 * 4, n % 2 * 4 + 15), 9))
        for n in range(700)
    }
    sets_df = spark.createDataFrame(
        [(n, sorted(tokens)) for n, tokens in sets.items()], ["id", "tokens"]
    )
    _, trees = brute.build_spanning_forest(brute.jaccard_pairs(sets, 0.8))
    expected = [(n, min(trees.get(n, {n})), len(trees.get(n, {n}))) for n in sets]
    components_df = match_components(
        jaccard_connections(sets_df, 0.8), sets_df.select("id")
    )
    assert_same_rows(components_df, expected)


def test_converged_communities_are_not_reshuffled_in_later_passes(spark):
    session = create_no_broadcast_session(spark)
    session.conf.set(TASK_ROWS.setting, "7000")
    isolated_edges = [(n, n + 1, 0.9) for n in range(6, 4000, 2)]
    chain = [(n, n + 1, 30.0 - 2 * n) for n in range(5)]
    shuffle_rows = []
    for edges in (isolated_edges, isolated_edges + chain):
        with shuffled(session) as shuffle_metrics:
            actual = collect_rows(
                match_communities(
                    make_match_graph(session, 4000, edges), session.range(4000)
                )
            )
        shuffle_rows.append(shuffle_metrics.rows)
    assert_same_rows(
        actual, [(n, 0, 6) if n < 6 else (n, n - n % 2, 2) for n in range(4000)]
    )
    assert shuffle_rows[1] < 1.2 * shuffle_rows[0]
