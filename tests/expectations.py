"""Result checks for queries with no reference SQL. Each check is named after its query."""

import itertools
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows


def _catalog_pairs(folder: str, threshold: float) -> list[tuple]:
    return brute.jaccard_pairs(brute.read_token_sets(folder, "catalog_sets"), threshold)


def _assert_all_pilot_pairs(rows: list[tuple], folder: str) -> None:
    records = sorted(brute.column(folder, "pilot_records", "payload").items())
    expected = [(a, b, x, y) for (a, x), (b, y) in itertools.combinations(records, 2)]
    assert_same_rows([row[:4] for row in rows], expected)


def _assert_nearly_all(rows: list[tuple], true_pairs: list[tuple]) -> None:
    actual_pairs = {row[:2] for row in rows}
    required = [
        pair for pair in true_pairs if pair[:2] in actual_pairs or pair[2] > 1 - 1e-12
    ]
    assert_same_rows(rows, required)
    assert len(true_pairs) - len(rows) <= math.ceil(0.05 * len(true_pairs))


def synthetic_records(rows: list[tuple], folder: str) -> None:
    count = len(brute.column(folder, "payload_records", "payload"))
    payloads = [payload for _, payload in rows]
    assert sorted(id_ for id_, _ in rows) == list(range(1, count + 1))
    assert len(set(payloads)) == count
    assert all(re.fullmatch("[A-Za-z0-9]{100}", payload) for payload in payloads)
    if count >= 300:
        char_percents = [n / count for n in Counter("".join(payloads)).values()]
        assert (
            len(char_percents) == 62
            and min(char_percents) > 1.2
            and max(char_percents) < 2.1
        )


def balanced_groups(rows: list[tuple], folder: str) -> None:
    payloads = brute.column(folder, "payload_records", "payload")
    sizes = {
        id_: 12 + len((payload or "").encode()) for id_, payload in payloads.items()
    }
    assert_same_rows([row[:2] for row in rows], sizes.items())
    groups = defaultdict(list)
    for _, size, group in rows:
        groups[group].append(size)
    assert set(groups) <= set(range(1, 31))
    assert all(
        sum(row_sizes) <= sum(sizes.values()) / 30 + max(row_sizes)
        for row_sizes in groups.values()
    )


def gather_grouped(rows: list[tuple], folder: str) -> None:
    payloads = sorted(brute.column(folder, "payload_records", "payload").items())
    records = [{"record_id": id_, "payload": payload} for id_, payload in payloads]
    size = math.ceil(len(records) / 30)
    expected = {}
    for k1, k2 in itertools.combinations(range(1, 31), 2):
        bucket = (
            records[(k1 - 1) * size : k1 * size] + records[(k2 - 1) * size : k2 * size]
        )
        for start in range(0, len(bucket), 1000):
            expected[k1, k2, start // 1000, len(bucket)] = bucket[start : start + 1000]
    assert len(rows) == len(expected)
    assert {row[:4]: json.loads(row[4]) for row in rows} == expected


def pruning_funnel(rows: list[tuple], folder: str) -> None:
    steps, _, pair_counts, fractions, comparisons = map(list, zip(*sorted(rows)))
    assert steps == [1, 2, 3, 4]
    assert pair_counts[0] == math.comb(
        len(brute.read_token_sets(folder, "catalog_sets")), 2
    )
    assert pair_counts[-1] == len(_catalog_pairs(folder, 0.8))
    assert pair_counts == sorted(pair_counts, reverse=True)
    assert comparisons == sorted(comparisons, reverse=True)
    assert all(cost <= remaining for cost, remaining in zip(comparisons, pair_counts))
    assert fractions == [
        remaining / pair_counts[0] if pair_counts[0] else None
        for remaining in pair_counts
    ]


def all_pairs_grouped(rows: list[tuple], folder: str) -> None:
    _assert_all_pilot_pairs(rows, folder)
    ids = sorted(brute.column(folder, "pilot_records", "payload"))
    group = {
        id_: index // math.ceil(len(ids) / 30) + 1 for index, id_ in enumerate(ids)
    }
    assert all(
        1 <= k1 < k2 <= 30 and {group[a], group[b]} <= {k1, k2}
        for a, b, *_, k1, k2 in rows
    )


def all_pairs_affine(rows: list[tuple], folder: str) -> None:
    _assert_all_pilot_pairs(rows, folder)
    replicas = {(id_, row[4:]) for row in rows for id_ in row[:2]}
    per_record = Counter(id_ for id_, _ in replicas)
    per_unit = Counter(unit for _, unit in replicas)
    assert set(per_unit) <= set(itertools.product(range(6), range(5)))
    assert all(unit_count <= 6 for unit_count in per_record.values())
    assert all(
        record_count <= len(per_record) / 4 + 25 for record_count in per_unit.values()
    )


def sample_random_pairs(rows: list[tuple], folder: str) -> None:
    payloads = brute.column(folder, "payload_records", "payload")
    count = len(payloads)
    assert (
        len(rows) == len({row[:2] for row in rows}) == min(10_000, math.comb(count, 2))
    )
    assert all(a < b and (x, y) == (payloads[a], payloads[b]) for a, b, x, y in rows)
    if count >= 300:
        rank_by_id = {id_: n for n, id_ in enumerate(sorted(payloads))}
        decile_counts = Counter(
            rank_by_id[id_] * 10 // count for row in rows for id_ in row[:2]
        )
        assert all(1_700 <= decile_counts[decile] <= 2_300 for decile in range(10))
        mean_rank_gap = np.mean([rank_by_id[b] - rank_by_id[a] for a, b, _, _ in rows])
        assert mean_rank_gap == pytest.approx((count + 1) / 3, rel=0.05)


def similarity_join_custom(rows: list[tuple], folder: str) -> None:
    payloads = brute.column(folder, "pilot_records", "payload")
    matches = brute.edit_distance_pairs(
        {id_: text for id_, text in payloads.items() if text is not None}, 1
    )
    assert_same_rows(rows, [(a, b, 1 / (1 + distance)) for a, b, distance in matches])


def edit_distance_join(rows: list[tuple], folder: str) -> None:
    payloads = brute.column(folder, "payload_records", "payload")
    texts = {id_: text for id_, text in payloads.items() if text}
    assert_same_rows(rows, brute.edit_distance_pairs(texts, 3))


def one_to_one_matches(rows: list[tuple], folder: str) -> None:
    offers = brute.read_token_sets(folder, "offer_sets")
    items = brute.read_token_sets(folder, "catalog_sets")
    assert_same_rows(
        rows, brute.greedy_assignment(brute.jaccard_pairs(offers, 0.8, items))
    )


def match_spanning_forest(rows: list[tuple], folder: str) -> None:
    assert_same_rows(rows, brute.build_spanning_forest(_catalog_pairs(folder, 0.5))[0])


def match_communities(rows: list[tuple], folder: str) -> None:
    community = {id_: label for id_, label, _ in rows}
    pairs = _catalog_pairs(folder, 0.5)
    ids = brute.column(folder, "catalog_sets", "tokens")
    _, trees = brute.build_spanning_forest(
        pair for pair in pairs if community[pair[0]] == community[pair[1]]
    )
    components = {id_: trees.get(id_, {id_}) for id_ in ids}
    assert_same_rows(
        rows, [(id_, min(members), len(members)) for id_, members in components.items()]
    )
    community_weights = defaultdict(Counter)
    for a, b, score in pairs:
        community_weights[a][community[b]] += score
        community_weights[b][community[a]] += score
    for id_, weights in community_weights.items():
        own_weight = weights[community[id_]]
        assert own_weight > 0 and max(weights.values()) <= 1.01 * (
            own_weight + 1
        ), f"{id_} would rather move"
    if folder.endswith("sf0.01"):
        assert any(
            community[a] != community[b] for a, b, _ in pairs
        ), "no chain was cut"


def spread_categories(rows: list[tuple], folder: str) -> None:
    categories = brute.column(folder, "catalog_sets", "category_id")
    assert_same_rows(
        rows, brute.propagate_labels(categories, _catalog_pairs(folder, 0.8))
    )


def approx_jaccard_join(rows: list[tuple], folder: str) -> None:
    _assert_nearly_all(rows, _catalog_pairs(folder, 0.6))


def approx_cosine_join(rows: list[tuple], folder: str) -> None:
    ids, _, scores = brute.compute_cosine_matrix(folder)
    match_indices = np.argwhere(np.triu(scores.round(9) >= 0.9, 1))
    _assert_nearly_all(
        rows, [(ids[a], ids[b], float(scores[a, b])) for a, b in match_indices]
    )


def approx_top_neighbours(rows: list[tuple], folder: str) -> None:
    ids, _, scores = brute.compute_cosine_matrix(folder)
    np.fill_diagonal(scores, -2)
    index = {id_: n for n, id_ in enumerate(ids)}
    top_k_hits = 0
    for item, group in itertools.groupby(sorted(rows), lambda row: row[0]):
        ranked = sorted(group, key=lambda row: (-round(row[3], 9), row[1]))
        assert [row[2] for row in ranked] == [1, 2, 3, 4, 5][
            : len({row[1] for row in ranked})
        ]
        for _, neighbour, _, score in ranked:
            assert score == pytest.approx(
                scores[index[item], index[neighbour]], abs=1e-9
            )
            top_k_hits += (scores[index[item]].round(9) > round(score, 9)).sum() < 5
    assert top_k_hits >= 0.8 * len(ids) * min(5, len(ids) - 1)


def approx_match_counts(rows: list[tuple], folder: str) -> None:
    scores = [score for _, _, score in _catalog_pairs(folder, 0.5)]
    estimates = dict(rows)
    assert len(rows) == 3 and estimates[50] >= estimates[70] >= estimates[90] >= 0
    for percent, estimate in rows:
        exact_count = sum(score >= percent / 100 for score in scores)
        assert abs(estimate - exact_count) <= max(10, 0.2 * exact_count)


def approx_score_quantiles(rows: list[tuple], folder: str) -> None:
    ids, _, matrix = brute.compute_cosine_matrix(folder)
    scores = matrix[np.triu_indices(len(ids), 1)]
    assert sorted(dict(rows)) == ([1, 10, 25, 50, 75, 90, 99] if len(scores) else [])
    for percentile, score in rows:
        assert 100 * np.mean(scores < score - 1e-6) <= percentile + 0.5
        assert 100 * np.mean(scores > score + 1e-6) <= 100.5 - percentile


def learned_match_join(rows: list[tuple], folder: str) -> None:
    expected = [(a, b, a % 5 == 0) for a, b, _ in _catalog_pairs(folder, 0.5)]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)
    held_out = {frozenset(row[:2]): row[3] for row in rows if row[2]}
    labelled_predictions = [
        (held_out[frozenset((a, b))], label)
        for _, a, b, label in collect_rows(
            pq.read_table(f"{folder}/pair_reviews.parquet")
        )
        if label is not None and frozenset((a, b)) in held_out
    ]
    if len(labelled_predictions) >= 50:
        probabilities, labels = np.array(labelled_predictions, dtype=float).T
        assert np.mean((probabilities - labels) ** 2) <= max(0.08, 0.75 * labels.var())


def learned_vector_groups(rows: list[tuple], folder: str) -> None:
    ids, vectors, _ = brute.compute_cosine_matrix(folder)
    assert [row[0] for row in sorted(rows)] == ids
    if not ids:
        return
    assignments, similarities = (
        np.array([row[n] for row in sorted(rows)]) for n in (1, 2)
    )
    cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
    centroids = np.array(
        [vectors[assignments == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    centroid_scores = (
        vectors @ (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).T
    )
    assert set(cluster_ids) <= set(range(1, 31))
    assert similarities == pytest.approx(
        centroid_scores[np.arange(len(ids)), cluster_indices], abs=1e-9
    )
    assert np.mean(centroid_scores.max(axis=1) <= similarities + 1e-6) >= 0.95
    assert len(cluster_ids) >= 20 or len(np.unique(vectors.round(9), axis=0)) < 200


def learned_candidate_rules(rows: list[tuple], folder: str) -> None:
    steps = sorted(rows)
    assert [step[0] for step in steps] == list(range(1, len(steps) + 1))
    assert [step[3] for step in steps] == list(
        itertools.accumulate(step[2] for step in steps)
    )
    assert all(
        previous[5] < current[5] for previous, current in itertools.pairwise(steps)
    )
    item_count = len(brute.column(folder, "catalog_sets", "tokens"))
    if item_count >= 1_000:
        _, _, _, comparisons, _, recall, held_out_recall = steps[-1]
        assert min(recall, held_out_recall) > 0.85 and comparisons < 0.02 * math.comb(
            item_count, 2
        )


def learned_candidate_pairs(rows: list[tuple], folder: str) -> None:
    candidate_pairs = {row[:2] for row in rows}
    assert len(candidate_pairs) == len(rows) and all(
        a < b and rule for a, b, rule in rows
    )
    if len(brute.column(folder, "catalog_sets", "tokens")) >= 1_000:
        assert (
            np.mean(
                [pair[:2] in candidate_pairs for pair in _catalog_pairs(folder, 0.8)]
            )
            > 0.95
        )
