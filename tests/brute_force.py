"""Brute-force reference implementations of the library's algorithms."""

import itertools
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq


def column(base_dir: str, table_name: str, column_name: str) -> dict:
    """Read one column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{base_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def read_token_sets(base_dir: str, table_name: str) -> dict[int, frozenset]:
    """Read a table's non-empty token sets, keyed by id."""
    token_lists = column(base_dir, table_name, "tokens")
    token_sets = {
        id_: frozenset(tokens or ()) - {None} for id_, tokens in token_lists.items()
    }
    return {id_: tokens for id_, tokens in token_sets.items() if tokens}


def jaccard_pairs(
    left: dict, threshold: float, right: dict | None = None
) -> list[tuple]:
    """Return pairs with Jaccard similarity >= ``threshold``; self-join if ``right`` is omitted."""
    if right is None:
        pairs = itertools.combinations(sorted(left.items()), 2)
    else:
        pairs = itertools.product(left.items(), right.items())
    overlaps = ((a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in pairs)
    return [
        (a, b, n / (total - n))
        for a, b, n, total in overlaps
        if n / (total - n) >= threshold
    ]


def compute_cosine_matrix(base_dir: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the sorted ids, unit vectors and cosine similarity matrix of valid dense vectors."""
    vectors = column(base_dir, "dense_vectors", "embedding")
    ids = sorted(
        id_
        for id_, vector in vectors.items()
        if len(vector or ()) == 48 and None not in vector
        if np.isfinite(vector).all() and any(vector)
    )
    matrix = np.array([vectors[id_] for id_ in ids]).reshape(-1, 48)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return ids, matrix, matrix @ matrix.T


def edit_distance(a: str, b: str, limit: int) -> int:
    """Compute the Levenshtein distance by dynamic programming, capped at ``limit + 1``."""
    if abs(len(a) - len(b)) > limit or len(set(a) ^ set(b)) > 2 * limit:
        return limit + 1
    row = {j: j for j in range(limit + 1)}
    for i in range(1, len(a) + 1):
        prev_row, row = row, {0: i}
        for j in range(max(1, i - limit), min(len(b), i + limit) + 1):
            substitution = prev_row.get(j - 1, limit + 1) + (a[i - 1] != b[j - 1])
            row[j] = min(
                substitution, prev_row.get(j, limit) + 1, row.get(j - 1, limit) + 1
            )
    return min(row[len(b)], limit + 1)


def edit_distance_pairs(texts: dict[int, str], limit: int) -> list[tuple]:
    """Return all pairs of texts with an edit distance of at most ``limit``."""
    char_bits = {
        char: 1 << bit for bit, char in enumerate(set("".join(texts.values())))
    }
    char_masks = sorted(
        (id_, sum(map(char_bits.get, set(text)))) for id_, text in texts.items()
    )
    distances = (
        (a, b, edit_distance(texts[a], texts[b], limit))
        for (a, x), (b, y) in itertools.combinations(char_masks, 2)
        if (x ^ y).bit_count() <= 2 * limit
    )
    return [pair for pair in distances if pair[2] <= limit]


def sort_by_score_desc(pairs: Iterable[tuple]) -> list[tuple]:
    """Sort pairs by descending score, breaking ties by id."""
    return sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1]))


def build_spanning_forest(pairs: Iterable[tuple]) -> tuple[list[tuple], dict[int, set]]:
    """Return the maximum spanning forest's edges (Kruskal) and each linked id's component."""
    components, edges = {}, []
    for a, b, score in sort_by_score_desc(pairs):
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            edges.append((a, b, score))
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return edges, components


def greedy_assignment(pairs: Iterable[tuple]) -> list[tuple]:
    """Build a one-to-one matching greedily, in descending score order."""
    matched_left = set()
    matched_right = set()
    matches = []
    for a, b, score in sort_by_score_desc(pairs):
        if a not in matched_left and b not in matched_right:
            matched_left.add(a)
            matched_right.add(b)
            matches.append((a, b, score))
    return matches


def propagate_labels(labels: dict, pairs: Iterable[tuple]) -> list[tuple]:
    """Return each id with its own or nearest label and hop count; ties take the smallest label."""
    adjacency = defaultdict(set)
    for a, b, _ in pairs:
        adjacency[a].add(b)
        adjacency[b].add(a)
    visited = {id_: (label, 0) for id_, label in labels.items() if label is not None}
    for hops in itertools.count(1):
        frontier = {
            id_: (min(visited[node][0] for node in neighbours if node in visited), hops)
            for id_, neighbours in adjacency.items()
            if id_ not in visited and any(node in visited for node in neighbours)
        }
        if not frontier:
            return [(id_, *visited.get(id_, (None, None))) for id_ in labels]
        visited |= frontier
