"""Single-task algorithms that finish iterative graph jobs once the remaining subgraph is small.

Each distributed iteration resolves most of the remaining graph but costs several Spark jobs, and
the last few long chains can take dozens of iterations. Once a count shows that an independent
subgraph fits in one task, these functions finish it with the same result as further iterations.

This module imports nothing from the package and is pickled by value with the tasks that use it.
"""

import itertools
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def finish_forest(edges: pa.Table) -> pa.Table:
    """Run Kruskal's algorithm and return each merged ``node`` with its ``link`` and ``root``."""
    edges = edges.sort_by("link")
    parent, edge_indices = {}, []

    def find_root(node):
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for index, endpoints in enumerate(_iter_rows(edges, "u", "v")):
        low_root, high_root = sorted(map(find_root, endpoints))
        if low_root != high_root:
            parent[high_root] = low_root
            edge_indices.append(index)
    node_type = edges["u"].type
    return pa.table(
        {
            "node": pa.array(list(parent), node_type),
            "root": pa.array([find_root(node) for node in list(parent)], node_type),
            "link": edges["link"].take(pa.array(edge_indices, pa.int64())),
        }
    )


def finish_spread(frontier: pa.Table, arcs: pa.Table) -> pa.Table:
    """Run a breadth-first search from ``frontier`` and return each newly reached ``id``.

    Each gets its ``hops`` and the ``label`` of its nearest source, with ties broken by lowest label.
    """
    adjacency = defaultdict(list)
    for source, target in _iter_rows(arcs, "source", "target"):
        adjacency[source].append(target)
    visited = {}
    current_level = list(_iter_rows(frontier, "label", "hops", "id"))
    while current_level:
        next_level = []
        for label, hops, source in sorted(current_level):
            for target in adjacency[source]:
                if target not in visited:
                    visited[target] = {"id": target, "hops": hops + 1, "label": label}
                    next_level.append((label, hops + 1, target))
        current_level = next_level
    return pa.Table.from_pylist(
        list(visited.values()), frontier.drop_columns("share").schema
    )


def finish_assignment(bids: pa.Table, stock: pa.Table) -> pa.Table:
    """Greedily assign each ``id_a`` the lowest available ``id_b`` from the groups it bids on.

    Bids are processed by descending ``score``, then ascending ``id_a``.
    """
    available = defaultdict(list)
    for group, item in sorted(_iter_rows(stock, "grp", "id_b"), reverse=True):
        available[group].append(item)
    sorted_bids = bids.sort_by([("score", "descending"), ("id_a", "ascending")])
    assignments = {}
    for (score, bidder), tied_bids in itertools.groupby(
        _iter_rows(sorted_bids, "score", "id_a", "grp"), lambda bid: bid[:2]
    ):
        candidate_pools = [
            available[group] for _, _, group in tied_bids if available[group]
        ]
        if candidate_pools and bidder not in assignments:
            item = min(candidate_pools, key=lambda pool: pool[-1]).pop()
            assignments[bidder] = {"id_a": bidder, "id_b": item, "score": score}
    schema = pa.schema([bids.field("id_a"), stock.field("id_b"), bids.field("score")])
    return pa.Table.from_pylist(list(assignments.values()), schema)


def _iter_rows(table: pa.Table, *columns: str):
    return zip(*(table[name].to_pylist() for name in columns))
