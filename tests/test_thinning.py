"""Test that sparsified match graphs are small and yield the same clusters as the full graphs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pairloom.operators.clusters import density_clusters
from pairloom.operators.dense_joins import dense_graph
from pairloom.plans.limits import MATRIX_ROWS
from tests import brute_force as brute
from tests.compare import collect_rows

EDGE_ENDPOINTS = st.tuples(st.integers(0, 11), st.integers(0, 11))


def get_clusters_and_other_links(links, min_degree: int) -> tuple[set, set]:
    """Return clusters of core nodes (degree >= ``min_degree``) and the edges of all other nodes."""
    edges = {(min(edge), max(edge)) for edge in links if edge[0] != edge[1]}
    degrees = Counter(node for edge in edges for node in edge)
    core_nodes = {node for node, degree in degrees.items() if degree >= min_degree}
    core_edges = {edge for edge in edges if core_nodes.issuperset(edge)}
    _, trees = brute.build_spanning_forest([(*edge, 1.0) for edge in core_edges])
    return {
        frozenset(trees.get(node, {node})) for node in core_nodes
    }, edges - core_edges


def create_vector_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": list(matrix)})
    )


@pytest.mark.parametrize("by_cells", [False, True])
def test_sparsified_graph_preserves_loose_clusters(spark, caplog, by_cells):
    session = spark.newSession()
    session.conf.set(MATRIX_ROWS.setting, "100" if by_cells else "1000")
    rng = np.random.default_rng(0)
    noise_scale = rng.uniform(0.05, 0.6, (900, 1))
    matrix = rng.normal(size=(30, 16)).repeat(30, axis=0) + noise_scale * rng.normal(
        size=(900, 16)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    all_edges = np.argwhere(np.triu(matrix @ matrix.T >= 0.95, 1)).tolist()
    with caplog.at_level("INFO", "pairloom"):
        graph = dense_graph(create_vector_df(session, matrix), 0.95, thin_to=3)
    retained_edges = collect_rows(graph.links.select("id_a", "id_b"))
    assert ("visiting cells" in caplog.text) == by_cells
    assert len(retained_edges) == len(set(retained_edges)) < len(all_edges)
    assert get_clusters_and_other_links(
        retained_edges, 3
    ) == get_clusters_and_other_links(all_edges, 3)


def test_large_dense_cluster_is_recovered_from_few_edges(spark):
    count = 20_000
    cluster_points = 1 + 0.05 * np.random.default_rng(1).normal(size=(count, 8))
    vectors = create_vector_df(spark, np.vstack([cluster_points, -cluster_points[:1]]))
    graph = dense_graph(vectors, 0.9, thin_to=3).materialized()
    assert graph.links.count() < 20 * count
    cluster_sizes = density_clusters(graph, 3).groupBy("kind", "cluster_id").count()
    assert set(collect_rows(cluster_sizes)) == {("core", 0, count), ("noise", None, 1)}
