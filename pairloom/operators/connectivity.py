"""Compute spanning forests and connected components of an edge list with Boruvka's algorithm.

In each pass every node selects its best link, and the resulting trees are contracted to single
nodes. A pass at least halves the node count, regardless of graph diameter. The best link is found
by aggregation, so high-degree nodes are reduced before the shuffle. Joins on hot nodes are salted.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.remainders import finish_forest
from pairloom.plans.limits import TASK_ROWS, get_parallelism
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import KeyCounts, auto_salted_lookup, salted_lookup

# Pointer jumps per Spark job when the trees are too small to need salting.
JUMPS_PER_JOB = 3


def spanning_forest(links: DataFrame) -> DataFrame:
    """Return the maximum spanning forest by ``score``, breaking ties by the ids ``id_a < id_b``."""
    passes, _ = _contract_graph(
        links.selectExpr("struct(-score AS cost, id_a, id_b) AS link")
    )
    forest_links = reduce(
        DataFrame.union, [merges.filter("node != root") for merges in passes]
    )
    return forest_links.selectExpr("link.id_a", "link.id_b", "-link.cost AS score")


def components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``nodes`` (``id``, ``members``) with their ``component_id`` and ``component_size``.

    A component is identified by its smallest id, and its size is the sum of its ``members``.
    """
    aggregates = {"component_id": F.min("id"), "component_size": F.sum("members")}
    return component_totals(links, nodes.select("id", "members"), **aggregates)


def component_totals(
    links: DataFrame, nodes: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-component ``aggregates`` to ``nodes``, which must have a unique ``id``."""
    passes, num_linked_nodes = _contract_graph(
        links.selectExpr("struct(id_a, id_b) AS link")
    )
    *earlier_passes, roots = passes
    for merges in reversed(earlier_passes):
        roots = _replace_with_roots(
            merges, "root", roots, salt_by="node", bound=num_linked_nodes
        )
    joined = nodes.join(roots.selectExpr("node AS id", "root"), "id", "left")
    nodes_with_roots = materialize(joined.withColumn("root", F.coalesce("root", "id")))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    component_stats = nodes_with_roots.groupBy("root").agg(
        *agg_exprs, F.count("*").alias("nodes")
    )
    return salted_lookup(
        nodes_with_roots,
        component_stats,
        ["root"],
        count="nodes",
        largest=num_linked_nodes,
    ).drop("root", "nodes")


def label_components(
    rows: DataFrame, source: Column, target: Column, needs: str = "true"
) -> DataFrame:
    """Add a ``component`` column to ``rows``, each an edge between ``source`` and ``target``.

    Components in which no row satisfies the SQL predicate ``needs`` are dropped.
    """
    edges = rows.withColumns({"node": source, "other": target})
    nodes, metrics = materialize_with_metrics(
        edges.groupBy(F.col("node").alias("id")).agg(
            F.count("*").alias("links"), F.expr(f"bool_or({needs}) AS has")
        ),
        largest=F.max("links"),
    )
    links = edges.filter("node != other").selectExpr("node AS id_a", "other AS id_b")
    assignments = component_totals(
        links, nodes, component=F.min("id"), stays=F.bool_or("has")
    )
    assignments = assignments.filter("stays").selectExpr(
        "id AS node", "links", "component"
    )
    joined = salted_lookup(
        edges,
        assignments,
        ["node"],
        count="links",
        largest=metrics.largest,
        salt_by="other",
    )
    return joined.select(*rows.columns, "component")


def split_components(
    rows: DataFrame, salt_by: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those whose ``component`` fits in one task and the rest (or ``None``).

    Components are independent, so the small ones are hashed into buckets (``share``) that can each
    be processed by a single task.
    """
    rows, metrics = materialize_with_metrics(rows)
    max_rows = TASK_ROWS.of(rows)
    num_buckets = max(get_parallelism(rows), math.ceil(2 * metrics.rows / max_rows))
    bucket_id = F.pmod(F.xxhash64("component"), F.lit(num_buckets))
    oversized = (
        KeyCounts.of(rows, "component", least=max_rows + 1)
        if metrics.rows > max_rows
        else None
    )
    if not oversized or not oversized.largest:
        return rows.withColumn("share", bucket_id), None
    rows_with_counts = materialize(oversized.attach(rows, how="left", salt_by=salt_by))
    fits_in_task = F.isnull("holders")
    small = rows_with_counts.filter(fits_in_task).drop("holders")
    large = rows_with_counts.filter(~fits_in_task).drop("holders")
    return small.withColumn("share", bucket_id), large


def _contract_graph(links: DataFrame) -> tuple[list[DataFrame], int]:
    """Return one table per pass, mapping each ``node`` to its new ``root`` and selected ``link``.

    Also returns the number of nodes that have at least one link.
    """
    edges = links.selectExpr("link.id_a AS u", "link.id_b AS v", "link")
    passes, num_linked_nodes = [], 0
    while True:
        best_links, node_metrics = materialize_with_metrics(
            edges.selectExpr("stack(2, u, v, v, u) AS (node, root)", "link")
            .groupBy("node")
            .agg(
                F.min(F.struct("link", "root")).alias("best"),
                F.count("*").alias("degree"),
            )
            .select("node", "best.root", "best.link", "degree"),
            degree=F.max("degree"),
        )
        passes.append(_find_roots(best_links.drop("degree"), node_metrics.rows))
        num_linked_nodes = max(num_linked_nodes, node_metrics.rows)
        for endpoint in ("u", "v"):
            edges = _replace_with_roots(
                edges, endpoint, passes[-1], salt_by="link", bound=node_metrics.degree
            )
        endpoints = [F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")]
        edges, edge_metrics = materialize_with_metrics(
            edges.filter("u != v").groupBy(*endpoints).agg(F.min("link").alias("link"))
        )
        if edge_metrics.rows == 0:
            return passes, num_linked_nodes
        if edge_metrics.rows <= TASK_ROWS.of(edges):
            return [
                *passes,
                edges.groupBy().applyInArrow(finish_forest, passes[-1].schema),
            ], num_linked_nodes


def _find_roots(best_links: DataFrame, num_nodes: int) -> DataFrame:
    """Resolve each of the ``num_nodes`` nodes in ``best_links`` to its root by pointer jumping."""
    # Each tree has two nodes that point to each other; the smaller one becomes the root.
    parents = best_links.selectExpr("node AS root", "root AS chosen")
    trees = auto_salted_lookup(
        best_links, parents, "root", salt_by="node", bound=num_nodes
    ).selectExpr("node", "if(chosen = node, least(node, root), root) AS root", "link")
    num_jumps = JUMPS_PER_JOB if num_nodes <= TASK_ROWS.of(best_links) else 1
    while True:
        compressed = trees
        for _ in range(num_jumps):
            with_previous_root = compressed.withColumn("before", F.col("root"))
            compressed = _replace_with_roots(
                with_previous_root, "root", trees, salt_by="node", bound=num_nodes
            )
        trees, metrics = materialize_with_metrics(
            compressed, moved=F.expr("count_if(root != before)")
        )
        trees = trees.drop("before")
        if not metrics.moved:
            return trees


def _replace_with_roots(
    rows: DataFrame, column: str, merges: DataFrame, salt_by: str, bound: int
) -> DataFrame:
    """Replace nodes in ``column`` with their known roots. Each occurs in at most ``bound`` rows."""
    root_lookup = merges.select("node", "root").toDF(column, "target")
    joined = auto_salted_lookup(
        rows, root_lookup, column, salt_by=salt_by, bound=bound, how="left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).select(*rows.columns)
