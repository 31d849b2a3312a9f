"""Cluster rows by their matches, using the ``MatchGraph`` from any join."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.remainders import finish_spread
from pairloom.operators.connectivity import (
    components,
    label_components,
    spanning_forest,
    split_components,
)
from pairloom.operators.duplicates import MatchGraph, with_leaders
from pairloom.plans.limits import BROADCAST_ROWS, TASK_ROWS, require_convergence
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import auto_salted_lookup, narrow_lookup


def match_components(graph: MatchGraph, ids: DataFrame) -> DataFrame:
    """Return the smallest id and the size of the connected component of each ``id`` in ``ids``."""
    graph = graph.materialized()
    return _assign_row_components(graph, graph.links, ids)


def strongest_links(graph: MatchGraph) -> DataFrame:
    """Return the maximum spanning forest, which preserves connectivity at every threshold."""
    graph = graph.materialized()
    # A non-leader's match always ranks below the same match of its leader, so build the forest
    # from the leaders and attach every other member as a leaf through its best match.
    duplicate_arcs = (
        graph.arcs().filter("members > 1").withColumn("leader", F.col("id"))
    )
    best_matches = top_n_per_group(
        duplicate_arcs, ["id"], [F.desc("score"), "partner"], 1
    )
    leaves = graph.groups.widen(best_matches, "id", "members").filter("id != leader")
    return spanning_forest(graph.links).union(
        leaves.select(F.least("id", "partner"), F.greatest("id", "partner"), "score")
    )


def match_communities(
    graph: MatchGraph, ids: DataFrame, max_passes: int = 1_000
) -> DataFrame:
    """Detect communities by label propagation, returning ``community_id`` and ``community_size``.

    A community is a connected set of rows that converge to one label, identified by its smallest
    id. A row that would be a singleton joins its best match, which cannot merge two communities.
    Raises ``RuntimeError`` if the labels have not converged after ``max_passes``.
    """
    graph = graph.materialized()
    arcs = graph.arcs().filter("id != partner")
    labels = _propagate_labels(arcs, graph.groups.leaders, max_passes)
    edges = arcs.withColumnsRenamed({"id": "id_a", "partner": "id_b"})
    labelled_edges = with_leaders(edges, graph.groups.described_by(labels))
    flagged_edges = materialize(
        labelled_edges.selectExpr(
            "id_a", "id_b", "members", "score", "label_a != label_b AS is_cut"
        )
    )
    best_matches = top_n_per_group(
        flagged_edges.filter("members = 1"),
        ["id_a"],
        ["is_cut", F.desc("score"), "id_b"],
        1,
    )
    community_edges = flagged_edges.filter("NOT is_cut AND id_a < id_b").union(
        best_matches.filter("is_cut").drop("place")
    )
    links = community_edges.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    )
    return _assign_row_components(graph, links, ids).toDF(
        "id", "community_id", "community_size"
    )


def density_clusters(graph: MatchGraph, min_neighbours: int) -> DataFrame:
    """Run DBSCAN and return each row's ``kind`` (core, border or noise) and ``cluster_id``.

    A cluster's id is its smallest core row id. A border row takes the smallest adjacent cluster id.
    """
    graph = graph.materialized()
    arcs = graph.arcs()
    leaders = graph.groups.leaders.select("id", "members")
    degrees = arcs.select("id", "members", "matches").union(
        leaders.withColumn("matches", F.lit(0))
    )
    core_points = materialize(
        degrees.groupBy("id", "members")
        .agg(F.sum("matches").alias("neighbours"))
        .filter(F.col("neighbours") >= min_neighbours)
    )
    core_links = with_leaders(
        graph.links.select("id_a", "id_b"), graph.groups.described_by(core_points)
    )
    clusters = components(core_links, core_points)
    core_clusters = clusters.select("id", "component_id").toDF("id", "own")
    partner_clusters = core_clusters.toDF("partner", "adjacent")
    adjacent_clusters = (
        auto_salted_lookup(
            arcs, partner_clusters, "partner", salt_by="id", bound=graph.groups.count
        )
        .groupBy("id")
        .agg(F.min("adjacent").alias("adjacent"))
    )
    classified = (
        leaders.join(core_clusters, "id", "left")
        .join(adjacent_clusters, "id", "left")
        .selectExpr(
            "id",
            "members",
            "nvl2(own, 'core', nvl2(adjacent, 'border', 'noise')) AS kind",
            "coalesce(own, adjacent) AS cluster_id",
        )
    )
    return graph.groups.widen(classified, "id", "members").drop("members")


def fill_missing_labels(graph: MatchGraph, labels: DataFrame) -> DataFrame:
    """Fill null labels from the nearest labelled row in the match graph.

    ``labels`` has ``id`` and ``label``. The result adds ``hops``, the path length: 0 for an already
    labelled row and null if no label is reachable. Ties are broken by the smallest label.
    """
    graph = graph.materialized()
    seeds = materialize(
        labels.join(graph.groups.membership(), "id")
        .filter("label IS NOT NULL")
        .groupBy(F.col("leader").alias("id"), F.lit(0).alias("hops"))
        .agg(F.min("label").alias("label"))
    )
    # A self-loop on each seed labels its unlabelled duplicates and marks the group as visited.
    cross_group_arcs = graph.arcs().filter("id != partner").select("id", "partner")
    arcs = cross_group_arcs.union(seeds.select("id", "id"))
    endpoints = F.col("source"), F.col("target")
    reachable_arcs = label_components(
        arcs.toDF("source", "target"), *endpoints, needs="source = target"
    )
    group_labels = _breadth_first_search(seeds, reachable_arcs).join(
        graph.groups.leaders.select("id", "members"), "id"
    )
    row_labels = graph.groups.widen(
        group_labels.withColumnRenamed("label", "nearest"), "id", "members"
    )
    return labels.join(row_labels, "id", "left").selectExpr(
        "id", "coalesce(label, nearest) AS label", "nvl2(label, 0, hops) AS hops"
    )


def _propagate_labels(
    arcs: DataFrame, leaders: DataFrame, max_passes: int
) -> DataFrame:
    """Run weighted label propagation (Raghavan et al.) and return each group's ``label``.

    Each group starts with the smallest id in its neighbourhood, then adopts the label with the
    highest total score among its matches. Dense clusters converge early and outvote sparse chains.

    If a group would adopt a label that one of its neighbours is about to drop, only one of the two
    is updated. Every pass then increases the total score within labels, which ensures convergence.

    Only groups that proposed an update, and their neighbours, can propose one in the next pass.
    Large graphs re-evaluate only those groups, which keeps their many late passes cheap.
    """
    # Scale scores to integer thousandths so that ties do not depend on summation order.
    votes, vote_metrics = materialize_with_metrics(
        arcs.selectExpr(
            "id", "partner", "matches * bigint(score * 1000) AS votes"
        ).union(leaders.selectExpr("id", "id", "members * 1000"))
    )

    def join_on_endpoint(
        edges: DataFrame, lookup: DataFrame, join_key: str, *row_counts: int
    ) -> DataFrame:
        other_endpoint = "partner" if join_key == "id" else "id"
        return narrow_lookup(
            edges, lookup, join_key, salt_by=other_endpoint, sizes=row_counts
        )

    labels, label_metrics = materialize_with_metrics(
        votes.groupBy("id").agg(F.min("partner").alias("label"))
    )
    active_votes, active_metrics = votes, vote_metrics
    for iteration in itertools.count():
        # Keep the current label on ties, which stops one label from spreading along a chain.
        proposals, proposal_metrics = materialize_with_metrics(
            join_on_endpoint(
                active_votes,
                labels.toDF("partner", "label"),
                "partner",
                active_metrics.rows,
                label_metrics.rows,
            )
            .groupBy("id", "label")
            .agg(
                F.expr("-sum(votes) AS against"), F.expr("min(id != partner) AS is_new")
            )
            .groupBy("id")
            .agg(
                F.expr("min_by(label, is_new) AS held"),
                F.expr("min(struct(against, is_new, label)).label AS wanted"),
            )
            .filter("wanted != held")
        )
        if not proposal_metrics.rows:
            return labels
        require_convergence("label propagation", iteration, max_passes)
        dropped_labels = proposals.selectExpr("id AS partner", "held AS given_up")
        tie_breakers = [
            f"struct(xxhash64({endpoint}, {iteration}), {endpoint} AS id)"
            for endpoint in ("id", "partner")
        ]
        proposal_arcs = join_on_endpoint(
            active_votes, proposals, "id", active_metrics.rows, proposal_metrics.rows
        )
        deferred_ids = (
            join_on_endpoint(
                proposal_arcs,
                dropped_labels,
                "partner",
                active_metrics.rows,
                proposal_metrics.rows,
            )
            .filter("wanted = given_up")
            .selectExpr(f"greatest({', '.join(tie_breakers)}).id AS id")
        )
        updates = proposals.join(deferred_ids.distinct(), "id", "left_anti")
        if proposal_metrics.rows <= BROADCAST_ROWS.of(updates):
            updates = F.broadcast(updates)
        labels = materialize(
            labels.join(updates, "id", "left").selectExpr(
                "id", "coalesce(wanted, label) AS label"
            )
        )
        if vote_metrics.rows > TASK_ROWS.of(votes):
            affected_ids, affected_metrics = materialize_with_metrics(
                proposal_arcs.selectExpr("partner AS id").distinct()
            )
            active_votes, active_metrics = materialize_with_metrics(
                join_on_endpoint(
                    votes, affected_ids, "id", vote_metrics.rows, affected_metrics.rows
                )
            )


def _breadth_first_search(frontier: DataFrame, arcs: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``frontier``.

    Components that fit in a single task are searched locally, in parallel. Larger ones advance one
    hop per pass, dropping the arcs into visited groups, until they also fit.
    """
    results, schema = [], frontier.schema
    while True:
        local_arcs, arcs = split_components(arcs, salt_by="target")
        local_frontier = frontier.join(
            local_arcs.selectExpr("source AS id", "share").distinct(), "id"
        )
        cogrouped = (
            materialize(local_frontier)
            .groupBy("share")
            .cogroup(local_arcs.groupBy("share"))
        )
        results.append(cogrouped.applyInArrow(finish_spread, schema))
        if arcs is None:
            return reduce(DataFrame.union, results)
        sources = frontier.withColumnRenamed("id", "source")
        frontier = materialize(
            auto_salted_lookup(arcs, sources, "source", salt_by="target")
            .groupBy(F.col("target").alias("id"), (F.col("hops") + 1).alias("hops"))
            .agg(F.min("label").alias("label"))
        )
        results.append(frontier)
        visited = frontier.selectExpr("id AS target")
        arcs = auto_salted_lookup(
            arcs, visited, "target", salt_by="source", how="left_anti"
        )


def _assign_row_components(
    graph: MatchGraph, links: DataFrame, ids: DataFrame
) -> DataFrame:
    assignments = graph.groups.widen(
        components(links, graph.groups.leaders), "id", "members"
    )
    return ids.join(assignments, "id", "left").selectExpr(
        "id",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )
