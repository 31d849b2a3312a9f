"""Queries that aggregate, cluster and traverse the catalog's match graph."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.operators import clusters, match_reports
from pairloom.operators.clumps import jaccard_connections
from pairloom.queries.inputs import (
    CATALOG_MEMBERS_SQL,
    symmetric_pairs_sql,
    catalog,
    build_catalog_graph,
    catalog_sets,
    jaccard_sql,
    overlaps_sql,
)

MATCH_THRESHOLD = 0.8
LOOSE_THRESHOLD = 0.5

_MATCHES = symmetric_pairs_sql(jaccard_sql(CATALOG_MEMBERS_SQL, MATCH_THRESHOLD))


def components_sql(nodes: str, edges: str) -> str:
    """Build a subquery mapping each node ``id`` to its smallest reachable id, ``component_id``."""
    return f"""(
        WITH RECURSIVE reach(id, origin) AS (
            SELECT id, id FROM {nodes}
            UNION SELECT partner, origin FROM reach JOIN {edges} USING (id) WHERE origin < partner)
        SELECT id, min(origin) AS component_id FROM reach GROUP BY id)"""


def item_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count and best score for each item."""
    graph = build_catalog_graph(spark, folder, MATCH_THRESHOLD)
    counts = match_reports.match_counts(graph, catalog(spark, folder))
    return counts.withColumnRenamed("id", "item_id")


ITEM_MATCH_COUNTS_SQL = f"""
    SELECT item_id, count(partner) AS match_count, max(score) AS best_score
    FROM catalog_sets LEFT JOIN {_MATCHES} ON id = item_id GROUP BY item_id"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matching pairs and items at each threshold from 50% to 100%."""
    graph = build_catalog_graph(spark, folder, LOOSE_THRESHOLD)
    return match_reports.threshold_sweep(graph, range(50, 101, 5))


THRESHOLD_SWEEP_SQL = f"""
    SELECT pct::INT AS threshold_pct, count(id_a) AS pairs,
           len(list_distinct(list(id_a) || list(id_b))) AS matched_items
    FROM range(50, 101, 5) t(pct)
    LEFT JOIN {overlaps_sql(CATALOG_MEMBERS_SQL)} ON shared * 100 >= pct * (size_a + size_b - shared)
    GROUP BY pct"""


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of sources, compute the share of the first's items matched in the second."""
    graph = build_catalog_graph(spark, folder, MATCH_THRESHOLD)
    return match_reports.source_overlap(
        graph, catalog(spark, folder, "source_name AS source")
    )


SOURCE_OVERLAP_SQL = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY source_name) AS listed FROM catalog_sets)
    SELECT a.source_name AS source_a, b.source_name AS source_b,
           count(DISTINCT id) AS matched_items, matched_items / any_value(a.listed) AS share
    FROM {_MATCHES} JOIN items a ON a.item_id = id JOIN items b ON b.item_id = partner
    WHERE source_a IS NOT NULL AND source_b IS NOT NULL GROUP BY source_a, source_b"""


def previous_match_asof(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, return the most recent match listed before it (an as-of join)."""
    graph = build_catalog_graph(spark, folder, MATCH_THRESHOLD)
    previous_matches = match_reports.previous_match(
        graph, catalog(spark, folder, "listed_at AS time")
    )
    return previous_matches.withColumnRenamed("id", "item_id")


PREVIOUS_MATCH_ASOF_SQL = f"""
    SELECT id AS item_id, partner AS previous_id, score,
           (epoch_us(a.listed_at) - epoch_us(b.listed_at)) / 1e6 AS gap_seconds
    FROM {_MATCHES} JOIN catalog_sets a ON a.item_id = id JOIN catalog_sets b ON b.item_id = partner
    WHERE b.listed_at < a.listed_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY b.listed_at DESC, partner) = 1"""


def match_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each item to its connected component in the match graph."""
    graph = jaccard_connections(catalog_sets(spark, folder), MATCH_THRESHOLD)
    components = clusters.match_components(graph, catalog(spark, folder))
    return components.withColumnRenamed("id", "item_id")


MATCH_COMPONENTS_SQL = f"""
    WITH items AS (SELECT item_id AS id FROM catalog_sets), arcs AS MATERIALIZED {_MATCHES}
    SELECT id AS item_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
    FROM {components_sql("items", "arcs")}"""


def match_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum spanning forest of the matches scoring at least 0.5."""
    return clusters.strongest_links(build_catalog_graph(spark, folder, LOOSE_THRESHOLD))


def match_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each item to a community detected among the matches scoring at least 0.5."""
    graph = build_catalog_graph(spark, folder, LOOSE_THRESHOLD)
    communities = clusters.match_communities(graph, catalog(spark, folder))
    return communities.withColumnRenamed("id", "item_id")


def spread_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing categories by propagating from the nearest categorized item in the graph."""
    graph = build_catalog_graph(spark, folder, MATCH_THRESHOLD)
    filled = clusters.fill_missing_labels(
        graph, catalog(spark, folder, "category_id AS label")
    )
    return filled.toDF("item_id", "category_id", "hops")
