"""Similarity join queries for token sets and short texts."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.functions.text import shingles
from pairloom.operators import assignment, edit_join, funnel, match_reports, set_joins
from pairloom.operators.duplicates import CrossMatches
from pairloom.operators.features import sets_of, token_sets
from pairloom.operators.searches import SavedSearches
from pairloom.plans.scratch import materialize
from pairloom.queries.inputs import (
    CATALOG_MEMBERS_SQL,
    symmetric_pairs_sql,
    catalog,
    build_catalog_graph,
    catalog_sets,
    jaccard_sql,
    members_sql,
    offer_sets,
    overlaps_sql,
    payloads,
    watch_sets,
    words_sql,
)
from pairloom.sources.tables import read_table

_OFFER_OVERLAPS = overlaps_sql(
    members_sql("offer_sets", "offer_id"), CATALOG_MEMBERS_SQL
)


def _match_offers_to_catalog(
    spark: SparkSession, folder: str, threshold: float
) -> CrossMatches:
    offers_df = offer_sets(spark, folder)
    items_df = catalog_sets(spark, folder)
    return set_joins.jaccard_between(offers_df, items_df, threshold)


def jaccard_join_exhaustive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Jaccard scores for all pairs of pilot records with tags, including disjoint pairs."""
    records_df = read_table(spark, folder, "pilot_records")
    return set_joins.compute_jaccard_scores(sets_of(records_df, "record_id", "tokens"))


JACCARD_JOIN_EXHAUSTIVE_SQL = """
    WITH sets AS (
        SELECT record_id, list_distinct(tokens) AS tags FROM pilot_records WHERE len(tags) > 0)
    SELECT a.record_id AS id_a, b.record_id AS id_b, len(list_intersect(a.tags, b.tags)) AS shared,
           shared / len(list_distinct(a.tags || b.tags)) AS score
    FROM sets a JOIN sets b ON a.record_id < b.record_id"""


def jaccard_join_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog item pairs whose token sets have a Jaccard score of at least 0.8."""
    return set_joins.jaccard_join(catalog_sets(spark, folder), 0.8)


JACCARD_JOIN_PRUNED_SQL = jaccard_sql(CATALOG_MEMBERS_SQL, 0.8)


def pruning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate pairs left after each filter of the catalog join at threshold 0.8."""
    return funnel.pruning_funnel(catalog_sets(spark, folder), 0.8)


def jaccard_join_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Match items within each category using its own threshold, defaulting to 0.8."""
    sets_df = catalog_sets(spark, folder, "category_id")
    rules_df = read_table(spark, folder, "category_rules")
    return set_joins.jaccard_join_within(sets_df, "category_id", rules_df, 0.8)


JACCARD_JOIN_BY_CATEGORY_SQL = f"""
    SELECT a.category_id, id_a, id_b, score
    FROM {overlaps_sql(CATALOG_MEMBERS_SQL)}
    JOIN catalog_sets a ON a.item_id = id_a
    JOIN catalog_sets b ON b.item_id = id_b AND b.category_id = a.category_id
    LEFT JOIN category_rules r ON r.category_id = a.category_id
    WHERE score >= CASE WHEN min_score > 0 AND min_score <= 1 THEN min_score ELSE 0.8 END"""


def containment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return item pairs where at least 90% of one item's tokens are contained in the other."""
    return set_joins.containment_join(catalog_sets(spark, folder), 0.9)


CONTAINMENT_JOIN_SQL = f"""
    SELECT id_a AS inner_id, id_b AS outer_id, shared / size_a AS score
    FROM {overlaps_sql(CATALOG_MEMBERS_SQL, CATALOG_MEMBERS_SQL)}
    WHERE id_a != id_b AND shared * 10 >= size_a * 9"""


def shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Match item titles on five-character shingles to tolerate typos, at Jaccard threshold 0.8."""
    shingles_df = token_sets(catalog(spark, folder, "title"), "id", "title", shingles)
    return set_joins.jaccard_join(materialize(shingles_df), 0.8)


SHINGLE_JOIN_SQL = jaccard_sql(
    members_sql(
        f"(SELECT item_id, array_to_string({words_sql('title')}, ' ') AS line FROM catalog_sets)",
        "item_id",
        "[substring(line, i, 5) FOR i IN range(1, length(line) - 3)]",
    ),
    0.8,
)


def edit_distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return record pairs whose payloads have an edit distance of at most three."""
    records_df = payloads(spark, folder, "payload_records")
    return edit_join.edit_distance_join(records_df, "record_id", "payload", 3)


def jaccard_join_two_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return all (offer, catalog item) pairs with a Jaccard score of at least 0.8."""
    return (
        _match_offers_to_catalog(spark, folder, 0.8)
        .pairs()
        .toDF("offer_id", "item_id", "score")
    )


JACCARD_JOIN_TWO_TABLES_SQL = f"""
    SELECT id_a AS offer_id, id_b AS item_id, score FROM {_OFFER_OVERLAPS} WHERE score >= 0.8"""


def best_catalog_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer's most similar catalog item, or nulls if none scores at least 0.5."""
    offers_df = read_table(spark, folder, "offer_sets").selectExpr("offer_id AS id")
    best_matches_df = match_reports.best_match(
        _match_offers_to_catalog(spark, folder, 0.5), offers_df
    )
    return best_matches_df.toDF("offer_id", "item_id", "score")


BEST_CATALOG_MATCH_SQL = f"""
    SELECT offer_id, id_b AS item_id, score
    FROM offer_sets LEFT JOIN {_OFFER_OVERLAPS} ON id_a = offer_id AND score >= 0.5
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY score DESC, id_b) = 1"""


def one_to_one_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily match offers to catalog items one-to-one by descending score, at threshold 0.8."""
    matches_df = assignment.match_one_to_one(
        _match_offers_to_catalog(spark, folder, 0.8)
    )
    return matches_df.toDF("offer_id", "item_id", "score")


def top_neighbours_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's five nearest neighbours with a Jaccard score of at least 0.5."""
    neighbours_df = match_reports.top_neighbours(
        build_catalog_graph(spark, folder, 0.5), 5
    )
    return neighbours_df.toDF("item_id", "place", "neighbour_id", "score")


TOP_NEIGHBOURS_JACCARD_SQL = f"""
    SELECT id AS item_id,
           (row_number() OVER (PARTITION BY id ORDER BY score DESC, partner))::INT AS place,
           partner AS neighbour_id, score
    FROM {symmetric_pairs_sql(jaccard_sql(CATALOG_MEMBERS_SQL, 0.5))} QUALIFY place <= 5"""


def top_pairs_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most similar pairs of non-identical sets, without a score threshold."""
    return set_joins.find_top_pairs(catalog_sets(spark, folder), 100)


TOP_PAIRS_JACCARD_SQL = f"""
    SELECT (row_number() OVER (ORDER BY score DESC, id_a, id_b))::INT AS place, id_a, id_b, score
    FROM {overlaps_sql(CATALOG_MEMBERS_SQL)} WHERE score < 1 QUALIFY place <= 100"""


def watch_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar catalog items for each saved search."""
    top_items_df = SavedSearches(watch_sets(spark, folder)).top_items(
        catalog_sets(spark, folder), 10
    )
    return top_items_df.selectExpr(
        "id_a AS watch_id", "place", "id_b AS item_id", "score"
    )


WATCH_TOP_ITEMS_SQL = f"""
    SELECT id_a AS watch_id,
           (row_number() OVER (PARTITION BY id_a ORDER BY score DESC, id_b))::INT AS place,
           id_b AS item_id, score
    FROM {overlaps_sql(members_sql("watch_sets", "watch_id"), CATALOG_MEMBERS_SQL)}
    QUALIFY place <= 10"""
