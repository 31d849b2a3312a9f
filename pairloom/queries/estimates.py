"""Approximate and machine learning queries. Tests check that they stay within their error bounds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators import (
    approximate,
    blocking,
    dense_joins,
    vector_groups,
    vector_reports,
)
from pairloom.operators.verdicts import (
    find_best_thresholds,
    predict_match_probabilities,
    compute_precision_recall,
)
from pairloom.queries.inputs import (
    catalog,
    build_catalog_graph,
    catalog_sets,
    dense_vectors,
    load_item_entries,
    load_verdicts,
)

# Predicate for the holdout pairs, which are excluded from training and used for evaluation.
HELD_OUT = "id_a % 5 = 0"

_SCORED_VERDICTS = """(
    WITH sets AS (
        SELECT item_id, category_id, list_distinct(tokens) AS tags
        FROM catalog_sets WHERE len(tags) > 0)
    SELECT is_match, if(a.category_id = b.category_id, a.category_id, NULL) AS category_id,
           len(list_intersect(a.tags, b.tags)) AS shared,
           len(list_distinct(a.tags || b.tags)) AS either, shared / either AS score
    FROM pair_reviews JOIN sets a ON a.item_id = item_a JOIN sets b ON b.item_id = item_b
    WHERE is_match IS NOT NULL AND item_a != item_b)"""


def approx_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find item pairs with a Jaccard similarity of at least 0.6; a few may be missed."""
    return approximate.approx_jaccard_graph(catalog_sets(spark, folder), 0.6).pairs()


def approx_cosine_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find dense vector pairs with a cosine similarity of at least 0.9; a few may be missed."""
    return approximate.approx_cosine_graph(dense_vectors(spark, folder), 0.9).pairs()


def approx_top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each dense vector."""
    neighbours = dense_joins.approx_neighbours(dense_vectors(spark, folder), 5)
    return neighbours.selectExpr(
        "id AS item_id", "partner AS neighbour_id", "place", "score"
    )


def approx_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of matching item pairs at Jaccard thresholds of 50%, 70% and 90%."""
    return approximate.estimate_match_counts(catalog_sets(spark, folder), (50, 70, 90))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cosine similarity percentiles over all pairs of dense vectors."""
    return vector_reports.estimate_score_quantiles(
        dense_vectors(spark, folder), (1, 10, 25, 50, 75, 90, 99)
    )


def review_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at each Jaccard threshold against human review labels."""
    return compute_precision_recall(
        load_verdicts(spark, folder), catalog_sets(spark, folder), range(0, 101, 10)
    )


REVIEW_PRECISION_RECALL_SQL = f"""
    SELECT pct::INT AS threshold_pct,
           count(*) FILTER (shared * 100 >= pct * either) AS predicted,
           count(*) FILTER (shared * 100 >= pct * either AND is_match) AS correct,
           correct / nullif(predicted, 0) AS precision_rate,
           correct / nullif(count(*) FILTER (is_match), 0) AS recall_rate
    FROM range(0, 101, 10) t(pct) LEFT JOIN {_SCORED_VERDICTS} ON true GROUP BY pct"""


def learned_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the Jaccard threshold that maximizes F1 on each category's review labels."""
    sets = catalog_sets(spark, folder, "category_id")
    return find_best_thresholds(load_verdicts(spark, folder), sets, "category_id")


LEARNED_THRESHOLD_SQL = f"""
    WITH judged AS {_SCORED_VERDICTS}
    SELECT category_id, threshold,
           2 * count(*) FILTER (score >= threshold AND is_match)
           / (count(*) FILTER (score >= threshold) + count(*) FILTER (is_match)) AS f1,
           count(*) AS reviews
    FROM (SELECT DISTINCT category_id, score AS threshold FROM judged)
    JOIN judged USING (category_id)
    GROUP BY category_id, threshold HAVING bool_or(is_match)
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY f1 DESC, threshold DESC) = 1"""


def learned_match_join(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a match probability for each item pair with a Jaccard similarity of at least 0.5."""
    predictions = predict_match_probabilities(
        build_catalog_graph(spark, folder, 0.5).pairs(),
        load_verdicts(spark, folder).filter(f"NOT {HELD_OUT}"),
        catalog_sets(spark, folder, "title"),
        load_item_entries(spark, folder),
    )
    return predictions.selectExpr(
        "id_a", "id_b", f"{HELD_OUT} AS held_out", "probability"
    )


def learned_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the dense vectors into 30 groups by similarity."""
    assignments = vector_groups.cluster_vectors(dense_vectors(spark, folder), 30)
    return assignments.withColumnRenamed("id", "item_id")


def _load_items_and_rules(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, Column]]:
    columns = ("tokens", "title", "category_id")
    return catalog(spark, folder, *columns), blocking.standard_rules(*columns)


def learned_candidate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a few blocking rules that cover most true matches; report cost and holdout recall."""
    items, rules = _load_items_and_rules(spark, folder)
    return blocking.learn_rules(
        items, rules, load_verdicts(spark, folder), F.expr(HELD_OUT)
    )


def learned_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Generate candidate pairs from the learned blocking rules, each tagged with its rule."""
    items, rules = _load_items_and_rules(spark, folder)
    selected_rules = sorted(learned_candidate_rules(spark, folder).collect())
    return blocking.rule_candidates(
        items, {row.rule: rules[row.rule] for row in selected_rules}
    )
