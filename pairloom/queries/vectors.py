"""Queries that join and compare sparse and dense vectors."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.operators import (
    blended,
    clusters,
    dense_joins,
    match_reports,
    matrix_joins,
    sparse_joins,
    vector_reports,
)
from pairloom.operators.features import term_vectors, tfidf_entries, vectors_of
from pairloom.queries.features import TERM_VECTORS_SQL
from pairloom.queries.graphs import components_sql
from pairloom.queries.inputs import (
    CATALOG_MEMBERS_SQL,
    DENSE_VECTORS_SQL,
    DIMENSIONS,
    ITEM_ENTRIES_SQL,
    symmetric_pairs_sql,
    catalog,
    catalog_sets,
    dense_cosine_sql,
    dense_vectors,
    load_item_entries,
    overlaps_sql,
    sparse_cosine_sql,
    valid_vectors_sql,
    words_sql,
)
from pairloom.sources.tables import read_table


def cosine_join_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Return all item pairs whose sparse vectors have a cosine similarity of at least 0.9."""
    return sparse_joins.build_cosine_graph(
        load_item_entries(spark, folder), 0.9
    ).pairs()


COSINE_JOIN_SPARSE_SQL = (
    f"SELECT id_a, id_b, score FROM ({sparse_cosine_sql(ITEM_ENTRIES_SQL, 0.9)})"
)


def cosine_join_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return all document pairs with a term-frequency cosine similarity of at least 0.9."""
    vectors_df = term_vectors(read_table(spark, folder, "documents"), "doc_id", "text")
    return matrix_joins.matrix_cosine_join(vectors_df, 0.9)


_DOCUMENT_ENTRIES = (
    f"(SELECT doc_id AS id, term AS feature, weight FROM ({TERM_VECTORS_SQL}))"
)
COSINE_JOIN_TEXT_SQL = f"""
    SELECT id_a, id_b, score FROM ({sparse_cosine_sql(_DOCUMENT_ENTRIES, 0.9)})"""


def cosine_join_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return all title pairs with a TF-IDF cosine similarity of at least 0.9."""
    entries_df = tfidf_entries(catalog(spark, folder, "title"), "id", "title")
    return sparse_joins.build_cosine_graph(entries_df, 0.9).pairs()


_TITLE_ENTRIES = f"""(
    WITH terms AS (SELECT item_id AS id, unnest({words_sql("title")}) AS feature FROM catalog_sets)
    SELECT id, feature, count(*) * ln((SELECT count(DISTINCT id) FROM terms)
                                      / count(*) OVER (PARTITION BY feature)) AS weight
    FROM terms GROUP BY id, feature)"""
COSINE_JOIN_TFIDF_SQL = (
    f"SELECT id_a, id_b, score FROM ({sparse_cosine_sql(_TITLE_ENTRIES, 0.9)})"
)


def weighted_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all item pairs whose sparse vectors have a weighted Jaccard score of at least 0.7."""
    return sparse_joins.build_weighted_jaccard_graph(
        load_item_entries(spark, folder), 0.7
    ).pairs()


WEIGHTED_JACCARD_JOIN_SQL = f"""
    WITH positive AS (
        SELECT *, sum(weight) OVER (PARTITION BY id) AS mass FROM {ITEM_ENTRIES_SQL} WHERE weight > 0)
    SELECT a.id AS id_a, b.id AS id_b,
           sum(least(a.weight, b.weight))
           / (any_value(a.mass + b.mass) - sum(least(a.weight, b.weight))) AS score
    FROM positive a JOIN positive b ON a.feature = b.feature AND a.id < b.id
    GROUP BY a.id, b.id HAVING round(score, 9) >= 0.7"""


def blended_score_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return item pairs whose token Jaccard and sparse cosine scores average at least 0.8."""
    return blended.blended_join(
        catalog_sets(spark, folder), load_item_entries(spark, folder), 0.8
    )


BLENDED_SCORE_JOIN_SQL = f"""
    SELECT id_a, id_b, j.score AS jaccard, c.score AS cosine, (j.score + c.score) / 2 AS score
    FROM {overlaps_sql(CATALOG_MEMBERS_SQL)} j
    JOIN ({sparse_cosine_sql(ITEM_ENTRIES_SQL, 0)}) c USING (id_a, id_b)
    WHERE round((j.score + c.score) / 2, 9) >= 0.8"""


def feature_cosine_join(spark: SparkSession, folder: str) -> DataFrame:
    """Match feature columns at cosine threshold 0.9, for features present in at least five items."""
    return sparse_joins.feature_cosine_join(
        load_item_entries(spark, folder), 0.9, least_items=5
    )


_FEATURE_COLUMNS = f"""(
    SELECT e.feature AS id, e.id AS feature, weight FROM {ITEM_ENTRIES_SQL} e
    QUALIFY count(*) OVER (PARTITION BY e.feature) >= 5)"""
FEATURE_COSINE_JOIN_SQL = f"""
    SELECT id_a AS feature_a, id_b AS feature_b, shared AS shared_items, score
    FROM ({sparse_cosine_sql(_FEATURE_COLUMNS, 0.9)})"""


def mutual_best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return mutual nearest neighbours with a sparse cosine similarity of at least 0.8."""
    return match_reports.mutual_best(
        sparse_joins.build_cosine_graph(load_item_entries(spark, folder), 0.8)
    )


MUTUAL_BEST_MATCHES_SQL = f"""
    WITH best AS (
        SELECT * FROM {symmetric_pairs_sql(sparse_cosine_sql(ITEM_ENTRIES_SQL, 0.8))}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, partner) = 1)
    SELECT a.id AS id_a, b.id AS id_b, a.score
    FROM best a JOIN best b ON a.partner = b.id AND b.partner = a.id AND a.id < b.id"""


def match_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three contributing features for each sparse cosine match at threshold 0.9."""
    top_features_df = sparse_joins.find_top_contributing_features(
        load_item_entries(spark, folder), 0.9, 3
    )
    return top_features_df.withColumnRenamed("feature", "feature_id")


MATCH_EVIDENCE_SQL = f"""
    WITH e AS (
        SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS norm FROM {ITEM_ENTRIES_SQL})
    SELECT id_a, id_b,
           (row_number() OVER (PARTITION BY id_a, id_b
                               ORDER BY a.weight * b.weight DESC, a.feature))::INT AS place,
           a.feature AS feature_id, a.weight * b.weight / (a.norm * b.norm) AS contribution
    FROM ({COSINE_JOIN_SPARSE_SQL})
    JOIN e a ON a.id = id_a JOIN e b ON b.id = id_b AND b.feature = a.feature
    QUALIFY place <= 3"""


def cosine_join_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Return all item pairs whose dense vectors have a cosine similarity of at least 0.9."""
    return dense_joins.dense_cosine_join(dense_vectors(spark, folder), 0.9)


COSINE_JOIN_DENSE_SQL = dense_cosine_sql(DENSE_VECTORS_SQL, 0.9)


def cosine_join_two_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return all (probe, item) pairs with a dense cosine similarity of at least 0.9."""
    raw_probes_df = read_table(spark, folder, "probe_vectors")
    probes_df = vectors_of(raw_probes_df, "probe_id", "embedding", DIMENSIONS)
    matches = dense_joins.dense_cosine_between(
        probes_df, dense_vectors(spark, folder), 0.9
    )
    return matches.pairs().toDF("probe_id", "item_id", "score")


_PROBES = valid_vectors_sql(
    "(SELECT *, NULL AS label FROM probe_vectors)", "probe_id", DIMENSIONS
)
COSINE_JOIN_TWO_TABLES_SQL = f"""
    SELECT a.id AS probe_id, b.id AS item_id, list_cosine_similarity(a.vector, b.vector) AS score
    FROM {_PROBES} a, {DENSE_VECTORS_SQL} b WHERE round(score, 9) >= 0.9"""


def top_neighbours_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five exact nearest neighbours of each dense vector."""
    neighbours_df = dense_joins.exact_neighbours(dense_vectors(spark, folder), 5)
    return neighbours_df.toDF("item_id", "place", "neighbour_id", "score")


TOP_NEIGHBOURS_DENSE_SQL = f"""
    SELECT id AS item_id,
           (row_number() OVER (PARTITION BY id
                               ORDER BY round(score, 9) DESC, partner))::INT AS place,
           partner AS neighbour_id, score
    FROM {symmetric_pairs_sql(dense_cosine_sql(DENSE_VECTORS_SQL))} QUALIFY place <= 5"""


def neighbour_label_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each unlabelled item's class by a vote of its five nearest labelled neighbours."""
    predictions_df = vector_reports.predict_knn_labels(
        dense_vectors(spark, folder, "label"), "label", 5
    )
    return predictions_df.withColumnRenamed("id", "item_id")


NEIGHBOUR_LABEL_VOTE_SQL = f"""
    WITH v AS {DENSE_VECTORS_SQL},
    voters AS (
        SELECT a.id, b.label FROM v a LEFT JOIN v b ON b.label IS NOT NULL WHERE a.label IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY a.id
            ORDER BY round(list_cosine_similarity(a.vector, b.vector), 9) DESC, b.id) <= 5)
    SELECT id AS item_id, label AS predicted_label, count(label)::INT AS votes
    FROM voters GROUP BY id, label
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, label) = 1"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 40-bin histogram of pairwise cosine similarity between dense vectors."""
    return vector_reports.compute_score_histogram(dense_vectors(spark, folder), 40)


SCORE_HISTOGRAM_SQL = f"""
    SELECT bin::INT AS bin, count(score) AS pairs
    FROM range(40) t(bin) LEFT JOIN ({dense_cosine_sql(DENSE_VECTORS_SQL)})
      ON bin = least(floor((score::DECIMAL(10, 9) + 1) * 20), 39)
    GROUP BY ALL"""


def label_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean dense cosine similarity within each class and for each pair of classes."""
    return vector_reports.compute_label_similarity(
        dense_vectors(spark, folder, "label"), "label"
    )


LABEL_PAIR_SIMILARITY_SQL = f"""
    SELECT least(a.label, b.label) AS label_a, greatest(a.label, b.label) AS label_b,
           count(*) AS pairs, avg(list_cosine_similarity(a.vector, b.vector)) AS mean_score
    FROM {DENSE_VECTORS_SQL} a JOIN {DENSE_VECTORS_SQL} b ON a.id < b.id
    WHERE a.label IS NOT NULL AND b.label IS NOT NULL GROUP BY ALL"""


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on dense vectors; core points have at least three neighbours with cosine >= 0.9."""
    graph = dense_joins.dense_graph(dense_vectors(spark, folder), 0.9, thin_to=3)
    return clusters.density_clusters(graph, 3).withColumnRenamed("id", "item_id")


DENSITY_CLUSTERS_SQL = f"""
    WITH near AS {symmetric_pairs_sql(COSINE_JOIN_DENSE_SQL)},
         cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 3),
         core_arcs AS (FROM near WHERE id IN (FROM cores) AND partner IN (FROM cores)),
         own AS {components_sql("cores", "core_arcs")},
         adjacent AS (
             SELECT near.id, min(component_id) AS cluster_id
             FROM near JOIN own ON own.id = partner GROUP BY ALL)
    SELECT id AS item_id,
           CASE WHEN component_id IS NOT NULL THEN 'core'
                WHEN adjacent.cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
           coalesce(component_id, adjacent.cluster_id) AS cluster_id
    FROM {DENSE_VECTORS_SQL} LEFT JOIN own USING (id) LEFT JOIN adjacent USING (id)"""
