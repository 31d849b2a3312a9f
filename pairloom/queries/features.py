"""Queries that extract features and validate them before a matching run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.jobs.matching import quarantine
from pairloom.operators import features, set_joins
from pairloom.plans.scratch import new_scratch_path
from pairloom.queries.inputs import (
    CATALOG_MEMBERS_SQL,
    DIMENSIONS,
    catalog_sets,
    members_sql,
    words_sql,
)
from pairloom.sources.tables import read_table


def token_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct tokens and the size of its token set."""
    sets = features.token_sets(read_table(spark, folder, "documents"), "doc_id", "text")
    return sets.withColumn("set_size", F.size("tokens").cast("long")).selectExpr(
        "id AS doc_id", "explode(tokens) AS token", "set_size"
    )


TOKEN_SETS_SQL = f"""
    SELECT id AS doc_id, token, size AS set_size
    FROM {members_sql("documents", "doc_id", words_sql("text"))}"""


def term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's term frequencies and the L2 norm of that vector."""
    vectors = features.term_vectors(
        read_table(spark, folder, "documents"), "doc_id", "text"
    )
    return vectors.selectExpr(
        "id AS doc_id", "explode_outer(vector) AS (term, weight)", "norm"
    )


TERM_VECTORS_SQL = f"""
    SELECT doc_id, term, count(*)::DOUBLE AS weight,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY doc_id)) AS norm
    FROM (SELECT doc_id, unnest({words_sql("text")}) AS term FROM documents)
    GROUP BY doc_id, term"""


def token_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the catalog's tokens by ascending frequency, with item and pair counts for each."""
    return set_joins.token_dictionary(catalog_sets(spark, folder))


TOKEN_DICTIONARY_SQL = f"""
    SELECT token, row_number() OVER (ORDER BY count(*), token) AS token_id, count(*) AS item_count,
           count(*) * (count(*) - 1) // 2 AS pair_count
    FROM {CATALOG_MEMBERS_SQL} GROUP BY token"""


def feature_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the items whose token set, dense vector or sparse vector cannot be scored."""
    table_names = ("catalog_sets", "dense_vectors", "item_features")
    sets, dense, sparse = (read_table(spark, folder, name) for name in table_names)
    invalid_by_table = {
        "catalog_sets": features.find_invalid_sets(sets, "item_id", "tokens"),
        "dense_vectors": features.find_invalid_vectors(
            dense, "item_id", "embedding", DIMENSIONS
        ),
        "item_features": features.find_invalid_entries(
            sparse, "item_id", "feature_id", "weight"
        ),
    }
    return quarantine(invalid_by_table, new_scratch_path(spark, "quarantine"))


FEATURE_VALIDATION_SQL = """
    SELECT * FROM (
        SELECT 'catalog_sets' AS table_name, item_id,
               CASE WHEN tokens IS NULL THEN 'missing'
                    WHEN len(list_distinct(tokens)) = 0 THEN 'empty' END AS reason
        FROM catalog_sets
        UNION ALL
        SELECT 'dense_vectors', item_id,
               CASE WHEN embedding IS NULL THEN 'missing'
                    WHEN len(embedding) != 48 THEN 'wrong_length'
                    WHEN len([x FOR x IN embedding IF isfinite(x)]) != 48 THEN 'not_finite'
                    WHEN len([x FOR x IN embedding IF x != 0]) = 0 THEN 'zero' END
        FROM dense_vectors
        UNION ALL
        SELECT 'item_features', item_id,
               CASE WHEN count(total) = 0 THEN 'empty'
                    WHEN NOT bool_and(isfinite(total)) THEN 'not_finite'
                    WHEN bool_and(total = 0) THEN 'zero' END
        FROM (SELECT item_id, sum(weight) FILTER (feature_id IS NOT NULL) AS total
              FROM item_features GROUP BY item_id, feature_id)
        GROUP BY item_id)
    WHERE reason IS NOT NULL"""
