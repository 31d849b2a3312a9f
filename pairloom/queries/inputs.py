"""Input loaders for the Spark queries, and builders for the reference SQL used to test them."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.operators.duplicates import MatchGraph
from pairloom.operators.features import sets_of, sum_entries, vectors_of
from pairloom.operators.records import Records, index_records
from pairloom.operators.set_joins import jaccard_graph
from pairloom.operators.verdicts import extract_verdicts
from pairloom.plans.skew import ensure_parallelism
from pairloom.sources.tables import read_table

DIMENSIONS = 48


def payloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``record_id`` and ``payload`` from a table of records."""
    return read_table(spark, folder, table).select("record_id", "payload")


def load_numbered_records(spark: SparkSession, folder: str, table: str) -> Records:
    """Load a table's records and number them in ascending id order."""
    return index_records(payloads(spark, folder, table), "record_id")


def catalog(spark: SparkSession, folder: str, *column_exprs: str) -> DataFrame:
    """Read the catalog, selecting ``id`` and the given SQL expressions."""
    return read_table(spark, folder, "catalog_sets").selectExpr(
        "item_id AS id", *column_exprs
    )


def catalog_sets(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Load the token sets of the catalog items."""
    return sets_of(
        ensure_parallelism(catalog(spark, folder, "tokens", *extra_columns), "id"),
        "id",
        "tokens",
        *extra_columns,
    )


def build_catalog_graph(
    spark: SparkSession, folder: str, threshold: float
) -> MatchGraph:
    """Build the graph of Jaccard matches between catalog items."""
    return jaccard_graph(catalog_sets(spark, folder), threshold)


def offer_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the token sets of the offers."""
    return sets_of(read_table(spark, folder, "offer_sets"), "offer_id", "tokens")


def watch_sets(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Load the token sets of the saved searches."""
    return sets_of(
        read_table(spark, folder, "watch_sets"), "watch_id", "tokens", *extra_columns
    )


def load_item_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load sparse vector entries, summing the observed weights per item and feature."""
    observations = read_table(spark, folder, "item_features")
    return sum_entries(observations, "item_id", "feature_id", "weight")


def dense_vectors(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Load the items' valid dense vectors."""
    embeddings = read_table(spark, folder, "dense_vectors")
    return vectors_of(embeddings, "item_id", "embedding", DIMENSIONS, *extra_columns)


def load_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the human review labels for pairs of catalog items."""
    return extract_verdicts(
        read_table(spark, folder, "pair_reviews"), "item_a", "item_b", "is_match"
    )


def words_sql(text_column: str) -> str:
    """Build a SQL expression that tokenizes a text column into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{N}}]+')"


def members_sql(table: str, id_column: str, tokens_expr: str = "tokens") -> str:
    """Build a subquery of ``id``, ``token`` and set ``size``, one row per distinct id and token."""
    return f"""(
        SELECT id, token, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT {id_column} AS id, unnest({tokens_expr}) AS token FROM {table})
        WHERE token IS NOT NULL)"""


def overlaps_sql(left: str, right: str | None = None) -> str:
    """Build a subquery of the pairs of sets that share a token.

    If ``right`` is omitted, self-join ``left`` and keep the pairs with ``id_a < id_b``.
    """
    return f"""(
        SELECT a.id AS id_a, b.id AS id_b, a.size AS size_a, b.size AS size_b, count(*) AS shared,
               count(*) / (a.size + b.size - count(*)) AS score
        FROM {left} a JOIN {right or left} b USING (token)
        WHERE {"true" if right else "a.id < b.id"}
        GROUP BY a.id, b.id, a.size, b.size)"""


def jaccard_sql(members: str, threshold: float) -> str:
    """Build a query for set pairs (``id_a < id_b``) whose Jaccard ``score`` meets the threshold."""
    return f"SELECT id_a, id_b, score FROM {overlaps_sql(members)} WHERE score >= {threshold}"


def symmetric_pairs_sql(pairs: str) -> str:
    """Build a subquery of ``id``, ``partner`` and ``score`` with each pair in both directions."""
    return f"""(
        SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS partner, score FROM ({pairs}))"""


def sparse_cosine_sql(entries: str, threshold: float) -> str:
    """Build a query for sparse vector pairs whose cosine similarity meets the threshold.

    The ``shared`` column counts the features that both vectors have.
    """
    return f"""
        WITH normed AS (
            SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS norm
            FROM {entries} WHERE weight != 0)
        SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared,
               sum(a.weight * b.weight) / (any_value(a.norm) * any_value(b.norm)) AS score
        FROM normed a JOIN normed b ON a.feature = b.feature AND a.id < b.id
        GROUP BY a.id, b.id HAVING round(score, 9) >= {threshold}"""


def valid_vectors_sql(table: str, id_column: str, dimensions: int) -> str:
    """Build a subquery of ``id``, ``vector`` and ``label`` for the valid dense vectors."""
    return f"""(
        SELECT {id_column} AS id, embedding::DOUBLE[] AS vector, label FROM {table}
        WHERE len(embedding) = {dimensions}
          AND len([x FOR x IN embedding IF isfinite(x)]) = {dimensions}
          AND len([x FOR x IN embedding IF x != 0]) > 0)"""


def dense_cosine_sql(vectors: str, threshold: float = -1) -> str:
    """Build a query for dense vector pairs whose cosine similarity meets the threshold."""
    return f"""
        SELECT a.id AS id_a, b.id AS id_b, list_cosine_similarity(a.vector, b.vector) AS score
        FROM {vectors} a JOIN {vectors} b ON a.id < b.id WHERE round(score, 9) >= {threshold}"""


CATALOG_MEMBERS_SQL = members_sql("catalog_sets", "item_id")
DENSE_VECTORS_SQL = valid_vectors_sql("dense_vectors", "item_id", DIMENSIONS)
ITEM_ENTRIES_SQL = """(
    SELECT * FROM (
        SELECT item_id AS id, feature_id AS feature, sum(weight) AS weight FROM item_features
        WHERE feature_id IS NOT NULL AND weight IS NOT NULL GROUP BY ALL)
    QUALIFY bool_and(isfinite(weight)) OVER (PARTITION BY id) AND weight != 0)"""
LATEST_CHANGES_SQL = """(
    SELECT * FROM item_changes
    WHERE change_kind IN ('upsert', 'delete') AND item_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""
