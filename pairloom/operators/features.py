"""Turning table columns into the features that joins work on, and finding those that are unusable.

The joins take three shapes, each keyed by ``id``:

- *sets*: ``tokens``, a sorted array of distinct, non-null tokens that is not empty;
- *entries*: one row per ``feature`` of a sparse vector, with its ``weight``;
- *vectors*: ``vector``, a dense array of finite numbers that are not all zero.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.functions.scores import to_token_set, dot
from pairloom.functions.text import words
from pairloom.plans.scratch import materialize_with_metrics
from pairloom.plans.skew import KeyCounts, ensure_parallelism

INFINITY = float("inf")


def sets_of(
    table: DataFrame, id_column: str, tokens: Column | str, *keep: str
) -> DataFrame:
    """The rows whose ``tokens`` make a non-empty set, with the ``keep`` columns."""
    rows = table.select(
        F.col(id_column).alias("id"),
        evaluate_once(to_token_set(tokens)).alias("tokens"),
        *keep,
    )
    return rows.filter(F.array_size("tokens") > 0)


def token_sets(
    table: DataFrame, id_column: str, text: str, parse: Callable[[str], Column] = words
) -> DataFrame:
    """The set of distinct words of each text that has any, or of whatever ``parse`` finds in it."""
    return sets_of(
        ensure_parallelism(table.select(id_column, text), id_column),
        id_column,
        parse(text),
    )


def term_vectors(table: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per text with words: ``vector``, a map from each word to its count, and its ``norm``.

    The words are counted as runs in their sorted array, which needs no shuffle.
    """
    texts = ensure_parallelism(table.select(F.col(id_column).alias("id"), text), "id")
    run_ends = (
        "filter(sequence(1, size(words)), i -> NOT words[i - 1] <=> get(words, i))"
    )
    counts = (
        "transform(ends, (last, i) -> double(last - coalesce(get(ends, i - 1), 0)))"
    )
    return (
        texts.select("id", evaluate_once(F.sort_array(words(text))).alias("words"))
        .filter(F.array_size("words") > 0)
        .select("id", "words", evaluate_once(F.expr(run_ends)).alias("ends"))
        .selectExpr(
            "id", "transform(ends, i -> words[i - 1]) AS terms", f"{counts} AS counts"
        )
        .selectExpr(
            "id",
            "map_from_arrays(terms, counts) AS vector",
            "sqrt(aggregate(counts, 0D, (total, n) -> total + n * n)) AS norm",
        )
    )


def prepare_sparse_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """The rows whose map from feature to weight can be scored, without null and zero weights."""
    weights = F.map_filter(vector, lambda _, weight: weight != 0)
    doubles = F.transform_values(weights, lambda _, weight: weight.cast("double"))
    rows = table.select(
        F.col(id_column).alias("id"), evaluate_once(doubles).alias("vector")
    )
    return rows.filter(
        F.array_max(F.transform(F.map_values("vector"), F.abs)) < INFINITY
    )


def explode_entries(vectors: DataFrame) -> DataFrame:
    """The entries of a table whose ``vector`` is a map from feature to weight."""
    return vectors.select(
        "id", F.explode_outer("vector").alias("feature", "weight")
    ).dropna()


def sum_entries(
    table: DataFrame, id_column: str, feature: str, weight: str
) -> DataFrame:
    """Entries from observations: weights add up per id and feature, and nulls are skipped."""
    observations = table.select(id_column, feature, weight).toDF(
        "id", "feature", "weight"
    )
    usable = observations.filter("feature IS NOT NULL AND weight IS NOT NULL")
    return usable.groupBy("id", "feature").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def tfidf_entries(table: DataFrame, id_column: str, text: str) -> DataFrame:
    """Entries that weigh a word by its count times ``ln(texts with words / texts with it)``."""
    terms = term_vectors(table, id_column, text).select(
        "id", F.posexplode_outer("vector").alias("place", "feature", "weight")
    )
    counts, corpus = materialize_with_metrics(
        terms, texts=F.count_if(F.col("place") == 0)
    )
    counted = KeyCounts.of(counts, "feature").attach(counts, how="left")
    weight = f"weight * ln({corpus.texts} / coalesce(holders, 1)) AS weight"
    return counted.selectExpr("id", "feature", weight)


def vectors_of(
    table: DataFrame, id_column: str, vector: str, dimensions: int, *keep: str
) -> DataFrame:
    """The rows whose ``vector`` can be scored, with the ``keep`` columns."""
    usable = table.filter(invalid_vector_reason(vector, dimensions).isNull())
    return usable.select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector"), *keep
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """The same rows with the dense ``vector`` scaled to length 1."""
    normed = vectors.withColumn("norm", evaluate_once(F.sqrt(dot("vector", "vector"))))
    scaled = F.expr("transform(vector, x -> x / norm)")
    return normed.withColumn("vector", evaluate_once(scaled)).drop("norm")


def sum_vectors(vectors: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``, the number of dense vectors (``items``) and their sum (``total``)."""
    return (
        vectors.select(by, F.posexplode("vector").alias("axis", "value"))
        .groupBy(by, "axis")
        .agg(F.sum("value").alias("value"), F.count("*").alias("items"))
        .groupBy(by, "items")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "total"
            )
        )
    )


def invalid_vector_reason(vector: str, dimensions: int) -> Column:
    """Why a dense vector cannot be scored, or null if it can."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    # NaN is greater than every number, so the maximum shows it.
    not_finite = F.exists(vector, F.isnull) | (low == -INFINITY) | (high >= INFINITY)
    return (
        F.when(F.isnull(vector), "missing")
        .when(F.array_size(vector) != dimensions, "wrong_length")
        .when(not_finite, "not_finite")
        .when((low == 0) & (high == 0), "zero")
    )


def find_invalid_vectors(
    table: DataFrame, id_column: str, vector: str, dimensions: int
) -> DataFrame:
    """``id`` and ``reason`` of the rows that ``vectors_of`` leaves out."""
    return _select_invalid_rows(
        table, id_column, invalid_vector_reason(vector, dimensions)
    )


def find_invalid_sets(table: DataFrame, id_column: str, tokens: str) -> DataFrame:
    """``id`` and ``reason`` of the rows that ``sets_of`` leaves out."""
    defect = F.when(F.isnull(tokens), "missing").when(
        ~F.exists(tokens, F.isnotnull), "empty"
    )
    return _select_invalid_rows(table, id_column, defect)


def find_invalid_entries(
    table: DataFrame, id_column: str, feature: str, weight: str
) -> DataFrame:
    """``id`` and ``reason`` of the observed ids whose summed entries make no usable vector."""
    counted = F.when(F.col(feature).isNotNull(), F.col(weight))
    sums = table.groupBy(id_column, feature).agg(
        F.abs(F.sum(counted)).alias("magnitude")
    )
    peak = F.col("peak")
    defect = F.when(peak.isNull(), "empty").when(peak >= INFINITY, "not_finite")
    peaks = sums.groupBy(id_column).agg(F.max("magnitude").alias("peak"))
    return _select_invalid_rows(peaks, id_column, defect.when(peak == 0, "zero"))


def _select_invalid_rows(table: DataFrame, id_column: str, defect: Column) -> DataFrame:
    return table.select(F.col(id_column).alias("id"), defect.alias("reason")).dropna()
