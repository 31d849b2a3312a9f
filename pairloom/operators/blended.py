"""Similarity joins that combine token sets and sparse vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import suffix_columns
from pairloom.functions.scores import SCORE_TOLERANCE, meets_threshold
from pairloom.operators.duplicates import Duplicates, MatchGraph, group_duplicates
from pairloom.operators.set_joins import build_jaccard_graph_from_groups, score_sets
from pairloom.operators.sparse_joins import (
    SparseVectors,
    build_cosine_graph,
    prepare_sparse_vectors,
)
from pairloom.plans.limits import TILE_ROWS
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import auto_salted_lookup, with_both_sides

PACKED_DOT_SQL = """aggregate(map_entries(weights_a), 0D, (total, entry) ->
    total + coalesce((entry.value * scale_a) * (weights_b[entry.key] * scale_b), 0))"""


def with_cosine(pairs: DataFrame, vectors: SparseVectors) -> DataFrame:
    """Add the ``cosine`` similarity of the vectors with leader ids ``vector_a`` and ``vector_b``.

    The result is null if either id is null. ``pairs`` is read more than once. Pairs of short
    vectors are joined to their row and scored inline; only the rest are exploded into entries.
    """
    unequal_pairs = joined = pairs.filter("vector_a != vector_b")
    short_vectors = vectors.short_vectors.withColumnRenamed("id", "vector")
    lookup_options = {
        "salt_by": "salt",
        "bound": pairs.count(),
        "gauge": unequal_pairs,
        "how": "left",
    }
    for side in "ab":
        salted = joined.withColumn("salt", F.hash(*pairs.columns))
        joined = auto_salted_lookup(
            salted,
            suffix_columns(short_vectors, side),
            f"vector_{side}",
            **lookup_options,
        )
    cosine_sql = f"nvl2(norm_a * norm_b, least({PACKED_DOT_SQL} / (norm_a * norm_b), 1), NULL) AS cosine"
    scored, metrics = materialize_with_metrics(
        joined.select(*pairs.columns, F.expr(cosine_sql)), known=F.count("cosine")
    )
    if metrics.known < metrics.rows:
        long_pairs = _with_exploded_cosine(
            scored.filter("cosine IS NULL").drop("cosine"), vectors
        )
        scored = scored.filter("cosine IS NOT NULL").unionByName(long_pairs)
    trivial_pairs = pairs.filter("(vector_a != vector_b) IS NOT TRUE")
    trivial_cosine = F.expr("if(vector_a = vector_b, 1D, NULL)")
    return scored.unionByName(trivial_pairs.withColumn("cosine", trivial_cosine))


def blended_join(sets: DataFrame, entries: DataFrame, threshold: float) -> DataFrame:
    """Return pairs whose ``score``, the mean of ``jaccard`` and ``cosine``, meets ``threshold``."""
    min_score = 2 * threshold - 1 - SCORE_TOLERANCE
    if not 0 < min_score < 1:
        raise ValueError(
            f"the threshold must be above 0.5 and at most 1, got {threshold}"
        )
    vectors = prepare_sparse_vectors(entries)
    groups, set_groups = _group_duplicates(sets, vectors)
    candidates = _find_candidates(
        set_groups, sets.select("id", "tokens"), entries, min_score
    )
    leaders = groups.leaders.select("id", "members", "vector")
    pairs = with_both_sides(candidates, leaders, bound=groups.count)
    links = with_cosine(materialize(pairs), vectors).selectExpr(
        "id_a",
        "id_b",
        "members_a",
        "members_b",
        "score AS jaccard",
        "cosine",
        "(score + cosine) / 2 AS score",
    )
    graph = MatchGraph(groups, links.filter(meets_threshold("score", threshold)))
    return graph.pairs(jaccard=F.lit(1.0), cosine=F.lit(1.0))


def _group_duplicates(
    sets: DataFrame, vectors: SparseVectors
) -> tuple[Duplicates, Duplicates]:
    """Return groups of rows with equal sets and vectors, and their leaders grouped by ``tokens``.

    Sets and vectors are referenced by leader id to avoid shuffling tokens with each grouping.
    """
    distinct_sets = group_duplicates(sets, ["tokens"])
    set_ids = distinct_sets.membership().selectExpr("id", "leader AS set_id")
    vector_ids = vectors.groups.membership().selectExpr("id", "leader AS vector")
    groups = group_duplicates(
        materialize(set_ids.join(vector_ids, "id")), ["set_id", "vector"]
    )
    set_groups = group_duplicates(groups.leaders, ["set_id"])
    tokens = distinct_sets.leaders.selectExpr("id AS set_id", "tokens")
    leaders_with_tokens = materialize(
        set_groups.leaders.join(tokens, "set_id").drop("set_id")
    )
    return groups, set_groups.described_by(leaders_with_tokens)


def _with_exploded_cosine(pairs: DataFrame, vectors: SparseVectors) -> DataFrame:
    """Add ``cosine`` for pairs of distinct vectors of any length, using their exploded entries."""
    keyed = pairs.selectExpr(
        "*", "least(vector_a, vector_b) AS low", "greatest(vector_a, vector_b) AS high"
    )
    distinct_pairs, metrics = materialize_with_metrics(
        keyed.select("low", "high").distinct().toDF("id_a", "id_b")
    )
    scores = vectors.score(distinct_pairs, metrics.rows)
    cosines = scores.select("id_a", "id_b", "cosine").toDF("low", "high", "cosine")
    return (
        keyed.join(cosines, ["low", "high"], "left")
        .fillna(0.0, ["cosine"])
        .drop("low", "high")
    )


def _find_candidates(
    set_groups: Duplicates, sets: DataFrame, entries: DataFrame, least: float
) -> DataFrame:
    """Return candidate pairs with their Jaccard ``score``.

    The result includes every pair whose Jaccard and cosine scores both meet the threshold
    ``least``, so either measure can generate candidates. The Jaccard join is used by default; pairs
    of rows with heavily duplicated token sets come from the cosine join instead.
    """
    jaccard_graph = build_jaccard_graph_from_groups(set_groups, least)
    skew_threshold = TILE_ROWS.of(sets)
    candidates = jaccard_graph.widen(
        jaccard_graph.with_loops().filter(
            f"least(members_a, members_b) <= {skew_threshold}"
        )
    )
    if jaccard_graph.groups.largest <= skew_threshold:
        return candidates
    skewed_rows = jaccard_graph.groups.repeated.filter(
        F.col("members") > skew_threshold
    )
    cosine_pairs = (
        build_cosine_graph(entries.join(skewed_rows, "id", "left_semi"), least)
        .pairs()
        .drop("score")
    )
    return candidates.union(
        score_sets(with_both_sides(cosine_pairs, sets)).select(*candidates.columns)
    )
