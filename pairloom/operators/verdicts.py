"""Evaluate similarity scores and train a match model from human-labelled pairs.

*Verdicts* are rows with ``id_a < id_b`` and an ``is_match`` label. Every row counts, including
duplicate and conflicting ones.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions.scores import jaccard, shingle_jaccard
from pairloom.functions.text import normalize_words, words
from pairloom.operators.blended import with_cosine
from pairloom.operators.records import canonicalize_pairs
from pairloom.operators.set_joins import score_sets
from pairloom.operators.sparse_joins import prepare_sparse_vectors
from pairloom.plans.limits import require_convergence
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import ensure_parallelism, with_both_sides

SIMILARITIES = ("token_jaccard", "title_jaccard", "spelling_jaccard", "cosine")
# The model is piecewise linear in each similarity, with knots at these values.
BENDS = (0.0, 0.3, 0.6)


def extract_verdicts(
    table: DataFrame, id_a_col: str, id_b_col: str, verdict_col: str
) -> DataFrame:
    """Return the rows of ``table`` with a non-null verdict and two distinct ids."""
    labelled = canonicalize_pairs(
        table.filter(F.isnotnull(verdict_col)), id_a_col, id_b_col
    )
    return labelled.select("k1", "k2", verdict_col).toDF("id_a", "id_b", "is_match")


def compute_precision_recall(
    verdicts: DataFrame, sets: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute precision and recall per Jaccard threshold; null where the denominator is zero."""
    scored = score_sets(with_both_sides(_count_verdicts_per_pair(verdicts), sets))

    def sum_at_or_above(threshold_pct: int, count: str) -> Column:
        return F.expr(
            f"coalesce(sum({count}) FILTER (WHERE score >= {threshold_pct} / 100), 0)"
        )

    threshold_counts = [
        F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            sum_at_or_above(threshold_pct, "judged").alias("predicted"),
            sum_at_or_above(threshold_pct, "matches").alias("correct"),
        )
        for threshold_pct in threshold_pcts
    ]
    return (
        scored.agg(
            F.array(*threshold_counts).alias("levels"),
            F.sum("matches").alias("true_matches"),
        )
        .select("true_matches", F.inline("levels"))
        .selectExpr(
            "threshold_pct",
            "predicted",
            "correct",
            "try_divide(correct, predicted) AS precision_rate",
            "try_divide(correct, true_matches) AS recall_rate",
        )
    )


def find_best_thresholds(verdicts: DataFrame, sets: DataFrame, scope: str) -> DataFrame:
    """Find the Jaccard ``threshold`` that maximizes ``f1`` for each ``scope`` with a true match.

    Verdicts are pre-aggregated by score to keep the window small even for a very large scope.
    """
    pairs = with_both_sides(_count_verdicts_per_pair(verdicts), sets)
    counts_by_score = (
        score_sets(pairs.filter(F.col(f"{scope}_a") == F.col(f"{scope}_b")))
        .groupBy(F.col(f"{scope}_a").alias(scope), F.col("score").alias("threshold"))
        .agg(F.sum("judged").alias("judged"), F.sum("matches").alias("matches"))
    )
    scope_window = Window.partitionBy(scope)
    running_window = scope_window.orderBy(F.desc("threshold"))
    predicted = F.sum("judged").over(running_window)
    correct = F.sum("matches").over(running_window)
    f1_scores = counts_by_score.select(
        scope,
        "threshold",
        (2 * correct / (predicted + F.sum("matches").over(scope_window))).alias("f1"),
        F.sum("judged").over(scope_window).alias("reviews"),
    )
    best = top_n_per_group(f1_scores, [scope], [F.desc("f1"), F.desc("threshold")], 1)
    return best.filter("f1 > 0").drop("place")


def predict_match_probabilities(
    pairs: DataFrame,
    verdicts: DataFrame,
    items: DataFrame,
    entries: DataFrame,
    max_iterations: int = 500,
) -> DataFrame:
    """Train on ``verdicts`` and predict a match ``probability`` for each of the ``pairs``.

    ``items`` holds token sets with a ``title``, and ``entries`` holds their sparse vectors, if any.
    The model is a logistic regression on the ``SIMILARITIES`` of a pair. Raises ``RuntimeError`` if
    it does not converge within ``max_iterations``. Duplicate verdicts are first aggregated into one
    weighted example, so frequently labelled pairs do not cause skew.
    """
    examples = verdicts.groupBy("id_a", "id_b", "is_match").agg(
        F.count("*").alias("repeats")
    )
    query_pairs = pairs.selectExpr("id_a", "id_b", "boolean(NULL)", "0L")
    features, metrics = materialize_with_metrics(
        _add_similarity_features(examples.union(query_pairs), items, entries),
        judged=F.sum("repeats"),
        matches=F.expr("sum(if(is_match, repeats, 0))"),
    )
    if metrics.matches in (0, metrics.judged):
        probability = F.lit((metrics.matches + 1) / (metrics.judged + 2))
    else:
        probability = _fit_match_model(
            features.filter("is_match IS NOT NULL"), metrics.judged, max_iterations
        )
    unlabelled = features.filter("is_match IS NULL")
    return unlabelled.select("id_a", "id_b", probability.alias("probability"))


def _count_verdicts_per_pair(verdicts: DataFrame) -> DataFrame:
    """Count the total (``judged``) and positive (``matches``) verdicts for each pair."""
    counts = F.count("*").alias("judged"), F.count_if("is_match").alias("matches")
    return verdicts.groupBy("id_a", "id_b").agg(*counts)


def _add_similarity_features(
    pairs: DataFrame, items: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add the ``SIMILARITIES`` to pairs of known items; null where an item lacks the feature."""
    vectors = prepare_sparse_vectors(entries)
    leaders = vectors.groups.membership().selectExpr("id", "leader AS vector")
    token_cols = {"token": F.col("tokens"), "title": words("title")}
    item_features = ensure_parallelism(items, "id").select(
        "id",
        normalize_words("title").alias("spelling"),
        *[
            _hash_distinct_tokens(tokens).alias(name)
            for name, tokens in token_cols.items()
        ],
    )
    jaccard_cols = [
        F.when(
            F.least(F.array_size(f"{name}_a"), F.array_size(f"{name}_b")) > 0,
            jaccard(f"{name}_a", f"{name}_b"),
        ).alias(f"{name}_jaccard")
        for name in token_cols
    ]
    jaccard_cols.append(
        shingle_jaccard("spelling_a", "spelling_b", 4).alias("spelling_jaccard")
    )
    # All three joins use the item id as the join key, so the item features are shuffled only once.
    joined = with_both_sides(pairs, item_features.join(leaders, "id", "left"))
    features = materialize(
        joined.select(*pairs.columns, "vector_a", "vector_b", *jaccard_cols)
    )
    return with_cosine(features, vectors).drop("vector_a", "vector_b")


def _fit_match_model(examples: DataFrame, count: int, max_iterations: int) -> Column:
    """Fit the model and return the match probability as an expression over the similarities."""
    terms = [f"double({name} IS NULL)" for name in SIMILARITIES]
    terms += [
        f"greatest({name} - {knot}, 0D)" for name in SIMILARITIES for knot in BENDS
    ]
    # Interaction terms let token and title similarities weigh more when the cosine is missing.
    terms += [
        f"if(cosine IS NULL, coalesce({name}, 0), 0D)" for name in SIMILARITIES[:-1]
    ]
    features = array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features")
    estimator = LogisticRegression(regParam=3 / count, maxIter=max_iterations, tol=1e-4)
    labelled = examples.select(features, "repeats", F.expr("double(is_match) AS label"))
    model = estimator.setWeightCol("repeats").fit(labelled)
    require_convergence(
        "the match model", model.summary.totalIterations, max_iterations
    )
    weighted = [
        f"{float(weight)!r}D * {term}"
        for weight, term in zip(model.coefficients, terms)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(weighted)})))")


def _hash_distinct_tokens(tokens: Column) -> Column:
    """Return the distinct token hashes, which are faster to intersect than strings."""
    return F.array_distinct(F.transform(tokens, lambda token: F.hash(token)))
