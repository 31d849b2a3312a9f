"""Approximate joins and counts with a small, specified error. Reported scores are exact."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pairloom.functions.bitmaps import (
    BITMAP_BITS,
    hamming_distance_sql,
    folded_overlap_bound_sql,
    overlap_bound_sql,
)
from pairloom.functions.columns import evaluate_once, uniform
from pairloom.functions.scores import (
    SCORE_TOLERANCE,
    dot,
    meets_threshold,
    require_positive_threshold,
)
from pairloom.functions.sketches import (
    quantize_direction,
    cosine_upper_bound,
    hyperplane_keys,
    min_hash_keys,
    required_hash_tables,
)
from pairloom.operators.duplicates import (
    LINK_COLUMNS,
    Duplicates,
    MatchGraph,
    group_duplicates,
    with_leaders,
)
from pairloom.operators.features import normalize_vectors
from pairloom.operators.prefixes import (
    TokenOrder,
    find_candidate_pairs,
    find_self_join_candidates,
    build_unordered_postings,
)
from pairloom.operators.set_joins import matching_links, score_sets
from pairloom.operators.variants import prepare_groups
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import KeyCounts, skew_self_join

# False negative rate for a pair exactly at the threshold; it is lower for more similar pairs.
MISS_RATE = 0.002
# Safety margin for the statistical tests below, in standard deviations.
MARGIN = 4.5
# The typical Jaccard score of sets that share only a common token.
UNRELATED_JACCARD = 0.04
# Pruning this many rows with the bitmap filter costs about as much as shuffling one more key.
STRANGERS_PER_KEY = 100
# Minimum per-key collision probability for a pair at the threshold; this caps the key width.
RAREST_COLLISION = 0.04
# A one-word bitmap can prune unrelated sets of up to this many tokens times the threshold.
TOKENS_PER_WORD = 40
# Attribute each pair of groups to the larger group, breaking ties by id.
OWNED = "members_a > members_b OR (members_a = members_b AND id_a < id_b)"


def approx_jaccard_graph(
    sets: DataFrame, threshold: float, miss_rate: float = MISS_RATE, seed: int = 42
) -> MatchGraph:
    """Find nearly all pairs with Jaccard similarity of at least ``threshold`` using MinHash LSH.

    Unlike the exact join, this does not count or order tokens, and the number of keys does not
    grow with set size. Identical sets are never missed.
    """
    require_positive_threshold(threshold)
    groups = group_duplicates(sets, ["tokens"])
    width = _choose_key_width(groups.count, UNRELATED_JACCARD, threshold, least=2)
    max_folded_size = int(TOKENS_PER_WORD * threshold)
    keys = min_hash_keys(
        "tokens",
        required_hash_tables(threshold, width, miss_rate),
        width,
        seed,
        max_folded_size,
    )
    size = F.size("tokens").alias("size")
    keyed = _explode_sketch_keys(
        groups.leaders.select("id", size, keys.alias("sketch"))
    )
    min_overlap = (
        f"{threshold / (1 + threshold)}D * (size_a + size_b) - {SCORE_TOLERANCE}"
    )
    folded_bound = folded_overlap_bound_sql("size")
    full_bound = overlap_bound_sql("size")
    prefilter = f"if(least(size_a, size_b) <= {max_folded_size}, {folded_bound}, {full_bound}) >= {min_overlap}"
    hot_keys = KeyCounts.crowded(keyed, "key")
    if hot_keys.largest:
        # Small sets that share a common token create hot keys. Prefix-filter on their rarer tokens.
        keyed, skewed_rows = hot_keys.split(keyed)
        skewed_sets = groups.leaders.join(skewed_rows, "id", "left_semi")
        exact_candidates = find_self_join_candidates(
            materialize(TokenOrder.learn(skewed_sets).postings(skewed_sets, threshold))
        )
        candidates = (
            _find_collisions(keyed, prefilter).union(exact_candidates).distinct()
        )
    else:
        candidates = _find_collisions(keyed, prefilter)
    return MatchGraph(groups, matching_links(candidates, groups, threshold))


def approx_cosine_graph(
    vectors: DataFrame, threshold: float, miss_rate: float = MISS_RATE, seed: int = 42
) -> MatchGraph:
    """Find nearly all pairs of dense vectors with cosine similarity of at least ``threshold``.

    Uses random hyperplane LSH; identical vectors are never missed. Quantized directions are stored
    with the keys to prune false positives during the join, so only pairs near or above the
    threshold are shuffled.
    """
    require_positive_threshold(threshold)
    groups = group_duplicates(vectors, ["vector"])
    mismatch_prob = math.acos(threshold) / math.pi
    width = _choose_key_width(groups.count, 0.5, 1 - mismatch_prob, least=8)
    keys = hyperplane_keys(
        "vector", required_hash_tables(1 - mismatch_prob, width, miss_rate), width, seed
    )
    max_distance = (
        BITMAP_BITS * mismatch_prob
        + MARGIN * math.sqrt(BITMAP_BITS * mismatch_prob)
        + 1
    )
    quantized = quantize_direction("vector").alias("coarse")
    keyed = _explode_sketch_keys(
        groups.leaders.select("id", quantized, keys.alias("sketch"))
    )
    is_close = cosine_upper_bound("coarse_a", "coarse_b") >= threshold - SCORE_TOLERANCE
    candidates = _find_collisions(
        keyed, f"{hamming_distance_sql()} <= {math.ceil(max_distance)}", is_close
    )
    pairs = with_leaders(
        candidates, groups.described_by(normalize_vectors(groups.leaders))
    )
    scored = pairs.withColumn(
        "score", evaluate_once(F.least(dot("vector_a", "vector_b"), F.lit(1.0)))
    )
    return MatchGraph(
        groups, scored.filter(meets_threshold("score", threshold)).select(*LINK_COLUMNS)
    )


def estimate_match_counts(
    sets: DataFrame,
    percents: Sequence[int],
    tolerance: float = 0.2,
    first_sample: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Estimate the pair count at each Jaccard threshold, within relative error ``tolerance``.

    Pairs of identical sets are counted exactly. Every other pair is attributed to its larger
    duplicate group. Groups are sampled with probability proportional to size, and their pair counts
    are weighted by the inverse probability (Horvitz-Thompson). The sample grows until the estimates
    converge.

    Only the sample is indexed, and the table is scanned against it. The full table is indexed if
    every group is sampled, or if the sample has a hot token, since variants must then be merged.
    """
    min_threshold = min(percents) / 100
    require_positive_threshold(min_threshold)
    groups = group_duplicates(sets, ["tokens"])
    index = None
    # A cluster of sqrt(n) sets has as many pairs as a sparse table, so the sample must not miss it.
    sample_rate = max(first_sample, 40 * math.sqrt(groups.count)) / max(groups.count, 1)
    while True:
        is_sampled = uniform("id", seed) < sample_rate * F.col("members")
        candidates = (
            None
            if index or sample_rate >= 1
            else _scan_candidates(groups, is_sampled, min_threshold)
        )
        if candidates is None:
            index = index or prepare_groups(
                groups, TokenOrder.learn(groups.leaders), min_threshold
            )
            groups = index.groups
            sampled_postings = index.postings.filter(is_sampled)
            candidates = find_candidate_pairs(
                sampled_postings, index.postings, OWNED, left_rows=index.even_rows
            )
        estimates = materialize(
            _sampled_counts(groups, candidates, percents, min(sample_rate, 1.0))
        )
        if sample_rate >= 1 or all(
            _has_converged(row, sample_rate, tolerance) for row in estimates.collect()
        ):
            return estimates.selectExpr(
                "threshold_pct", "bigint(rint(pairs)) AS estimated_pairs"
            )
        sample_rate *= 8


def _choose_key_width(
    rows: int, unrelated_prob: float, match_prob: float, least: int
) -> int:
    """Choose the number of hashes per LSH key.

    ``unrelated_prob`` and ``match_prob`` are the per-hash collision probabilities for unrelated
    rows and rows at the threshold. Wider keys give fewer false positives but need more keys to
    reach the same recall.
    """
    target_width = max(
        least, math.ceil(math.log(STRANGERS_PER_KEY / max(rows, 1), unrelated_prob))
    )
    max_width = (
        math.log(RAREST_COLLISION, match_prob) if match_prob < 1 else target_width
    )
    return max(1, min(target_width, int(max_width)))


def _explode_sketch_keys(sketches: DataFrame) -> DataFrame:
    """Explode each ``sketch`` into one row per ``key``, keeping the sketch's bitmap."""
    exploded = materialize(sketches).select(
        "*", "sketch.*", F.explode("sketch.keys").alias("key")
    )
    return exploded.drop("sketch", "keys")


def _find_collisions(
    keyed: DataFrame, possible: str, post_filter: Column | str = "true"
) -> DataFrame:
    """Return the distinct pairs ``id_a < id_b`` that share a key and pass both filters.

    ``possible`` is part of the join condition; the more expensive ``post_filter`` runs afterwards.
    """
    pairs = skew_self_join(keyed, ["key"], f"id_a < id_b AND {possible}")
    return pairs.filter(post_filter).select("id_a", "id_b").distinct()


def _scan_candidates(
    groups: Duplicates, is_sampled: Column, threshold: float
) -> DataFrame | None:
    """Return the candidates attributed to sampled groups, or None if a prefix token is skewed."""
    sample = groups.leaders.filter(is_sampled)
    order = TokenOrder.learn(sample)
    probes, metrics = materialize_with_metrics(
        order.postings(sample, threshold, "members", counted=False)
    )
    if KeyCounts.crowded(probes, "token_hash").largest:
        return None
    postings = build_unordered_postings(groups.leaders, "members")
    return find_candidate_pairs(probes, postings, OWNED, left_rows=metrics.rows)


def _sampled_counts(
    groups: Duplicates,
    candidates: DataFrame,
    percents: Sequence[int],
    sample_rate: float,
) -> DataFrame:
    """Return the estimated number of ``pairs`` and its ``variance`` for each threshold."""
    thresholds = F.explode(F.lit(list(percents))).alias("threshold_pct")
    inclusion_prob = f"least({sample_rate}D * members_a, 1)"
    sampled_counts = (
        score_sets(with_leaders(candidates, groups))
        .select("id_a", "members_a", "members_b", "score", thresholds)
        .filter("score >= threshold_pct / 100")
        .groupBy("threshold_pct", "id_a", "members_a")
        .agg(F.expr(f"sum(double(members_b)) * members_a / {inclusion_prob} AS pairs"))
        .selectExpr(
            "threshold_pct",
            "pairs",
            f"(1 - {inclusion_prob}) * pairs * pairs AS variance",
        )
    )
    duplicate_groups = groups.leaders.filter("members > 1").select("*", thresholds)
    exact_counts = duplicate_groups.filter(
        "inner_score >= threshold_pct / 100"
    ).selectExpr("threshold_pct", "members / 2 * (members - 1)", "0D")
    zero_counts = candidates.sparkSession.range(1, numPartitions=1).select(
        thresholds, F.lit(0.0), F.lit(0.0)
    )
    return (
        sampled_counts.union(exact_counts)
        .union(zero_counts)
        .groupBy("threshold_pct")
        .agg(F.sum("pairs").alias("pairs"), F.sum("variance").alias("variance"))
    )


def _has_converged(estimate: Row, sample_rate: float, tolerance: float) -> bool:
    """Check that the error from sampling noise plus an unsampled cluster is within tolerance."""
    missed_cluster_size = MARGIN**2 / 2 / -math.log1p(-sample_rate)
    error = MARGIN * math.sqrt(estimate.variance) + missed_cluster_size**2 / 2
    return error <= tolerance * (estimate.pairs - error)
