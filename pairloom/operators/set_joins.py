"""Exact set similarity joins that score only the pairs that could meet the threshold.

All functions take token *sets* in the format produced by ``pairloom.operators.features.sets_of``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.bitmaps import BITMAP_BITS, WORD_BITS, bitmask_from_positions
from pairloom.functions.columns import (
    checked_long,
    evaluate_once,
    suffix_columns,
    get_column_type,
    to_wide_decimal,
)
from pairloom.functions.scores import (
    SCORE_TOLERANCE,
    require_valid_threshold,
    require_positive_threshold,
    threshold_or_default,
    intersection_size,
)
from pairloom.functions.wide_bitmaps import overlap_upper_bound, wide_bitmap
from pairloom.operators.duplicates import (
    LINK_COLUMNS,
    CrossMatches,
    Duplicates,
    MatchGraph,
    group_duplicates,
    with_leaders,
)
from pairloom.operators.pairs import all_pairs
from pairloom.operators.prefixes import (
    PREFIX_CONDITION,
    TokenOrder,
    find_candidate_pairs,
    find_self_join_candidates,
)
from pairloom.operators.records import index_records
from pairloom.operators.variants import prepare_groups
from pairloom.plans.limits import TILE_ROWS
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import (
    auto_salted_lookup,
    left_join_lookup,
    materialize_for_join,
)

# Thresholds tried in order when searching for the top pairs. The last accepts any shared token.
FALLING_THRESHOLDS = (0.9, 0.7, 0.5, 0.3, 0.15, 0.07, 0.03, 1e-12)


def score_sets(pairs: DataFrame) -> DataFrame:
    """Add ``shared`` and the Jaccard ``score`` to rows with ``tokens_a`` and ``tokens_b``."""
    with_overlap = pairs.withColumn(
        "shared", evaluate_once(intersection_size("tokens_a", "tokens_b"))
    )
    return with_overlap.selectExpr(
        "*", "shared / (size(tokens_a) + size(tokens_b) - shared) AS score"
    )


def matching_links(found: DataFrame, groups: Duplicates, threshold: float) -> DataFrame:
    """Return links for the candidate leader pairs whose Jaccard score meets ``threshold``."""
    return (
        score_sets(with_leaders(found, groups))
        .filter(F.col("score") >= threshold)
        .select(*LINK_COLUMNS)
    )


def score_against(found: DataFrame, batch: DataFrame, standing: DataFrame) -> DataFrame:
    """Score candidates from a small ``batch`` (``id_a``) and a large ``standing`` table (``id_b``).

    ``found`` holds the materialized candidate pairs. The batch side is materialized first, and if
    Spark finds it small, ``standing`` is only scanned. Sets with very many candidates are salted.
    """
    lookup_options = {"bound": found.count(), "gauge": found}
    with_batch = materialize(
        auto_salted_lookup(
            found, suffix_columns(batch, "a"), "id_a", salt_by="id_b", **lookup_options
        )
    )
    return score_sets(
        auto_salted_lookup(
            with_batch,
            suffix_columns(standing, "b"),
            "id_b",
            salt_by="id_a",
            **lookup_options,
        )
    )


def compute_jaccard_scores(sets: DataFrame, scheme: str = "affine") -> DataFrame:
    """Compute ``shared`` and the Jaccard ``score`` for every pair of sets, including disjoint ones.

    Most pairs share only frequent tokens, which are counted from a bitmap. The remaining tokens
    are intersected only when their hashed bitmaps overlap.
    """
    is_rest_disjoint = F.expr("(rest_bits_a & rest_bits_b) = 0")
    rest_overlap = F.when(is_rest_disjoint, 0).otherwise(
        intersection_size("rest_a", "rest_b")
    )
    return (
        all_pairs(_add_common_token_bitmaps(sets), "id", scheme)
        .withColumn(
            "shared",
            evaluate_once(
                F.expr("bit_count(common_bits_a & common_bits_b)") + rest_overlap
            ),
        )
        .selectExpr(
            "id_a", "id_b", "shared", "shared / (size_a + size_b - shared) AS score"
        )
    )


def jaccard_graph(sets: DataFrame, threshold: float) -> MatchGraph:
    """Build the match graph of sets whose Jaccard score is at least ``threshold``."""
    require_positive_threshold(threshold)
    return build_jaccard_graph_from_groups(
        group_duplicates(sets, ["tokens"]), threshold
    )


def build_jaccard_graph_from_groups(groups: Duplicates, threshold: float) -> MatchGraph:
    """Build the ``jaccard_graph`` of rows that are already grouped by their ``tokens``."""
    require_positive_threshold(threshold)
    return _build_graph_at_threshold(
        groups, TokenOrder.learn(groups.leaders), threshold
    )


def jaccard_join(
    sets: DataFrame, threshold: float, scheme: str | None = None
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose Jaccard ``score`` is at least ``threshold``.

    Pairs that cannot match are pruned, unless a ``scheme`` is given or the threshold is not
    positive. In that case every pair is scored under that layout, with the same result.
    """
    require_valid_threshold(threshold)
    if scheme is None and threshold > 0:
        return jaccard_graph(sets, threshold).pairs()
    scores = compute_jaccard_scores(sets, scheme or "affine")
    return scores.filter(F.col("score") >= threshold).drop("shared")


def jaccard_between(
    left: DataFrame, right: DataFrame, threshold: float
) -> CrossMatches:
    """Find the Jaccard matches between two collections of sets with independent id spaces."""
    require_positive_threshold(threshold)
    sides = group_duplicates(left, ["tokens"]), group_duplicates(right, ["tokens"])
    order = TokenOrder.learn(
        DataFrame.union(*[side.leaders.select("tokens") for side in sides])
    )
    side_a, side_b = (prepare_groups(groups, order, threshold) for groups in sides)
    candidates = find_candidate_pairs(
        side_a.postings, side_b.postings, left_rows=side_a.even_rows
    )
    scored = score_sets(with_leaders(candidates, side_a.groups, side_b.groups))
    return CrossMatches(
        side_a.groups,
        side_b.groups,
        scored.filter(F.col("score") >= threshold).select(*LINK_COLUMNS),
    )


def jaccard_join_within(
    sets: DataFrame, scope: str, rules: DataFrame, default_threshold: float
) -> DataFrame:
    """Find matches among sets with the same non-null ``scope``, using a per-scope threshold.

    ``rules`` has at most one ``min_score`` per scope. Where it is missing or not in (0, 1], the
    default applies. The scope is hashed into each token, so a large scope is not a hot key.
    """
    require_positive_threshold(default_threshold)
    scoped = left_join_lookup(
        sets.filter(F.isnotnull(scope)), rules.select(scope, "min_score"), scope
    )
    with_thresholds = scoped.withColumn(
        "min_score", threshold_or_default("min_score", default_threshold)
    )
    groups = group_duplicates(with_thresholds, [scope, "tokens"], carry=["min_score"])
    hashed = groups.leaders.withColumn(
        "tokens",
        evaluate_once(F.transform("tokens", lambda token: F.xxhash64(scope, token))),
    )
    postings, row_count = materialize_for_join(
        TokenOrder.learn(hashed).postings(hashed, F.col("min_score"))
    )
    links = (
        score_sets(with_leaders(find_self_join_candidates(postings, row_count), groups))
        .filter(
            F.expr("score >= min_score_a")
            & (F.col(f"{scope}_a") == F.col(f"{scope}_b"))
        )
        .select(F.col(f"{scope}_a").alias(scope), *LINK_COLUMNS)
    )
    return MatchGraph(groups, links).pairs()


def containment_join(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ordered pairs whose containment ``score`` is at least ``threshold``.

    The score is the fraction of ``inner_id``'s tokens that also occur in ``outer_id``.
    """
    require_positive_threshold(threshold)
    groups = group_duplicates(sets, ["tokens"])
    order = TokenOrder.learn(groups.leaders)
    # The outer set can be any size, so it cannot be prefix filtered: all of its tokens are joined.
    outer_postings, row_count = materialize_for_join(
        order.postings(groups.leaders, threshold, where="true"), PREFIX_CONDITION
    )
    inner_postings = outer_postings.filter(PREFIX_CONDITION)
    overlap = "min_score_a * size_a"
    candidates = find_candidate_pairs(
        inner_postings,
        outer_postings,
        "id_a != id_b",
        overlap=overlap,
        left_rows=row_count,
    )
    containment = intersection_size("tokens_a", "tokens_b") / F.size("tokens_a")
    scored = with_leaders(candidates, groups).withColumn(
        "score", evaluate_once(containment)
    )
    links = MatchGraph(
        groups, scored.filter(F.col("score") >= threshold).select(*LINK_COLUMNS)
    ).with_loops()
    pairs = CrossMatches(groups, groups, links).pairs().filter("id_a != id_b")
    return pairs.toDF("inner_id", "outer_id", "score")


def find_top_pairs(sets: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most similar pairs of overlapping, unequal sets, ranked in ``place``.

    The threshold is lowered until enough pairs match. Ties are broken by ascending id.
    """
    groups = group_duplicates(sets, ["tokens"])
    order = TokenOrder.learn(groups.leaders)
    sort_keys = [F.desc("score"), "id_a", "id_b"]
    pair_count = F.expr(
        "sum(members_a * if(id_a = id_b, (members_b - 1) / 2, members_b))"
    )
    for threshold in FALLING_THRESHOLDS[
        -1 if groups.count <= TILE_ROWS.of(sets) else 0 :
    ]:
        graph = _build_graph_at_threshold(groups, order, threshold)
        # A pair never outranks its link or self-loop, so the top N of each cover the result.
        inexact_links = (
            graph.with_loops()
            .filter("score < 1")
            .selectExpr("*", "id_a = id_b AS is_loop")
        )
        top_links, metrics = materialize_with_metrics(
            top_n_per_group(inexact_links, ["is_loop"], sort_keys, count),
            pairs=pair_count,
        )
        if metrics.pairs >= count:
            break
    for id_col in ("id_a", "id_b"):
        top_links = graph.groups.widen_to_first(top_links, id_col, count + 1)
    pairs = top_links.filter("NOT is_loop OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "score"
    )
    ranked = top_n_per_group(
        pairs.orderBy(*sort_keys).limit(count), [], sort_keys, count
    )
    return ranked.select("place", "id_a", "id_b", "score")


def token_dictionary(sets: DataFrame) -> DataFrame:
    """Number the tokens by ascending frequency and count the sets and pairs containing each."""
    counts = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    pair_count = F.floor(to_wide_decimal("count") * (F.col("count") - 1) / 2)
    return index_records(materialize(counts), "count", "token").rows.select(
        "token",
        F.col("pos").alias("token_id"),
        F.col("count").alias("item_count"),
        checked_long(pair_count, "pair_count").alias("pair_count"),
    )


def _add_common_token_bitmaps(sets: DataFrame) -> DataFrame:
    """Encode each set as a bitmap of the most frequent tokens, plus ``rest`` and its hashed bitmap."""
    counts = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    top_tokens = [
        row.token for row in counts.orderBy(F.desc("count"), "token").take(WORD_BITS)
    ]
    common_tokens = F.lit(top_tokens).cast(get_column_type(sets, "tokens"))
    present_tokens = F.array_intersect("tokens", common_tokens)
    bit_positions = F.transform(
        present_tokens, lambda token: F.array_position(common_tokens, token)
    )
    hashes = F.transform("rest", lambda token: F.hash(token))
    return sets.withColumn("rest", F.array_except("tokens", common_tokens)).select(
        "id",
        "rest",
        F.size("tokens").alias("size"),
        bitmask_from_positions(bit_positions).alias("common_bits"),
        bitmask_from_positions(hashes).alias("rest_bits"),
    )


def _build_graph_at_threshold(
    groups: Duplicates, order: TokenOrder, threshold: float
) -> MatchGraph:
    prepared = prepare_groups(groups, order, threshold)
    candidates = find_self_join_candidates(prepared.postings, prepared.even_rows)
    if not prepared.postings.filter(F.col("size") > BITMAP_BITS).isEmpty():
        candidates = _prune_long_set_candidates(candidates, prepared.groups, threshold)
    return MatchGraph(
        prepared.groups, matching_links(candidates, prepared.groups, threshold)
    )


def _prune_long_set_candidates(
    found: DataFrame, groups: Duplicates, threshold: float
) -> DataFrame:
    """Use wider bitmaps to drop candidate pairs of long sets that cannot meet ``threshold``.

    Long sets saturate their posting bitmaps, so one shared prefix token makes them candidates.
    They are also the most expensive to fetch for scoring.
    """
    size = F.size("tokens")
    long_sets = groups.leaders.filter(size > BITMAP_BITS / 2)
    bitmaps = materialize(
        long_sets.select("id", size, wide_bitmap("tokens")).toDF("id", "size", "bits")
    )
    found = materialize(found)
    lookup_options = {"bound": groups.count, "gauge": found, "how": "left"}
    with_bitmap_a = auto_salted_lookup(
        found, suffix_columns(bitmaps, "a"), "id_a", salt_by="id_b", **lookup_options
    )
    with_bitmaps = auto_salted_lookup(
        with_bitmap_a,
        suffix_columns(bitmaps, "b"),
        "id_b",
        salt_by="id_a",
        **lookup_options,
    )
    min_overlap = (
        threshold / (1 + threshold) * F.expr("size_a + size_b") - SCORE_TOLERANCE
    )
    may_match = F.coalesce(
        overlap_upper_bound("bits", "size") >= min_overlap, F.lit(True)
    )
    return with_bitmaps.filter(may_match).select("id_a", "id_b")
