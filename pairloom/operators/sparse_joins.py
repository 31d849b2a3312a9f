"""Exact similarity joins of sparse vectors, given as *entries*: ``id``, ``feature``, ``weight``.

Features are ordered by ascending frequency. If a feature is the first that two vectors share, their
score is bounded by each vector's suffix sum from that feature on, its ``tail``. Only entries with a
large enough ``tail`` are joined (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search").

Vector statistics are computed first. Vectors of ordinary length are *packed* into one row each, so
a pair is scored without shuffling its entries. A *long* vector, which may span the whole table, is
split into pages and scored entry by entry.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once, suffix_columns
from pairloom.functions.scores import (
    SCORE_TOLERANCE,
    meets_threshold,
    require_positive_threshold,
)
from pairloom.operators.duplicates import (
    Duplicates,
    MatchGraph,
    group_duplicates,
    with_leaders,
)
from pairloom.operators.features import INFINITY
from pairloom.plans.limits import BROADCAST_ROWS, PACKED_ENTRIES, TASK_ROWS
from pairloom.plans.ordering import top_n_per_group, add_running_aggregates
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import (
    KeyCounts,
    auto_salted_lookup,
    join_one_to_many,
    skew_join,
    salted_lookup,
    materialize_for_join,
    aggregate_by_key,
)

# Scale extreme vectors by a power of two, which is exact, so squares do not overflow or underflow.
SCALE_EXPR = "CASE WHEN peak > 1e100 THEN pow(2, -600) WHEN peak < 1e-100 THEN pow(2, 600) ELSE 1 END"

# A map lookup is a linear scan. Beyond this many lookups, hashing both maps once is cheaper.
SCANNED_ENTRIES = 100

VECTOR_STAT_COLUMNS = ("length", "scale", "norm", "peak", "mass")
PAIR_STAT_COLUMNS = (
    "id_a",
    "id_b",
    "members_a",
    "members_b",
    "norm_a",
    "norm_b",
    "mass_a",
    "mass_b",
)
SHARED_ENTRY_EXPRS = (
    *PAIR_STAT_COLUMNS,
    "feature",
    "least(weight, weight_other) AS smaller",
    "(weight * scale) * (weight_other * scale_other) AS product",
)


@dataclass(frozen=True)
class SparseVectors:
    """The valid vectors in a table of entries, with identical vectors deduplicated.

    ``entries`` holds all non-zero entries. The leaders of ``groups`` have a ``length`` (number of
    entries), a ``peak`` (largest magnitude), a ``mass`` (sum of positive weights), and the ``norm``
    of their weights times ``scale``. The longest vector has ``longest`` entries.
    """

    groups: Duplicates
    entries: DataFrame
    longest: int

    @cached_property
    def leading_entries(self) -> DataFrame:
        """The entries of the group leaders, with their vector statistics."""
        return self._packed.select(
            "id", *VECTOR_STAT_COLUMNS, F.explode("weights").alias("feature", "weight")
        )

    @property
    def short_vectors(self) -> DataFrame:
        """The ``id``, ``scale``, ``norm`` and ``weights`` map of the leaders with few entries."""
        short_df = self._packed.filter(
            F.col("length") <= min(SCANNED_ENTRIES, self._packed_length)
        )
        return short_df.select("id", "scale", "norm", "weights")

    def shared_entries(
        self, pairs: DataFrame, pair_count: int | None = None
    ) -> DataFrame:
        """Return one row per shared ``feature`` for each pair of leaders.

        Rows hold ``PAIR_STAT_COLUMNS``, the ``smaller`` weight and the scaled weights' ``product``.
        If ``pair_count``, the number of materialized pairs, is small enough, only the vectors
        they reference are shuffled.
        """
        groups, packed = self.groups, self._packed
        if pair_count is not None and 2 * pair_count <= BROADCAST_ROWS.of(pairs):
            referenced_ids = F.broadcast(
                pairs.selectExpr("explode(array(id_a, id_b)) AS id")
            )
            groups = groups.described_by(
                groups.leaders.join(referenced_ids, "id", "left_semi")
            )
            packed = packed.join(referenced_ids, "id", "left_semi")
        # Explode the shorter vector and look up its features in the longer one.
        oriented = with_leaders(pairs.select("id_a", "id_b"), groups).selectExpr(
            *PAIR_STAT_COLUMNS,
            "if(length_a <= length_b, id_a, id_b) AS id",
            "if(length_a <= length_b, id_b, id_a) AS id_other",
            "least(length_a, length_b) AS length",
            f"greatest(length_a, length_b) > {self._packed_length} AS is_long",
        )
        if not self._has_long and self.groups.count <= TASK_ROWS.of(pairs):
            return self._meet_packed(oriented, packed)
        oriented, metrics = materialize_with_metrics(
            oriented, long=F.count_if("is_long")
        )
        joined = self._meet_packed(oriented.filter("NOT is_long"), packed)
        return (
            joined.union(self._meet_long(oriented.filter("is_long")))
            if metrics.long
            else joined
        )

    def score(self, pairs: DataFrame, pair_count: int | None = None) -> DataFrame:
        """Compute ``cosine``, ``weighted_jaccard`` and the ``shared`` feature count per leader pair.

        Pairs without a shared feature are dropped. For ``pair_count``, see ``shared_entries``.
        """
        sums = (
            self.shared_entries(pairs, pair_count)
            .groupBy(*PAIR_STAT_COLUMNS)
            .agg(
                F.expr("count(*) AS shared"),
                F.expr("sum(product) AS dot"),
                F.expr("sum(greatest(smaller, 0)) AS common"),
            )
        )
        return sums.selectExpr(
            "*",
            "least(dot / (norm_a * norm_b), 1) AS cosine",
            "try_divide(common, mass_a + (mass_b - common)) AS weighted_jaccard",
        )

    @cached_property
    def _packed_length(self) -> int:
        return PACKED_ENTRIES.of(self.entries)

    @property
    def _has_long(self) -> bool:
        return self.longest > self._packed_length

    @cached_property
    def _packed(self) -> DataFrame:
        """The leaders with their ``weights`` as a map. A long vector is split across many rows."""
        vector_stats = self.groups.leaders.select("id", *VECTOR_STAT_COLUMNS)
        entries = salted_lookup(
            self.entries,
            vector_stats,
            ["id"],
            count="length",
            largest=self.longest,
            salt_by="feature",
        )
        page = F.expr(f"pmod(xxhash64(feature), ceil(length / {self._packed_length}))")
        keys = ["id", "page"] if self._has_long else ["id"]
        weights = F.map_from_entries(F.collect_list(F.struct("feature", "weight")))
        # Partial aggregation does not shrink lists, so shuffle the entries before aggregating.
        pages = (
            entries.withColumn("page", page)
            .repartition(*keys)
            .groupBy(*keys, *VECTOR_STAT_COLUMNS)
        )
        return materialize(pages.agg(weights.alias("weights")))

    def _meet_packed(self, oriented: DataFrame, pages: DataFrame) -> DataFrame:
        single_page_vectors = pages.filter(F.col("length") <= self._packed_length)
        packed = single_page_vectors.select("id", "scale", "weights")
        lookup_options = {"bound": self.groups.count, "gauge": oriented}
        joined = auto_salted_lookup(
            oriented, packed, "id", salt_by="id_other", **lookup_options
        )
        joined = auto_salted_lookup(
            joined,
            suffix_columns(packed, "other"),
            "id_other",
            salt_by="id",
            **lookup_options,
        )
        if self.longest <= SCANNED_ENTRIES:
            exploded = joined.selectExpr("*", "explode(weights) AS (feature, weight)")
            other_weight_sql = "weights_other[feature]"
        else:
            zipped_sql = "map_zip_with(weights, weights_other, (_, own, other) -> struct(own, other))"
            features_sql = "nvl(map_keys(zipped), map_keys(weights))"
            weight_sql = (
                "nvl2(zipped, map_values(zipped)[n].own, map_values(weights)[n])"
            )
            exceeds_scan_limit = F.col("length") > SCANNED_ENTRIES
            exploded = (
                joined.withColumn(
                    "zipped",
                    evaluate_once(F.when(exceeds_scan_limit, F.expr(zipped_sql))),
                )
                .selectExpr("*", f"posexplode({features_sql}) AS (n, feature)")
                .selectExpr("*", f"{weight_sql} AS weight")
            )
            other_weight_sql = (
                "nvl2(zipped, map_values(zipped)[n].other, weights_other[feature])"
            )
        weight_pairs = exploded.withColumn(
            "weight_other", evaluate_once(F.expr(other_weight_sql))
        )
        return weight_pairs.dropna(subset=["weight", "weight_other"]).selectExpr(
            *SHARED_ENTRY_EXPRS
        )

    def _meet_long(self, oriented: DataFrame) -> DataFrame:
        pair_entries = join_one_to_many(
            oriented,
            self.leading_entries,
            "id",
            count="length",
            largest=self.longest,
            salt_by="feature",
            strip_rows=self._packed_length,
        )
        long_entries = self.leading_entries.filter(
            F.col("length") > self._packed_length
        )
        other_entries = suffix_columns(long_entries, "other", "feature")
        return pair_entries.join(other_entries, ["id_other", "feature"]).selectExpr(
            *SHARED_ENTRY_EXPRS
        )


def prepare_sparse_vectors(entries: DataFrame) -> SparseVectors:
    """Prepare entries for scoring. Drop vectors that are all zero or have a non-finite weight."""
    entries, entry_metrics = materialize_with_metrics(entries.filter("weight != 0"))
    vector_stats, vector_metrics = materialize_with_metrics(
        _compute_vector_stats(entries, entry_metrics.rows), longest=F.max("length")
    )
    groups = group_duplicates(
        vector_stats, ["digest0", "digest1"], carry=VECTOR_STAT_COLUMNS
    )
    return SparseVectors(groups, entries, vector_metrics.longest)


def build_cosine_graph(entries: DataFrame, threshold: float) -> MatchGraph:
    """Build the match graph of vectors whose cosine similarity meets ``threshold``.

    Negative weights are used as they are, without clipping.
    """
    vectors = prepare_sparse_vectors(entries)
    return MatchGraph(
        vectors.groups, find_cosine_links(vectors, threshold).drop("shared")
    )


def find_cosine_links(vectors: SparseVectors, threshold: float) -> DataFrame:
    """Return the links for ``build_cosine_graph``, with their ``shared`` feature count."""
    require_positive_threshold(threshold)
    normalized_weight = "(weight * scale / norm)"
    min_score = threshold - SCORE_TOLERANCE
    suffix_sums = _add_suffix_sums(
        vectors, f"{normalized_weight} * {normalized_weight}"
    )
    postings = suffix_sums.filter(F.sqrt("tail") >= min_score).selectExpr(
        "id",
        "feature",
        "holders",
        "length",
        f"{normalized_weight} AS head",
        f"sqrt(greatest(tail - {normalized_weight} * {normalized_weight}, 0)) AS rest",
        # Length filter: a vector with fewer entries cannot match this one, even at its peak weight.
        f"pow({max(min_score, 0)}D * norm / (peak * scale), 2) AS needed",
    )
    # The cosine is at most the geometric mean of the suffix sums, so one must meet the threshold.
    candidates = _find_candidate_pairs(
        postings,
        heavy=f"head * head + rest * rest >= {min_score}D",
        possible=f"head_a * head_b + rest_a * rest_b >= {min_score}D"
        " AND length_a >= needed_b AND length_b >= needed_a",
    )
    return (
        vectors.score(candidates)
        .filter(meets_threshold("cosine", threshold))
        .selectExpr(
            "id_a", "id_b", "members_a", "members_b", "shared", "cosine AS score"
        )
    )


def build_weighted_jaccard_graph(entries: DataFrame, threshold: float) -> MatchGraph:
    """Build the match graph of vectors whose weighted Jaccard similarity meets ``threshold``.

    The score is the sum of element-wise minimums divided by the sum of element-wise maximums.
    Negative weights count as 0, and a vector without a positive weight matches nothing.
    """
    require_positive_threshold(threshold)
    vectors = prepare_sparse_vectors(
        entries.filter(F.expr("weight > 0") | (F.col("weight") == -INFINITY))
    )
    min_score = threshold * (1 - SCORE_TOLERANCE)
    suffix_sums = _add_suffix_sums(vectors, "weight").select(
        "id", "feature", "holders", "tail", "mass"
    )
    postings = suffix_sums.filter(f"tail >= {min_score}D * mass")
    # The vector with the smaller total weight must share a larger fraction of it.
    min_overlap_ratio = min_score / (1 + min_score)
    candidates = _find_candidate_pairs(
        postings,
        heavy=f"tail >= {2 * min_overlap_ratio}D * mass",
        possible=f"least(tail_a, tail_b) >= {min_overlap_ratio}D * (mass_a + mass_b)",
    )
    links = vectors.score(candidates).filter(
        meets_threshold("weighted_jaccard", threshold)
    )
    return MatchGraph(
        vectors.groups,
        links.selectExpr(
            "id_a", "id_b", "members_a", "members_b", "weighted_jaccard AS score"
        ),
    )


def feature_cosine_join(
    entries: DataFrame, threshold: float, least_items: int
) -> DataFrame:
    """Return feature pairs whose cosine similarity across all valid vectors meets ``threshold``.

    Only features that are non-zero in at least ``least_items`` vectors are considered.
    """
    entries = materialize(entries.filter("weight != 0"))
    invalid_ids = entries.filter(F.abs("weight") >= INFINITY).select("id").distinct()
    valid_entries = entries.join(invalid_ids, "id", "left_anti")
    frequent_entries = KeyCounts.of(valid_entries, "feature", least_items).attach(
        valid_entries
    )
    transposed = frequent_entries.select("feature", "id", "weight")
    vectors = prepare_sparse_vectors(transposed.toDF("id", "feature", "weight"))
    graph = MatchGraph(vectors.groups, find_cosine_links(vectors, threshold))
    pairs = graph.pairs(shared=F.col("length"))
    return pairs.toDF("feature_a", "feature_b", "shared_items", "score")


def find_top_contributing_features(
    entries: DataFrame, threshold: float, top_n: int
) -> DataFrame:
    """Return the ``top_n`` features with the largest ``contribution`` to each cosine match."""
    vectors = prepare_sparse_vectors(entries)
    graph = MatchGraph(
        vectors.groups, find_cosine_links(vectors, threshold).drop("shared")
    )
    shared = vectors.shared_entries(graph.with_loops())
    top_features = top_n_per_group(
        shared, ["id_a", "id_b"], [F.desc("product"), "feature"], top_n
    )
    contributions = top_features.selectExpr(
        "id_a",
        "id_b",
        "members_a",
        "members_b",
        "place",
        "feature",
        "product / (norm_a * norm_b) AS contribution",
    )
    return graph.widen(contributions)


def _compute_vector_stats(entries: DataFrame, entry_count: int) -> DataFrame:
    """Compute statistics per finite vector. Vectors with the same 128-bit digest count as equal."""
    # The two digest halves hash their inputs in different orders, so they collide independently.
    aggregates = aggregate_by_key(
        entries,
        "id",
        F.expr("bit_xor(xxhash64(feature, weight)) AS digest0"),
        F.expr("bit_xor(xxhash64(weight, 1, feature)) AS digest1"),
        F.expr("count(*) AS length"),
        F.expr("max(abs(weight)) AS peak"),
        F.expr("sum(greatest(weight, 0)) AS mass"),
        F.expr("sum(pow(weight * pow(2, -600), 2)) AS shrunk"),
        F.expr("sum(pow(weight, 2)) AS plain"),
        F.expr("sum(pow(weight * pow(2, 600), 2)) AS grown"),
        bound=entry_count,
    )
    norm_sql = "sqrt(CASE WHEN scale < 1 THEN shrunk WHEN scale > 1 THEN grown ELSE plain END) AS norm"
    return (
        aggregates.filter(F.col("peak") < INFINITY)
        .withColumn("scale", F.expr(SCALE_EXPR))
        .selectExpr(
            "id", "digest0", "digest1", "length", "peak", "mass", "scale", norm_sql
        )
    )


def _add_suffix_sums(vectors: SparseVectors, value_sql: str) -> DataFrame:
    """Return the entries of features found in multiple vectors, with ``tail``: the suffix sum of
    ``value_sql`` over the vector's features in ascending frequency order."""
    shared = KeyCounts.of(vectors.leading_entries, "feature").attach(
        vectors.leading_entries
    )
    ranked = shared.withColumn("rarity", -F.col("holders"))
    max_task_rows = TASK_ROWS.of(shared)

    def compute_suffix_sums(min_length: int, max_length: int) -> DataFrame:
        entries = ranked.filter(F.col("length").between(min_length, max_length))
        sums = {"tail": F.expr(value_sql)}
        return add_running_aggregates(
            entries, "id", ["rarity", "feature"], sums=sums, largest=max_length
        )

    # Only vectors that exceed the per-task row limit incur the cost of being split.
    within_limit = compute_suffix_sums(1, max_task_rows)
    if vectors.longest <= max_task_rows:
        return within_limit
    return within_limit.unionByName(
        compute_suffix_sums(max_task_rows + 1, vectors.longest)
    )


def _find_candidate_pairs(postings: DataFrame, heavy: str, possible: str) -> DataFrame:
    """Self-join postings on ``feature`` and return the distinct candidate pairs.

    A pair must satisfy the ``possible`` predicate, and at least one side must satisfy ``heavy``.
    """
    flagged, heavy_count = materialize_for_join(
        postings.withColumn("heavy", F.expr(heavy)), "heavy"
    )
    sides = suffix_columns(flagged.filter("heavy"), "a", "feature"), suffix_columns(
        flagged, "b", "feature"
    )
    condition = f"(id_a < id_b OR NOT heavy_b) AND {possible}"
    return (
        skew_join(*sides, ["feature"], condition, heavy_count)
        .selectExpr("least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b")
        .distinct()
    )
