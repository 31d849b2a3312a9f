"""Prefix filtering: generate similarity join candidates from a short prefix of each token set.

Tokens are sorted in a global order, rarest first. Two sets that share ``o`` tokens share one among
the first ``size - o + 1`` of each, so only these prefixes are joined (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection"). Any order finds every match; a good one produces
few false positives. Tokens are hashed here. A collision can only add a false positive, which
scoring removes.

A *posting* is one prefix token of one set. Its *suffix* is that token and all tokens after it:
``rest`` is the suffix length and the bitmap summarizes the suffix. If the token is the first that
two sets share, their entire overlap lies in the suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions.bitmaps import (
    BITMAP_COLUMNS,
    BITMAP_SCHEMA,
    bitmap_aggregates,
    bitmap_from_hashes,
    overlap_bound_sql,
)
from pairloom.functions.columns import evaluate_once, suffix_columns
from pairloom.functions.rankings import ranked_tokens
from pairloom.functions.scores import SCORE_TOLERANCE
from pairloom.plans.limits import BROADCAST_ROWS, TILE_ROWS
from pairloom.plans.skew import KeyCounts, skew_join, skew_self_join

COUNT_SCHEMA = "token_hash bigint, holders bigint"
POSTING_SCHEMA = (
    f"token_hash bigint, size int, min_score double, rest int, {BITMAP_SCHEMA}"
)

PREFIX_CONDITION = f"rest >= min_score * size - {SCORE_TOLERANCE}"
JACCARD_OVERLAP = "min_score_a / (1 + min_score_a) * (size_a + size_b)"
# Tokens whose frequency is at most this fraction of TILE_ROWS produce few pairs in any order.
RARE_FRACTION = 0.1


@dataclass(frozen=True)
class TokenOrder:
    """A global ordering of tokens by frequency.

    ``counts`` holds the number of sets containing each ``token_hash``. Tokens without a count rank
    as the rarest. If the counts are small enough to broadcast, each set is ranked within its row;
    otherwise its tokens are joined to the counts and shuffled back by set. A learned order also
    has ``shared``, the counts of all tokens that occur in more than one set.
    """

    counts: KeyCounts
    shared: KeyCounts | None = None

    @classmethod
    def learn(cls, sets: DataFrame) -> "TokenOrder":
        """Compute the order from the token frequencies in ``sets``.

        Rare tokens are treated as ties if that makes the remaining counts broadcastable.
        """
        shared_counts = KeyCounts.of(explode_token_hashes(sets), "token_hash")
        rare_cutoff = RARE_FRACTION * TILE_ROWS.of(sets)
        return cls(
            shared_counts.commonest(BROADCAST_ROWS.of(sets), rare_cutoff)
            or shared_counts,
            shared_counts,
        )

    @classmethod
    def read(cls, counts_df: DataFrame) -> "TokenOrder":
        """Load the order from a ``counts.table`` saved by an earlier run."""
        return cls(KeyCounts.read(counts_df, "token_hash"))

    def postings(
        self,
        sets: DataFrame,
        min_score: Column | float,
        *keep_cols: str,
        counted: bool = True,
        where: str = PREFIX_CONDITION,
    ) -> DataFrame:
        """Build the postings of ``sets`` at threshold ``min_score``, with ``id`` and ``keep_cols``.

        ``counted`` means the order was learned from all the sets that will be joined. In that
        case, tokens known to occur in only one set are skipped.
        """
        set_cols = {
            "size": F.size("tokens"),
            "min_score": F.lit(min_score).cast("double"),
        }
        sized = sets.withColumns(set_cols).select("id", *keep_cols, *set_cols, "tokens")
        skip_singletons = counted and self.counts is self.shared
        if self._listed is None:
            return self._ranked_by_join(
                sized, "inner" if skip_singletons else "left"
            ).filter(where)
        min_overlap = F.expr(
            f"min_score * size - {SCORE_TOLERANCE}"
            if where == PREFIX_CONDITION
            else "0D"
        )
        ranked = sized.select(
            "*", F.inline(ranked_tokens("tokens", min_overlap, self._listed))
        )
        postings = ranked.drop("tokens").filter(where)
        return postings.filter("holders IS NOT NULL") if skip_singletons else postings

    def with_postings(self, sets: DataFrame, min_score: float) -> DataFrame:
        """Add a ``postings`` array column. The order need not have been learned from ``sets``."""
        if self._listed is None:
            postings = self.postings(sets, min_score, counted=False)
            postings_agg = F.collect_list(
                F.struct(*postings.drop("id", "holders").columns)
            )
            return sets.join(
                postings.groupBy("id").agg(postings_agg.alias("postings")), "id", "left"
            )
        size = F.size("tokens")
        threshold = F.lit(float(min_score))

        def build_posting(token: Column) -> Column:
            suffix_fields = [
                token[name].alias(name) for name in ("rest", *BITMAP_COLUMNS)
            ]
            set_fields = size.alias("size"), threshold.alias("min_score")
            return F.struct(
                token["token_hash"].alias("token_hash"), *set_fields, *suffix_fields
            )

        ranked = ranked_tokens(
            "tokens", threshold * size - SCORE_TOLERANCE, self._listed
        )
        return sets.withColumn("postings", F.transform(ranked, build_posting))

    def shared_tokens(self, sets: DataFrame) -> DataFrame:
        """Return ``id``, ``size`` and ``template``, the sorted tokens also found in other sets."""
        tokens = sets.selectExpr(
            "id", "size(tokens) AS size", "explode(tokens) AS token"
        )
        shared = self.shared.attach(
            tokens.withColumn("token_hash", F.xxhash64("token"))
        )
        template = F.sort_array(F.collect_list("token")).alias("template")
        return shared.groupBy("id", "size").agg(template)

    @cached_property
    def _listed(self) -> pa.Table | None:
        """The counts as an Arrow table, or ``None`` if they exceed the broadcast limit."""
        counts_df = self.counts.table
        return (
            counts_df.toArrow()
            if self.counts.keys <= BROADCAST_ROWS.of(counts_df)
            else None
        )

    def _ranked_by_join(self, sized: DataFrame, how: str) -> DataFrame:
        with_counts = self.counts.attach(
            explode_token_hashes(sized, *sized.drop("tokens").columns), how
        )
        # Each set came from a single row, so the size of its window partition is bounded.
        suffix_window = (
            Window.partitionBy("id")
            .orderBy(F.desc_nulls_last("holders"), "token_hash")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        suffix_exprs = {"rest": F.row_number(), **bitmap_aggregates("token_hash")}
        return with_counts.withColumns(
            {name: expr.over(suffix_window) for name, expr in suffix_exprs.items()}
        )


def build_unordered_postings(sets: DataFrame, *keep_cols: str) -> DataFrame:
    """Build one posting per token, with the whole set as its suffix. Needs no order or shuffle.

    As the right side of ``find_candidate_pairs``, they miss no match of the left side's prefixes.
    """
    hashes = evaluate_once(F.transform("tokens", lambda token: F.xxhash64(token)))
    hashed = sets.select("id", *keep_cols, hashes.alias("hashes"))
    size = F.size("hashes")
    with_bitmaps = hashed.withColumns(
        {"size": size, "rest": size, **bitmap_from_hashes("hashes")}
    )
    return with_bitmaps.selectExpr("* EXCEPT (hashes)", "explode(hashes) AS token_hash")


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    condition: str = "true",
    *,
    overlap: str = JACCARD_OVERLAP,
    on: Sequence[str] = ("token_hash",),
    left_rows: int | None = None,
) -> DataFrame:
    """Join postings to find the distinct ``id_a, id_b`` pairs that could share ``overlap`` tokens.

    ``condition`` and ``overlap`` are SQL expressions over both sides' columns. If ``left_rows``
    indicates that the left side is small, it is broadcast and the right side is only scanned.
    """
    predicate = _build_candidate_condition(condition, overlap)
    joined = skew_join(
        suffix_columns(left, "a", *on),
        suffix_columns(right, "b", *on),
        on,
        predicate,
        left_rows,
    )
    return joined.select("id_a", "id_b").distinct()


def find_self_join_candidates(
    postings: DataFrame,
    row_count: int | None = None,
    overlap: str = JACCARD_OVERLAP,
    condition: str = "true",
) -> DataFrame:
    """Self-join ``row_count`` postings into pairs ``id_a < id_b`` that may meet their threshold."""
    # Matching a set of equal or greater size requires more overlap, so a shorter prefix suffices.
    short_prefix_condition = (
        f"rest >= 2 * min_score / (1 + min_score) * size - {SCORE_TOLERANCE}"
    )
    pair_condition = (
        f"(size_a < size_b OR (size_a = size_b AND id_a < id_b)) AND ({condition})"
    )
    predicate = _build_candidate_condition(pair_condition, overlap)
    joined = skew_self_join(
        postings.drop("holders"),
        ["token_hash"],
        predicate,
        short_prefix_condition,
        row_count,
    )
    candidates = joined.select("id_a", "id_b").distinct()
    return candidates.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    )


def explode_token_hashes(sets: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode the sets into one row per token, with ``keep_cols`` and the ``token_hash``."""
    exploded = sets.select(*keep_cols, "tokens").selectExpr(
        "*", "explode(tokens) AS token"
    )
    return exploded.selectExpr(
        "* EXCEPT (tokens, token)", "xxhash64(token) AS token_hash"
    )


def _build_candidate_condition(condition: str, overlap: str) -> str:
    return f"({condition}) AND {overlap_bound_sql('rest')} >= {overlap} - {SCORE_TOLERANCE}"
