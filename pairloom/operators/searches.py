"""Match saved searches, which are small token sets, against a large collection of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import suffix_columns
from pairloom.functions.scores import threshold_or_default
from pairloom.plans.limits import BROADCAST_ROWS
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize_with_metrics
from pairloom.plans.skew import tile_skewed_join

# The bytes of token text that count as one fixed-width row against the broadcast limit.
ROW_BYTES = 64


class SavedSearches:
    """The exploded tokens of searches (``id``, ``tokens``), materialized for repeated joins."""

    def __init__(self, searches: DataFrame) -> None:
        token_bytes = F.sum(F.octet_length("token"))
        self._tokens, metrics = materialize_with_metrics(
            _explode_tokens(searches, "a"), text=token_bytes
        )
        self._is_small = metrics.rows + metrics.text / ROW_BYTES <= BROADCAST_ROWS.of(
            searches
        )

    def top_items(self, items: DataFrame, top_n: int) -> DataFrame:
        """Return the ``top_n`` items ``id_b`` per search ``id_a`` by non-zero Jaccard ``score``."""
        scored = self._overlaps(items).selectExpr(
            "id_a", "id_b", "shared / (size_a + size_b - shared) AS score"
        )
        return top_n_per_group(scored, ["id_a"], [F.desc("score"), "id_b"], top_n)

    def satisfied_by(self, items: DataFrame) -> DataFrame:
        """Return pairs of search ``id_a`` and item ``id_b`` whose containment meets ``min_score``.

        ``score`` is the fraction of the search's tokens found in the item. A ``min_score`` that is
        not in (0, 1] requires all tokens.
        """
        scored = self._overlaps(items).withColumn("score", F.expr("shared / size_a"))
        return scored.filter(F.col("score") >= threshold_or_default("min_score_a", 1.0))

    def _overlaps(self, items: DataFrame) -> DataFrame:
        """Count the ``shared`` tokens of each search-item pair that has at least one."""
        item_tokens = _explode_tokens(items, "b")
        if self._is_small:
            # Repartition by item before the join fans out, so the pairs are never shuffled.
            search_tokens = F.broadcast(self._tokens)
            matching_tokens = item_tokens.join(
                search_tokens, "token", "left_semi"
            ).repartition("id_b")
            joined = matching_tokens.join(search_tokens, "token")
        else:
            joined = tile_skewed_join(self._tokens, item_tokens, ["token"]).join(
                F.lit(True)
            )
        return joined.groupBy(*joined.drop("token").columns).agg(
            F.count("*").alias("shared")
        )


def _explode_tokens(sets: DataFrame, suffix: str) -> DataFrame:
    sized = sets.withColumn("size", F.size("tokens"))
    return suffix_columns(
        sized.withColumn("token", F.explode("tokens")).drop("tokens"), suffix, "token"
    )
