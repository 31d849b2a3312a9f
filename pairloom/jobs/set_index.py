"""A persisted index for matching batches against a static collection of sets."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.scores import require_positive_threshold
from pairloom.operators.duplicates import Duplicates, group_duplicates
from pairloom.operators.prefixes import (
    COUNT_SCHEMA,
    POSTING_SCHEMA,
    TokenOrder,
    find_candidate_pairs,
    explode_token_hashes,
)
from pairloom.operators.set_joins import score_against
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.sources.folders import Folder
from pairloom.sources.store import Parts, pin_settings


class SetIndex:
    """Set similarity index, built once in a folder tied to the threshold and an input digest.

    All tables are bucketed, so a batch reads only the buckets for its tokens and candidates.
    """

    def __init__(self, sets: DataFrame, folder: Folder, threshold: float) -> None:
        require_positive_threshold(threshold)
        self._threshold = threshold
        get_groups = cache(lambda: group_duplicates(sets, ["tokens"]))
        digest = sets.agg(F.bit_xor(F.xxhash64("id", "tokens"))).first()[0]
        self._sizes = pin_settings(
            folder,
            {"threshold": threshold, "input_digest": digest},
            lambda: {"groups": get_groups().count, "largest": get_groups().largest},
        )
        self._leaders = Parts(
            folder / "sets", "id long, tokens array<string>, members long", "id"
        )
        self._copies = Parts(
            folder / "copies", "id long, leader long, members long", "leader"
        )
        self._order = Parts(folder / "token_order", COUNT_SCHEMA, "token_hash")
        self._postings = Parts(
            folder / "postings", f"id bigint, {POSTING_SCHEMA}", "token_hash"
        )
        self._leaders.add(0, lambda: get_groups().leaders, count_first=True)
        self._copies.add(0, lambda: get_groups().repeated)
        self._order.add(0, lambda: TokenOrder.learn(self._leaders.read()).counts.table)
        self._postings.add(0, lambda: self._postings_of(self._leaders.read()))

    def match(self, batch: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return each matching pair of batch set ``id_a`` and indexed set ``id_b`` with its score.

        The batch's ``passthrough_columns`` are included in the output.
        """
        postings, stats = materialize_with_metrics(self._postings_of(batch))
        indexed = self._postings.read(keys=postings)
        candidates = materialize(
            find_candidate_pairs(postings, indexed, left_rows=stats.rows)
        )
        lookup_keys = candidates.selectExpr("id_b AS id", "id_b AS leader")
        tables = self._leaders.read(keys=lookup_keys), self._copies.read(
            keys=lookup_keys
        )
        groups = Duplicates(*tables, self._sizes["groups"], self._sizes["largest"])
        passthrough = [F.col(f"{name}_a").alias(name) for name in passthrough_columns]
        matches = (
            score_against(candidates, batch, groups.leaders)
            .filter(F.col("score") >= self._threshold)
            .select("id_a", "id_b", "members_b", "score", *passthrough)
        )
        return groups.widen(matches, "id_b", "members_b").drop("members_b")

    def _postings_of(self, sets: DataFrame) -> DataFrame:
        order = TokenOrder.read(self._order.read(keys=explode_token_hashes(sets)))
        return order.postings(sets, self._threshold, counted=False)
