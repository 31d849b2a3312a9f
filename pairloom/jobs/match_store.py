"""A persisted table of Jaccard matches, updated incrementally as its items change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.columns import suffix_columns
from pairloom.functions.scores import to_token_set, require_positive_threshold
from pairloom.operators.changes import get_latest_changes
from pairloom.operators.prefixes import (
    COUNT_SCHEMA,
    POSTING_SCHEMA,
    TokenOrder,
    find_candidate_pairs,
    explode_token_hashes,
)
from pairloom.operators.set_joins import jaccard_join, score_against
from pairloom.plans.scratch import materialize, materialize_with_metrics, scratch_scope
from pairloom.sources.folders import Folder
from pairloom.sources.sinks import MATCH_SCHEMA
from pairloom.sources.store import KeyedTable, Parts, pin_settings

ITEM_SCHEMA = (
    "id bigint, tokens array<string>, live boolean, changed_at timestamp, change_id bigint,"
    f" postings array<struct<{POSTING_SCHEMA}>>"
)


class MatchStore:
    """Maintains the ``items`` and ``matches`` tables in one folder, with shared version numbers.

    Items are bucketed by id and their postings by token, so a batch reads only the buckets it
    touches. Deleted items remain as tombstones (``live`` is false), so a late-arriving, older
    upsert cannot restore them. The token order is recomputed with each snapshot.

    Items are written first. If a run fails before writing matches, the next run backfills them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float,
        versions_per_snapshot: int = 32,
    ) -> None:
        require_positive_threshold(threshold)
        self._spark, self._threshold = spark, threshold
        root = Folder(spark, folder)
        pin_settings(root, {"threshold": threshold})
        self._orders = Parts(root / "token_order", COUNT_SCHEMA, "token_hash")
        self._index = _Postings(
            root / "postings", f"id bigint, {POSTING_SCHEMA}", ["token_hash"]
        )
        self.items = KeyedTable(
            root / "items", ITEM_SCHEMA, ["id"], None, versions_per_snapshot
        )
        self.matches = KeyedTable(
            root / "matches",
            MATCH_SCHEMA,
            ["id_a", "id_b"],
            "score",
            versions_per_snapshot,
        )

    def load(self, df: DataFrame, id_column: str, tokens_column: str) -> None:
        """Initialize an empty store from a DataFrame. The input is ignored if items exist."""
        items = df.select(
            F.col(id_column).alias("id"),
            to_token_set(tokens_column).alias("tokens"),
            F.lit(True).alias("live"),
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(None).cast("long").alias("change_id"),
        )
        with scratch_scope(self._spark):
            if self.items.version() < 0:
                self._take_snapshot(0, items)
            self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, ignoring duplicate and stale ones."""
        with scratch_scope(self._spark):
            version = self._catch_up()
            latest = materialize(get_latest_changes(changes))
            if version < 0:
                self._take_snapshot(0, latest)
            else:
                self._merge_items(version + 1, latest)
            self._catch_up()
            if self.items.snapshot_is_due():
                self._take_snapshot(
                    self.items.version(), self.items.read().drop("postings")
                )

    def _merge_items(self, version: int, changes: DataFrame) -> None:
        stale = (
            suffix_columns(self.items.read(changes), "a", "id")
            .join(suffix_columns(changes, "b", "id"), "id")
            .filter("(changed_at_a, change_id_a) >= (changed_at_b, change_id_b)")
        )
        newer, stats = materialize_with_metrics(
            changes.join(stale.select("id"), "id", "left_anti")
        )
        if stats.rows:
            snapshot = self.items.snapshots.numbers()[-1]
            self.items.changes.add(
                version, lambda: self._with_postings(newer, snapshot)
            )

    def _take_snapshot(self, version: int, items: DataFrame) -> None:
        self._orders.add(version, lambda: TokenOrder.learn(items).counts.table)
        self.items.snapshots.add(
            version, lambda: self._with_postings(items, version), count_first=True
        )

    def _with_postings(self, items: DataFrame, snapshot: int) -> DataFrame:
        order = TokenOrder.read(
            self._orders.read([snapshot], keys=explode_token_hashes(items))
        )
        return order.with_postings(items, self._threshold)

    def _catch_up(self) -> int:
        """Sync the index and matches to the current items version, and return that version."""
        version = self.items.version()
        if self.matches.version() == version:
            return version
        if version == 0:
            sets = (
                self.items.read()
                .filter(F.array_size("tokens") > 0)
                .select("id", "tokens")
            )
            self.matches.snapshots.add(0, lambda: jaccard_join(sets, self._threshold))
            return version
        snapshot = self.items.snapshots.numbers()[-1]
        snapshots = self.items.snapshots
        self._index.snapshots.add(
            snapshot, lambda: _postings(snapshots.read([snapshot])), count_first=True
        )
        self._index.changes.add(
            version, lambda: _postings(self.items.changes.read([version]))
        )
        self.matches.merge(version, lambda: self._match_changes(version))
        return version

    def _match_changes(self, version: int) -> DataFrame:
        """Return the changed items' matches, plus null-score tombstones for possibly stale ones.

        Stale matches are among the candidates of the items' previous token sets, so the matches
        table does not need to be read.
        """
        changed = self.items.changes.read([version])
        previous = self.items.read(changed, before=version).join(
            changed, "id", "left_semi"
        )
        probes, stats = materialize_with_metrics(
            _postings(changed.unionByName(previous))
        )
        candidates = materialize(
            find_candidate_pairs(
                probes, self._index.read(probes), "id_a != id_b", left_rows=stats.rows
            )
        )
        candidate_items = self.items.read(candidates.selectExpr("id_b AS id"))
        projection = ("id", "nullif(tokens, array()) AS tokens")
        sets = changed.selectExpr(*projection), candidate_items.selectExpr(*projection)
        pair_key = F.least("id_a", "id_b").alias("id_a"), F.greatest(
            "id_a", "id_b"
        ).alias("id_b")
        return (
            score_against(candidates, *sets)
            .groupBy(*pair_key)
            .agg(
                F.max(F.when(F.col("score") >= self._threshold, F.col("score"))).alias(
                    "score"
                )
            )
        )


class _Postings(KeyedTable):
    """Inverted index. Stale postings remain until the next snapshot; they only add candidates."""

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return base.unionByName(changes.drop("part"))


def _postings(items: DataFrame) -> DataFrame:
    return items.selectExpr("id", "inline(postings)")
