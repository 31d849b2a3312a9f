"""Streaming jobs that match incoming items against saved searches, a catalog, or each other."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.scores import require_positive_threshold
from pairloom.jobs.match_store import MatchStore
from pairloom.jobs.set_index import SetIndex
from pairloom.operators.features import sets_of
from pairloom.operators.prefixes import (
    COUNT_SCHEMA,
    POSTING_SCHEMA,
    TokenOrder,
    find_candidate_pairs,
)
from pairloom.operators.searches import SavedSearches
from pairloom.operators.set_joins import score_against
from pairloom.plans.scratch import materialize
from pairloom.plans.skew import KeyCounts, skew_join
from pairloom.sources.store import Parts, pin_settings
from pairloom.streaming.feeds import CHANGES, deduplicate_upserts
from pairloom.streaming.job import StreamJob

MICROSECOND = timedelta(microseconds=1)
ALERT_SCHEMA = "change_id bigint, watch_id bigint, item_id bigint, score double"


class WatchAlerts(StreamJob):
    """Appends an alert whenever an upserted item matches a saved search.

    Each search is a token set with a ``min_score``: the fraction of its tokens an item must contain.
    """

    def __init__(self, searches_df: DataFrame, folder: str) -> None:
        super().__init__(searches_df.sparkSession, folder)
        self._searches = SavedSearches(searches_df)
        self._alerts = Parts(self.folder / "alerts", ALERT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sets_of(deduplicate_upserts(stream_df), "change_id", "tokens", "item_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = self._searches.satisfied_by(batch_df).select(
            "id_b", "id_a", "item_id_b", "score"
        )
        self._alerts.add(batch_id, lambda: alerts_df.toDF(*self._alerts.columns))

    def result(self) -> DataFrame:
        return self._alerts.read()


class CatalogMatches(StreamJob):
    """Appends each upsert's matches in a static ``catalog`` of token sets, excluding self-matches.

    The catalog index is stored with the matches. Reusing it with a different catalog or threshold
    raises an error.
    """

    def __init__(self, catalog: DataFrame, folder: str, threshold: float) -> None:
        super().__init__(catalog.sparkSession, folder)
        self._index = SetIndex(catalog, self.folder / "index", threshold)
        self._matches = Parts(
            self.folder / "matches", "change_id bigint, matched_id bigint, score double"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sets_of(deduplicate_upserts(stream_df), "change_id", "tokens", "item_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def find_matches() -> DataFrame:
            matches_df = self._index.match(batch_df, "item_id").filter(
                "id_b != item_id"
            )
            return matches_df.selectExpr(
                "id_a AS change_id", "id_b AS matched_id", "score"
            )

        self._matches.add(batch_id, find_matches)

    def result(self) -> DataFrame:
        return self._matches.read()


class WindowMatches(StreamJob):
    """Appends pairs of similar upserts to different items that occur at most ``window`` apart.

    An upsert is on time if its ``received_at`` is from 0 to ``lateness`` after its ``changed_at``;
    all others are written to the ``late`` table. Results are independent of file arrival order.

    Recent changes are stored in a table because a stream-stream join could not split a skewed token
    into tiles. Each micro-batch reads only the parts whose time ranges are within ``window`` of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float,
        window: timedelta = timedelta(hours=1),
        lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        require_positive_threshold(threshold)
        if lateness < timedelta(seconds=1):
            raise ValueError(f"the lateness must be at least a second, got {lateness}")
        self._threshold = threshold
        self._window = window // MICROSECOND
        self._lateness = lateness // MICROSECOND
        settings = {
            "threshold": threshold,
            "window": self._window,
            "lateness": self._lateness,
        }
        pin_settings(self.folder, settings)
        self._times: dict[int, list[int]] = {}
        self._order = Parts(self.folder / "token_order", COUNT_SCHEMA)
        self._sets = Parts(self.folder / "sets", "id bigint, tokens array<string>")
        self._postings = Parts(
            self.folder / "postings",
            f"id bigint, item_id bigint, time bigint, {POSTING_SCHEMA}",
        )
        self.late = Parts(self.folder / "late", CHANGES.schema)
        self._matches = Parts(
            self.folder / "matches", "change_a bigint, change_b bigint, score double"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_upserts(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_time = F.unix_micros("received_at")
        events_df = batch_df.withColumn("time", F.unix_micros("changed_at"))
        is_on_time = (
            F.col("time")
            .between(arrival_time - self._lateness, arrival_time)
            .eqNullSafe(True)
        )
        self.late.add(batch_id, lambda: events_df.filter(~is_on_time))

        sets_df = sets_of(
            events_df.filter(is_on_time), "change_id", "tokens", "item_id", "time"
        )
        token_count = sets_df.agg(F.sum(F.size("tokens"))).first()[0]
        if not token_count:
            return
        # Any fixed token order gives exact results. The first batch identifies the frequent tokens.
        self._order.add(0, lambda: TokenOrder.learn(sets_df).counts.table)
        self._sets.add(batch_id, lambda: sets_df)
        self._postings.add(batch_id, lambda: self._postings_of(sets_df))
        self._matches.add(batch_id, lambda: self._match(batch_id, token_count))

    def result(self) -> DataFrame:
        return self._matches.read()

    @cached_property
    def _stored_order(self) -> TokenOrder:
        return TokenOrder.read(self._order.read())

    def _postings_of(self, sets_df: DataFrame) -> DataFrame:
        return self._stored_order.postings(
            sets_df, self._threshold, "item_id", "time", counted=False
        )

    def _parts_in_reach(self, batch_id: int) -> list[int]:
        """Return the ids of parts whose time range is within the window of part ``batch_id``."""
        uncached_ids = [
            part_id
            for part_id in self._postings.numbers()
            if part_id not in self._times
        ]
        postings_by_part = self._postings.read(uncached_ids, numbered=True).groupBy(
            "part"
        )
        for part_id, *time_range in postings_by_part.agg(
            F.min("time"), F.max("time")
        ).collect():
            self._times[part_id] = time_range
        batch_start, batch_end = self._times[batch_id]
        return [
            part_id
            for part_id, (part_start, part_end) in self._times.items()
            if part_start <= batch_end + self._window
            and part_end >= batch_start - self._window
        ]

    def _match(self, batch_id: int, token_count: int) -> DataFrame:
        # Add a time bucket to the join key: a change only matches in its own or an adjacent bucket.
        time_bucket = F.expr(f"time div {max(self._window, 1)}")
        part_ids = self._parts_in_reach(batch_id)
        recent_df = self._postings.read(part_ids, numbered=True).withColumn(
            "span", time_bucket
        )
        probe_buckets = F.explode(F.sequence(time_bucket - 1, time_bucket + 1))
        new_df = recent_df.filter(F.col("part") == batch_id).withColumn(
            "span", probe_buckets
        )
        condition = f"abs(time_a - time_b) <= {self._window} AND (part_b < part_a OR id_a < id_b)"
        candidates_df = materialize(
            _find_cross_item_candidates(
                new_df, recent_df, condition, new_rows=3 * token_count
            )
        )
        return (
            score_against(
                candidates_df, self._sets.read([batch_id]), self._sets.read(part_ids)
            )
            .filter(F.col("score") >= self._threshold)
            .select(F.least("id_a", "id_b"), F.greatest("id_a", "id_b"), "score")
            .toDF(*self._matches.columns)
        )


class LiveMatchTable(StreamJob):
    """Incrementally updates a ``MatchStore``, which itself ignores duplicate and stale changes."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float) -> None:
        super().__init__(spark, folder)
        self._store = MatchStore(spark, folder, threshold)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("received_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.apply(batch_df)

    def result(self) -> DataFrame:
        return self._store.matches.read()


def _find_cross_item_candidates(
    new_df: DataFrame, recent_df: DataFrame, condition: str, new_rows: int
) -> DataFrame:
    """Find candidate pairs among postings of different items that share a token and time bucket."""
    join_keys = ["token_hash", "span"]
    condition = f"item_id_a != item_id_b AND {condition}"
    hot_item_counts = KeyCounts.crowded(recent_df, "item_id")
    if not hot_item_counts.largest:
        return find_candidate_pairs(
            new_df, recent_df, condition, on=join_keys, left_rows=new_rows
        )

    # Add a hot item's id to the join key so that its changes are never joined with each other.
    with_counts_df = materialize(hot_item_counts.attach(recent_df, how="left"))
    cold_df = with_counts_df.filter("holders IS NULL")
    hot_df = with_counts_df.filter("holders IS NOT NULL").withColumn(
        "partner", F.col("item_id")
    )
    hot_keys_df = hot_df.select(
        *join_keys, "partner", F.col("partner").alias("id_b")
    ).distinct()
    probes_df = new_df.withColumn("id_a", F.col("id"))
    routed_probes_df = skew_join(
        probes_df, hot_keys_df, join_keys, "item_id != partner", new_rows
    )
    return find_candidate_pairs(
        new_df, cold_df, condition, on=join_keys, left_rows=new_rows
    ).union(
        find_candidate_pairs(
            materialize(routed_probes_df.drop("id_a", "id_b")),
            hot_df,
            condition,
            on=[*join_keys, "partner"],
        )
    )
