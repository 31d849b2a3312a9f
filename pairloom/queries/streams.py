"""Queries that backfill a streaming job from a stored feed and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.plans.scratch import new_scratch_path
from pairloom.queries.inputs import (
    CATALOG_MEMBERS_SQL,
    LATEST_CHANGES_SQL,
    catalog_sets,
    jaccard_sql,
    members_sql,
    overlaps_sql,
    watch_sets,
)
from pairloom.sources.tables import read_table
from pairloom.streaming.matching import (
    CatalogMatches,
    LiveMatchTable,
    WatchAlerts,
    WindowMatches,
)
from pairloom.streaming.totals import DailyReducerLoad, LiveSparseVectors

_UPSERTS = """(
    SELECT DISTINCT * FROM item_changes WHERE change_kind = 'upsert' AND item_id IS NOT NULL)"""
_UPSERT_MEMBERS = members_sql(_UPSERTS, "change_id")


def stream_watch_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per upsert and matching saved search."""
    job = WatchAlerts(
        watch_sets(spark, folder, "min_score"), new_scratch_path(spark, "watch-alerts")
    )
    return job.backfill(read_table(spark, folder, "item_changes"))


STREAM_WATCH_MATCHES_SQL = f"""
    SELECT change_id, watch_id, item_id, shared / size_b AS score
    FROM {overlaps_sql(_UPSERT_MEMBERS, members_sql("watch_sets", "watch_id"))}
    JOIN {_UPSERTS} ON change_id = id_a JOIN watch_sets ON watch_id = id_b
    WHERE shared / size_b >= CASE WHEN min_score > 0 AND min_score <= 1 THEN min_score ELSE 1 END"""


def stream_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each upsert to other catalog items with a Jaccard score of at least 0.8."""
    job = CatalogMatches(
        catalog_sets(spark, folder), new_scratch_path(spark, "catalog-matches"), 0.8
    )
    return job.backfill(read_table(spark, folder, "item_changes"))


STREAM_CATALOG_MATCHES_SQL = f"""
    SELECT change_id, id_b AS matched_id, score
    FROM {overlaps_sql(_UPSERT_MEMBERS, CATALOG_MEMBERS_SQL)} JOIN {_UPSERTS} ON change_id = id_a
    WHERE score >= 0.8 AND id_b != item_id"""


def stream_window_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of on-time upserts at most an hour apart with a Jaccard score of at least 0.8."""
    job = WindowMatches(spark, new_scratch_path(spark, "window-matches"), 0.8)
    return job.backfill(read_table(spark, folder, "item_changes"))


STREAM_WINDOW_MATCHES_SQL = f"""
    WITH timely AS (
        SELECT * FROM {_UPSERTS}
        WHERE epoch_us(received_at) - epoch_us(changed_at) BETWEEN 0 AND 86400000000)
    SELECT id_a AS change_a, id_b AS change_b, score
    FROM ({jaccard_sql(members_sql("timely", "change_id"), 0.8)})
    JOIN timely a ON a.change_id = id_a JOIN timely b ON b.change_id = id_b
    WHERE a.item_id != b.item_id
      AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 3600000000"""


def stream_match_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed and return matches scoring at least 0.8 among non-deleted items."""
    job = LiveMatchTable(spark, new_scratch_path(spark, "live-matches"), 0.8)
    return job.backfill(read_table(spark, folder, "item_changes"))


STREAM_MATCH_TABLE_SQL = jaccard_sql(
    members_sql(f"(FROM {LATEST_CHANGES_SQL} WHERE change_kind = 'upsert')", "item_id"),
    0.8,
)


def stream_reducer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate upsert replica counts and bytes by day and affine layout key."""
    job = DailyReducerLoad(spark, new_scratch_path(spark, "reducer-load"))
    return job.backfill(read_table(spark, folder, "item_changes"))


STREAM_REDUCER_LOAD_SQL = f"""
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, t AS k1,
           if(t < 5, (cell % 5 + t * (cell // 5)) % 5, cell // 5) AS k2, count(*) AS copies,
           sum(12 + coalesce(list_sum([strlen(x) FOR x IN tokens]), 0))::BIGINT AS cost_bytes
    FROM (SELECT *, (item_id % 25 + 25) % 25 AS cell FROM {_UPSERTS}), range(6) turns(t)
    WHERE changed_at IS NOT NULL GROUP BY ALL"""


def stream_sparse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally sum observation weights by item and feature."""
    job = LiveSparseVectors(spark, new_scratch_path(spark, "live-vectors"))
    return job.backfill(read_table(spark, folder, "item_features"))


STREAM_SPARSE_VECTORS_SQL = """
    SELECT item_id, feature_id, if(bool_and(isfinite(weight)), sum(weight), NULL) AS weight,
           count(*) AS observations, max(observed_at) AS last_observed_at
    FROM item_features WHERE feature_id IS NOT NULL AND weight IS NOT NULL
    GROUP BY item_id, feature_id"""
