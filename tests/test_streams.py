"""Streaming tests for mid-batch crashes, restarts, and out-of-order or duplicate rows."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pairloom.cli import main
from pairloom.queries import streams
from pairloom.queries.inputs import catalog_sets, watch_sets
from pairloom.streaming.matching import (
    CatalogMatches,
    LiveMatchTable,
    WatchAlerts,
    WindowMatches,
)
from pairloom.streaming.totals import DailyReducerLoad, LiveSparseVectors
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.failures import crash_before_publish
from tests.test_jobs import changes, list_parquet_files

LATE_UPSERTS = """
    SELECT DISTINCT change_id FROM item_changes
    WHERE change_kind = 'upsert' AND item_id IS NOT NULL
      AND (epoch_us(received_at) - epoch_us(changed_at) BETWEEN 0 AND 86400000000) IS NOT TRUE"""


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tables"), generate_edge_case_tables(seed=2)
    )


def write_landing_files(
    tables_dir: str, table_name: str, landing_dir: Path, order: str | None = None
) -> None:
    """Write a table as two files, sorted by ``order`` if given and in random order otherwise."""
    rows = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    rows = rows.sort_by(order) if order else rows
    landing_dir.mkdir()
    pq.write_table(rows[: len(rows) // 2], landing_dir / "0.parquet")
    # Changes are deduplicated by ID, so their second file can repeat rows from the first.
    pq.write_table(
        rows[0 if table_name == "item_changes" else len(rows) // 2 :],
        landing_dir / "1.parquet",
    )
    # Spark orders files by modification time. Back-to-back writes can tie, so backdate the first.
    os.utime(landing_dir / "0.parquet", (time.time() - 60,) * 2)


def run_with_crash_and_restart(spark, job_factory, landing_dir: Path, crash_at: str):
    """Crash in the second batch, then finish with a new job that recovers from persisted state."""

    def run_job():
        job = job_factory()
        job.start(
            job.feed.read(spark, str(landing_dir), files_per_batch=1)
        ).awaitTermination()
        return job

    with crash_before_publish(crash_at), pytest.raises(StreamingQueryException):
        run_job()
    return run_job()


@pytest.mark.parametrize(
    "name, crash_at, sql",
    [
        ("watch", "alerts/part=1", streams.STREAM_WATCH_MATCHES_SQL),
        ("catalog", "matches/part=1", streams.STREAM_CATALOG_MATCHES_SQL),
        ("table", "matches/changes/part=1", streams.STREAM_MATCH_TABLE_SQL),
        ("load", "totals/changes/part=1", streams.STREAM_REDUCER_LOAD_SQL),
        ("vectors", "vectors/snapshots/part=1", streams.STREAM_SPARSE_VECTORS_SQL),
    ],
    ids=["watch", "catalog", "table", "load", "vectors"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, tables, tmp_path, name, crash_at, sql
):
    output_dir = str(tmp_path / "out")
    landing_dir = tmp_path / "in"
    job_factory = {
        "watch": lambda: WatchAlerts(
            watch_sets(spark, tables, "min_score"), output_dir
        ),
        "catalog": lambda: CatalogMatches(catalog_sets(spark, tables), output_dir, 0.8),
        "table": lambda: LiveMatchTable(spark, output_dir, 0.8),
        "load": lambda: DailyReducerLoad(spark, output_dir),
        "vectors": lambda: LiveSparseVectors(
            spark, output_dir, versions_per_snapshot=2
        ),
    }[name]
    write_landing_files(
        tables, "item_features" if name == "vectors" else "item_changes", landing_dir
    )
    job = run_with_crash_and_restart(spark, job_factory, landing_dir, crash_at)
    assert_matches_sql(job.result().toArrow(), sql, tables)


def test_window_matches_quarantine_late_rows_across_restart(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    landing_dir = tmp_path / "in"
    write_landing_files(tables, "item_changes", landing_dir, order="received_at")
    job = run_with_crash_and_restart(
        spark,
        lambda: WindowMatches(spark, output_dir, 0.8),
        landing_dir,
        "matches/part=1",
    )
    assert_matches_sql(
        job.result().toArrow(), streams.STREAM_WINDOW_MATCHES_SQL, tables
    )
    assert_matches_sql(
        job.late.read().select("change_id").toArrow(), LATE_UPSERTS, tables
    )


def test_file_delivered_days_out_of_order_is_still_matched(spark, tmp_path):
    job = WindowMatches(spark, str(tmp_path / "out"), 0.8)
    landing_dir = str(tmp_path / "in")
    for change_id, day in enumerate([1, 9, 10, 1]):
        changes(spark, (change_id, change_id, day, "abc")).write.parquet(
            f"{landing_dir}/{change_id}"
        )
        job.start(job.feed.read(spark, landing_dir)).awaitTermination()
    assert collect_rows(job.result()) == [(0, 3, 1.0)]
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_catalog_index_is_reused_on_restart_and_rejects_threshold_change(
    spark, tables, tmp_path
):
    CatalogMatches(catalog_sets(spark, tables), str(tmp_path), 0.8)
    files = list_parquet_files(tmp_path)
    CatalogMatches(catalog_sets(spark, tables), str(tmp_path), 0.8)
    assert list_parquet_files(tmp_path) == files != set()
    with pytest.raises(ValueError, match="threshold"):
        CatalogMatches(catalog_sets(spark, tables), str(tmp_path), 0.5)


def test_window_is_inclusive_and_supports_pre_epoch_timestamps(spark, tmp_path):
    changes_df = spark.range(3).selectExpr(
        "id AS change_id",
        "id AS item_id",
        "'upsert' AS change_kind",
        "array('a') AS tokens",
        "timestamp_micros(array(-5400000001, -1800000000, 1800000000)[int(id)]) AS changed_at",
        "changed_at AS received_at",
    )
    assert collect_rows(
        WindowMatches(spark, str(tmp_path), 0.8).backfill(changes_df)
    ) == [(1, 2, 1.0)]


def test_changes_to_same_hot_item_are_not_paired(spark, tmp_path):
    count = 60_000
    changes_df = spark.range(count).selectExpr(
        "id AS change_id",
        "least(id, 2) AS item_id",
        "'upsert' AS change_kind",
        "array('a', 'b') AS tokens",
        "timestamp_millis(1000000 + id) AS changed_at",
        "changed_at AS received_at",
    )
    matches = WindowMatches(spark, str(tmp_path), 0.8).backfill(
        changes_df, deliveries=2
    )
    assert_same_rows(
        matches, [(a, b, 1.0) for a in (0, 1) for b in range(a + 1, count)]
    )


def test_stream_runs_from_cli(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    landing_dir = tmp_path / "in"
    write_landing_files(tables, "item_features", landing_dir)
    assert main(["stream", "sparse-vectors", str(landing_dir), output_dir], spark) == 0
    actual = LiveSparseVectors(spark, output_dir).result()
    assert_matches_sql(actual.toArrow(), streams.STREAM_SPARSE_VECTORS_SQL, tables)
    assert main(["stream", "watch", str(landing_dir), output_dir], spark) == 1
