"""Test batch jobs and the CLI: persisted output, reruns and crash recovery."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from pairloom.cli import main
from pairloom.jobs.match_store import MatchStore
from pairloom.plans.limits import STORED_ROWS
from pairloom.queries.catalogue import discover_queries
from pairloom.streaming.feeds import CHANGES
from tests.compare import assert_same_rows, collect_rows
from tests.effort import shuffled, create_no_broadcast_session
from tests.failures import SimulatedCrash, crash_before_publish

# Synthetic input files with intentionally malformed lines.
SET_FILES = {
    "a.txt": "1\ta b c d e\n2\td  c b a\nid\ttokens\n3\tx\n4\t\n",
    "b.txt": "1\ta b c d e\n3\ta b c d e\n005\te d c b a a\n",
}
VECTOR_FILES = {
    "a.txt": "1\t1:3 2:4\n2\t2:8 1:2.5 1:3.5\n3\t1:NaN\n4\t7:0.1 7:0.2 7:-0.3\n",
    "b.txt": "5\t7:1\n6\t1:-3 2:-4\n",
}


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_text(text)
    return str(directory)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def changes(spark, *rows):
    """Build change events from ``(change_id, item_id, day, tokens)``; no tokens means a delete."""
    events = [
        (
            change_id,
            item_id,
            "upsert" if tokens else "delete",
            list(tokens),
            *[datetime(2025, 1, day)] * 2,
        )
        for change_id, item_id, day, tokens in rows
    ]
    return spark.createDataFrame(events, CHANGES.schema)


@pytest.fixture
def vectors(spark):
    return spark.range(60).selectExpr("id", "array(sin(id), cos(id)) AS vector")


def test_single_item_batch_reads_only_affected_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(STORED_ROWS.setting, "40")
    store = MatchStore(session, str(tmp_path), 0.8)
    duplicates_df = session.range(400).selectExpr(
        "id", "array(chr(48 + id div 2)) AS tokens"
    )
    store.load(duplicates_df, "id", "tokens")
    store.apply(changes(session, (1, 399, 2, "")))

    required_row_filters = {"items": "id < 4", "postings": "id < 4", "matches": "false"}
    unrelated_files = {}
    for table, condition in required_row_filters.items():
        snapshot_dir = tmp_path / table / "snapshots" / "part=0"
        buckets_df = (
            session.read.parquet(str(snapshot_dir)).filter(condition).select("bucket")
        )
        required_buckets = {
            f"bucket={bucket}" for (bucket,) in collect_rows(buckets_df)
        }
        unrelated_files |= {
            f: f.read_bytes()
            for f in list_parquet_files(snapshot_dir)
            if f.parent.name not in required_buckets
        }
    assert len(unrelated_files) > 25
    for file, content in unrelated_files.items():
        file.write_bytes(bytes(len(content)))
    store.apply(changes(session, (2, 0, 3, "1")))
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    expected = [(0, 2, 1.0), (0, 3, 1.0), (2, 3, 1.0)]
    assert_same_rows(store.matches.read().filter("id_a < 4"), expected)


def test_match_store_handles_crashes_replays_and_late_changes(spark, tmp_path):
    def open_store() -> MatchStore:
        return MatchStore(spark, str(tmp_path), 0.8, versions_per_snapshot=2)

    catalog_df = changes(spark, (0, 1, 1, "abcde"), (0, 2, 1, "abcd"), (0, 3, 1, "xyz"))
    open_store().load(catalog_df, "item_id", "tokens")
    assert_same_rows(open_store().matches.read(), [(1, 2, 0.8)])

    batch_df = changes(spark, (1, 2, 5, ""), (2, 4, 5, "abc"), (3, 4, 5, "xyz"))
    with crash_before_publish("matches/changes/part=1"), pytest.raises(SimulatedCrash):
        open_store().apply(batch_df)
    open_store().apply(batch_df)
    assert_same_rows(open_store().matches.read(), [(3, 4, 1.0)])

    files = list_parquet_files(tmp_path)
    open_store().apply(batch_df.union(changes(spark, (9, 2, 4, "abcde"))))
    assert list_parquet_files(tmp_path) == files

    open_store().apply(changes(spark, (4, 2, 6, "abcde")))
    open_store().apply(changes(spark, (5, 3, 7, "abcd")))
    assert (
        open_store().items.snapshots.numbers()
        == open_store().matches.snapshots.numbers()
        == [0, 2]
    )
    assert_same_rows(
        open_store().matches.read(), [(1, 2, 1.0), (1, 3, 0.8), (2, 3, 0.8)]
    )


@pytest.mark.parametrize("groups", [["6"], ["--groups", "6"]])
def test_pair_command_reports_costs_samples_and_timings(
    spark, tmp_path, capsys, groups
):
    buckets_path = str(tmp_path / "buckets")
    assert (
        main(["pair", "grouped", "10", "60", *groups, "--buckets", buckets_path], spark)
        == 0
    )
    report = capsys.readouterr().out
    for line in (
        "map_rows: 300",
        "reducers: 15",
        "cost_bytes: 6600",
        "elapsed_ms",
        "gather_ms",
    ):
        assert line in report
    assert report.count(" <- ") == report.count(" holds 20: ") == 5
    assert [len(row.members) for row in spark.read.parquet(buckets_path).collect()] == [
        20
    ] * 15


def test_compare_command_benchmarks_layouts_on_same_records(spark, capsys, caplog):
    assert main(["compare", "10", "30", "6"], spark) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == ["naive", "grouped", "affine"]
    expected_metrics = "map_rows 150, reducers 15, received_bytes 1500, distinct_payloads 150, elapsed_ms"
    assert expected_metrics in lines[1] and "no prime fits 30" in caplog.text


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["grid", "10", "30"], "no prime fits 30"),
        (["affine", "--prime", "6"], "6 is not one"),
    ],
)
def test_pair_command_reports_error_without_valid_prime(
    spark, capsys, arguments, message
):
    assert main(["pair", *arguments], spark) == 1
    assert message in capsys.readouterr().err


def test_query_command_writes_parquet_output(spark, data_dir, tmp_path):
    input_path = str(data_dir / "sf0.001")
    output_path = str(tmp_path / "out")
    assert (
        main(
            ["query", "communication_cost", input_path, "--output", output_path], spark
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 4


def test_queries_md_documents_every_query():
    listing = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in listing


def test_store_load_and_apply_do_not_shuffle_one_row_per_token(spark, tmp_path):
    session = create_no_broadcast_session(spark)
    tokens_expr = "transform(sequence(1, 100), n -> string(pmod(hash(id div 2, n), 3000))) AS tokens"
    store = MatchStore(session, str(tmp_path), 0.95)
    with shuffled(session) as shuffle_metrics:
        store.load(session.range(1000).selectExpr("id", tokens_expr), "id", "tokens")
        store.apply(changes(session, (1, 0, 2, "")))
    assert_same_rows(store.matches.read(), [(n, n + 1, 1.0) for n in range(2, 1000, 2)])
    assert shuffle_metrics.rows < 1000 * 100 / 2
