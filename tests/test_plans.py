"""Scalability tests for hot key splitting, query plan shape and shared scratch tables."""

import itertools
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.operators.assignment import match_one_to_one
from pairloom.operators.clusters import match_components
from pairloom.operators.duplicates import group_duplicates
from pairloom.operators.match_reports import threshold_sweep, top_neighbours
from pairloom.operators.pairs import sample_pairs
from pairloom.operators.records import index_records
from pairloom.operators.set_joins import jaccard_between, jaccard_graph, score_against
from pairloom.plans.limits import STORED_ROWS, TASK_ROWS, TILE_ROWS
from pairloom.plans.ordering import add_running_aggregates
from pairloom.plans.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_dir,
)
from pairloom.plans.skew import (
    KeyCounts,
    auto_salted_lookup,
    skew_join,
    skew_self_join,
    salted_lookup,
    tile_skewed_join,
    tile_triangle,
    aggregate_by_key,
    with_both_sides,
)
from pairloom.queries.catalogue import discover_queries
from pairloom.sources.folders import Folder
from tests.compare import assert_same_rows, collect_rows
from tests.effort import shuffled, create_no_broadcast_session

SKEWED_KEY_EXPR = "if(id % 3 = 0, -1, id) AS key"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_split_into_small_tiles(spark):
    left, right = (
        spark.range(60_000).selectExpr(f"id AS id_{side}", SKEWED_KEY_EXPR)
        for side in "ab"
    )
    tiles = tile_skewed_join(left, right, ["key"])
    for df in (tiles.left, tiles.right):
        sizes = df.groupBy(*tiles.keys).count()
        assert sizes.agg(F.max("count")).first()[0] < 1_500
        assert sizes.filter("key >= 0").count() == 40_000


def test_bucket_tiling_covers_only_upper_triangle(spark):
    members = spark.range(1, 41).selectExpr("id", "id AS slot", "40L AS bucket_size")
    tiles = tile_triangle(members, [], strip_rows=10, tasks=1)
    expected = [
        (*tile, 10) for tile in itertools.combinations_with_replacement(range(4), 2)
    ]
    for df in (tiles.left, tiles.right):
        assert_same_rows(df.groupBy(*tiles.keys).count(), expected)
    assert_same_rows(
        tiles.join(F.expr("id_a < id_b")), itertools.combinations(range(1, 41), 2)
    )


def test_skew_join_broadcasts_only_when_row_count_is_known_and_small(spark, tight):
    for session, row_count, is_tiled in (
        (spark, 60, False),
        (tight, 60, True),
        (spark, None, True),
    ):
        left, right = (
            session.range(60).selectExpr(f"id AS id_{side}", SKEWED_KEY_EXPR)
            for side in "ab"
        )
        joined = skew_join(left, right, ["key"], "id_a < id_b", row_count)
        assert ("SortMergeJoin" in get_executed_plan(joined)) == is_tiled
        assert_same_rows(
            joined.select("id_a", "id_b"), itertools.combinations(range(0, 60, 3), 2)
        )


def test_salted_lookup_returns_each_row_once(tight):
    df = tight.range(90).selectExpr("id", SKEWED_KEY_EXPR)
    joined = KeyCounts.of(df, "key").attach(df, how="left")
    assert "strip_a" in get_executed_plan(joined)
    assert_same_rows(
        joined.drop("key"), [(n, None if n % 3 else 30) for n in range(90)]
    )


def test_salted_lookup_accepts_loose_upper_bound(tight):
    df = tight.range(20)
    lookup_df = tight.range(20).selectExpr("id", "1 AS holders")
    joined = salted_lookup(df, lookup_df, ["id"], count="holders", largest=1_000)
    assert_same_rows(joined, [(n, 1) for n in range(20)])


def test_auto_salted_lookup_splits_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS.setting, "200")
    df = session.range(30_000).selectExpr("id", SKEWED_KEY_EXPR)
    lookup_df = session.range(-1, 30_000).toDF("key")
    joined = auto_salted_lookup(df, lookup_df, "key", salt_by="id")
    partition_sizes = [
        count
        for _, count in collect_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_running_aggregates_accumulate_across_slices(tight):
    df = tight.range(200).selectExpr("id", SKEWED_KEY_EXPR, "id * 37 % 101 AS value")
    value = F.col("value")
    actual = add_running_aggregates(
        df, "key", ["id"], sums={"sum": value}, maxima={"max": value}, largest=200
    )
    expected = []
    for _, group in itertools.groupby(
        sorted(collect_rows(df), key=lambda r: r[1]), lambda r: r[1]
    ):
        ids, _, values = zip(*group)
        expected += zip(
            ids, itertools.accumulate(values), itertools.accumulate(values, max)
        )
    assert_same_rows(actual.select("id", "sum", "max"), expected)


def test_indexing_follows_key_order_regardless_of_input_order(tight):
    df = tight.range(500).selectExpr("xxhash64(id) AS key").repartition(5)
    rows = sorted(collect_rows(index_records(df, "key").rows))
    assert [pos for _, pos in rows] == list(range(1, 501))


def test_indexing_distributes_narrow_rows_across_partitions(spark):
    indexed_df = index_records(spark.range(30_000), "id").rows
    partition_sizes = indexed_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("pos") > 0)
    )
    assert max(count for _, count in collect_rows(partition_sizes)) < 20_000
    assert "lambdafunction" not in get_executed_plan(indexed_df)


def test_sample_pairs_runs_without_codegen_fallback(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    assert len(collect_rows(sample_pairs(session.range(1_000), "id", 500))) == 500


def test_large_group_of_duplicate_sets_is_not_expanded_into_pairs(spark):
    count = 150_000
    sets = spark.range(count).selectExpr(
        "id", "sequence(1, if(id < 2, 9, 10)) AS tokens"
    )
    graph = jaccard_graph(sets, 0.8)
    pair_counts = dict(
        collect_rows(threshold_sweep(graph, [90, 100]).drop("matched_items"))
    )
    assert pair_counts == {
        90: math.comb(count, 2),
        100: math.comb(count - 2, 2) + math.comb(2, 2),
    }
    assert top_neighbours(graph, 3).count() == 3 * count
    components = match_components(graph, sets.select("id")).drop("id").distinct()
    assert collect_rows(components) == [(0, count)]
    assert (
        match_one_to_one(jaccard_between(sets, sets, 0.8)).filter("id_a = id_b").count()
        == count
    )


def test_large_group_of_variants_is_not_expanded_into_pairs(spark):
    count = 60_000
    sets = spark.range(count).selectExpr(
        "id", "array_append(sequence(-9L, -1L), id) AS tokens"
    )
    sweep = threshold_sweep(jaccard_graph(sets, 0.8), [80, 85])
    assert_same_rows(sweep, [(80, math.comb(count, 2), count), (85, 0, 0)])


@pytest.mark.parametrize(
    "name",
    [
        "index_records",
        "gather_grid",
        "all_pairs_naive",
        "all_pairs_grouped",
        "all_pairs_affine",
    ]
    + [
        "token_dictionary",
        "jaccard_join_pruned",
        "cosine_join_sparse",
        "watch_top_items",
    ],
)
def test_plans_have_no_cross_join_single_partition_or_python(spark, data_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, str(data_dir / "sf0.001")))
    for operator in (
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "InArrow",
    ):
        assert operator not in plan


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df, metrics = materialize_with_metrics(spark.range(4), top=F.max("id"))
        path = scoped_df.inputFiles()[0]
        assert get_checkpoint_dir(spark).removeprefix("file:") in path
    assert (metrics.rows, metrics.top) == (4, 3)
    assert not Folder(spark, path).exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("fetch", [with_both_sides, score_against])
def test_hot_id_lookup_is_distributed_across_partitions_without_aqe(spark, fetch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS.setting, "100")
    sets = session.range(3_001).selectExpr("id", "array(id) AS tokens")
    pairs = materialize(session.range(3_000).selectExpr("id AS id_a", "3000L AS id_b"))
    joined = fetch(pairs, sets, sets)
    expected = [(n, [n], [3_000]) for n in range(3_000)]
    assert_same_rows(joined.select("id_a", "tokens_a", "tokens_b"), expected)
    partition_sizes = (
        joined.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(count for _, count in collect_rows(partition_sizes)) < 1_500


def test_running_aggregates_reset_per_composite_key(tight):
    df = tight.range(120).selectExpr("id", "id % 2 AS a", "id % 3 AS b")
    actual = add_running_aggregates(
        df, ["a", "b"], ["id"], sums={"seen": F.lit(1)}, largest=20
    )
    assert_same_rows(actual.select("id", "seen"), [(n, n // 6 + 1) for n in range(120)])


def test_self_join_shuffles_non_skewed_keys_once(spark):
    session = create_no_broadcast_session(spark)
    session.conf.set(TILE_ROWS.setting, "500")
    df = session.range(40_000).selectExpr("id", "if(id < 1200, -1, id div 2) AS key")
    with shuffled(session) as shuffle_metrics:
        pairs = collect_rows(
            skew_self_join(df, ["key"], "id_b - id_a = 1", "id % 2 = 0").select("id_a")
        )
    assert_same_rows(pairs, [(n,) for n in range(0, 40_000, 2)])
    assert shuffle_metrics.rows < 1.4 * 40_000


def test_group_duplicates_does_not_reshuffle_features(spark):
    session = create_no_broadcast_session(spark)
    session.conf.set(TASK_ROWS.setting, "100")
    wide_tokens_expr = (
        "transform(sequence(1, 200), n -> xxhash64(id % 900, n)) AS tokens"
    )
    df = session.range(1000).selectExpr("id", wide_tokens_expr)
    with shuffled(session) as shuffle_metrics:
        duplicates = collect_rows(group_duplicates(df, ["tokens"]).repeated)
    assert_same_rows(
        duplicates, [(n, n % 900, 2) for n in range(1000) if n % 900 < 100]
    )
    assert shuffle_metrics.bytes < 1.5 * 1000 * 200 * 8


def test_hash_collision_does_not_merge_duplicate_groups(tight):
    # Spark skips null elements when hashing an array, so [2] and [2, NULL] collide.
    df = tight.range(12).selectExpr("id", "array(greatest(id, 2)) AS tokens")
    df = df.union(tight.range(12, 13).selectExpr("id", "array(2L, NULL)"))
    assert_same_rows(
        group_duplicates(df, ["tokens"]).repeated, [(n, 0, 3) for n in range(3)]
    )


def test_only_hot_keys_are_aggregated_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.setting, "1000")
    df = session.range(20_000).selectExpr("if(id < 100, id % 50, -1) AS key")
    with shuffled(session) as shuffle_metrics:
        actual = collect_rows(aggregate_by_key(df, "key", F.count("*")))
    assert_same_rows(actual, [(-1, 19_900), *[(key, 2) for key in range(50)]])
    assert shuffle_metrics.rows < 200
