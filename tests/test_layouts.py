"""Tests for layout buckets, counts, slots and primes, and that joins emit each pair once."""

import itertools
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pairloom.functions.scores import edit_similarity
from pairloom.operators.pairs import (
    all_pairs,
    pair_records,
    pairs_within,
    sample_pairs,
    similarity_join,
)
from pairloom.operators.records import (
    Records,
    assign_groups,
    assign_bucket_slots,
    gather,
    index_records,
    replicate,
)
from pairloom.plans.layouts import layout_for
from pairloom.plans.primes import NoFittingPrime, find_fitting_prime, prime_at_least
from pairloom.plans.skew import ROWS_PER_TASK
from pairloom.sources.synthetic import synthetic_records
from tests.compare import assert_same_rows, collect_rows
from tests.effort import shuffled, measure_parquet_bytes


def make_sequential_records(spark, count: int) -> Records:
    return Records(
        spark.range(1, count + 1).selectExpr("id", "id AS pos", "0L AS bytes"), count
    )


def layout(scheme: str, count: int, size: int):
    return layout_for(scheme, count, groups=size, prime=size)


@pytest.mark.parametrize(
    "scheme, count, size, buckets",
    [
        ("naive", 3, 0, {(1, 2): [1, 2], (1, 3): [1, 3], (2, 3): [2, 3]}),
        ("grouped", 5, 3, {(1, 2): [1, 2, 3, 4], (1, 3): [1, 2, 5], (2, 3): [3, 4, 5]}),
        ("grouped", 5, 1, {}),
        (
            "grid",
            4,
            2,
            {(0, 0): [1, 2, 4], (0, 1): [1], (1, 0): [2, 3], (1, 1): [1, 2, 3, 3]}
            | {(2, 0): [4], (2, 1): [4]},
        ),
        (
            "affine",
            4,
            2,
            {(0, 0): [1, 3], (0, 1): [2, 4], (1, 0): [1, 4], (1, 1): [2, 3]}
            | {(2, 0): [1, 2], (2, 1): [3, 4]},
        ),
    ],
)
def test_gather_returns_expected_pages_per_bucket(spark, scheme, count, size, buckets):
    pages = gather(
        make_sequential_records(spark, count),
        layout(scheme, count, size),
        ["id"],
        page_rows=3,
    )
    expected = [
        (*key, len(ids), start // 3, ids[start : start + 3])
        for key, ids in buckets.items()
        for start in range(0, len(ids), 3)
    ]
    assert_same_rows(pages.withColumn("members", F.col("members.id")), expected)


@pytest.mark.parametrize("scheme", ["naive", "grouped", "grid", "affine"])
@pytest.mark.parametrize(
    "count, size", [(1, 2), (3, 7), (10, 7), (24, 5), (25, 5), (59, 3)]
)
def test_slots_and_sizes_match_sorted_buckets(tight, scheme, count, size):
    members = assign_bucket_slots(
        make_sequential_records(tight, count), layout(scheme, count, size)
    )
    rows = sorted(
        collect_rows(members.select("k1", "k2", "pos", "slot", "bucket_size"))
    )
    assert len(rows) == count * layout(scheme, count, size).replication
    for _, bucket in itertools.groupby(rows, lambda row: row[:2]):
        actual = [row[3:] for row in bucket]
        assert actual == [(slot, len(actual)) for slot in range(1, len(actual) + 1)]


@pytest.mark.parametrize("count", [0, 1, 2, 37])
@pytest.mark.parametrize(
    "scheme, size",
    [
        ("naive", 0),
        ("grouped", 1),
        ("grouped", 2),
        ("grouped", 50),
        ("affine", 2),
        ("affine", 11),
    ],
)
def test_emits_each_pair_exactly_once(tight, scheme, size, count):
    pairs = pair_records(
        make_sequential_records(tight, count), layout(scheme, count, size)
    )
    assert_same_rows(
        pairs.select("id_a", "id_b"), itertools.combinations(range(1, count + 1), 2)
    )


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.integers(0, 90),
    st.sampled_from(["grouped", "affine"]),
    st.sampled_from([2, 3, 5, 13]),
)
def test_emits_each_pair_exactly_once_for_any_size(spark, count, scheme, size):
    pairs = pair_records(
        make_sequential_records(spark, count), layout(scheme, count, size)
    )
    assert_same_rows(
        pairs.select("id_a", "id_b"), itertools.combinations(range(1, count + 1), 2)
    )


def test_pairs_within_handles_table_of_known_size(spark):
    pairs = pairs_within(
        spark.range(6).selectExpr("id", "id div 2 AS batch"), "id", "batch"
    )
    assert_same_rows(pairs, [(0, 0, 1), (1, 2, 3), (2, 4, 5)])


def test_all_pairs_supports_string_ids(spark):
    names = ["", "A", "a", "b", "é"]
    pairs = all_pairs(spark.createDataFrame(names, "string"), "value")
    assert_same_rows(pairs.select("id_a", "id_b"), itertools.combinations(names, 2))


@pytest.mark.parametrize(
    "choice",
    [{"scheme": "grid"}, {"scheme": "best"}, {"prime": 4}, {"prime": 1}, {"prime": 0}]
    + [{"scheme": "grouped", "groups": 0}],
)
def test_rejects_layouts_that_would_drop_pairs(spark, choice):
    with pytest.raises(ValueError):
        all_pairs(spark.range(16), "id", **choice)


def test_assigns_groups_by_position(spark):
    groups = dict(
        collect_rows(
            assign_groups(make_sequential_records(spark, 3000)).select("pos", "grp")
        )
    )
    assert [groups[pos] for pos in (1, 100, 101, 1501, 3000)] == [1, 1, 2, 16, 30]


def test_find_fitting_prime():
    expected = {4: 2, 12: 2, 2**20: 2, 36: 3, 3000: 5, 49: 7, 999_983**2: 999_983}
    assert {count: find_fitting_prime(count) for count in expected} == expected
    assert [prime_at_least(number) for number in (0, 2, 8, 24)] == [2, 2, 11, 29]
    for count in (0, 1, 2, 30, 2999, 3001):
        assert find_fitting_prime(count, default=5) == 5
        with pytest.raises(NoFittingPrime):
            find_fitting_prime(count)


@pytest.mark.parametrize("scheme", ["naive", "grouped", "affine"])
def test_custom_score_returns_same_matches_for_all_schemes(spark, scheme):
    df = spark.createDataFrame(
        enumerate(["ab", "ab", "b", "", None, "xyz"]), "n long, s string"
    )
    matches = similarity_join(df, "n", "s", edit_similarity, 0.5, scheme)
    assert_same_rows(matches, [(0, 1, 1.0), (0, 2, 0.5), (1, 2, 0.5), (2, 3, 0.5)])


def test_null_and_nan_scores_never_match(spark):
    df = spark.createDataFrame(enumerate([1.0, 2.0, 0.0, math.nan]), "n long, x double")
    assert_same_rows(similarity_join(df, "n", "x", F.try_divide, 0), [(0, 1, 0.5)])


def test_similarity_join_supports_pandas_udf(spark):
    @F.pandas_udf("double")
    def inverse_distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return 1 / (b - a)

    matches = similarity_join(
        spark.range(3).selectExpr("id", "id AS x"), "id", "x", inverse_distance, 1
    )
    assert_same_rows(matches, [(0, 1, 1.0), (1, 2, 1.0)])


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 11])
def test_oversized_sample_returns_all_pairs(spark, count):
    pairs = sample_pairs(spark.range(count), "id", 100)
    assert_same_rows(pairs, itertools.combinations(range(count), 2))


def test_random_rows_depend_only_on_seed(spark):
    def collect_pairs(seed: int, partitions: int) -> list:
        return sorted(
            collect_rows(
                sample_pairs(spark.range(0, 99, 1, partitions), "id", 20, seed)
            )
        )

    def collect_records(seed: int, count: int) -> list:
        return sorted(collect_rows(synthetic_records(spark, count, 5_000, seed)))[:3]

    assert collect_pairs(1, 1) == collect_pairs(1, 7) != collect_pairs(2, 1)
    assert collect_records(1, 3) == collect_records(1, 40) != collect_records(2, 3)
    assert {len(payload) for _, payload in collect_records(1, 3)} == {5_000}


@pytest.mark.parametrize(
    "pairing",
    [
        lambda df: all_pairs(df, "n", "naive"),
        lambda df: all_pairs(df, "n", "grouped", groups=3),
        lambda df: all_pairs(df, "n", "affine"),
        lambda df: sample_pairs(df, "n", 100),
        lambda df: pairs_within(df.withColumn("batch", F.lit(1)), "n", "batch"),
    ],
    ids=["naive", "grouped", "affine", "sample", "within"],
)
def test_pairing_preserves_columns_named_like_internal_columns(tight, pairing):
    names = ["cell", "slice", "pos", "turn", "slot", "home", "k1", "strip", "strips"]
    df = tight.range(9).selectExpr(
        "id AS n", *[f"'{name}' || id AS {name}" for name in names]
    )
    actual = pairing(df).select(*[f"{name}_{side}" for side in "ab" for name in names])
    pairs = itertools.combinations(range(9), 2)
    assert_same_rows(
        actual, [tuple(f"{name}{n}" for n in pair for name in names) for pair in pairs]
    )


def test_indexing_preserves_columns_and_rejects_name_collisions(spark):
    df = spark.range(2).selectExpr("id", "'mine' AS slice")
    assert_same_rows(index_records(df, "id").rows, [(0, "mine", 1), (1, "mine", 2)])
    with pytest.raises(ValueError, match="pos"):
        index_records(df.withColumnRenamed("slice", "pos"), "id")
    with pytest.raises(ValueError, match="id"):
        all_pairs(df, "slice")


def test_naive_replication_covers_all_pairs_and_compresses_well(spark, tmp_path):
    replicas = replicate(
        make_sequential_records(spark, 2000), layout_for("naive", 2000)
    ).select("k1", "k2")
    assert measure_parquet_bytes(replicas, tmp_path / "copies") < 2000 * 1999
    key_counts = (
        spark.read.parquet(str(tmp_path / "copies")).groupBy("k1", "k2").count()
    )
    summary = key_counts.groupBy(
        "count", F.expr("1 <= k1 AND k1 < k2 AND k2 <= 2000")
    ).agg(F.count("*"))
    assert collect_rows(summary) == [(2, True, math.comb(2000, 2))]


def test_replicas_with_ids_compress_well(spark, tmp_path):
    replicas = replicate(
        make_sequential_records(spark, 2000), layout_for("naive", 2000)
    ).select("k1", "k2", "id")
    assert measure_parquet_bytes(replicas, tmp_path / "copies") < 2000 * 1999
    paired_id_sums = (
        replicas.where("id IN (k1, k2)").groupBy("id").agg(F.expr("sum(k1 + k2 - id)"))
    )
    assert_same_rows(
        paired_id_sums, [(n, math.comb(2001, 2) - n) for n in range(1, 2001)]
    )


@pytest.mark.parametrize("count", [1009, 2016, 5000])
def test_record_is_shuffled_once_regardless_of_key_count(spark, count):
    replicas = replicate(
        make_sequential_records(spark, count), layout_for("naive", count)
    )
    observation = Observation()
    metrics = [F.count("*").alias("rows"), F.expr("sum(k2 - k1) AS gaps")]
    with shuffled(spark) as shuffle_metrics:
        replicas.observe(observation, *metrics).write.format("noop").mode(
            "append"
        ).save()
    assert observation.get == {
        "rows": count * (count - 1),
        "gaps": 2 * math.comb(count + 1, 3),
    }
    assert shuffle_metrics.rows == count


def test_large_replication_bounds_task_size_and_bytes_per_row(spark, tmp_path):
    replicas = replicate(
        make_sequential_records(spark, 4000), layout_for("naive", 4000)
    )
    df = replicas.selectExpr("k1", "k2", "left(md5(string(id)), 12) AS payload")
    assert measure_parquet_bytes(df, tmp_path / "copies") < 4000 * 3999 / 5
    partition_sizes = dict(
        collect_rows(replicas.groupBy(F.spark_partition_id()).count())
    )
    assert sum(partition_sizes.values()) == 4000 * 3999
    assert max(partition_sizes.values()) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("count, page_rows", [(3000, 10), (2990, 7), (61, 2)])
def test_groups_are_paged_before_replication(spark, count, page_rows):
    grouped_layout = layout_for("grouped", count)
    with shuffled(spark) as shuffle_metrics:
        pages = gather(
            make_sequential_records(spark, count), grouped_layout, ["id"], page_rows
        )
        actual = collect_rows(pages.withColumn("members", F.col("members.id")))
    ids = [*range(1, count + 1)]
    size = grouped_layout.group_size
    expected = []
    for a, b in itertools.combinations(range(30), 2):
        bucket = ids[a * size :][:size] + ids[b * size :][:size]
        for page, start in enumerate(range(0, len(bucket), page_rows)):
            expected.append(
                (a + 1, b + 1, len(bucket), page, bucket[start : start + page_rows])
            )
    assert_same_rows(actual, expected)
    assert 0 < shuffle_metrics.rows <= 2 * count + 2 * grouped_layout.keys


@pytest.mark.parametrize("least", [1.0, 0.5, 1 / 3, 0.3])
def test_edit_similarity_exits_early_only_below_threshold(spark, least):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("aéè👩", repeat=n)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "a string")
    unbounded = edit_similarity("a", "b")
    bounded = edit_similarity("a", "b", least)
    is_mismatch = ~bounded.eqNullSafe(F.when(unbounded >= least, unbounded))
    assert df.crossJoin(df.toDF("b")).where(is_mismatch).count() == 0


def test_clustered_pairs_compress_well_when_sorted_by_cluster_column(spark, tmp_path):
    df = spark.range(2000).selectExpr("id", "md5(string(id)) AS text")
    pairs = all_pairs(df, "id", "naive", cluster_by=["text"]).selectExpr(
        "k1", "k2", "least(text_a, text_b) AS low", "greatest(text_a, text_b) AS high"
    )
    assert measure_parquet_bytes(pairs, tmp_path / "pairs") < 1.5 * math.comb(2000, 2)
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == math.comb(2000, 2)


@pytest.mark.parametrize("count, groups", [(300, 30), (299, 30), (301, 30), (200, 11)])
def test_intra_group_pairs_are_emitted_under_single_key(spark, count, groups):
    grouped_layout = layout_for("grouped", count, groups)
    with shuffled(spark) as shuffle_metrics:
        pairs = pair_records(make_sequential_records(spark, count), grouped_layout)
        actual = collect_rows(pairs.select("id_a", "id_b", "k1", "k2"))
    expected = []
    for a, b in itertools.combinations(range(1, count + 1), 2):
        group_a, group_b = (
            (pos - 1) // grouped_layout.group_size + 1 for pos in (a, b)
        )
        expected.append(
            (
                a,
                b,
                *sorted(
                    [group_a, group_a % groups + 1 if group_a == group_b else group_b]
                ),
            )
        )
    assert sorted(actual) == expected
    assert shuffle_metrics.rows <= count * (groups + 1)


def test_naive_pair_records_compress_well(spark, tmp_path):
    pairs = pair_records(
        make_sequential_records(spark, 4000), layout_for("naive", 4000)
    )
    off_diagonal_pairs = pairs.where("k1 <= 1000 AND k2 > 2000").select(
        "k1", "k2", "id_a", "id_b"
    )
    assert (
        measure_parquet_bytes(off_diagonal_pairs, tmp_path / "pairs") < 1000 * 2000 / 2
    )
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == 1000 * 2000
