"""Test SimHash grouping against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from pairloom.llm import queries
from pairloom.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    simhash_groups,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    num_shingles = min(len(words), max(len(words) - shingle_size + 1, 1))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in range(num_shingles)
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > num_shingles)


def groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in itertools.combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2 and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_near_duplicates(count: int) -> list[tuple]:
    words, rows = generate_text(7, 900).split(), []
    for i in range(count):
        words[i * 7] = f"edit{i}"
        rows.append((count - i, " ".join(words)))
    return rows


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for base_fp in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        bits = [0, 1, 63, *rng.sample(range(2, 63), 5)]
        bit_flips = (rng.sample(bits, rng.randint(0, 4)) for _ in range(60))
        fingerprints |= {
            base_fp ^ sum(1 << bit for bit in positions) for positions in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    pairs = (
        p
        for p in itertools.combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    )
    expected = [tuple(sorted(map(signed, pair))) for pair in pairs]
    assert_same_rows(find_similar_fingerprints(fingerprints_df, distance), expected)


def test_groups_transitive_matches_exact_duplicates_and_edge_cases(tight):
    rows = (
        make_near_duplicates(60)
        + make_edge_case_rows()
        + [(500 + n, "Same TEXT here") for n in range(40)]
    )
    expected = [(doc_id, signed(fp), group_id) for doc_id, fp, group_id in groups(rows)]
    assert len({fp for _, fp, group_id in expected if group_id == 1}) > 2
    assert_same_rows(simhash_groups(make_documents_df(tight, rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_near_duplicates(20) + make_edge_case_rows()
    deduplicated = collect_rows(drop_near_duplicates(make_documents_df(spark, rows)))
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(rows, groups(rows))
        if doc_id == group_id
    }
    assert_same_rows(
        deduplicated, [(*row, *CONFLICTING_COLUMNS) for row in representatives]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents_df(spark, [])).count() == 0


def test_simhash_query_matches_reference_on_sample_data(spark, data_dir):
    expected = groups(read_rows(data_dir / "sf0.01", "documents", "doc_id", "text"))
    assert_same_rows(
        queries.simhash_components(spark, str(data_dir / "sf0.01")),
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected],
    )
