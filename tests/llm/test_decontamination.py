"""Tests comparing positional index matches with a brute-force scan of every text for every window."""

import random
import re

import pytest

from pairloom.llm import queries
from pairloom.llm.decontamination import (
    BROADCAST_BYTES,
    SHARD_BYTES,
    PositionalIndex,
    measure_contamination,
    drop_contaminated,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (10, generate_text(20, 25)),
    (9, generate_text(20, 25).upper().replace("É", "é").replace("Ü", "ü")),
    (3, "Two, WORDS!"),
    (3, generate_text(3, 70)[:150]),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, generate_text(4, 70)[100:250]),
    (7, "one two"),
]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_expected_occurrences(
    text: str | None, item_text: str | None, window: int, slop: int = 0
) -> list[tuple]:
    doc_words = tokenize_words(text)
    item_words = tokenize_words(item_text)
    matches = set()
    for offset in range(min(len(item_words), max(len(item_words) - window + 1, 1))):
        phrase = item_words[offset : offset + window]
        for start in (
            position for position, word in enumerate(doc_words) if word == phrase[0]
        ):
            unmatched = phrase[::-1]
            for end, word in enumerate(
                doc_words[start : start + len(phrase) + slop], start + 1
            ):
                if word == unmatched[-1] and unmatched.pop() and not unmatched:
                    matches.add((start, end, end - start == len(phrase), *phrase))
                    break
    return [match[:3] for match in matches]


def report(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        matches = [
            (item_id, span)
            for item_id, item_text in items
            for span in find_expected_occurrences(text, item_text, 10)
        ]
        matched_positions = {
            position for _, (start, end, _) in matches for position in range(start, end)
        }
        result.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(matched_positions),
                sorted({id_ for id_, _ in matches} - {None}),
            )
        )
    return result


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def make_contaminated_rows() -> list[tuple]:
    leaked_words = generate_text(20, 25).split()
    return [
        (1, " ".join(leaked_words[:9])),
        (2, " ".join(leaked_words[9:18])),
        (
            3,
            f"{generate_text(21, 30)} {' -- '.join(leaked_words[3:13])} {generate_text(22, 9)} {' '.join(leaked_words)}",
        ),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def sharded(spark):
    """Return a session that splits the corpus and benchmark into many shards and disables broadcasts."""
    session = spark.newSession()
    session.conf.set(SHARD_BYTES.setting, "200")
    session.conf.set(BROADCAST_BYTES.setting, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("session", ["spark", "sharded"])
def test_measures_contamination_for_leaked_text_and_edge_cases(request, session):
    spark = request.getfixturevalue(session)
    index = PositionalIndex.build(make_documents_df(spark, make_contaminated_rows()))
    actual_df = measure_contamination(
        index, index.matches(make_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert_same_rows(actual_df, report(make_contaminated_rows(), BENCHMARK_ITEMS))


@pytest.mark.parametrize(("window", "slop"), [(1, 0), (4, 0), (4, 2)])
def test_saved_index_finds_phrase_and_proximity_matches(
    sharded, tmp_path, window, slop
):
    rng = random.Random(slop)
    rows, items = (
        [
            (n, " ".join(rng.choices("aaabbcd", k=rng.randint(0, max_words))))
            for n in range(count)
        ]
        for count, max_words in ((25, 40), (30, 9))
    )
    PositionalIndex.build(
        make_documents_df(sharded, rows), path=str(tmp_path / "index")
    )
    index = PositionalIndex.read(sharded, str(tmp_path / "index"))
    matches_df = index.matches(
        make_benchmark_df(sharded, items), window=window, slop=slop
    )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in rows
        for item_id, item_text in items
        for span in find_expected_occurrences(text, item_text, window, slop)
    ]
    assert_same_rows(matches_df.drop("shard", "slot"), expected)


def test_drops_only_contaminated_rows(spark):
    rows = make_contaminated_rows()
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row, stats in zip(rows, report(rows, BENCHMARK_ITEMS))
        if not stats[2]
    ]
    assert_same_rows(
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), ([(1, None)], BENCHMARK_ITEMS), ([(1, "a b")], [])],
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    index = PositionalIndex.build(make_documents_df(spark, rows))
    actual_df = measure_contamination(
        index, index.matches(make_benchmark_df(spark, items))
    )
    assert_same_rows(actual_df, report(rows, items))


def test_benchmark_overlap_matches_sql_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    result = queries.benchmark_overlap(spark, folder).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, queries.BENCHMARK_OVERLAP_SQL, folder)
