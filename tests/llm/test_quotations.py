"""Tests for quotation linking and reply ordering. All chat messages are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pairloom.functions.text import words
from pairloom.llm.quotations import link_quotations, normalize_text
from pairloom.llm.reply_order import reply_order
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import assert_no_python_udfs, generate_text

THREAD = [
    "Shall we meet on Monday?\nI can bring the maps.\n\nWho has the keys?",
    "Ann wrote:\n> shall we meet\n> on MONDAY? I can\n> bring the maps\n\nMonday suits me.",
    "> Who has the keys?\nI do.\n```\n>>> not a quote\n```",
    "Bo wrote:\n\n> Ann wrote:\n>> I can bring the maps.\n>\n> Monday suits me.\n\nAnd me.",
    "> From a book that nobody posted.\r\nTrue.",
]


def link_test_messages(spark, rows):
    messages_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = {
        name: F.lit(0) for name in ("thread", "message", "lines", "position", "slice")
    }
    return link_quotations(messages_df.withColumns(conflicting_columns))


def traverse_depth_first(parents: dict[int, int], message: int = 1, depth: int = 0):
    yield message, depth
    for reply in (child for child, parent in parents.items() if parent == message):
        yield from traverse_depth_first(parents, reply, depth + 1)


def test_links_nested_rewrapped_and_partial_quotes_to_sources(spark, capsys):
    rows = [(7, turn, "ab"[turn % 2], text) for turn, text in enumerate(THREAD)]
    linked = link_test_messages(
        spark, [*rows, (8, 0, "a", "Hello"), (8, 9, "b", "> Who has the keys?")]
    )
    assert_same_rows(
        linked.links,
        [
            (7, 2, 1, 1, 1),
            (7, 3, 0, 1, 1),
            (7, 4, 3, 2, 1),
            (7, 4, 5, 1, 2),
            (7, 5, 0, 1, None),
        ]
        + [(8, 2, 0, 1, None)],
    )
    unquoted_texts = [
        THREAD[0],
        "Monday suits me.",
        "And me.",
        "True.",
        "I do.\n```\n>>> not a quote\n```",
    ]
    chat = "".join(f"[{role}]{text}" for role, text in zip("abbaa", unquoted_texts))
    expected = [
        (7, 0, 5, 5, 4, [1, 2, 4, 5, 3], chat),
        (8, 0, 2, 1, 0, [1, 2], "[a]Hello[b]"),
    ]
    assert_same_rows(linked.chats("[%s]%s"), expected)
    assert_no_python_udfs(linked.chats(), capsys)


def test_normalized_text_equals_space_joined_words(spark):
    rng = random.Random(0)
    texts = [
        ("".join(rng.choices("aZé7字𝒜😀  \t\r,- ́", k=n % 12)),) for n in range(900)
    ]
    columns = normalize_text(F.col("text")), F.array_join(words("text"), " ")
    rows = collect_rows(spark.createDataFrame(texts, "text string").select(*columns))
    assert all(normalized == joined for normalized, joined in rows)


def test_handles_nulls_tied_turns_duplicates_and_long_messages(spark):
    long_text = generate_text(1, 40_000)
    reply_text = "> " + long_text.replace("\n", "\n> ") + "\nYes."
    rows = [
        (1, 0, "a", long_text),
        (1, 1, "b", None),
        (1, 1, "a", ""),
        (1, None, None, reply_text),
    ]
    linked = link_test_messages(
        spark, [*rows, *rows, (None, 5, "a", "x"), (None, 6, "b", ">x")]
    )
    assert_same_rows(
        linked.messages.select(
            "conv_id", "message", "role", "text", "reply_to", "depth"
        ),
        [
            (1, 1, "a", long_text, None, 0),
            (1, 2, "a", "", 1, 1),
            (1, 3, "b", "", 2, 2),
            (1, 4, None, "Yes.", 1, 1),
            (None, 1, "a", "x", None, 0),
            (None, 2, "b", "", 1, 1),
        ],
    )
    assert collect_rows(link_test_messages(spark, []).chats()) == []


def test_large_thread_links_to_latest_source_and_splits_into_parts(tight):
    texts = [
        f"> same old line\nreply {n}" if n % 10 else "Same old line" for n in range(30)
    ]
    rows = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    linked = link_test_messages(tight, rows)
    expected_links = [(n + 1, n // 10 * 10 + 1) for n in range(30) if n % 10]
    assert_same_rows(linked.links.select("message", "source"), expected_links)
    parts_df = linked.chats(part_messages=12).select("part", "n_messages")
    assert_same_rows(parts_df, [(0, 12), (1, 12), (2, 6)])


def test_chats_reuse_message_partitioning_without_extra_shuffle(spark, capsys):
    linked = link_test_messages(
        spark, [(7, turn, "a", text) for turn, text in enumerate(THREAD)]
    )
    linked.chats().explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(conv_id") == 1
    assert not re.search(r"Exchange hashpartitioning\(conv_id#\w+, [a-z_]", plan)


@pytest.mark.parametrize("limits", ["spark", "tight"])
def test_reply_order_is_depth_first_for_trees_of_any_shape(request, limits):
    session = request.getfixturevalue(limits)
    rng = random.Random(0)
    trees = {
        "single": {1: 0},
        "chain": {n: n - 1 for n in range(1, 90)},
        "fork": {1: 0, 2: 1, 3: 1, 4: 2},
        "star": {n: min(n - 1, 1) for n in range(1, 33)},
        "random": {n: rng.randint(min(n - 1, 1), n - 1) for n in range(1, 50)},
    }
    rows = [
        (name, *edge) for name, parents in trees.items() for edge in parents.items()
    ]
    expected = [
        (name, message, position, depth)
        for name, parents in trees.items()
        for position, (message, depth) in enumerate(traverse_depth_first(parents), 1)
    ]
    replies_df = session.createDataFrame(
        rows, "thread string, message long, reply_to long"
    )
    assert_same_rows(reply_order(replies_df), expected)
