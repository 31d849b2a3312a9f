"""Tests for quality rule results against pure-Python counts, and for cost-based rule ordering."""

import re
from collections import Counter

import regex
from pyspark.sql import functions as F

from pairloom.llm import queries
from pairloom.llm.quality_rules import (
    RuleEstimate,
    QualityRule,
    apply_cascade,
    plan_cascade,
    quality_signals,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_phrases": " ".join(generate_text(1, 20).split() * 5),
    "repeated_lines": " ".join(generate_text(1, 80).split()) + "\nmenu\n \n" * 3,
    "word_length": " ".join(word * 5 for word in generate_text(1, 80).split()),
    "symbols": generate_text(1, 80).replace(" ", "# "),
    "letterless_words": " ".join(
        f"{word} {n}" for n, word in enumerate(generate_text(1, 80).split())
    ),
    "shouting": generate_text(1, 80).upper(),
}


def counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": len(regex.findall(r"\p{Lu}", text)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def meets_quality_thresholds(signals: dict[str, int]) -> bool:
    n_words = signals["n_words"]
    return (
        n_words >= 50
        and 3 * n_words <= signals["word_chars"] <= 10 * n_words
        and max(
            2 * signals["n_repeat_words"],
            10 * signals["n_symbols"],
            5 * signals["n_letterless_words"],
        )
        <= n_words
        and 5 * signals["n_dup_lines"] <= 2 * signals["n_lines"]
        and 5 * signals["n_capitals"] <= 2 * signals["word_chars"]
    )


def test_cascade_matches_reference_on_low_quality_and_edge_case_rows(spark, capsys):
    rows = [
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), "a a a a", "a b c d a b c", "x\r\nx\nx\r\n"]
        ),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = apply_cascade(
        docs_df, plan_cascade(docs_df), reported=list(quality_signals())
    )
    expected = [
        (doc_id, *counts(text).values(), meets_quality_thresholds(counts(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.drop("rejected_by"), expected)
    assert_no_python_udfs(result_df, capsys)


def test_reports_rejecting_rule_regardless_of_rule_order(spark):
    docs_df = make_documents_df(
        spark, list(enumerate([generate_text(1, 50), *LOW_QUALITY_TEXTS.values()]))
    )
    cascade = plan_cascade(docs_df)
    expected = [
        (doc_id, not name, name)
        for doc_id, name in enumerate([None, *LOW_QUALITY_TEXTS])
    ]
    assert_same_rows(apply_cascade(docs_df, cascade), expected)
    assert_same_rows(apply_cascade(docs_df, cascade[::-1]), expected)


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    def expensive_predicate(signals):
        return (
            F.length(F.sha2(F.repeat(signals["text"], 300_000), 256))
            > signals["n_words"]
        )

    rules = [
        QualityRule("never", lambda signals: signals["n_words"] < 0),
        QualityRule("costly", expensive_predicate),
        QualityRule("cheap", lambda signals: signals["n_words"] < 16),
    ]
    cascade = plan_cascade(
        make_documents_df(spark, [(n, "word " * n) for n in range(20)] * 4), rules=rules
    )
    actual = [(step.rule.name, step.selectivity) for step in cascade]
    assert actual == [("cheap", 0.8), ("costly", 1.0), ("never", 0.0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    empty_text_rule = QualityRule("empty", lambda signals: signals["n_words"] == 0)
    first_word_rule = QualityRule(
        "fragile", lambda signals: signals["words"][0] == "bad"
    )
    cascade = [
        RuleEstimate(rule, 1.0, 1.0) for rule in (empty_text_rule, first_word_rule)
    ]
    result_df = apply_cascade(
        make_documents_df(spark, [(1, None), (2, "bad"), (3, "good")]), cascade
    )
    assert_same_rows(
        result_df, [(1, False, "empty"), (2, False, "fragile"), (3, True, None)]
    )


def test_empty_input_preserves_rule_order(spark):
    cascade = plan_cascade(make_documents_df(spark, []))
    assert [step.rule.name for step in cascade] == list(LOW_QUALITY_TEXTS)
    assert collect_rows(apply_cascade(make_documents_df(spark, []), cascade)) == []


def test_quality_rule_query_matches_reference_on_sample_data(spark, data_dir):
    expected = []
    for doc_id, text in read_rows(data_dir / "sf0.01", "documents", "doc_id", "text"):
        signals = counts(text)
        failed = (
            signals["n_words"] < 50
            or 100 * signals["n_repeat_words"] > 50 * signals["n_words"]
        )
        expected.append(
            (
                doc_id,
                *map(signals.get, queries.REPORTED_SIGNALS),
                failed,
                meets_quality_thresholds(signals),
            )
        )
    assert_same_rows(
        queries.quality_rule_verdicts(spark, str(data_dir / "sf0.01")), expected
    )
