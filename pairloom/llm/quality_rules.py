"""Heuristic quality rules, run as a short-circuit cascade.

Each rule's cost and selectivity are measured on a sample. The rules are then ordered by rejections
per unit of cost and put into one ``CASE`` expression, so a text meets a costly rule only if all
better ones have let it pass. The order changes the work and the reason given, never the verdict.
Everything is a built-in expression over one row, and nothing is shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.llm.columns import (
    WORD_PATTERN,
    bind,
    select_id_and_text,
    index_range,
    split_words,
)
from pairloom.plans.scratch import materialize_with_metrics

# Timings closer than this share of the quickest pass over the sample cannot be told apart.
TIMING_RESOLUTION = 0.05


@dataclass(frozen=True)
class QualityRule:
    """A test that ``rejects`` a text, given ``text``, ``words`` and the ``signals`` by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """The share of sampled texts that a rule rejects, and the seconds that it takes for one."""

    rule: QualityRule
    selectivity: float
    cost: float


FEW_WORDS = QualityRule("few_words", lambda s: s["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda s: 2 * s["n_repeat_words"] > s["n_words"]
)
RULES = (
    FEW_WORDS,
    REPEATED_PHRASES,
    QualityRule("repeated_lines", lambda s: 5 * s["n_dup_lines"] > 2 * s["n_lines"]),
    QualityRule(
        "word_length",
        lambda s: ~F.try_divide(s["word_chars"], s["n_words"]).between(3, 10),
    ),
    QualityRule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    QualityRule(
        "letterless_words", lambda s: 5 * s["n_letterless_words"] > s["n_words"]
    ),
    QualityRule("shouting", lambda s: 5 * s["n_capitals"] > 2 * s["word_chars"]),
)


def quality_signals() -> dict[str, Column]:
    """Counts over the columns ``text`` and ``words``. Only those that are used are computed.

    Lines end at a line feed and count only if they hold a word. ``n_dup_lines`` equal an earlier
    line. ``n_repeat_words`` lie in a three-word window that the text has at least twice.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    letterless = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count("text", F.lit(letterless)),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": _words_in_repeated_windows(F.col("words"), 3),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def plan_cascade(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[QualityRule] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> list[RuleEstimate]:
    """Run each rule on about ``sample_rows`` texts, and order them by rejection per cost.

    The ``reported`` signals are computed for every text anyway, so they cost a rule nothing. Rules
    that tie, as all do on an empty table, keep their given order.
    """
    sampled = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    rows, inputs = _prepare_signals(
        select_id_and_text(sampled, text_column, text_column).drop("id"), reported
    )
    sample, size = materialize_with_metrics(rows)
    sample.select(F.max(F.size("words") + F.length("text"))).collect()
    rejected, seconds = [], []
    for rule in rules:
        started = time.perf_counter()
        rejected += sample.select(F.count_if(rule.rejects(inputs))).first()
        seconds.append(time.perf_counter() - started)
    overhead = (1 - TIMING_RESOLUTION) * min(seconds, default=0)
    count = max(size.rows, 1)
    estimates = [
        RuleEstimate(rule, some / count, (taken - overhead) / count)
        for rule, some, taken in zip(rules, rejected, seconds)
    ]
    return sorted(estimates, key=lambda one: -one.selectivity / one.cost)


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[RuleEstimate],
    id_column: str = "doc_id",
    text_column: str = "text",
    reported: Sequence[str] = (),
) -> DataFrame:
    """Each row's id, the ``reported`` signals, ``kept``, and the first rule it is ``rejected_by``.

    A null text has no words. A rule that gives null lets the text pass. Repeated rows and rows with
    a null id are each judged like any other.
    """
    rows, inputs = _prepare_signals(
        select_id_and_text(docs, id_column, text_column), reported
    )
    reason = F.when(F.lit(False), F.lit(""))
    for step in cascade:
        reason = reason.when(step.rule.rejects(inputs), step.rule.name)
    return rows.select(
        "id", *reported, evaluate_once(reason).alias("rejected_by")
    ).select(
        F.col("id").alias(id_column),
        *reported,
        F.isnull("rejected_by").alias("kept"),
        "rejected_by",
    )


def _prepare_signals(
    texts: DataFrame, reported: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """The texts with their words and reported signals, and what the rules may read of them."""
    lazy = quality_signals()
    rows = texts.withColumn("words", evaluate_once(split_words(F.col("text"))))
    if reported:
        rows = rows.select(
            "*", F.inline(F.array(F.struct(*[lazy[n].alias(n) for n in reported])))
        )
    return rows, lazy | {name: F.col(name) for name in ("text", "words", *reported)}


def _words_in_repeated_windows(found: Column, width: int) -> Column:
    """Sort the windows with their positions; those that equal a neighbour are the repeated ones."""

    def window(first: Column) -> Column:
        return F.concat_ws(" ", *[found[first + offset] for offset in range(width)])

    def covered(ordered: Column) -> Column:
        ties = F.filter(
            index_range(F.size(ordered) - 1),
            lambda i: ordered[i]["text"] == ordered[i + 1]["text"],
        )
        places = F.transform(
            ties,
            lambda i: F.array(
                *[ordered[i + j]["at"] + k for j in (0, 1) for k in range(width)]
            ),
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda text, at: F.struct(text.alias("text"), at.alias("at"))
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(bind(F.sort_array(placed), covered))

    return bind(F.transform(index_range(F.size(found) - width + 1), window), count)
