"""Detect and redact credentials using regex signatures and sliding-window entropy.

A *candidate* is a maximal run of one character class. Shannon entropy is computed over a sliding
window by updating character counts incrementally. A candidate is a secret if any window reaches
its class's threshold and no allow-list pattern matches it, so a key is detected even inside a long,
low-entropy string. All logic uses built-in, per-row expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.llm.columns import (
    bind,
    select_id_and_text,
    find_regex_spans,
    named,
    sanitize_text,
)

# Fixed-point unit for sums of count * log2(count), so rounding errors do not accumulate.
ENTROPY_UNIT = 2.0**-40


@dataclass(frozen=True)
class Signature:
    """A credential regex. The secret is the trailing ``group``, if at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """ASCII ``characters`` in regex class syntax, with a per-window entropy threshold in bits."""

    kind: str
    characters: str
    window: int
    threshold: float


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}", min_length=20),
    Signature("hex", "[0-9a-f]{24,}", min_length=24),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, threshold=3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, threshold=3.8),
)
# High-entropy false positives: words and numbers joined by separators, camel-case names,
# UUIDs, published checksums, placeholders, and alphabet or digit sequences.
ALLOW_LIST = (
    r"^(?:[-_/+]*+(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?![A-Za-z0-9]))++[-_/+]*$",
    r"^[a-z]*+(?:[A-Z][a-z]++)++[0-9]*$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|0123456789",
)


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of an ASCII string, in bits per character.

    The result is null for strings shorter than ``window``. The aggregation state holds the sum of
    count * log2(count) and the character counts, each encoded as one character of a string. Adding
    or removing a character updates one count and one term of the sum.
    """
    if not 1 <= window < 128:
        raise ValueError(f"a window must have from 1 to 127 characters, got {window}")
    terms = F.lit(
        [round(n * math.log2(n or 1) / ENTROPY_UNIT) for n in range(window + 1)]
    )

    def build_window_events(codes: Column) -> Column:
        def slide_window(code: Column, i: Column) -> Column:
            return F.when(i < window, F.array(code)).otherwise(
                F.array(-codes[i - window], code)
            )

        return F.flatten(F.transform(codes, slide_window))

    def apply_event(state: Column, event: Column) -> Column:
        delta = F.when(event > 0, 1).otherwise(-1)

        def update_state(count: Column) -> Column:
            num_chars = state["held"] + delta
            total = state["total"] + terms[count + delta] - terms[count]
            counts = F.overlay(state["counts"], F.char(count + delta), F.abs(event))
            min_total = F.least(state["least"], F.when(num_chars == window, total))
            return _entropy_state(counts, num_chars, total, min_total)

        return bind(
            F.ascii(F.substr(state["counts"], F.abs(event), F.lit(1))), update_state
        )

    initial_state = _entropy_state(
        F.repeat(F.char(F.lit(0)), 127), F.lit(0), F.lit(0), F.lit(None)
    )
    codes = F.transform(F.split(candidate, ""), lambda character: F.ascii(character))
    min_total = F.aggregate(
        bind(codes, build_window_events), initial_state, apply_event
    )["least"]
    return math.log2(window) - min_total * (ENTROPY_UNIT / window)


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret scanner. The allow-list applies to entropy matches, not signatures."""

    signatures: Sequence[Signature] = SIGNATURES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end``, sorted by start, then rule order.

        Offsets are zero-based code point positions, and the end is exclusive. Spans of different
        kinds may overlap. With ``whole_matches``, a signature's span also covers the matched prefix
        before the secret, such as the ``password = `` of an assignment.
        """
        findings = [
            (signature.kind, self._by_signature(text, signature, whole_matches))
            for signature in self.signatures
        ]
        findings += [
            (char_class.kind, self._by_entropy(text, char_class))
            for char_class in self.classes
        ]

        def to_sort_keys(rank: int, matches: Column) -> Column:
            return F.transform(
                matches,
                lambda match: F.array(match["start"], F.lit(rank), match["end"]),
            )

        kinds = F.lit([kind for kind, _ in findings])
        return F.transform(
            F.sort_array(
                F.concat(
                    *[
                        to_sort_keys(rank, matches)
                        for rank, (_, matches) in enumerate(findings)
                    ]
                )
            ),
            lambda s: F.struct(
                kinds[s[1]].alias("kind"), s[0].alias("start"), s[2].alias("end")
            ),
        )

    def scan(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        whole_matches: bool = False,
    ) -> DataFrame:
        """Return each row's id and ``spans`` (empty for null text). Rows are not deduplicated."""
        texts = select_id_and_text(docs, id_column, text_column)
        spans = evaluate_once(self.spans(F.col("text"), whole_matches))
        return texts.select(F.col("id").alias(id_column), spans.alias("spans"))

    def redact(
        self, docs: DataFrame, text_column: str = "text", placeholder: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each run of secret characters with a placeholder, keeping all rows and columns.

        Null text and text without secrets are left unchanged.
        """
        text = sanitize_text(text_column)

        def redact_spans(spans: Column) -> Column:
            redacted = F.array_join(_text_outside_spans(text, spans), placeholder)
            return F.when(F.size(spans) > 0, redacted).otherwise(named(text_column))

        return docs.withColumn(text_column, bind(bind(text, self.spans), redact_spans))

    def _by_signature(
        self, text: Column, signature: Signature, whole_matches: bool
    ) -> Column:
        if whole_matches and signature.group:
            matches = F.zip_with(
                find_regex_spans(text, signature.pattern),
                F.regexp_extract_all(text, F.lit(signature.pattern), signature.group),
                lambda match, secret: match.withField("value", secret),
            )
        else:
            matches = find_regex_spans(text, signature.pattern, signature.group)
        return F.filter(
            matches, lambda match: F.length(match["value"]) >= signature.min_length
        )

    def _by_entropy(self, text: Column, char_class: CharacterClass) -> Column:
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )

        def is_secret(candidate: Column) -> Column:
            is_high_entropy = (
                peak_entropy(candidate["value"], char_class.window)
                >= char_class.threshold
            )
            return F.when(candidate["value"].rlike(allow_pattern), False).otherwise(
                is_high_entropy
            )

        return F.filter(
            find_regex_spans(
                text, f"[{char_class.characters}]{{{char_class.window},}}"
            ),
            is_secret,
        )


def _entropy_state(
    counts: Column, num_chars: Column, total: Column, least: Column
) -> Column:
    total = total.cast("long").alias("total")
    least = least.cast("long").alias("least")
    return F.struct(counts.alias("counts"), num_chars.alias("held"), total, least)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the ranges covered by the spans."""
    starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.filter(
        F.zip_with(starts, ends, lambda start, end: F.array(start, end - start)),
        lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(spans)),
    )

    # UTF-32 is fixed-width, so a code point can be indexed without scanning the preceding text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        bom = F.lit("\ufeff".encode("utf-32-be"))
        return F.decode(
            F.concat(bom, F.substr(utf32, 4 * gap[0] + 1, 4 * gap[1])), "UTF-32"
        )

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda g: extract_gap(utf32, g)),
    )
