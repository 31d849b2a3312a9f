"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.plans.skew import ensure_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Appending to an array copies it, so running totals are built in blocks of this many values.
TOTALS_PER_BLOCK = 256


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the two columns as ``id`` and ``text``, with enough partitions to use all cores."""
    df = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return ensure_parallelism(df, "id")


def with_row_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each ``row`` as a struct, with its ``text`` and a composite ``key``.

    Keys include a text hash to distinguish rows with duplicate ids. They sort by id, with null ids
    last, and are never null themselves.
    """
    doc_id = named(id_column)
    text = sanitize_text(text_column)
    key = F.struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), F.xxhash64(text).alias("tag")
    )
    row = F.struct(*map(named, docs.columns))
    return docs.select(key.alias("key"), text.alias("text"), row.alias("row"))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running_totals(values: Column) -> Column:
    """Compute the inclusive cumulative sum of an array."""

    def cumsum(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        def get_block(start: Column) -> Column:
            size = F.least(F.size(numbers) - start, F.lit(TOTALS_PER_BLOCK))
            return F.transform(index_range(size), lambda i: numbers[start + i])

        num_blocks = F.ceil(F.size(numbers) / TOTALS_PER_BLOCK).cast("int")
        return F.transform(
            index_range(num_blocks), lambda i: get_block(i * TOTALS_PER_BLOCK)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        return bind(
            cumsum(sums, F.lit(0)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    cumsum(block, offsets[i]), 2, TOTALS_PER_BLOCK
                ),
            ),
        )

    return F.flatten(bind(bind(values, split_into_blocks), accumulate_blocks))


def find_regex_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Find the leftmost, non-overlapping matches as structs of ``value``, ``start`` and ``end``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. The pattern must not
    match the empty string. With ``group``, spans cover that group, which must end the match.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
