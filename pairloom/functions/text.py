"""Column expressions for text feature extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"


def lower(text: Column | str) -> Column:
    """Lowercase the text using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving order and duplicates."""
    return F.regexp_extract_all(lower(text), F.lit(WORD_PATTERN), 0)


def normalize_words(text: Column | str) -> Column:
    """Normalize the text to lowercase words separated by single spaces."""
    return F.array_join(words(text), " ")


def shingles(text: Column | str, width: int = 5) -> Column:
    """Extract all shingles (n-grams) of ``width`` code points from the normalized text."""
    if width < 1:
        raise ValueError(f"a shingle needs at least one character, got {width}")
    # The lookahead captures a shingle and the dot advances one code point, so one pass is enough.
    return F.regexp_extract_all(normalize_words(text), F.lit(f"(?=(.{{{width}}}))."), 1)


def byte_length(text: Column | str) -> Column:
    """Return the text's length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
