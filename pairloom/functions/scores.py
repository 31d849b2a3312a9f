"""Similarity score expressions over two feature columns, and threshold comparison helpers."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so such scores are compared to nine decimals.
SCORE_SCALE = 1e9
# Pruning bounds are relaxed by this tolerance; only the exact score determines a match.
SCORE_TOLERANCE = 1e-6


def round_score(score: Column | str) -> Column:
    """Round the score to nine decimals for ranking and threshold comparisons."""
    column = F.col(score) if isinstance(score, str) else score
    return F.rint(column * SCORE_SCALE) / SCORE_SCALE


def meets_threshold(score: Column | str, threshold: float) -> Column:
    """Check whether the score, rounded to nine decimals, is at least ``threshold`` and not NaN."""
    return (round_score(score) >= threshold) & ~F.isnan(score)


def require_valid_threshold(threshold: float) -> None:
    """Fail fast on a threshold that no score can reach, such as a percentage."""
    if not threshold <= 1:
        raise ValueError(f"the threshold must be at most 1, got {threshold}")


def require_positive_threshold(threshold: float) -> None:
    """Reject a threshold outside (0, 1], where joining on shared features would miss pairs."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )


def threshold_or_default(column: str, default: float) -> Column:
    """Return the column's threshold if in (0, 1], else ``default`` (including for null and NaN)."""
    return F.when((F.col(column) > 0) & (F.col(column) <= 1), F.col(column)).otherwise(
        default
    )


def to_token_set(tokens: Column | str) -> Column:
    """Deduplicate tokens, drop nulls and sort, so that equal sets are equal arrays."""
    return F.sort_array(F.array_except(tokens, F.array(F.lit(None))))


def intersection_size(a: Column | str, b: Column | str) -> Column:
    """Count the tokens present in both sets."""
    return F.array_size(F.array_intersect(a, b)).cast("long")


def jaccard(a: Column | str, b: Column | str) -> Column:
    """Compute the Jaccard similarity of two sets; null if either is null or both are empty."""
    overlap = intersection_size(a, b)
    return F.try_divide(overlap, F.array_size(a) + F.array_size(b) - overlap)


def shingle_jaccard(a: Column | str, b: Column | str, width: int) -> Column:
    """Compute the Jaccard similarity of two strings' shingles of ``width`` code points.

    Returns null if either string has no shingles. Shingles use several times the memory of their
    source string, so they are only built inside the UDF.
    """

    def score_pair(*texts: str | None) -> float | None:
        set_a, set_b = (
            {
                text[start : start + width]
                for start in range(len(text or "") - width + 1)
            }
            for text in texts
        )
        overlap = len(set_a & set_b)
        return (
            overlap / (len(set_a) + len(set_b) - overlap) if set_a and set_b else None
        )

    @F.arrow_udf("double")
    def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(score_pair, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return score_batch(a, b)


def dot(a: Column | str, b: Column | str) -> Column:
    """Compute the dot product of two arrays in double precision."""
    return _array_sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y))


def dense_cosine(a: Column | str, b: Column | str) -> Column:
    """Compute the cosine similarity of two arrays; null if either is all zero or lengths differ."""
    return F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def sparse_cosine(a: Column | str, b: Column | str) -> Column:
    """Compute the cosine similarity of two feature-to-weight maps; null if either has zero norm."""
    products = F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x * y, F.lit(0.0)))
    norm_a, norm_b = (
        F.sqrt(dot(F.map_values(vec), F.map_values(vec))) for vec in (a, b)
    )
    return F.try_divide(_array_sum(F.map_values(products)), norm_a * norm_b)


def edit_similarity(a: Column | str, b: Column | str, least: float = 0.0) -> Column:
    """Compute ``1 / (1 + d)``, where ``d`` is the Levenshtein distance between two strings.

    Exits early with a null score once the minimum score ``least`` is no longer reachable.
    """
    require_valid_threshold(least)
    if least < SCORE_TOLERANCE:
        return 1 / (1 + F.levenshtein(a, b))
    # levenshtein returns -1 when the distance exceeds its threshold.
    return F.try_divide(
        F.lit(1), 1 + F.levenshtein(a, b, int(1 / least - 1 + SCORE_TOLERANCE))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
