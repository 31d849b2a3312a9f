"""Entry point for cosine similarity joins on sparse or dense vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from pairloom.operators.dense_joins import dense_cosine_join
from pairloom.operators.features import (
    explode_entries,
    prepare_sparse_vectors,
    vectors_of,
)
from pairloom.operators.matrix_joins import matrix_cosine_join
from pairloom.operators.sparse_joins import build_cosine_graph


def cosine_join(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    threshold: float,
    prune: bool = True,
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` whose cosine similarity (``score``) is at least ``threshold``.

    ``vector_column`` holds feature-to-weight maps or equal-length arrays. Null, empty, all-zero and
    non-finite vectors never match. If ``prune`` is false, or the threshold is too low to exclude
    anything, all pairs are scored. Scoring all pairs is faster for raw word counts.
    """
    prune = prune and threshold > 0
    if isinstance(df.schema[vector_column].dataType, MapType):
        sparse_vectors = prepare_sparse_vectors(df, id_column, vector_column)
        if prune:
            return build_cosine_graph(
                explode_entries(sparse_vectors), threshold
            ).pairs()
        return matrix_cosine_join(sparse_vectors, threshold)

    length = F.nullif(F.array_size(vector_column), F.lit(0))
    min_length, max_length = df.agg(F.min(length), F.max(length)).first()
    if min_length != max_length:
        raise ValueError(
            f"vectors have from {min_length} to {max_length} elements; choose one length"
        )
    vectors = vectors_of(df, id_column, vector_column, max_length or 1)
    return (dense_cosine_join if prune else matrix_cosine_join)(vectors, threshold)
