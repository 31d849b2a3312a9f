"""All-pairs layouts and similarity joins for PySpark.

The most common operators are re-exported here. See ``pairloom.operators`` for the rest,
``pairloom.jobs`` for batch jobs and ``pairloom.streaming`` for streaming jobs.
"""

from pairloom.operators.cosine import cosine_join
from pairloom.operators.edit_join import edit_distance_join
from pairloom.operators.features import (
    sets_of,
    sum_entries,
    term_vectors,
    token_sets,
    vectors_of,
)
from pairloom.operators.pairs import (
    all_pairs,
    pairs_within,
    sample_pairs,
    similarity_join,
)
from pairloom.operators.records import gather, index_records, replicate
from pairloom.operators.set_joins import jaccard_between, jaccard_graph, jaccard_join
from pairloom.plans.layouts import layout_for
from pairloom.sources.synthetic import synthetic_records

__all__ = [
    "all_pairs",
    "cosine_join",
    "edit_distance_join",
    "gather",
    "index_records",
    "jaccard_between",
    "jaccard_graph",
    "jaccard_join",
    "layout_for",
    "pairs_within",
    "replicate",
    "sample_pairs",
    "sets_of",
    "similarity_join",
    "sum_entries",
    "synthetic_records",
    "term_vectors",
    "token_sets",
    "vectors_of",
]
