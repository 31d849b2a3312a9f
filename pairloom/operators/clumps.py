"""Connect similar sets without scoring every pair in a cluster of near-duplicates.

In each hot prefix bucket, all sets are scored against one pivot, and those that match are
contracted into a component. After that, only candidate pairs that span different components are
scored, and pairs within a bucket's largest component are never generated.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.scores import require_positive_threshold
from pairloom.operators.connectivity import components
from pairloom.operators.duplicates import MatchGraph, group_duplicates
from pairloom.operators.prefixes import (
    TokenOrder,
    find_candidate_pairs,
    find_self_join_candidates,
)
from pairloom.operators.set_joins import matching_links
from pairloom.operators.variants import prepare_groups
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import salted_lookup

# A bucket with more than HOT_BUCKET_SIZE sets is hot. Pivot passes continue while hot buckets hold
# over that many unconnected pairs per set and each pass leaves at most MAX_REMAINING_FRACTION of them.
HOT_BUCKET_SIZE = 50
MAX_REMAINING_FRACTION = 0.9


def jaccard_connections(sets: DataFrame, threshold: float) -> MatchGraph:
    """Return a subgraph of ``jaccard_graph`` with the same connected components."""
    require_positive_threshold(threshold)
    deduplicated = group_duplicates(sets, ["tokens"])
    prepared = prepare_groups(
        deduplicated, TokenOrder.learn(deduplicated.leaders), threshold
    )
    groups = prepared.groups
    postings = prepared.postings.withColumn("component_id", F.col("id"))
    links, previous_pair_count = [], math.inf
    while True:
        hot_buckets, metrics = materialize_with_metrics(
            _find_hot_buckets(postings, draw=len(links)),
            largest=F.max("sets"),
            pairs=F.expr("sum(double(sets) * outsiders)"),
        )
        enriched_postings = salted_lookup(
            postings,
            hot_buckets,
            ["token_hash"],
            count="sets",
            largest=metrics.largest,
            how="left",
        )
        if (
            not HOT_BUCKET_SIZE * groups.count
            < metrics.pairs
            <= MAX_REMAINING_FRACTION * previous_pair_count
        ):
            break
        pivot_pairs = enriched_postings.filter("id != pivot").select("id", "pivot")
        links.append(
            materialize(
                matching_links(_canonicalize_pairs(pivot_pairs), groups, threshold)
            )
        )
        assignments = components(reduce(DataFrame.union, links), groups.leaders)
        postings = materialize(
            prepared.postings.join(assignments.select("id", "component_id"), "id")
        )
        previous_pair_count = metrics.pairs

    if links:
        enriched_postings = materialize(enriched_postings)
        main_postings, other_postings = (
            enriched_postings.filter(f"{negation} component_id <=> main")
            for negation in ("", "NOT")
        )
        cross_component_pairs = find_self_join_candidates(
            other_postings, condition="component_id_a != component_id_b"
        )
        candidates = _canonicalize_pairs(
            find_candidate_pairs(other_postings, main_postings).union(
                cross_component_pairs
            )
        )
    else:
        candidates = find_self_join_candidates(prepared.postings, prepared.even_rows)
    links.append(matching_links(candidates, groups, threshold))
    return MatchGraph(groups, reduce(DataFrame.union, links))


def _find_hot_buckets(postings: DataFrame, draw: int) -> DataFrame:
    """Return one row per hot token with its number of ``sets``, its largest component (``main``),
    the number of sets outside that component (``outsiders``) and a ``pivot`` from one of the
    smallest components. ``draw`` seeds the tie-break between those components."""
    return (
        postings.groupBy("token_hash", "component_id")
        .agg(F.count("*").alias("inside"), F.min("id").alias("id"))
        .groupBy("token_hash")
        .agg(
            F.expr("sum(inside) AS sets"),
            F.expr("sum(inside) - max(inside) AS outsiders"),
            F.expr("max_by(component_id, inside) AS main"),
            F.expr(
                f"min_by(id, inside + hash(id, token_hash, {draw}) / 1e10) AS pivot"
            ),
        )
        .filter(F.col("sets") > HOT_BUCKET_SIZE)
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    id_columns = pairs.columns
    return pairs.select(
        F.least(*id_columns).alias("id_a"), F.greatest(*id_columns).alias("id_b")
    ).distinct()
