"""Measure how many pairs each filter of the pruned Jaccard join eliminates on a given table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.scores import require_positive_threshold
from pairloom.operators.duplicates import group_duplicates, with_leaders
from pairloom.operators.prefixes import TokenOrder, find_self_join_candidates
from pairloom.operators.set_joins import score_sets
from pairloom.operators.variants import prepare_groups

STAGES = ("all pairs", "shared rare token", "possible overlap", "matching score")


def pruning_funnel(sets: DataFrame, threshold: float) -> DataFrame:
    """Count the candidate ``pairs`` remaining at each join ``stage`` and their ``share`` of all pairs.

    ``comparisons`` is the cost of scoring them all. It is lower than ``pairs`` because
    interchangeable sets are compared once per group and match each other without a comparison. The
    counts are doubles, since the pair count of a large table overflows a 64-bit integer.
    """
    require_positive_threshold(threshold)
    groups = group_duplicates(sets, ["tokens"])
    prepared = prepare_groups(groups, TokenOrder.learn(groups.leaders), threshold)
    leaders = prepared.groups.leaders
    num_rows, intra_group_pairs = leaders.selectExpr(
        "coalesce(sum(members), 0)", "coalesce(sum(members / 2 * (members - 1)), 0)"
    ).first()
    total_pairs = float(math.comb(num_rows, 2))

    def summarize_stage(step: int, links: DataFrame) -> DataFrame:
        num_pairs = (
            F.expr("coalesce(sum(double(members_a) * members_b), 0)")
            + intra_group_pairs
        )
        return links.select(F.lit(step), num_pairs, F.count("*").cast("double"))

    prefix_candidates = find_self_join_candidates(
        prepared.postings, prepared.even_rows, overlap="0"
    )
    overlap_candidates = with_leaders(
        find_self_join_candidates(prepared.postings, prepared.even_rows),
        prepared.groups,
    )
    baseline = sets.sparkSession.range(1, numPartitions=1).select(
        F.lit(1).alias("step"),
        F.lit(total_pairs).alias("pairs"),
        F.lit(float(math.comb(prepared.groups.count, 2))).alias("comparisons"),
    )
    return (
        baseline.union(
            summarize_stage(2, with_leaders(prefix_candidates, prepared.groups))
        )
        .union(summarize_stage(3, overlap_candidates))
        .union(
            summarize_stage(
                4, score_sets(overlap_candidates).filter(F.col("score") >= threshold)
            )
        )
        .select(
            "step",
            F.element_at(F.lit(list(STAGES)), F.col("step")).alias("stage"),
            "pairs",
            F.try_divide("pairs", F.lit(total_pairs)).alias("share"),
            "comparisons",
        )
    )
