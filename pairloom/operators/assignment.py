"""Greedy one-to-one matching of two tables in descending score order.

A *bid* is a candidate match between a left row and a group of duplicate right rows. Each group's
available rows are assigned in id order, so even two very large groups can be matched without
enumerating their cross product.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions.columns import get_column_type
from pairloom.functions.remainders import finish_assignment
from pairloom.operators.connectivity import label_components, split_components
from pairloom.operators.duplicates import CrossMatches
from pairloom.plans.limits import TASK_ROWS
from pairloom.plans.ordering import top_n_per_group, add_running_aggregates
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import auto_salted_lookup


def match_one_to_one(matches: CrossMatches) -> DataFrame:
    """Accept matches by descending ``score``, then ``id_a``, then ``id_b``, using no row twice.

    The first pass assigns, in parallel, all bids that no higher-ranked bid can affect. The rest are
    split into connected components, and those that fit in one task are solved in parallel. Larger
    components alternate between that first kind of pass and a sequential pass over a task-sized
    batch per component, which resolves long chains of ties.
    """
    links = matches.links.selectExpr(
        "id_a", "members_a", "id_b AS grp", "score", "-score AS cost"
    )
    bids, metrics = materialize_with_metrics(
        matches.left.widen(links, "id_a", "members_a").drop("members_a")
    )
    available = matches.right.membership().selectExpr("leader AS grp", "id AS id_b")
    max_group_size = matches.right.largest
    assignments = []
    for iteration in itertools.count():
        available = materialize(
            _lookup_by_group(
                available, bids.select("grp").distinct(), "id_b", max_group_size
            )
        )
        ranked_right = _rank_within_group(available, ["id_b"], max_group_size)
        if iteration:
            small_components, bids = split_components(bids, salt_by="id_a")
            assignments.append(
                materialize(
                    _assign_greedily(small_components, ranked_right, max_group_size)
                )
            )
            if bids is None:
                break
        if iteration % 2:
            accepted = _assign_greedily(
                _top_bids_per_component(bids, metrics.rows),
                ranked_right,
                max_group_size,
            )
        else:
            ranked_bids = _rank_within_group(
                _guaranteed_bids(bids, available, metrics.rows),
                ["cost", "id_a"],
                metrics.rows,
            )
            accepted = ranked_bids.join(ranked_right, ["grp", "turn"]).select(
                "id_a", "id_b", "score"
            )
        assignments.append(materialize(accepted))
        available = available.join(assignments[-1], "id_b", "left_anti")
        unassigned = bids.join(assignments[-1], "id_a", "left_anti")
        available_groups = available.select("grp").distinct()
        bids, metrics = materialize_with_metrics(
            _lookup_by_group(unassigned, available_groups, "id_a", metrics.rows)
        )
        if not metrics.rows:
            break
        if not iteration:
            # Hash collisions only merge components, which does not affect the result.
            bids = label_components(
                bids, F.xxhash64("id_a"), F.xxhash64("grp", F.lit("right"))
            )
    return reduce(DataFrame.union, assignments)


def _lookup_by_group(
    rows: DataFrame, table: DataFrame, salt_by: str, bound: int
) -> DataFrame:
    return auto_salted_lookup(rows, table, "grp", salt_by=salt_by, bound=bound)


def _rank_within_group(rows: DataFrame, order: list[str], largest: int) -> DataFrame:
    return add_running_aggregates(
        rows, "grp", order, sums={"turn": F.lit(1)}, largest=largest
    )


def _guaranteed_bids(bids: DataFrame, available: DataFrame, count: int) -> DataFrame:
    """Return each group's top-ranked bids that can safely be assigned to that group.

    A bid is ``firm`` if it is its left row's unique best bid. A group's leading run of firm bids is
    safe. So is a tied bid that ranks first, if its group has the smallest available ``id_b`` among
    the tied groups.
    """
    min_ids = available.groupBy("grp").agg(F.min("id_b").alias("head"))
    next_cost = F.lead("cost").over(Window.partitionBy("id_a").orderBy("cost", "head"))
    best_bids = (
        top_n_per_group(
            _lookup_by_group(bids, min_ids, "id_a", count),
            ["id_a"],
            ["cost", "head"],
            2,
        )
        .withColumn("firm", ~next_cost.eqNullSafe(F.col("cost")))
        .filter("place = 1")
        .select("id_a", "grp", "firm")
    )
    flagged_bids = materialize(bids.join(best_bids, ["id_a", "grp"], "left"))
    cutoffs = flagged_bids.groupBy("grp").agg(
        F.expr("min(struct(cost, id_a)) AS front"),
        F.expr("min(struct(cost, id_a)) FILTER (WHERE firm IS NOT TRUE) AS doubt"),
    )
    return _lookup_by_group(
        flagged_bids.filter("firm IS NOT NULL"), cutoffs, "id_a", count
    ).filter(
        "doubt IS NULL OR struct(cost, id_a) < doubt OR struct(cost, id_a) = front"
    )


def _top_bids_per_component(bids: DataFrame, count: int) -> DataFrame:
    """Select each component's top ``TASK_ROWS`` bids, plus ties, as one ``share`` partition."""
    order = ["cost", "id_a", "grp"]
    limit = TASK_ROWS.of(bids)
    ranked = add_running_aggregates(
        bids, "component", order, sums={"place": F.lit(1)}, largest=count
    )
    top_bids = bids.join(
        ranked.filter(F.col("place") <= limit), ["cost", "id_a"], "left_semi"
    )
    return materialize(top_bids.withColumnRenamed("component", "share"))


def _assign_greedily(
    bids: DataFrame, ranked_right: DataFrame, largest: int
) -> DataFrame:
    """Assign each ``share`` of bids in one task, cogrouped with only the right rows it may need."""
    bid_counts = bids.groupBy("share", "grp").count()
    eligible_right = materialize(
        _lookup_by_group(ranked_right, bid_counts, "id_b", largest).filter(
            "turn <= count"
        )
    )
    schema = f"id_a {get_column_type(bids, 'id_a')}, id_b {get_column_type(ranked_right, 'id_b')}, score double"
    cogrouped = bids.groupBy("share").cogroup(eligible_right.groupBy("share"))
    return cogrouped.applyInArrow(finish_assignment, schema)
