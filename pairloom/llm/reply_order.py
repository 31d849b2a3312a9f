"""Compute the depth-first order of reply trees without collecting a large tree in one place.

A tree known to be small is collected into a single row and sorted by its paths from the root.

Larger trees use an Euler tour, which enters and exits each message once, so the steps form a linked
list. Pointer jumping counts the preceding steps in a logarithmic number of joins. No two steps
share a predecessor, so the join keys are not skewed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.plans.limits import TILE_ROWS
from pairloom.plans.ordering import add_running_aggregates
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import salted_lookup


def reply_order(replies: DataFrame, max_thread_size: int | None = None) -> DataFrame:
    """Return the ``position`` (from 1) and ``depth`` (from 0) of each ``message`` per ``thread``.

    Messages are numbered from 1, and ``reply_to`` references an earlier message (0 for the first).
    Positions follow a pre-order traversal that visits earlier replies first. ``max_thread_size`` is
    an optional upper bound on messages per thread; if it is small enough, counting is skipped.
    """
    if max_thread_size is not None and max_thread_size <= TILE_ROWS.of(replies):
        return _order_by_paths(replies)
    is_small = f"size <= {TILE_ROWS.of(replies)}"
    thread_stats, metrics = materialize_with_metrics(
        replies.groupBy("thread").agg(
            F.count("*").alias("size"),
            F.expr("bool_or(reply_to != message - 1) AS branches"),
        ),
        largest=F.max("size"),
        largest_tree=F.expr(f"max(if(branches AND NOT {is_small}, size, 0))"),
    )
    with_stats = salted_lookup(
        replies,
        thread_stats,
        ["thread"],
        count="size",
        largest=metrics.largest,
        salt_by="message",
    )
    chains = with_stats.filter("NOT branches")
    trees = with_stats.filter("branches")
    results = [
        chains.selectExpr(
            "thread", "message", "message AS position", "message - 1 AS depth"
        )
    ]
    results.append(_order_by_paths(trees.filter(is_small)))
    steps = _build_euler_tour(trees.filter(f"NOT {is_small}"), metrics.largest_tree)
    jump_length = 1
    while jump_length < 2 * metrics.largest_tree:
        steps = materialize(_jump_pointers(steps))
        jump_length = 2 * jump_length
        entry_steps = steps.filter(f"2 * size <= {jump_length} AND step % 2 = 0")
        results.append(
            entry_steps.selectExpr(
                "thread", "step div 2", "entered", "entered - exited - 1"
            )
        )
        steps = steps.filter(f"2 * size > {jump_length}")
    return reduce(DataFrame.union, results)


def _order_by_paths(replies: DataFrame) -> DataFrame:
    """Sort each small thread's paths from the root. Path 0 is empty, and path m ends in m."""
    paths = (
        "aggregate(replies, array(cast(array() AS array<bigint>)),"
        " (paths, one) -> array_append(paths, array_append(paths[one.reply_to], one.message)))"
    )
    return (
        replies.groupBy("thread")
        .agg(F.expr("sort_array(collect_list(struct(message, reply_to))) AS replies"))
        .selectExpr("thread", f"posexplode(sort_array({paths})) AS (place, path)")
        .filter("place > 0")
        .selectExpr(
            "thread",
            "try_element_at(path, -1) AS message",
            "bigint(place) AS position",
            "size(path) - 1L AS depth",
        )
    )


def _build_euler_tour(replies: DataFrame, max_tree_size: int) -> DataFrame:
    """Build an Euler tour in which step 2m enters message m and step 2m + 1 exits it.

    ``before`` points to the preceding step and is negative for the first. A step that enters a
    child or exits its parent follows the exit of the previous child or, if there is none, the
    entry into the parent.
    """
    events = replies.selectExpr(
        "thread",
        "size",
        "stack(3, reply_to, 2 * message, 2 * message, NULL,"
        " reply_to, 2 * message + 1, NULL, 2 * message + 1,"
        " message, 2 * size + 2, 2 * message + 1, NULL) AS (parent, turn, step, exit)",
    ).withColumn("family", F.struct("thread", "parent"))
    maxima = {"last_exit": F.col("exit")}
    return (
        add_running_aggregates(
            events, "family", ["turn"], maxima=maxima, largest=2 * max_tree_size
        )
        .filter("step IS NOT NULL")
        .selectExpr(
            "thread",
            "size",
            "step",
            "if(parent = 0, -step, coalesce(last_exit, 2 * parent)) AS before",
            "1 - step % 2 AS entered",
            "step % 2 AS exited",
        )
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, doubling the range that each step's counts cover."""
    predecessors = steps.selectExpr(
        "thread", "step AS before", "struct(before, entered, exited) AS far"
    )
    return steps.join(predecessors, ["thread", "before"], "left").selectExpr(
        "thread",
        "size",
        "step",
        "if(far.before > 0, far.before, -step) AS before",
        "entered + nvl(far.entered, 0) AS entered",
        "exited + nvl(far.exited, 0) AS exited",
    )
