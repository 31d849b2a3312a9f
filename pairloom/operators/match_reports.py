"""Match counts and rankings, computed from group-level links without enumerating all row pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.scores import round_score
from pairloom.operators.duplicates import CrossMatches, Duplicates, MatchGraph
from pairloom.plans.ordering import top_n_per_group, add_running_aggregates
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import auto_salted_lookup, join_one_to_many, tile_skewed_join


def match_counts(graph: MatchGraph, ids: DataFrame) -> DataFrame:
    """Return ``match_count`` and ``best_score`` (null if unmatched) for each ``id`` in ``ids``."""
    per_group = (
        graph.arcs()
        .groupBy("id", "members")
        .agg(F.sum("matches").alias("match_count"), F.max("score").alias("best_score"))
    )
    per_row = graph.groups.widen(per_group, "id", "members").drop("members")
    return ids.select("id").join(per_row, "id", "left").fillna(0, ["match_count"])


def threshold_sweep(graph: MatchGraph, threshold_pcts: Sequence[int]) -> DataFrame:
    """Count ``pairs`` and ``matched_items`` for thresholds at or above the graph's own."""
    thresholds = F.explode(F.lit(list(threshold_pcts))).alias("threshold_pct")
    per_group = (
        graph.arcs()
        .select("*", thresholds)
        .filter("score >= threshold_pct / 100")
        .groupBy("threshold_pct", "id", "members")
        .agg(F.sum("matches").alias("matches"))
        .drop("id")
    )
    zero_counts = graph.links.sparkSession.range(1, numPartitions=1).select(
        thresholds, F.lit(0), F.lit(0)
    )
    return (
        per_group.union(zero_counts)
        .groupBy("threshold_pct")
        .agg(
            F.expr("sum(members * matches) div 2 AS pairs"),
            F.sum("members").alias("matched_items"),
        )
    )


def top_neighbours(graph: MatchGraph, k: int) -> DataFrame:
    """Return each row's top ``k`` matches (``partner``), ranked in ``place``; lowest id breaks ties."""
    arcs = graph.arcs().filter("id != partner").select("id", "partner", "score")
    nearest = top_n_per_group(arcs, ["id"], [round_score("score").desc(), "partner"], k)
    return expand_neighbours_to_rows(graph.groups, nearest, k)


def expand_neighbours_to_rows(
    groups: Duplicates, nearest: DataFrame, k: int
) -> DataFrame:
    """Expand each leader's ``k`` nearest other leaders into each row's nearest neighbours."""
    order_by = [round_score("score").desc(), "partner"]
    loops = groups.leaders.filter("members > 1").select("id", "id", "inner_score")
    # Take one extra neighbour, since a row's candidates can include the row itself.
    neighbours = groups.widen_to_first(
        nearest.select("id", "partner", "score").union(loops), "partner", k + 1
    )
    candidates = top_n_per_group(neighbours, ["id"], order_by, k + 1)
    with_sizes = candidates.join(groups.leaders.select("id", "members"), "id")
    per_row = groups.widen(with_sizes, "id", "members").filter("id != partner")
    return top_n_per_group(per_row, ["id"], order_by, k).select(
        "id", "place", "partner", "score"
    )


def mutual_best(graph: MatchGraph) -> DataFrame:
    """Return the pairs ``id_a < id_b`` in which each row is the other's best match."""
    pair_key = [
        F.least("id", "partner").alias("id_a"),
        F.greatest("id", "partner").alias("id_b"),
    ]
    return (
        top_neighbours(graph, 1)
        .groupBy(*pair_key)
        .agg(F.max("score").alias("score"), F.count("*").alias("choosers"))
        .filter("choosers = 2")
        .drop("choosers")
    )


def best_match(matches: CrossMatches, ids: DataFrame) -> DataFrame:
    """Return the best right ``partner`` and ``score``, if any, for each left ``id`` in ``ids``."""
    best_links = top_n_per_group(matches.links, ["id_a"], [F.desc("score"), "id_b"], 1)
    per_row = matches.left.widen(best_links, "id_a", "members_a").select(
        "id_a", "id_b", "score"
    )
    return ids.select("id").join(per_row.toDF("id", "partner", "score"), "id", "left")


def source_overlap(graph: MatchGraph, sources: DataFrame) -> DataFrame:
    """Return the number and ``share`` of ``source_a`` rows that match a row in ``source_b``.

    ``sources`` has ``id`` and ``source``; rows with a null source are ignored.
    """
    sources = sources.filter("source IS NOT NULL")
    group_source_counts = materialize(
        sources.join(graph.groups.membership(), "id")
        .groupBy("leader", "source")
        .count()
    )
    linked_groups = (
        graph.arcs().filter("id != partner").selectExpr("id", "partner AS leader")
    )
    # Count rows per source in each group and its linked groups. A row must not match only itself.
    reachable_counts = materialize(
        auto_salted_lookup(
            linked_groups,
            group_source_counts,
            "leader",
            salt_by="id",
            bound=graph.groups.count,
        )
        .select("id", "source", "count")
        .union(group_source_counts)
        .groupBy(F.col("id").alias("leader"), F.col("source").alias("id_b"))
        .agg(F.sum("count").alias("reachable"))
    )
    matched_counts = (
        tile_skewed_join(
            group_source_counts.withColumnRenamed("source", "id_a"),
            reachable_counts,
            ["leader"],
        )
        .join(F.expr("id_a != id_b OR reachable > 1"))
        .groupBy(F.col("id_a").alias("source_a"), F.col("id_b").alias("source_b"))
        .agg(F.sum("count").alias("matched_items"))
    )
    source_sizes = sources.groupBy(F.col("source").alias("source_a")).count()
    return matched_counts.join(source_sizes, "source_a").selectExpr(
        "source_a", "source_b", "matched_items", "matched_items / count AS share"
    )


def previous_match(graph: MatchGraph, timestamps: DataFrame) -> DataFrame:
    """Find each row's latest match with a strictly earlier time; lowest id breaks ties.

    ``timestamps`` has ``id`` and ``time``. Returns ``previous_id``, ``score`` and ``gap_seconds``.

    Each duplicate group has a timeline. For each link, the smaller group's rows are replicated to
    the larger group's timeline. There, the group's own rows (``is_host``) can match any row, while
    replicated rows can match only host rows.
    """
    groups = graph.groups
    leader_scores = groups.leaders.selectExpr(
        "id", "id AS leader", "members", "inner_score"
    )
    timestamped_rows, metrics = materialize_with_metrics(
        timestamps.filter("time IS NOT NULL")
        .join(groups.widen(leader_scores, "id", "members"), "id")
        .withColumn("time", F.unix_micros("time"))
    )
    directed_links = graph.links.selectExpr(
        "if(members_a <= members_b, id_a, id_b) AS leader",
        "if(members_a <= members_b, id_b, id_a) AS timeline",
        "least(members_a, members_b) AS members",
        "score",
    )
    replicated_rows = join_one_to_many(
        directed_links,
        timestamped_rows,
        "leader",
        count="members",
        largest=groups.largest,
        salt_by="id",
    ).selectExpr("timeline", "id", "time", "score", "false AS is_host")
    host_rows = timestamped_rows.selectExpr(
        "leader", "id", "time", "inner_score", "true"
    )
    # Lookups (listed = 0) sort before inserts (1), so rows with equal timestamps do not match.
    events = replicated_rows.union(host_rows).selectExpr(
        "*", "explode(array(0, 1)) AS listed"
    )
    candidate = F.expr("if(listed = 1, struct(time, ~id AS inverse_id, score), NULL)")
    with_running_max = add_running_aggregates(
        events,
        "timeline",
        ["time", "listed", "id"],
        maxima={"anyone": candidate, "host": F.when(F.col("is_host"), candidate)},
        largest=2 * metrics.rows,
    )
    latest_match = F.when(F.col("is_host"), F.col("anyone")).otherwise(
        F.col("host").withField("score", F.col("score"))
    )
    return (
        with_running_max.filter("listed = 0")
        .groupBy("id", "time")
        .agg(F.max(latest_match).alias("last"))
        .filter("last IS NOT NULL")
        .selectExpr(
            "id",
            "~last.inverse_id AS previous_id",
            "last.score",
            "double(CAST(time AS DECIMAL(20)) - last.time) / 1000000 AS gap_seconds",
        )
    )
