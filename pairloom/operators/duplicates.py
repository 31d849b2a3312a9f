"""Matching each distinct value once, however many rows hold it.

Rows with equal features form a group, led by its smallest id. Joins run on the leaders. Their links
are widened to rows only when a caller asks for the list of pairs, so counts, rankings and
components stay linear even if a third of the table is one group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.plans.limits import TASK_ROWS
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import join_one_to_many, salted_lookup, with_both_sides

LINK_COLUMNS = ("id_a", "id_b", "members_a", "members_b", "score")
# Groups that fill at most this share of a task are so few that their features may move twice.
SMALL_FRACTION = 0.25


@dataclass(frozen=True)
class Duplicates:
    """The groups of interchangeable rows in a table.

    ``leaders`` has one row per group: the smallest ``id``, its features, the number of ``members``,
    and the ``inner_score`` with which they match each other. ``repeated`` has ``id``, ``leader``
    and ``members`` of each row that is not alone in its group. There are ``count`` groups, and the
    biggest has ``largest`` members.
    """

    leaders: DataFrame
    repeated: DataFrame
    count: int
    largest: int

    def materialized(self) -> "Duplicates":
        """The same groups with ``repeated`` computed once, for work that runs several jobs."""
        return (
            replace(self, repeated=materialize(self.repeated))
            if self.largest > 1
            else self
        )

    def described_by(self, table: DataFrame) -> "Duplicates":
        """The same groups, with other columns for some or all of their leaders."""
        return replace(self, leaders=table)

    def membership(self) -> DataFrame:
        """``id``, ``leader`` and ``members`` of every row."""
        alone = self.leaders.filter("members = 1").selectExpr(
            "id", "id AS leader", "members"
        )
        return alone.union(self.repeated) if self.largest > 1 else alone

    def widen(self, frame: DataFrame, leader: str, members: str) -> DataFrame:
        """Repeat each row for every member of its group, whose id replaces that in ``leader``.

        ``members`` names the column of ``frame`` that holds the size of the group.
        """
        if self.largest <= 1:
            return frame
        others = self.repeated.toDF("member", leader, members)
        joined = join_one_to_many(
            frame,
            others,
            leader,
            count=members,
            largest=self.largest,
            salt_by="member",
            how="left",
        )
        return joined.withColumn(leader, F.coalesce("member", leader)).select(
            *frame.columns
        )

    def widen_to_first(self, frame: DataFrame, leader: str, count: int) -> DataFrame:
        """Like ``widen``, for the ``count`` smallest ids of a group: all that a ranking can use."""
        if self.largest <= 1 or count == 1:
            return frame
        first = top_n_per_group(self.repeated, ["leader"], ["id"], count)
        joined = frame.join(
            first.select("id", "leader").toDF("member", leader), leader, "left"
        )
        return joined.withColumn(leader, F.coalesce("member", leader)).select(
            *frame.columns
        )


def group_duplicates(
    rows: DataFrame, features: Sequence[str], carry: Sequence[str] = ()
) -> Duplicates:
    """Group ``rows``, which have a unique ``id``, by their non-null ``features``.

    The ``carry`` columns follow from the features, and are kept on the leaders.
    """
    grouped = rows.groupBy(*features).agg(
        F.min("id").alias("id"),
        F.count("*").alias("members"),
        F.lit(1.0).alias("inner_score"),
        *[F.min(name).alias(name) for name in carry],
    )
    leaders, size = materialize_with_metrics(
        grouped,
        largest=F.max("members"),
        repeated=F.expr("sum(if(members > 1, members, 0))"),
    )
    shared = leaders.filter("members > 1").withColumnRenamed("id", "leader")

    def members_by(*keys: Column | str) -> DataFrame:
        own = rows.select("id", *keys)
        led = shared.select("leader", "members", *keys)
        found = salted_lookup(
            own, led, own.columns[1:], count="members", largest=size.largest
        )
        return found.select("id", "leader", "members")

    if size.repeated and size.rows > SMALL_FRACTION * TASK_ROWS.of(rows):
        # A hash leads every member to its group. Any further row would be a collision.
        repeated, seen = materialize_with_metrics(
            members_by(F.xxhash64(*features).alias("features_hash"))
        )
        if seen.rows == size.repeated:
            return Duplicates(leaders, repeated, size.rows, size.largest)
    return Duplicates(leaders, members_by(*features), size.rows, size.largest)


def with_leaders(
    pairs: DataFrame, left: Duplicates, right: Duplicates | None = None
) -> DataFrame:
    """Fetch the leaders ``id_a`` and ``id_b`` of distinct pairs; one in very many is salted."""
    right = right or left
    return with_both_sides(
        pairs, left.leaders, right.leaders, max(left.count, right.count)
    )


@dataclass(frozen=True)
class MatchGraph:
    """The matches inside one table, kept as ``links`` between groups of equal rows.

    A link has the leaders ``id_a < id_b``, the group sizes ``members_a`` and ``members_b``, and a
    ``score``. The members of one group match each other too, which is not stored.
    """

    groups: Duplicates
    links: DataFrame
    is_materialized: bool = False

    def with_loops(self, **equal: Column) -> DataFrame:
        """The links, and one from each group of several rows to itself.

        ``equal`` gives the values that links have beside or in place of ``score`` for equal rows,
        as expressions over the leaders.
        """
        loops = self.groups.leaders.filter("members > 1").withColumns(
            {
                "id_a": F.col("id"),
                "id_b": F.col("id"),
                "members_a": F.col("members"),
                "members_b": F.col("members"),
                "score": F.col("inner_score"),
                **equal,
            }
        )
        return self.links.union(loops.select(*self.links.columns))

    def arcs(self) -> DataFrame:
        """The links in both directions, and the loops.

        Each of the ``members`` of group ``id`` has ``matches`` matches in group ``partner``.
        """
        loops = self.groups.leaders.filter("members > 1")
        both_ways = "stack(2, id_a, members_a, id_b, members_b, id_b, members_b, id_a, members_a)"
        between = self.links.selectExpr(
            f"{both_ways} AS (id, members, partner, matches)", "score"
        )
        return between.union(
            loops.selectExpr("id", "members", "id", "members - 1", "inner_score")
        )

    def widen(self, links: DataFrame) -> DataFrame:
        """Repeat rows about links or loops for each pair of rows, ``id_a < id_b``, behind them."""
        marked = links.withColumn("is_loop", F.expr("id_a = id_b"))
        rows = CrossMatches(self.groups, self.groups, marked).pairs()
        return (
            rows.filter("NOT is_loop OR id_a < id_b")
            .withColumns(
                {"id_a": F.least("id_a", "id_b"), "id_b": F.greatest("id_a", "id_b")}
            )
            .drop("is_loop")
        )

    def pairs(self, **equal: Column) -> DataFrame:
        """Every matching pair of rows, ``id_a < id_b``. For ``equal``, see ``with_loops``."""
        return self.widen(self.with_loops(**equal))

    def materialized(self) -> "MatchGraph":
        """The same graph computed once, for work that runs several jobs."""
        if self.is_materialized:
            return self
        return MatchGraph(
            self.groups.materialized(), materialize(self.links), is_materialized=True
        )


@dataclass(frozen=True)
class CrossMatches:
    """The matches between two tables: ``links`` from ``left`` (``_a``) to ``right`` (``_b``)."""

    left: Duplicates
    right: Duplicates
    links: DataFrame

    def pairs(self) -> DataFrame:
        """Every matching pair of a left row ``id_a`` and a right row ``id_b``."""
        rows = self.left.widen(self.links, "id_a", "members_a")
        return self.right.widen(rows, "id_b", "members_b").drop(
            "members_a", "members_b"
        )
