"""Group sets that differ only in tokens unique to each set, such as a serial number.

These *variants* have the same size and the same template: the tokens that also occur in other sets.
They therefore score identically against any other set and can be grouped like exact duplicates,
except that they match each other with an ``inner_score`` below 1.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.operators.duplicates import Duplicates, group_duplicates
from pairloom.operators.prefixes import TokenOrder
from pairloom.plans.limits import TILE_ROWS
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import KeyCounts, materialize_for_join


@dataclass(frozen=True)
class PreparedGroups:
    """The ``groups`` to join and their leaders' materialized ``postings``, including ``members``.

    ``even_rows`` is the number of postings, or None if they are skewed by token and need tiling.
    """

    groups: Duplicates
    postings: DataFrame
    even_rows: int | None


def prepare_groups(
    groups: Duplicates, order: TokenOrder, threshold: float
) -> PreparedGroups:
    """Index the groups for a similarity join at ``threshold``.

    Variant detection runs only on sets that share a skewed prefix token.
    """
    postings, even_rows = materialize_for_join(
        order.postings(groups.leaders, threshold, "members")
    )
    if even_rows is not None:
        return PreparedGroups(groups, postings, even_rows)
    frequent = postings.filter(F.col("holders") > TILE_ROWS.of(postings)).select(
        "id", "token_hash"
    )
    hot_keys = KeyCounts.crowded(frequent, "token_hash")
    if not hot_keys.largest:
        return PreparedGroups(groups, postings, postings.count())
    merged = _merge_variants(groups, order, hot_keys.attach(frequent), threshold)
    leaders = merged.leaders.select("id", "members")
    return PreparedGroups(
        merged, materialize(postings.drop("members").join(leaders, "id")), None
    )


def _merge_variants(
    groups: Duplicates, order: TokenOrder, candidates: DataFrame, threshold: float
) -> Duplicates:
    """Merge single-member groups in ``candidates`` that are variants and meet ``threshold``."""
    singletons = groups.leaders.filter("members = 1").join(
        candidates, "id", "left_semi"
    )
    templates = order.shared_tokens(singletons).selectExpr(
        "*", "size(template) / (2 * size - size(template)) AS score"
    )
    matching = materialize(templates.filter(F.col("score") >= threshold))
    variants = group_duplicates(
        matching, ["template", "size"], carry=["score"]
    ).materialized()
    if variants.largest <= 1:
        return groups
    updates = variants.leaders.filter("members > 1").selectExpr(
        "id", "members AS variants", "score"
    )
    leaders, metrics = materialize_with_metrics(
        groups.leaders.join(variants.repeated.filter("id != leader"), "id", "left_anti")
        .join(updates, "id", "left")
        .withColumn("members", F.coalesce("variants", "members"))
        .withColumn("inner_score", F.coalesce("score", "inner_score"))
        .select(*groups.leaders.columns)
    )
    repeated = groups.repeated.union(variants.repeated)
    return Duplicates(
        leaders, repeated, metrics.rows, max(groups.largest, variants.largest)
    )
