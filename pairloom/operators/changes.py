"""Process an item change feed and compute how a batch of changes affects the matches.

A change record has ``change_id``, ``item_id``, ``change_kind`` (``upsert`` or ``delete``), the
item's complete new ``tokens`` and ``changed_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.scores import to_token_set
from pairloom.operators.set_joins import jaccard_between
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per item ``id``, by ``changed_at`` and then ``change_id``.

    ``tokens`` is the new token set, and ``live`` is false for a delete.
    """
    valid_changes = changes.filter(
        "change_kind IN ('upsert', 'delete') AND item_id IS NOT NULL AND changed_at IS NOT NULL"
    )
    is_upsert = F.col("change_kind") == "upsert"
    return top_n_per_group(
        valid_changes, ["item_id"], [F.desc("changed_at"), F.desc("change_id")], 1
    ).select(
        F.col("item_id").alias("id"),
        F.when(is_upsert, to_token_set("tokens")).alias("tokens"),
        is_upsert.alias("live"),
        "changed_at",
        "change_id",
    )


def match_diff(sets: DataFrame, changes: DataFrame, threshold: float) -> DataFrame:
    """Return the Jaccard matches in ``sets`` that ``changes`` add, remove or rescore.

    Only pairs involving the old or new version of a changed set are recomputed.
    """
    latest_changes = get_latest_changes(changes).selectExpr(
        "id", "tokens AS new_tokens", "true AS changed"
    )
    # era is a bitmask: a version of a set exists before the changes (1), after them (2) or both (3).
    versions = materialize(
        sets.join(latest_changes, "id", "full")
        .withColumn(
            "differs", F.expr("changed IS NOT NULL AND NOT tokens <=> new_tokens")
        )
        .withColumn("new_tokens", F.expr("if(differs, new_tokens, NULL)"))
        .selectExpr(
            "id", "stack(2, if(differs, 1, 3), tokens, 2, new_tokens) AS (era, tokens)"
        )
        .filter(F.array_size("tokens") > 0)
        .selectExpr("struct(id AS item, era) AS id", "tokens")
    )
    matches = jaccard_between(
        versions.filter("id.era != 3"), versions, threshold
    ).pairs()
    return (
        matches.filter("id_a.item != id_b.item AND (id_a.era & id_b.era) != 0")
        .selectExpr(
            "least(id_a.item, id_b.item) AS low",
            "greatest(id_a.item, id_b.item) AS high",
            "id_a.era",
            "score",
        )
        .groupBy("low", "high")
        .agg(
            F.expr("max(score) FILTER (WHERE era = 1) AS old_score"),
            F.expr("max(score) FILTER (WHERE era = 2) AS new_score"),
        )
        .filter("NOT old_score <=> new_score")
        .selectExpr(
            "low AS id_a",
            "high AS id_b",
            "nvl2(old_score, nvl2(new_score, 'rescored', 'removed'), 'added') AS status",
            "old_score",
            "new_score",
        )
    )
