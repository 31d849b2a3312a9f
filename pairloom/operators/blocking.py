"""Learn blocking rules that cover true matches with few comparisons.

A rule assigns each item one blocking key, and only items with the same key are compared. Rules are
selected greedily, by newly covered matches per comparison (Bilenko et al., "Adaptive Blocking").
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pairloom.functions.scores import to_token_set
from pairloom.functions.text import words
from pairloom.operators.pairs import pairs_within
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import ensure_parallelism, with_both_sides

# Pairs are grouped by the set of rules that cover them, so this bounds the rows sent to the driver.
MAX_RULES = 16

STEPS_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "rule": pa.string(),
        "comparisons": pa.int64(),
        "total_comparisons": pa.int64(),
        "new_matches": pa.int64(),
        "recall": pa.float64(),
        "held_out_recall": pa.float64(),
    }
)


def standard_rules(
    tokens_column: str, title_column: str, category_column: str
) -> dict[str, Column]:
    """Return default blocking rules over tokens, title and category. Null keys never match."""
    first, second, last = (
        F.try_element_at(words(title_column), F.lit(pos)) for pos in (1, 2, -1)
    )

    def min_hash(seed: int) -> Column:
        hashes = F.transform(
            F.array_compact(tokens_column), lambda token: F.xxhash64(F.lit(seed), token)
        )
        return F.array_min(hashes)

    def concat_keys(left: Column, right: Column) -> Column:
        return F.concat(left.cast("string"), F.lit(" "), right.cast("string"))

    return {
        "same token set": F.nullif(to_token_set(tokens_column), F.array()),
        "same title words": F.nullif(to_token_set(words(title_column)), F.array()),
        "first title word": first,
        "last title word": last,
        "first two title words": concat_keys(first, second),
        "category and first title word": concat_keys(F.col(category_column), first),
        "category and min-hash": concat_keys(F.col(category_column), min_hash(0)),
        "min-hash": min_hash(1),
        **{
            f"min-hash pair {n}": concat_keys(min_hash(2 * n), min_hash(2 * n + 1))
            for n in range(1, 7)
        },
    }


def learn_rules(
    items: DataFrame,
    rules: Mapping[str, Column],
    labelled_pairs: DataFrame,
    held_out: Column,
    max_steps: int = 5,
    comparisons_per_item: float = 50,
) -> DataFrame:
    """Select up to ``max_steps`` of the ``rules``, which are blocking key expressions on ``items``.

    Returns one row per selected rule, with the ``comparisons`` it requires on all items and the
    cumulative fraction of true matches covered: ``recall`` on the training pairs and
    ``held_out_recall`` on the pairs flagged by ``held_out``. ``comparisons_per_item`` is the
    budget across all rules.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules, got {len(rules)}")
    keyed_items, item_metrics = materialize_with_metrics(
        _build_blocking_keys(items, rules)
    )
    costs = (
        keyed_items.select(F.posexplode("keys").alias("rule", "key"))
        .filter("key IS NOT NULL")
        .groupBy("rule", "key")
        .count()
        .groupBy("rule")
        .agg(F.expr("sum(count / 2 * (count - 1))"))
    )
    pair_support = labelled_pairs.groupBy(
        "id_a", "id_b", held_out.alias("held_out")
    ).agg(F.expr("avg(int(is_match)) AS support"))
    covering_rules = F.expr(
        f"filter(sequence(0, {len(rules) - 1}), rule -> keys_a[rule] = keys_b[rule])"
    )
    coverage = (
        with_both_sides(pair_support.filter("support > 0.5"), keyed_items)
        .groupBy("held_out", covering_rules.alias("rules"))
        .agg(F.count("*").alias("pairs"))
    )
    steps = _greedy_set_cover(
        list(rules),
        dict(costs.collect()),
        coverage.collect(),
        item_metrics.rows,
        comparisons_per_item,
    )
    rows = [{"step": step, **row} for step, row in zip(range(1, max_steps + 1), steps)]
    return items.sparkSession.createDataFrame(pa.Table.from_pylist(rows, STEPS_SCHEMA))


def rule_candidates(items: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return pairs ``id_a < id_b`` that share a blocking key, with the first matching ``rule``."""
    keyed_items = materialize(_build_blocking_keys(items, rules))
    exploded = keyed_items.select("*", F.posexplode("keys").alias("rule", "key"))
    # Keep each pair only for the first key it shares, which avoids a distinct().
    is_first_match = (
        "array_position(zip_with(keys_a, keys_b, (a, b) -> a = b), true) = rule_a + 1"
    )
    pairs = pairs_within(exploded, "id", "key").filter(
        f"rule_a = rule_b AND {is_first_match}"
    )
    rule_names = F.lit(list(rules)).cast("array<string>")
    return pairs.select("id_a", "id_b", F.get(rule_names, "rule_a").alias("rule"))


def _build_blocking_keys(items: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    # Project each key into its own column so that it is evaluated only once.
    key_columns = {f"key{index}": key for index, key in enumerate(rules.values())}
    hashed_keys = [
        F.when(F.isnotnull(name), F.xxhash64(F.lit(name), name)) for name in key_columns
    ]
    keyed_items = ensure_parallelism(items, "id").withColumns(key_columns)
    return keyed_items.select(
        "id", F.array(*hashed_keys).cast("array<bigint>").alias("keys")
    )


def _greedy_set_cover(
    rule_names: list[str],
    costs: dict[int, float],
    coverage: list[Row],
    num_items: int,
    budget_per_item: float,
) -> Iterator[dict]:
    """Yield the rules selected by greedy weighted set cover over the aggregated pair counts."""

    def count_pairs(rows: list[Row], held_out: bool) -> int:
        return sum(row.pairs for row in rows if row.held_out == held_out)

    def compute_recall(held_out: bool) -> float | None:
        total = count_pairs(coverage, held_out)
        return 1 - count_pairs(uncovered, held_out) / total if total else None

    def compute_gain(rule: int) -> int:
        covered = count_pairs([row for row in uncovered if rule in row.rules], False)
        # After the first rule, the fraction of the remaining budget that a rule uses must not
        # exceed the fraction of the remaining matches that it covers.
        within_budget = (
            costs[rule] * count_pairs(uncovered, False)
            <= (budget_per_item * num_items - total_cost) * covered
        )
        return covered if within_budget or not total_cost else 0

    uncovered, total_cost = coverage, 0
    while True:
        gains = {rule: compute_gain(rule) for rule in sorted(costs)}
        if not any(gains.values()):
            return
        # Grouping by a rule costs about as much as a few comparisons per item.
        best_rule = max(
            gains, key=lambda rule: gains[rule] / (costs[rule] + 5 * num_items)
        )
        uncovered = [row for row in uncovered if best_rule not in row.rules]
        total_cost += int(costs[best_rule])
        yield {
            "rule": rule_names[best_rule],
            "comparisons": int(costs[best_rule]),
            "total_comparisons": total_cost,
            "new_matches": gains[best_rule],
            "recall": compute_recall(False),
            "held_out_recall": compute_recall(True),
        }
