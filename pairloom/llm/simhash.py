"""Near-duplicate document detection with SimHash and an anchor-point Hamming distance join.

The anchors are the codewords of a covering code: the Hamming code of length 63, with a free 64th
bit. Every fingerprint has exactly one *home* anchor, at most one bit away. Each fingerprint is
replicated to every anchor within the covering radius plus the distance threshold. This includes
the home anchors of all its matches, so an equi-join on the anchor finds every matching pair.

Fingerprints are deduplicated first. Each anchor is then home to at most 64 fingerprints and only
receives replicas from a fixed Hamming ball, which bounds the work per join key for any input.
"""

import itertools
import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.llm.batches import parent_indices, run_starts
from pairloom.llm.columns import (
    ascii_lower,
    select_id_and_text,
    index_range,
    with_row_keys,
    split_words,
)
from pairloom.operators.connectivity import component_totals
from pairloom.plans.limits import clamp_task_count
from pairloom.plans.ordering import top_n_per_group
from pairloom.plans.scratch import materialize, materialize_with_metrics
from pairloom.plans.skew import ROWS_PER_TASK, salted_lookup

BITS = 64
CHECK_BITS = 6
COVERING_RADIUS = 1
# Limits the size of the broadcast table: 43,745 offsets at distance 2, and 679,121 at distance 3.
MAX_HAMMING_DISTANCE = 3
# Hashes per chunk when counting bits; small enough that 16-bit counters cannot overflow.
VOTES_PER_STEP = 1 << 15


def compute_fingerprints(texts: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a signed 64-bit SimHash ``fingerprint`` for each ``id`` and ``text``.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words is joined with spaces and
    hashed with XXH64 (seed 42), counting every occurrence; a shorter text forms one shingle. A bit
    is set if more than half of the hashes have it set, so a tie gives 0. A text with no words has
    fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def hash_shingle(start: Column) -> Column:
        shingle = [F.get("words", start + offset) for offset in range(shingle_words)]
        return F.xxhash64(F.concat_ws(" ", *shingle))

    num_shingles = F.least(
        F.size("words"), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    return (
        texts.select(
            "id", evaluate_once(split_words(ascii_lower(F.col("text")))).alias("words")
        )
        .select(
            "id",
            evaluate_once(F.transform(index_range(num_shingles), hash_shingle)).alias(
                "hashes"
            ),
        )
        .select(
            "id", F.arrow_udf(_majority_bits, "long")("hashes").alias("fingerprint")
        )
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``id_a < id_b`` within Hamming distance ``max_distance``.

    The input must be deduplicated, and should be materialized because it is read three times.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}, got {max_distance}"
        )
    offsets, replication_factor = _anchor_offsets(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance
    )
    anchored = fingerprints.select(
        "fingerprint", _syndrome(F.col("fingerprint")).alias("syndrome")
    )
    anchored = anchored.withColumn(
        "home", F.expr("fingerprint ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    )
    build_side = anchored.selectExpr("home AS anchor", "fingerprint AS resident")
    probe_side = (
        anchored.join(F.broadcast(offsets), "syndrome")
        .selectExpr("home", "fingerprint AS visitor", "explode(offsets) AS offset")
        .selectExpr("home", "visitor", "visitor ^ offset AS anchor")
        # A pair would match at both home anchors; keep only the larger one.
        .filter("anchor >= home")
        .drop("home")
    )
    num_partitions = clamp_task_count(
        anchored, fingerprints.count() * replication_factor / ROWS_PER_TASK
    )
    build_side = build_side.repartition(num_partitions, "anchor").hint("shuffle_hash")
    is_home_anchor = (
        f"bit_count(visitor ^ anchor) <= {COVERING_RADIUS} AND visitor ^ anchor != 1"
    )
    return (
        probe_side.repartition(num_partitions, "anchor")
        .join(build_side, "anchor")
        .filter(f"bit_count(visitor ^ resident) <= {max_distance}")
        .filter(f"visitor < resident OR NOT ({is_home_anchor})")
        .selectExpr(
            "least(visitor, resident) AS id_a", "greatest(visitor, resident) AS id_b"
        )
    )


def simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the minimum id in the connected component. Null texts and texts with no words have
    fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id are
    also matched, but ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(
        compute_fingerprints(
            select_id_and_text(docs, id_column, text_column), shingle_words
        )
    )
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        ),
        largest=F.max("copies"),
    )
    edges = materialize(find_similar_fingerprints(distinct, max_distance))
    nodes = distinct.withColumnRenamed("fingerprint", "id")
    components = component_totals(edges, nodes, component_id=F.min("first"))
    components = components.selectExpr("id AS fingerprint", "copies", "component_id")
    labeled = salted_lookup(
        fingerprints,
        components,
        ["fingerprint"],
        count="copies",
        largest=metrics.largest,
    )
    return labeled.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each ``simhash_groups`` component.

    If several rows have the same id and text, only one is kept.
    """
    keyed = with_row_keys(docs, id_column, text_column)
    groups = simhash_groups(keyed, "key", "text", shingle_words, max_distance)
    deduplicated = top_n_per_group(
        keyed.drop("text"), ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(
        groups.filter("key = component_id"), "key", "left_semi"
    ).select("row.*")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().to_numpy()
    values = hashes.flatten().to_numpy()
    rows = parent_indices(counts)
    bit_counts = np.zeros((len(counts), BITS), np.int64)
    for start in range(0, len(values), VOTES_PER_STEP):
        chunk = slice(start, start + VOTES_PER_STEP)
        bits = np.unpackbits(values[chunk].view(np.uint8)).astype(np.uint16)
        row_starts = run_starts(rows[chunk])
        sums = np.add.reduceat(bits.view(np.uint64).reshape(-1, BITS // 4), row_starts)
        bit_counts[rows[chunk][row_starts]] += sums.view(np.uint16)
    return pa.array(np.packbits(2 * bit_counts > counts[:, None]).view(np.int64))


def _syndrome(value: Column) -> Column:
    """Compute the Hamming syndrome, the XOR of the set bit positions. It is 0 only for anchors."""
    parity_bits = []
    for check_bit in range(CHECK_BITS):
        mask = (
            sum(1 << position for position in range(BITS) if position >> check_bit & 1)
            - 2**BITS
        )
        parity_bits.append(
            F.shiftleft(F.bit_count(value.bitwiseAND(mask)) % 2, check_bit)
        )
    return reduce(operator.add, parity_bits)


def _anchor_offsets(spark: SparkSession, radius: int) -> tuple[DataFrame, float]:
    """Build a lookup table from ``syndrome`` to the XOR masks (``offsets``) that yield an anchor.

    Each mask flips at most ``radius`` bits. Also returns the mean number of masks per fingerprint.
    """
    offsets = [[] for _ in range(2**CHECK_BITS)]
    for num_flips in range(radius + 1):
        for positions in itertools.combinations(range(BITS), num_flips):
            offsets[reduce(operator.xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    signed = [np.array(masks, np.uint64).view(np.int64) for masks in offsets]
    table = pa.table(
        {"syndrome": pa.array(range(len(signed)), pa.int32()), "offsets": signed}
    )
    return spark.createDataFrame(table), sum(map(len, offsets)) / len(offsets)
