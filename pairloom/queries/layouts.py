"""Queries for the pairing layouts: intermediate steps, pair generation, jobs and cost reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.scores import edit_similarity
from pairloom.functions.text import byte_length
from pairloom.jobs.pairing import PairingRun, run_pairing, time_layouts
from pairloom.operators import layout_reports, pairs, records
from pairloom.plans.layouts import DEFAULT_PRIME, SCHEMES, TAGGED_OVERHEAD, layout_for
from pairloom.plans.primes import NoFittingPrime
from pairloom.queries.inputs import load_numbered_records, payloads
from pairloom.sources import synthetic
from pairloom.sources.tables import read_table

log = logging.getLogger(__name__)

COSTS = (
    "records",
    "map_rows",
    "reducers",
    "replication_rate",
    "cost_bytes",
    "cost_mib",
)
PAIR = ("id_a", "id_b", "payload_a", "payload_b")
MEMBER = ("k1", "k2", "slot", "record_id", "payload", "bucket_size")


def _copies(spark: SparkSession, folder: str, table: str, scheme: str) -> DataFrame:
    indexed = load_numbered_records(spark, folder, table)
    layout = layout_for(scheme, indexed.count, prime=DEFAULT_PRIME)
    return records.replicate(indexed, layout).select("k1", "k2", "record_id", "payload")


def _build_bucket_members(spark: SparkSession, folder: str, scheme: str) -> DataFrame:
    indexed = load_numbered_records(spark, folder, "payload_records")
    layout = layout_for(scheme, indexed.count, prime=DEFAULT_PRIME)
    return records.assign_bucket_slots(indexed, layout).select(*MEMBER)


def _build_pilot_pairs(
    spark: SparkSession, folder: str, scheme: str, *cluster_by: str
) -> DataFrame:
    records_df = payloads(spark, folder, "pilot_records")
    return pairs.all_pairs(
        records_df, "record_id", scheme, prime=DEFAULT_PRIME, cluster_by=cluster_by
    )


def _load_record_sizes(spark: SparkSession, folder: str, table: str) -> records.Records:
    sized_records = layout_reports.weigh_records(
        payloads(spark, folder, table), "record_id", "payload"
    )
    return layout_reports.sizes_only(sized_records)


def _run_pairing_job(
    spark: SparkSession, folder: str, table: str, scheme: str
) -> PairingRun:
    run = run_pairing(payloads(spark, folder, table), scheme)
    log.info("%s", run.describe())
    return run


def _numbered_sql(table: str) -> str:
    return f"""(
        SELECT record_id, payload, coalesce(strlen(payload), 0) AS bytes,
               row_number() OVER (ORDER BY record_id) AS pos, count(*) OVER () AS n
        FROM {table})"""


def _replicas_sql(
    scheme: str, table: str = "payload_records", size: int | str | None = None
) -> str:
    """Build a subquery for a layout's replicas; ``size`` is the group count or the prime."""
    rows = _numbered_sql(table)
    s = size or (30 if scheme == "grouped" else 5)
    x = f"((pos - 1) // {s} % {s})"
    y = f"((pos - 1) % {s})"
    return {
        "naive": f"""(
            SELECT least(pos, j) AS k1, greatest(pos, j) AS k2, r.*
            FROM {rows} r, unnest(range(1, n + 1)) t(j) WHERE j != pos)""",
        "grouped": f"""(
            SELECT least(grp, j) AS k1, greatest(grp, j) AS k2, r.* EXCLUDE (grp)
            FROM (SELECT *, (pos - 1) // ceil(n / {s})::BIGINT + 1 AS grp FROM {rows}) r,
                 range(1, {s} + 1) t(j)
            WHERE j != grp)""",
        "grid": f"""(
            SELECT pos // {s} AS k1, unnest(range({s})) AS k2, * FROM {rows}
            UNION ALL SELECT pos % {s}, pos % {s}, * FROM {rows})""",
        "affine": f"""(
            SELECT t AS k1, ({y} + t * {x}) % {s} AS k2, * EXCLUDE (t)
            FROM (SELECT unnest(range({s})) AS t, * FROM {rows})
            UNION ALL SELECT {s}, {x}, * FROM {rows})""",
    }[scheme]


def _costs_sql(replicas_sql: str, table: str, overhead_bytes: int) -> str:
    return f"""
        SELECT (SELECT count(*) FROM {table}) AS records, count(*) AS map_rows,
               count(DISTINCT (k1, k2)) AS reducers,
               count(*) / nullif((SELECT count(*) FROM {table}), 0) AS replication_rate,
               coalesce(sum(bytes + {overhead_bytes}), 0)::BIGINT AS cost_bytes,
               cost_bytes / 1048576 AS cost_mib
        FROM {replicas_sql}"""


def _bucket_members_sql(scheme: str) -> str:
    return f"""
        SELECT k1, k2, row_number() OVER (PARTITION BY k1, k2 ORDER BY record_id) AS slot,
               record_id, payload, count(*) OVER (PARTITION BY k1, k2) AS bucket_size
        FROM {_replicas_sql(scheme)}"""


_FITTING_PRIME = """(
    SELECT max(p) FROM (SELECT count(*) AS n FROM payload_records),
                       unnest(range(2, floor(sqrt(n))::BIGINT + 1)) t(p)
    WHERE n % (p * p) = 0 AND len([d FOR d IN range(2, p) IF p % d = 0]) = 0)"""
_PILOT_PAIRS = f"""
    {_numbered_sql("pilot_records")} a JOIN {_numbered_sql("pilot_records")} b ON a.pos < b.pos"""


def synthetic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one record with a random 100-character payload per row of ``payload_records``."""
    return synthetic.synthetic_records(
        spark, read_table(spark, folder, "payload_records").count()
    )


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each record a 1-based row number, ordered by ascending id."""
    return load_numbered_records(spark, folder, "payload_records").rows.select(
        "record_id", "pos", "payload"
    )


INDEX_RECORDS_SQL = (
    f"SELECT record_id, pos, payload FROM {_numbered_sql('payload_records')}"
)


def canonical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviewed pairs with the smaller id first, dropping self-pairs."""
    canonical_df = records.canonicalize_pairs(
        read_table(spark, folder, "pair_reviews"), "item_a", "item_b"
    )
    return canonical_df.select("review_id", "k1", "k2", "is_match")


CANONICAL_PAIRS_SQL = """
    SELECT review_id, least(item_a, item_b) AS k1, greatest(item_a, item_b) AS k2, is_match
    FROM pair_reviews WHERE item_a != item_b"""


def assign_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each record to one of 30 groups by contiguous id range."""
    grouped_df = records.assign_groups(
        load_numbered_records(spark, folder, "payload_records")
    )
    return grouped_df.select("record_id", "pos", "grp")


ASSIGN_GROUPS_SQL = f"""
    SELECT record_id, pos, (pos - 1) // ceil(n / 30)::BIGINT + 1 AS grp
    FROM {_numbered_sql("payload_records")}"""


def assign_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each record a grid row and column; warn and return no rows if no prime fits."""
    schema = "record_id bigint, prime bigint, grid_row bigint, grid_col bigint"
    try:
        grid_df = records.assign_grid(
            load_numbered_records(spark, folder, "payload_records")
        )
    except NoFittingPrime as exc:
        log.warning("%s", exc)
        return spark.createDataFrame([], schema)
    return grid_df.select("record_id", "prime", "grid_row", "grid_col")


ASSIGN_GRID_SQL = f"""
    SELECT record_id, prime, pos // prime AS grid_row, pos % prime AS grid_col
    FROM (SELECT *, {_FITTING_PRIME} AS prime FROM {_numbered_sql("payload_records")})
    WHERE prime IS NOT NULL"""


def balanced_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each record to one of 30 groups of roughly equal size in bytes."""
    sizes_df = payloads(spark, folder, "payload_records").select(
        "record_id", (byte_length("payload") + TAGGED_OVERHEAD).alias("record_bytes")
    )
    return records.balance_groups(sizes_df, "record_id", "record_bytes")


def replicate_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each pilot record's payload to all of its pair keys, omitting the record id."""
    return _copies(spark, folder, "pilot_records", "naive").drop("record_id")


REPLICATE_NAIVE_SQL = (
    f"SELECT k1, k2, payload FROM {_replicas_sql('naive', 'pilot_records')}"
)


def replicate_naive_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each pilot record to all of its pair keys, keeping the record id."""
    return _copies(spark, folder, "pilot_records", "naive")


REPLICATE_NAIVE_TAGGED_SQL = f"""
    SELECT k1, k2, record_id, payload FROM {_replicas_sql("naive", "pilot_records")}"""


def replicate_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each record to the 29 keys that pair its group with another group."""
    return _copies(spark, folder, "payload_records", "grouped")


REPLICATE_GROUPED_SQL = (
    f"SELECT k1, k2, record_id, payload FROM {_replicas_sql('grouped')}"
)


def replicate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each record to the five keys of its grid row and its column's diagonal key."""
    return _copies(spark, folder, "payload_records", "grid")


REPLICATE_GRID_SQL = f"SELECT k1, k2, record_id, payload FROM {_replicas_sql('grid')}"


def replicate_affine(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate each record to six load-balanced keys so that any two records share a key."""
    return _copies(spark, folder, "payload_records", "affine")


REPLICATE_AFFINE_SQL = (
    f"SELECT k1, k2, record_id, payload FROM {_replicas_sql('affine')}"
)


def sample_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five replicas of the grouped layout, ordered by key and then id."""
    sort_cols = ["k1", "k2", "record_id"]
    sample_df = records.sample_rows(
        replicate_grouped(spark, folder).select(*sort_cols), 5, sort_cols
    )
    joined_df = sample_df.join(payloads(spark, folder, "payload_records"), "record_id")
    return joined_df.select(*sort_cols, "payload")


SAMPLE_COPIES_SQL = f"{REPLICATE_GROUPED_SQL} ORDER BY k1, k2, record_id LIMIT 5"


def gather_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair key's two payloads, sorted (nulls first) so order is independent of id."""
    sorted_payloads = F.sort_array(F.array("payload_a", "payload_b"))
    return _build_pilot_pairs(spark, folder, "naive", "payload").select(
        "k1",
        "k2",
        sorted_payloads[0].alias("payload_low"),
        sorted_payloads[1].alias("payload_high"),
    )


GATHER_NAIVE_SQL = f"""
    SELECT a.pos AS k1, b.pos AS k2,
           list_sort([a.payload, b.payload], 'ASC', 'NULLS FIRST')[1] AS payload_low,
           list_sort([a.payload, b.payload], 'ASC', 'NULLS FIRST')[2] AS payload_high
    FROM {_PILOT_PAIRS}"""


def gather_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records in each group pair's bucket as JSON arrays, in pages of 1,000."""
    indexed = load_numbered_records(spark, folder, "payload_records")
    pages_df = records.gather(
        indexed, layout_for("grouped", indexed.count), ["record_id", "payload"]
    )
    members_json = F.to_json("members", {"ignoreNullFields": "false"}).alias("members")
    return pages_df.select("k1", "k2", "page", "bucket_size", members_json)


def gather_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members of each grid bucket with their slots, keeping duplicates."""
    return _build_bucket_members(spark, folder, "grid")


GATHER_GRID_SQL = _bucket_members_sql("grid")


def gather_affine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members of each affine bucket with their slots."""
    return _build_bucket_members(spark, folder, "affine")


GATHER_AFFINE_SQL = _bucket_members_sql("affine")


def all_pairs_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of pilot records exactly once, with both payloads."""
    return _build_pilot_pairs(spark, folder, "naive").select(*PAIR)


ALL_PAIRS_NAIVE_SQL = f"""
    SELECT a.record_id AS id_a, b.record_id AS id_b, a.payload AS payload_a, b.payload AS payload_b
    FROM {_PILOT_PAIRS}"""


def all_pairs_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of pilot records exactly once, with the group-pair key that emits it."""
    return _build_pilot_pairs(spark, folder, "grouped").select(*PAIR, "k1", "k2")


def all_pairs_affine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of pilot records exactly once, with the affine key that emits it."""
    return _build_pilot_pairs(spark, folder, "affine").select(*PAIR, "k1", "k2")


def all_pairs_within_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of records that share a ``batch_id``."""
    records_df = read_table(spark, folder, "payload_records").select(
        "record_id", "payload", "batch_id"
    )
    return pairs.pairs_within(records_df, "record_id", "batch_id").select(
        "batch_id", *PAIR
    )


ALL_PAIRS_WITHIN_BATCH_SQL = """
    SELECT batch_id, a.record_id AS id_a, b.record_id AS id_b,
           a.payload AS payload_a, b.payload AS payload_b
    FROM payload_records a JOIN payload_records b USING (batch_id)
    WHERE a.record_id < b.record_id"""


def sample_random_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform sample of 10,000 record pairs with their payloads."""
    records_df = payloads(spark, folder, "payload_records")
    return pairs.sample_pairs(records_df, "record_id", 10_000).select(*PAIR)


def similarity_join_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Self-join pilot records where a custom payload score, 1 / (1 + edits), is at least 0.5."""
    records_df = payloads(spark, folder, "pilot_records")
    score_fn = partial(edit_similarity, least=0.5)
    return pairs.similarity_join(records_df, "record_id", "payload", score_fn, 0.5)


def naive_pairing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the naive layout on the pilot records and return its cost report."""
    return _run_pairing_job(spark, folder, "pilot_records", "naive").report.select(
        *COSTS
    )


NAIVE_PAIRING_JOB_SQL = _costs_sql(
    _replicas_sql("naive", "pilot_records"), "pilot_records", 8
)


def naive_tagged_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the naive layout, log a summary, and return both ids and payloads for each key."""
    run = _run_pairing_job(spark, folder, "pilot_records", "naive")
    buckets_df = pairs.pair_records(run.records, run.layout)
    return buckets_df.select("k1", "k2", "id_a", "payload_a", "id_b", "payload_b")


NAIVE_TAGGED_BUCKETS_JOB_SQL = f"""
    SELECT a.pos AS k1, b.pos AS k2, a.record_id AS id_a, a.payload AS payload_a,
           b.record_id AS id_b, b.payload AS payload_b
    FROM {_PILOT_PAIRS}"""


def grouped_pairing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 30-group layout and return its cost report."""
    return _run_pairing_job(spark, folder, "payload_records", "grouped").report.select(
        *COSTS
    )


GROUPED_PAIRING_JOB_SQL = _costs_sql(_replicas_sql("grouped"), "payload_records", 12)


def grouped_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 30-group layout, log a summary, and return the members of each bucket."""
    run = _run_pairing_job(spark, folder, "payload_records", "grouped")
    members_df = records.assign_bucket_slots(run.records, run.layout)
    return members_df.withColumnRenamed("id", "record_id").select(*MEMBER)


GROUPED_BUCKETS_JOB_SQL = _bucket_members_sql("grouped")


def grid_pairing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared and measured metrics of a grid run, or no rows if no prime fits."""
    schema = (
        "prime bigint, declared_size bigint, declared_reducers bigint, records bigint,"
        " map_rows bigint, reducers bigint, replication_rate double, cost_bytes bigint,"
        " cost_mib double"
    )
    try:
        report_df = _run_pairing_job(spark, folder, "payload_records", "grid").report
    except NoFittingPrime as exc:
        log.warning("%s", exc)
        return spark.createDataFrame([], schema)
    return report_df.select("prime", "declared_size", "declared_reducers", *COSTS)


GRID_PAIRING_JOB_SQL = f"""
    SELECT prime, records // prime AS declared_size, prime * prime AS declared_reducers, costs.*
    FROM (SELECT {_FITTING_PRIME} AS prime),
         ({_costs_sql(_replicas_sql("grid", size=_FITTING_PRIME), "payload_records", 12)}) costs
    WHERE prime IS NOT NULL"""


def affine_pairing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run and report on the affine layout, which covers all pairs at the grid's replication rate."""
    report_df = _run_pairing_job(spark, folder, "payload_records", "affine").report
    return report_df.select("prime", "max_size", *COSTS).fillna(0, ["max_size"])


AFFINE_PAIRING_JOB_SQL = f"""
    WITH chosen AS (SELECT coalesce({_FITTING_PRIME}, 5) AS prime),
         copies AS {_replicas_sql("affine", size="(SELECT prime FROM chosen)")},
         loads AS (SELECT count(*) AS size FROM copies GROUP BY k1, k2)
    SELECT prime, (SELECT coalesce(max(size), 0) FROM loads) AS max_size, costs.*
    FROM chosen, ({_costs_sql("copies", "payload_records", 12)}) costs"""


TIMED_SCHEMES = {"pilot_records": SCHEMES, "payload_records": SCHEMES[1:]}


def layout_timing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all payloads under each scheme, log the timings, and return reducer input metrics."""
    rows = []
    for table, schemes in TIMED_SCHEMES.items():
        for timing in time_layouts(payloads(spark, folder, table), schemes):
            log.info("%s, %s", table, timing.describe())
            rows.append((table, timing.scheme, *timing.arrived))
    schema = (
        "table_name string, scheme string, map_rows bigint, reducers bigint,"
        " received_bytes bigint, distinct_payloads bigint"
    )
    return spark.createDataFrame(rows, schema).filter("map_rows > 0")


def _timing_replicas_sql(scheme: str, table: str) -> str:
    prime_sql = _FITTING_PRIME.replace("payload_records", table)
    size_by_scheme = {"grid": prime_sql, "affine": f"coalesce({prime_sql}, 5)"}
    return _replicas_sql(scheme, table, size_by_scheme.get(scheme))


LAYOUT_TIMING_JOB_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{scheme}' AS scheme, sum(copies)::BIGINT AS map_rows,
           count(*) AS reducers, sum(bytes)::BIGINT AS received_bytes,
           sum(different)::BIGINT AS distinct_payloads
    FROM (SELECT count(*) AS copies, sum(bytes) AS bytes, count(DISTINCT payload) AS different
          FROM {_timing_replicas_sql(scheme, table)} WHERE k1 IS NOT NULL GROUP BY k1, k2)
    HAVING count(*) > 0"""
    for table, schemes in TIMED_SCHEMES.items()
    for scheme in schemes
)


def phase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the actual rows of the 30-group layout after replication and after grouping by key."""
    return layout_reports.phase_counts(replicate_grouped(spark, folder))


PHASE_COUNTS_SQL = f"SELECT map_rows, reducers FROM ({GROUPED_PAIRING_JOB_SQL})"


def communication_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of rows and bytes that each scheme would shuffle."""
    return layout_reports.communication_cost(
        payloads(spark, folder, "payload_records"), "payload"
    )


COMMUNICATION_COST_SQL = """
    WITH size AS (
        SELECT count(*) AS n, coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes
        FROM payload_records)
    SELECT scheme, copies * n / nullif(n, 0) AS replication_rate, copies * n AS cost_rows,
           copies * (bytes + n * overhead) AS cost_bytes, cost_bytes / 1048576 AS cost_mib
    FROM size, (VALUES ('naive', n - 1, 8), ('grouped', 29, 12), ('grid', 6, 12), ('affine', 6, 12))
               t(scheme, copies, overhead)"""


def reducer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report the replica count, reducer count and reducer sizes for each scheme."""
    record_sizes = _load_record_sizes(spark, folder, "payload_records")
    layouts = [
        layout_for(scheme, record_sizes.count, prime=DEFAULT_PRIME)
        for scheme in SCHEMES
    ]
    return layout_reports.reducer_load(record_sizes, layouts)


REDUCER_LOAD_SQL = """
    SELECT 'naive' AS scheme, n * (n - 1) AS map_rows, n * (n - 1) // 2 AS reducers,
           size AS min_size, size::DOUBLE AS avg_size, size AS max_size
    FROM (SELECT count(*) AS n, if(n > 1, 2::BIGINT, NULL) AS size FROM payload_records)
""" + "".join(
    f"""
    UNION ALL
    SELECT '{scheme}', coalesce(sum(size), 0)::BIGINT, count(*), min(size), avg(size), max(size)
    FROM (SELECT count(*) AS size FROM {_replicas_sql(scheme)} GROUP BY k1, k2)"""
    for scheme in SCHEMES[1:]
)

TRIAL_GROUPS = (10, 30, 100)
TRIAL_PRIMES = (3, 5, 11, 31)


def layout_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare shuffle bytes and maximum reducer load across several group counts and primes."""
    record_sizes = _load_record_sizes(spark, folder, "payload_records")
    return layout_reports.layout_tradeoff(record_sizes, TRIAL_GROUPS, TRIAL_PRIMES)


LAYOUT_TRADEOFF_SQL = " UNION ALL ".join(
    f"""
    SELECT '{scheme}' AS scheme, {setting}::BIGINT AS setting,
           coalesce(sum(weight), 0)::BIGINT AS cost_bytes, coalesce(max(size), 0) AS max_rows,
           coalesce(max(weight), 0)::BIGINT AS max_bytes
    FROM (SELECT count(*) AS size, sum(bytes + 12) AS weight
          FROM {_replicas_sql(scheme, size=setting)} GROUP BY k1, k2)"""
    for scheme, settings in (("grouped", TRIAL_GROUPS), ("affine", TRIAL_PRIMES))
    for setting in settings
)


def pair_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count pilot record pairs by layout and number of shared keys; 0 means the pair is missed."""
    record_sizes = _load_record_sizes(spark, folder, "pilot_records")
    layouts = [
        layout_for(scheme, record_sizes.count, prime=DEFAULT_PRIME)
        for scheme in SCHEMES[1:]
    ]
    return layout_reports.pair_coverage(record_sizes, layouts)


PAIR_COVERAGE_AUDIT_SQL = " UNION ALL ".join(
    f"""(
    WITH routes AS (
        SELECT pos, list(DISTINCT k1 || ',' || k2) AS keys
        FROM {_replicas_sql(scheme, "pilot_records")} GROUP BY pos)
    SELECT '{scheme}' AS scheme, len(list_intersect(a.keys, b.keys)) AS meetings, count(*) AS pairs
    FROM routes a JOIN routes b ON a.pos < b.pos GROUP BY ALL)"""
    for scheme in SCHEMES[1:]
)
