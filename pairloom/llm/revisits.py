"""Resolve "not modified" revisit records in web archives (WARC) to their original content.

A crawler that receives a 304 stores a revisit without a payload. Its content comes from the latest
earlier full response for the same canonical URL, provided their validators match. The as-of join
is a single running maximum over narrow rows, split into slices for URLs with very many captures.
Payloads are shuffled once, and the payload join is salted if many revisits share an original.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.llm.columns import ascii_lower, bind, named
from pairloom.plans.ordering import top_n_per_group, add_running_aggregates
from pairloom.plans.scratch import materialize
from pairloom.plans.skew import KeyCounts, auto_salted_lookup

BLANK_LINE = "\r\n\r\n"
# Headers that a 304 response may update (RFC 9110, section 15.4.5), plus Age.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters used only for visitor tracking.
TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid)(?:=|$)"
URL_PARTS = r"^(?:([^:/?#]+://)(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
METADATA_COLUMNS = (
    "record_id",
    "warc_type",
    "profile",
    "target_uri",
    "warc_date",
    "http_head",
)


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse complete, uncompressed WARC records into the columns ``resolve_revisits`` expects.

    Fields missing from a null or malformed record are null.
    """

    def extract_head(block: Column) -> Column:
        return F.substring_index(block.cast("string"), BLANK_LINE, 1)

    def extract_body(head_column: str, block_column: str, length: Column) -> Column:
        return F.substr(
            block_column, F.octet_length(head_column) + len(BLANK_LINE) + 1, length
        )

    def get_warc_header(name: str) -> Column:
        value = F.regexp_extract("warc_head", rf"\n(?i:{name}):[ \t]*<?([^\r\n>]*)", 1)
        return F.nullif(F.trim(value), F.lit(""))

    content_length = F.coalesce(
        get_warc_header("Content-Length").try_cast("int"), F.length("raw")
    )
    return (
        records.select(evaluate_once(named(column).cast("binary")).alias("raw"))
        .withColumn("warc_head", evaluate_once(extract_head(F.col("raw"))))
        .withColumn("block", extract_body("warc_head", "raw", content_length))
        .withColumn("http_head", evaluate_once(extract_head(F.col("block"))))
        .select(
            get_warc_header("WARC-Record-ID").alias("record_id"),
            get_warc_header("WARC-Type").alias("warc_type"),
            get_warc_header("WARC-Profile").alias("profile"),
            get_warc_header("WARC-Target-URI").alias("target_uri"),
            get_warc_header("WARC-Date").try_cast("timestamp").alias("warc_date"),
            get_warc_header("WARC-Truncated").isNotNull().alias("truncated"),
            F.make_valid_utf8("http_head").alias("http_head"),
            extract_body("http_head", "block", F.length("block")).alias("payload"),
        )
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL by dropping the parts that do not identify the resource.

    Scheme and host are lowercased, and an empty path becomes ``/``. User info, default ports, the
    fragment and tracking parameters are removed, and the remaining parameters are sorted.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), URL_PARTS, n) for n in range(1, 5)
    )
    origin = F.regexp_replace(
        ascii_lower(F.concat(scheme, host)),
        r"^(http://.*):80$|^(https://.*):443$",
        "$1$2",
    )
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.concat(origin, F.when(path == "", "/").otherwise(path), query)


def http_headers(head: Column) -> Column:
    """Unfold and parse HTTP headers, in order, into a lowercase ``name`` and a ``value``."""

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(ascii_lower(name).alias("name"), value.alias("value"))

    lines = F.split(
        F.regexp_replace(F.coalesce(head, F.lit("")), r"\r?\n[ \t]+", " "), r"\r?\n"
    )
    return F.transform(
        F.filter(lines, lambda line: line.rlike(r"^[^\s:]+:")), parse_header
    )


def resolve_revisits(
    records: DataFrame,
    updatable: Sequence[str] = UPDATABLE_HEADERS,
    trust_unverified: bool = False,
) -> DataFrame:
    """Return one row per not-modified revisit, with its ``outcome`` and original response.

    ``records`` has the columns of ``parse_records``. The original (``original_id``,
    ``original_date``) is the latest strictly earlier, untruncated 200 response for the same
    canonical ``url``, with ties broken by the greatest id. The outcome is one of:

    - ``resolved``: the ETags match or, if either is missing, the Last-Modified dates do.
      ``payload`` and ``headers`` come from the original, with the revisit's ``updatable`` headers
      taking precedence. Both are null for the other outcomes.
    - ``validator_mismatch``: the validators differ, so the revisited content is not in the archive.
    - ``unverified``: the records have no validator in common. Set ``trust_unverified`` to populate
      ``payload`` and ``headers`` anyway.
    - ``no_original``: no original exists, which is always the case for a null URL or date.

    Records that are identical apart from payload are deduplicated, keeping the minimum payload.
    """
    status = F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
    not_modified = F.col("profile").endswith("/server-not-modified") | (status == "304")
    is_full = F.expr("warc_type = 'response' AND truncated IS NOT TRUE") & (
        status == "200"
    )
    is_revisit = (F.col("warc_type") == "revisit") & not_modified
    keyed = records.select(*METADATA_COLUMNS, "truncated", "payload").withColumn(
        "key",
        F.unhex(
            F.md5(F.to_json(F.struct(*METADATA_COLUMNS, F.unix_micros("warc_date"))))
        ),
    )
    responses = keyed.filter(
        is_full & F.expr("target_uri IS NOT NULL AND warc_date IS NOT NULL")
    )
    captures = keyed.withColumn(
        "is_full", F.when(is_revisit, False).when(is_full, True)
    )
    revisits, max_captures = _with_original_capture(
        captures.filter("is_full IS NOT NULL")
    )
    originals = top_n_per_group(responses, ["key"], ["payload"], 1).selectExpr(
        "key AS original",
        "record_id AS original_id",
        "warc_date AS original_date",
        "http_head AS original_head",
        "payload",
    )
    joined = (
        auto_salted_lookup(
            revisits,
            originals,
            "original",
            salt_by="key",
            bound=max_captures,
            how="left",
        )
        .withColumn("new", evaluate_once(http_headers(F.col("http_head"))))
        .withColumn("old", evaluate_once(http_headers(F.col("original_head"))))
        .withColumn(
            "outcome", evaluate_once(_classify_outcome(F.col("old"), F.col("new")))
        )
    )
    is_usable = F.col("outcome").isin("resolved", *["unverified"] * trust_unverified)
    return joined.select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        "original_id",
        "original_date",
        F.when(is_usable, _merge_headers(F.col("old"), F.col("new"), updatable)).alias(
            "headers"
        ),
        F.when(is_usable, F.col("payload")).alias("payload"),
    )


def _with_original_capture(captures: DataFrame) -> tuple[DataFrame, int]:
    """Return the revisits with the key of their ``original``, and the maximum captures per URL.

    Rows that cannot be matched fall back to their own key, which avoids skew on null keys.
    """
    captures = materialize(
        captures.select(
            "key",
            "is_full",
            "record_id",
            "warc_date",
            canonical_url(F.col("target_uri")).alias("url"),
            F.expr("if(is_full, NULL, http_head) AS http_head"),
        )
        .distinct()
        .selectExpr(
            "*",
            "unix_micros(warc_date) AS instant",
            "if(url IS NULL OR warc_date IS NULL, hex(key), url) AS history",
        )
    )
    max_captures = KeyCounts.of(captures, "history").largest
    maxima = {"latest": F.expr("if(is_full, struct(instant, record_id, key), NULL)")}
    order_by = ["instant", "is_full", "key"]
    with_latest = add_running_aggregates(
        captures, "history", order_by, maxima=maxima, largest=max_captures
    )
    revisits = with_latest.filter("NOT is_full")
    return (
        revisits.withColumn("original", F.coalesce("latest.key", "key")),
        max_captures,
    )


def _classify_outcome(old_headers: Column, new_headers: Column) -> Column:
    def get_header(headers: Column, name: str) -> Column:
        return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]

    # A weak ETag on the revisit also matches the original's strong ETag, but not vice versa.
    old_etag = get_header(old_headers, "etag")
    etags_match = get_header(new_headers, "etag").isin(
        old_etag, F.concat(F.lit("W/"), old_etag)
    )
    validators_match = F.coalesce(
        etags_match,
        get_header(new_headers, "last-modified")
        == get_header(old_headers, "last-modified"),
    )
    return (
        F.when(F.isnull("original_date"), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverified")
    )


def _merge_headers(
    old_headers: Column, new_headers: Column, updatable: Sequence[str]
) -> Column:
    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            old_headers, lambda field: ~F.array_contains(updates["name"], field["name"])
        )
        return F.concat(unchanged, updates)

    names = [name.lower() for name in updatable]
    return bind(
        F.filter(new_headers, lambda field: field["name"].isin(names)), apply_updates
    )
