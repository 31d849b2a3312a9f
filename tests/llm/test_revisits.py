"""Test revisit resolution on small synthetic WARC archives against a brute-force search."""

import random

from pyspark.sql import functions as F

from pairloom.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.compare import assert_same_rows, collect_rows

URL = "http://example.com/"
LAST_MODIFIED_HEADER = "Last-Modified: Fri, 01 Dec 2023 00:00:00 GMT"


def make_warc_record(
    record_id, second, *headers, url=URL, body=None, status=200, extra=()
) -> bytes:
    warc_type, status = ("revisit", 304) if body is None else ("response", status)
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + (
        body or b""
    )
    fields = [
        f"WARC-Type: {warc_type}",
        f"warc-record-id: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    fields += [f"WARC-Target-URI: {url}"] if url else []
    fields += [f"WARC-Date: 2024-01-01T00:00:{second:02}Z"] if second else []
    return (
        "\r\n".join(["WARC/1.1", *fields, *extra, "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_and_resolve(spark, records, **options):
    parsed_df = parse_records(
        spark.createDataFrame([(record,) for record in records], "record binary")
    )
    conflicting_columns = {
        name: F.lit(0) for name in ("key", "url", "original", "outcome", "is_full")
    }
    return resolve_revisits(parsed_df.withColumns(conflicting_columns), **options)


def resolve_outcomes(spark, records, **options):
    resolved_df = parse_and_resolve(spark, records, **options)
    return resolved_df.select("record_id", "outcome", "original_id", "payload")


def test_canonical_url_normalizes_equivalent_urls(spark):
    cases = {
        " HTTP://User@Example.COM:80 ": "http://example.com/",
        "https://example.com:443/A?b=2&utm_source=x&a=1#top": "https://example.com/A?a=1&b=2",
        "https://example.com:80?": "https://example.com:80/",
        "not a url": "not a url",
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(collect_rows(urls_df.select("url", canonical_url(F.col("url"))))) == cases
    )


def test_cache_validators_determine_whether_revisit_resolves_to_latest_response(spark):
    body = b"\xff\x00\r\n\r\n" * 200_000
    records = [
        make_warc_record("old", 1, 'ETag: "1"', body=b"old"),
        make_warc_record("new", 2, 'ETag: "2"', LAST_MODIFIED_HEADER, body=body),
        make_warc_record("error", 3, body=b"gone", status=404),
        make_warc_record(
            "cut", 3, 'ETag: "2"', body=b"cu", extra=["WARC-Truncated: length"]
        ),
        make_warc_record("tag", 4, 'etag: "2"', url="HTTP://EXAMPLE.com#x"),
        make_warc_record("weak", 4, 'ETag: W/"2"'),
        make_warc_record("date", 4, LAST_MODIFIED_HEADER),
        make_warc_record("stale", 4, 'ETag: "1"', LAST_MODIFIED_HEADER),
        make_warc_record("bare", 4),
        make_warc_record("early", 1, 'ETag: "1"'),
    ]
    expected = [
        (record_id, "resolved", "new", body) for record_id in ("tag", "weak", "date")
    ]
    expected += [
        ("stale", "validator_mismatch", "new", None),
        ("early", "no_original", None, None),
    ]
    assert_same_rows(
        resolve_outcomes(spark, records),
        [*expected, ("bare", "unverified", "new", None)],
    )
    trust_unverified_df = resolve_outcomes(spark, records, trust_unverified=True)
    assert_same_rows(
        trust_unverified_df, [*expected, ("bare", "unverified", "new", body)]
    )


def test_only_permitted_headers_are_updated(spark):
    records = [
        make_warc_record(
            "a", 1, "Content-Type: text/html", "Vary: A", "Vary: B", "ETag: t", body=b""
        ),
        make_warc_record(
            "b", 2, "Content-Type: x/y", "Set-Cookie: c", "VARY: C,\r\n\tD", "ETag: t"
        ),
    ]
    [(headers,)] = collect_rows(parse_and_resolve(spark, records).select("headers"))
    expected = [("content-type", "text/html"), ("vary", "C, D"), ("etag", "t")]
    assert [tuple(field.values()) for field in headers] == expected


def test_resolution_handles_timestamp_ties_duplicates_and_nulls(spark):
    records = [
        make_warc_record("a", 1, "ETag: t", body=b"first"),
        make_warc_record("b", 1, "ETag: t", body=b"second"),
        make_warc_record("undated", None, "ETag: t", body=b"never"),
        make_warc_record("nowhere", 1, "ETag: t", body=b"never", url=None),
        make_warc_record("again", 2, "ETag: t"),
        make_warc_record("no date", None, "ETag: t"),
        make_warc_record("no url", 2, "ETag: t", url=None),
        None,
        b"",
        b"\xffnot a record",
    ]
    unresolved = [
        (record_id, "no_original", None, None) for record_id in ("no date", "no url")
    ]
    assert_same_rows(
        resolve_outcomes(spark, records * 2),
        [("again", "resolved", "b", b"second"), *unresolved],
    )
    assert collect_rows(resolve_outcomes(spark, [])) == []


def test_skewed_url_resolves_correctly_when_split_and_salted(tight):
    rng = random.Random(0)
    captures = [
        (
            rng.randint(1, 59),
            f"r{n:03}",
            URL + rng.choice("aaaaaabc"),
            rng.random() < 0.05,
        )
        for n in range(400)
    ]
    records = [
        make_warc_record(
            record_id,
            second,
            "ETag: t",
            url=url,
            body=record_id.encode() if is_full else None,
        )
        for second, record_id, url, is_full in captures
    ]
    expected = []
    for second, record_id, url, _ in (
        capture for capture in captures if not capture[3]
    ):
        prior_responses = [
            capture
            for capture in captures
            if capture[2:] == (url, True) and capture[0] < second
        ]
        original_id = max(prior_responses)[1] if prior_responses else None
        outcome = "resolved" if original_id else "no_original"
        expected.append(
            (record_id, outcome, original_id, original_id and original_id.encode())
        )
    assert_same_rows(resolve_outcomes(tight, records), expected)
