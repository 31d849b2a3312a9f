"""Tests that pseudonymization preserves format and referential integrity and is reversible with the key."""

import datetime
import ipaddress
import itertools
import re

import pytest
from pyspark.sql import functions as F

from pairloom.llm import queries
from pairloom.llm.pseudonyms import feistel, pseudonymize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
)

# All PII in this module is synthetic.
VALID_IDENTIFIERS = [
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111111"),
    ("card", "3782-822463-10005"),
    ("account", "4111111111111112"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("ssn", "667-01-0001"),
    ("ipv4", "192.0.2.55"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "12/31/2099"),
    ("email", "Zoé.Doe42@mail.example.com"),
]
INVALID_IDENTIFIERS = [
    "2023-02-29",
    "1899-12-31",
    "00/00/0000",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "10.01.1.1",
    "DE88370400440532013000",
    "4111111111112",
    "3.4111111111111111",
    "x4111111111111111",
    "version 2.0. of 12345",
    "a@b",
    "7" * 5_000,
]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def luhn(value: str) -> bool:
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


VALIDATORS = {
    "card": luhn,
    "account": lambda value: not luhn(value),
    "iban": lambda v: int("".join(str(int(c, 36)) for c in v[4:] + v[:4] if c != " "))
    % 97
    == 1,
    "phone": lambda value: value.startswith(("+1 ", "+44 ")) or "+" not in value,
    "ssn": lambda value: not re.search("^(000|666|9)|-00-|0000$", value),
    "ipv4": ipaddress.IPv4Address,
    "date": lambda value: datetime.datetime.strptime(
        value, {".": "%d.%m.%Y", "/": "%m/%d/%Y"}.get(value[2], "%Y-%m-%d")
    ),
    "email": lambda value: value.endswith("@mail.example.com"),
}


@pytest.fixture(scope="module")
def rewritten(spark) -> list[tuple]:
    texts = [
        f"👩 ({value})."
        for value in [value for _, value in VALID_IDENTIFIERS] + INVALID_IDENTIFIERS
    ]
    return sorted(
        collect_rows(
            pseudonymize(make_documents_df(spark, list(enumerate(texts))), "first key")
        )
    )


@pytest.mark.parametrize("radices", [[7], [3, 10], [10, 10, 10], [2, 26, 5, 3]])
def test_feistel_is_a_reversible_permutation_of_its_domain(spark, radices):
    domain = [list(values) for values in itertools.product(*map(range, radices))]
    df = spark.createDataFrame([(values,) for values in domain], "old array<int>")
    df = df.withColumn("new", feistel(F.col("old"), F.lit(radices), "key"))
    rows = collect_rows(
        df.withColumn("back", feistel(F.col("new"), F.lit(radices), "key", True))
    )
    assert sorted(encrypted for _, encrypted, _ in rows) == domain
    assert all(original == decrypted for original, _, decrypted in rows)
    assert sum(original == encrypted for original, encrypted, _ in rows) <= 7


def test_pseudonyms_are_valid_and_preserve_format(rewritten):
    for (kind, original), (_, text, spans) in zip(VALID_IDENTIFIERS, rewritten):
        pseudonym = text[3:-2]
        assert spans == [{"kind": kind, "start": 3, "end": 3 + len(original)}]
        assert (
            pseudonym != original
            and shape(pseudonym) == shape(original)
            and VALIDATORS[kind](pseudonym)
        ), pseudonym


def test_invalid_identifiers_are_unchanged(rewritten):
    assert [row[1:] for row in rewritten[len(VALID_IDENTIFIERS) :]] == [
        (f"👩 ({v}).", []) for v in INVALID_IDENTIFIERS
    ]


def test_equal_values_share_a_pseudonym_across_formats(rewritten):
    digits = [extract_digits(text) for _, text, _ in rewritten]
    assert digits[0] == digits[1] != digits[3]
    assert digits[6] == "1" + digits[7]
    assert digits[11] == digits[12][4:] + digits[12][2:4] + digits[12][:2]


def test_different_keys_produce_different_pseudonyms(spark, rewritten):
    [(_, text, _)] = collect_rows(
        pseudonymize(
            make_documents_df(spark, [(0, VALID_IDENTIFIERS[0][1])]), "second key"
        )
    )
    assert text not in rewritten[0][1]


def test_round_trip_restores_dense_pii_and_edge_cases(spark, capsys):
    rows = [
        (
            1,
            "; ".join(
                [value for _, value in VALID_IDENTIFIERS] * 40 + INVALID_IDENTIFIERS
            ),
        ),
        *make_edge_case_rows(),
    ]
    pseudonymized_df = pseudonymize(make_documents_df(spark, rows), "key")
    assert_same_rows(
        pseudonymize(pseudonymized_df, "key", reverse=True).drop("spans"), rows
    )
    assert collect_rows(
        pseudonymized_df.selectExpr("doc_id", "size(spans) AS n").filter("n > 0")
    ) == [(1, 600)]
    assert_no_python_udfs(pseudonymized_df, capsys)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pseudonymize(make_documents_df(spark, []), "key")) == []


def test_replaces_all_pii_in_sample_data(spark, data_dir):
    pii_pattern = re.compile(
        r"(?i)\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|[\w.]+@mail"
    )
    texts = dict(read_rows(data_dir / "sf0.01", "documents", "doc_id", "text"))
    rows = collect_rows(queries.pseudonymized_texts(spark, str(data_dir / "sf0.01")))
    assert len(rows) == len(texts) and any(count for _, _, count, _ in rows)
    for doc_id, text, count, _ in rows:
        originals = pii_pattern.findall(texts[doc_id])
        pseudonyms = pii_pattern.findall(text)
        assert count == len(originals) == len(pseudonyms) and not set(originals) & set(
            pseudonyms
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
