"""Format-preserving pseudonyms for personal numbers, dates and e-mail addresses.

A value that passes its format's validation is written as digits of mixed radix, permuted by a keyed
Feistel network, and written back in the same shape: equally long, with the same separators, and
valid again. The permutation depends on nothing but the key and the value. So equal values stay
linked across documents and runs, different ones stay different, and no table of values is kept.
Everything is a built-in expression over one row.
"""

import datetime
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.columns import evaluate_once
from pairloom.llm.columns import bind, find_regex_spans, named
from pairloom.plans.skew import ensure_parallelism

FEISTEL_ROUNDS = 10
# The days from 1900 to 2099, whose number is exactly the product of these two radices.
FIRST_DAY = datetime.date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# The least value and the number of values of an address octet with one, two and three digits.
OCTET_FIRSTS = (0, 10, 100)
OCTET_RADICES = (10, 90, 156)
# Social security numbers have areas 1 to 899 without 666, groups 1 to 99 and serials 1 to 9999.
SSN_RADICES, UNUSED_AREA = (898, 99, 9999), 666

Permute = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """What values of one ``kind`` look like, which of them are valid, and how one is permuted."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    rewrite: Callable[[Column, Permute], Column]


def feistel(digits: Column, radices: Column, key: str, reverse: bool = False) -> Column:
    """A keyed permutation of all arrays whose ``digits`` lie below their ``radices``.

    The halves are the even and the odd places. In each step, every digit of one half moves on,
    modulo its radix, by a keyed SHA-256 hash of the other half.
    """

    def step(state: Column, number: Column) -> Column:
        other = F.filter(state, lambda _, place: place % 2 != number % 2)
        context = [radices.cast("array<string>"), other.cast("array<string>")]

        def moved(digit: Column, place: Column) -> Column:
            digest = F.sha2(F.concat_ws(" ", F.lit(key), number, place, *context), 256)
            shift = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
            shifted = F.pmod(
                digit + (-shift if reverse else shift), radices[place]
            ).cast("int")
            return F.when(place % 2 == number % 2, shifted).otherwise(digit)

        return F.transform(state, moved)

    numbers = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=reverse))
    return F.aggregate(numbers, digits.cast("array<int>"), step)


def _interleave(gaps: Column, values: Column) -> Column:
    return F.concat_ws(
        "", F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value))
    )


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _rewrite_digits(value: Column, permute: Permute) -> Column:
    digits = bind(
        _extract_numbers(value),
        lambda old: permute(old, F.array_repeat(F.lit(10), F.size(old))),
    )
    return _interleave(F.split(value, "[0-9]"), digits)


def _luhn_residue(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_extract_numbers(value)),
        lambda n, at: F.when(at % 2 == 1, doubled[n]).otherwise(n),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: (total + term) % 10)


def _rewrite_card(value: Column, permute: Permute) -> Column:
    """The last digit keeps the Luhn residue, so valid and invalid numbers stay what they were."""

    def checked(body: Column) -> Column:
        missing = _luhn_residue(value) - _luhn_residue(F.concat(body, F.lit("0")))
        return F.concat(body, F.pmod(missing, F.lit(10)))

    return bind(_rewrite_digits(F.left(value, F.length(value) - 1), permute), checked)


def _iban_with_check(country: Column, account: Column) -> Column:
    symbols = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("[^ ]"), 0
    )
    residue = F.aggregate(
        F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int")),
        F.lit(0),
        lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.concat(country, F.lpad((98 - residue).cast("string"), 2, "0"), account)


def _is_iban(value: Column) -> Column:
    return value == _iban_with_check(F.left(value, F.lit(2)), F.substr(value, F.lit(5)))


def _rewrite_iban(value: Column, permute: Permute) -> Column:
    account = _rewrite_digits(F.substr(value, F.lit(5)), permute)
    return bind(account, partial(_iban_with_check, F.left(value, F.lit(2))))


def _rewrite_phone(value: Column, permute: Permute) -> Column:
    country = F.regexp_extract(value, r"^\+(?:[17]|[0-9]{2})", 0)
    return F.concat(
        country, _rewrite_digits(F.substr(value, F.length(country) + 1), permute)
    )


def _rewrite_ssn(value: Column, permute: Permute) -> Column:
    def ranks(parts: Column) -> Column:
        area = parts[0] - (parts[0] > UNUSED_AREA).cast("int")
        return F.array(area - 1, parts[1] - 1, parts[2] - 1)

    def written(new: Column) -> Column:
        area = new[0] + 1 + (new[0] + 1 >= UNUSED_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", area, new[1] + 1, new[2] + 1)

    return bind(
        permute(bind(_extract_numbers(value, "[0-9]+"), ranks), F.lit([*SSN_RADICES])),
        written,
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        _extract_numbers(value, "[0-9]+"), lambda n: n < 256
    ) & ~value.rlike(r"\b0[0-9]")


def _rewrite_ipv4_address(value: Column, permute: Permute) -> Column:
    def by_length(table: Sequence[int]) -> Column:
        return F.transform(
            F.split(value, r"\."), lambda n: F.lit([*table])[F.length(n) - 1]
        )

    ranks = F.zip_with(
        _extract_numbers(value, "[0-9]+"), by_length(OCTET_FIRSTS), lambda a, b: a - b
    )
    new = bind(by_length(OCTET_RADICES), partial(permute, ranks))
    return F.concat_ws(
        ".", F.zip_with(new, by_length(OCTET_FIRSTS), lambda a, b: a + b)
    )


def _rewrite_email(value: Column, permute: Permute) -> Column:
    """ASCII letters and digits before the ``@`` are permuted within their kind, keeping case."""
    name = F.substring_index(value, "@", 1)
    symbol = "[0-9A-Za-z]"
    codes = F.transform(
        F.regexp_extract_all(name, F.lit(symbol), 0), lambda one: F.ascii(one)
    )

    def first(code: Column) -> Column:
        letter = F.when(code >= ord("a"), ord("a")).when(code >= ord("A"), ord("A"))
        return letter.otherwise(ord("0"))

    radices = F.transform(
        codes, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
    )
    ranks = bind(
        radices, partial(permute, F.transform(codes, lambda code: code - first(code)))
    )
    new = F.zip_with(codes, ranks, lambda code, rank: F.char(first(code) + rank))
    return F.concat(
        _interleave(F.split(name, symbol), new), F.substr(value, F.length(name) + 1)
    )


def _date_format(pattern: str, layout: str) -> PiiFormat:
    few, many = DAY_RADICES

    def day_of(value: Column) -> Column:
        return F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY))

    def rewrite(value: Column, permute: Permute) -> Column:
        digits = bind(
            day_of(value), lambda day: F.array(F.floor(day / many), day % many)
        )
        day = bind(
            permute(digits, F.lit([few, many])), lambda new: new[0] * many + new[1]
        )
        return F.date_format(
            F.date_add(F.lit(FIRST_DAY), day).cast("timestamp_ntz"), layout
        )

    return PiiFormat(
        "date", pattern, lambda value: day_of(value).between(0, few * many - 1), rewrite
    )


CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\p{N}_%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}.-]{1,253}\.\p{L}{2,24}",
        lambda value: ~value.rlike(r"@[.-]|@.*\.\."),
        _rewrite_email,
    ),
    PiiFormat(
        "card", CARD_PATTERN, lambda value: _luhn_residue(value) == 0, _rewrite_card
    ),
    # Sixteen digits that fail the check are still private: a mistyped card, or another account.
    PiiFormat(
        "account",
        CARD_PATTERN,
        lambda value: F.size(_extract_numbers(value)) == 16,
        _rewrite_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)",
        _is_iban,
        _rewrite_iban,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:[ -]?(?:\d|\(\d{1,4}\))){6,14}",
        lambda value: F.size(_extract_numbers(value)).between(8, 15),
        _rewrite_phone,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike(f"^(?:000|{UNUSED_AREA}|9)|-00-|0000$"),
        _rewrite_ssn,
    ),
    PiiFormat(
        "ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _is_ipv4_address, _rewrite_ipv4_address
    ),
    _date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    _date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    _date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Each row's id, its rewritten ``text``, and ``spans`` of ``kind``, ``start`` and ``end``.

    ``reverse`` restores the original text. Values that fail validation, or are part of a longer
    word or number, stay. Of overlapping candidates the leftmost is taken, and of formats that
    accept one the first. A null text stays null, without spans; repeated rows are rewritten alike.
    A digest of the key, which is as good as the key, appears in query plans and event logs.
    """
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    shapes = "|".join(dict.fromkeys(one.pattern for one in formats))
    pattern = rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{shapes})(?![0-9A-Za-z]|\.\d)"

    def replaced(match: Column) -> Column:
        value = match["value"]
        outcome = F.when(F.lit(False), F.lit(None))
        for one in formats:
            own_key = hashlib.sha256(f"{one.kind} {key}".encode()).hexdigest()
            new = one.rewrite(value, partial(feistel, key=own_key, reverse=reverse))
            fits = F.when(value.rlike(f"^(?:{one.pattern})$"), one.is_valid(value))
            outcome = outcome.when(fits, F.array(new, F.lit(one.kind)))
        return bind(
            outcome.otherwise(F.array(value, F.lit(None))),
            lambda both: match.withField("value", both[0]).withField("kind", both[1]),
        )

    def span(match: Column) -> Column:
        return F.struct(*[match[name].alias(name) for name in ("kind", "start", "end")])

    text = F.col("text")
    found = F.when(
        text.rlike("[0-9@]"), F.transform(find_regex_spans(text, pattern), replaced)
    )
    accepted = F.filter("found", lambda match: match["kind"].isNotNull())
    rewritten = _interleave(F.split(text, pattern), F.col("found.value"))
    return (
        ensure_parallelism(
            docs.select(named(id_column), named(text_column)).toDF("id", "text"), "id"
        )
        .withColumn("found", evaluate_once(F.coalesce(found, F.array())))
        .select(
            F.col("id").alias(id_column),
            F.when(F.size("found") > 0, rewritten).otherwise(text).alias("text"),
            F.transform(accepted, span).alias("spans"),
        )
    )
