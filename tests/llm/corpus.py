"""Small test corpora and shared helpers. All texts are synthetic."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, which may also appear in a caller's DataFrame.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "doc",
    "tag",
    "words",
    "score",
    "spans",
    "kept",
    "slice",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "two words",
    "É É é é İSTANBUL ΟΔΟΣ straße e\u0301 👩\u200d👩\u200d👧 日本語のテキスト\u00a0no break\x00\x1c\x85end",
    "it's We'LL 12345 3.14 <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>",
    "a" * 3_000,
    "la " * 2_000,
]


def generate_text(seed: int, word_count: int) -> str:
    """Generate ``word_count`` synthetic words with random punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo é ün".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=word_count)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 40_000)], first_id))
    return [
        *rows,
        (-5, generate_text(2, 70)),
        (-5, generate_text(2, 70)),
        (-5, generate_text(3, 70)),
        (None, generate_text(4, 70)),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).select("*", *extra_columns)


def read_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and not any(
        marker in plan for marker in ("Python", "Pandas", "InArrow")
    )
