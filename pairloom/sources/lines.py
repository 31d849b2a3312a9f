"""Parse input files with one item per line: an id, a tab, then tokens or ``index:weight`` entries.

Tokens are delimited by ASCII spaces. Identical lines are deduplicated. A line is rejected as
``missing`` if it is null, as ``malformed`` if it does not match the format, or as
``conflicting_id`` if its id has more than one distinct well-formed line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.operators.features import sets_of, sum_entries
from pairloom.plans.scratch import materialize
from pairloom.sources.folders import Folder

LINE_FORMATS = ("text", "parquet")
LINE_SCHEMA = "file_name string, line_text string"

NUMBER_PATTERN = "[0-9]{1,18}"
LINE_PATTERN = rf"\A{NUMBER_PATTERN}\t[^\t\r\n]*+\z"
ENTRY_PATTERN = rf"\A{NUMBER_PATTERN}:-?[0-9]{{1,9}}(\.[0-9]{{1,9}})?\z"


@dataclass(frozen=True)
class ParseResult:
    """The ``features`` parsed from valid lines, and ``rejected`` lines with their ``reason``."""

    features: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Read ``file_name`` and ``line_text`` from a directory of text or Parquet files."""
    if not Folder(spark, path).matches():
        raise FileNotFoundError(f"there is nothing at {path}")
    if file_format == "text":
        lines_df = spark.read.schema("line_text string").text(path)
        return lines_df.select("_metadata.file_name", "line_text")
    if file_format == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    raise ValueError(
        f"unknown format {file_format!r}; choose from {', '.join(LINE_FORMATS)}"
    )


def parse_set_lines(lines_df: DataFrame) -> ParseResult:
    """Parse lines of tokens into token sets."""
    valid_df, rejected_df = _validate_lines(lines_df, F.lit(True))
    return ParseResult(sets_of(valid_df, "id", _split_line_tokens()), rejected_df)


def parse_vector_lines(lines_df: DataFrame) -> ParseResult:
    """Parse ``index:weight`` lines into entries, summing duplicate indices as exact decimals."""
    valid_df, rejected_df = _validate_lines(
        lines_df,
        F.forall(_split_line_tokens(), lambda token: token.rlike(ENTRY_PATTERN)),
    )
    observations_df = valid_df.select(
        "id", F.explode(_split_line_tokens()).alias("entry")
    ).selectExpr(
        "id",
        "bigint(substring_index(entry, ':', 1)) AS feature",
        "CAST(substring_index(entry, ':', -1) AS DECIMAL(18, 9)) AS weight",
    )
    return ParseResult(
        sum_entries(observations_df, "id", "feature", "weight"), rejected_df
    )


def _split_line_tokens() -> Column:
    return F.array_remove(F.split(F.substring_index("line_text", "\t", -1), " "), "")


def _validate_lines(
    lines_df: DataFrame, tokens_are_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines (``id`` and ``line_text``, one row per id) and the rejected lines."""
    is_well_formed = F.col("line_text").rlike(LINE_PATTERN) & tokens_are_valid
    parsed_id = F.substring_index("line_text", "\t", 1).try_cast("long")
    parsed_df = materialize(
        lines_df.withColumn("id", F.when(is_well_formed, parsed_id))
    )
    # All lines for an id are identical if and only if their min equals their max.
    deduplicated_df = materialize(
        parsed_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr(
                "if(min(line_text) = max(line_text), min(line_text), NULL) AS line_text"
            )
        )
    )
    invalid_df = parsed_df.filter("id IS NULL").withColumn(
        "reason", F.expr("nvl2(line_text, 'malformed', 'missing')")
    )
    conflicting_df = parsed_df.join(
        deduplicated_df.filter("line_text IS NULL").select("id"), "id", "left_semi"
    )
    rejected_df = invalid_df.unionByName(
        conflicting_df.withColumn("reason", F.lit("conflicting_id"))
    )
    return deduplicated_df.filter("line_text IS NOT NULL"), rejected_df.drop("id")
