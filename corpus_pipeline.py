"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
columns, regardless of their names. Null text is treated as empty, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm.decontamination import drop_contaminated
from pairloom.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    token_digests,
    load_word_codec,
)
from pairloom.llm.secret_scan import SecretScanner
from pairloom.llm.simhash import drop_near_duplicates
from pairloom.plans.scratch import materialize, eager_shuffle_cleanup
from pairloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels. Keep all if there are none."""
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(
        docs, QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates and duplicate rows, keeping the lowest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars``, if present, by the change in length. Keep all rows."""
    if "n_chars" not in docs.columns:
        return SecretScanner().redact(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = SecretScanner().redact(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text."""
    encoded_df = load_word_codec(spark).encode(docs, round_trip=True)
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
