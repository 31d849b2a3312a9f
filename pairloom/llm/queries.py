"""Predefined corpus reports over a directory of tables. Each takes ``(spark, data_dir)``.

Each report runs an operator over a full table. Large values, such as token id arrays, are reported
as lowercase hex SHA-256 digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm.bpe import BytePairCodec
from pairloom.llm.decontamination import PositionalIndex, measure_contamination
from pairloom.llm.pseudonyms import pseudonymize
from pairloom.llm.quality_classifier import QualityModel
from pairloom.llm.quality_rules import (
    FEW_WORDS,
    REPEATED_PHRASES,
    apply_cascade,
    plan_cascade,
)
from pairloom.llm.repeated_spans import remove_repeated_spans
from pairloom.llm.secret_scan import SIGNATURES, SecretScanner
from pairloom.llm.simhash import simhash_groups
from pairloom.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Spark config entry that holds the pseudonymization key, and a public default key for trial runs.
PSEUDONYM_SETTING = "spark.pairloom.pseudonymSecret"
TRIAL_KEY = "for trials only"


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier on the ``quality`` labels, excluding the holdout set."""
    return QualityModel.fit(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def load_word_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the word-level BPE codec from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = os.path.abspath(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return BytePairCodec(spark, f"file://{vocab_dir}/{VOCABULARY_FILE}")


def token_digests() -> list[Column]:
    """Return round-trip columns: token count and digests of the decimal ids and decoded text."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    ]


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the replaced PII spans.

    Set ``spark.pairloom.pseudonymSecret`` for real data: anyone can reverse pseudonyms generated
    with the public trial key.
    """
    key = spark.conf.get(PSEUDONYM_SETTING, TRIAL_KEY)
    return pseudonymize(read_table(spark, data_dir, "documents"), key).select(
        "doc_id",
        "text",
        F.size("spans").cast("long").alias("n_replaced"),
        _listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_quality_model(docs, read_table(spark, data_dir, "labels")).scores(
        docs
    )
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate component."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals, whether it is too short or repetitive, and ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    cascade = plan_cascade(docs, reported=REPORTED_SIGNALS)
    signals = {name: F.col(name) for name in REPORTED_SIGNALS}
    base_failed = FEW_WORDS.rejects(signals) | REPEATED_PHRASES.rejects(signals)
    results = apply_cascade(docs, cascade, reported=REPORTED_SIGNALS)
    return results.select(
        "doc_id", *REPORTED_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = load_word_codec(spark).encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    )
    return encoded.select("doc_id", *token_digests())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    report = measure_contamination(
        index, index.matches(read_table(spark, data_dir, "benchmark"))
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return report.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(item_ids_csv).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND words != []),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ')
                FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte spans seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _digest(F.col("kept")).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets, with counts and a digest of signature matches."""
    kinds = [signature.kind for signature in SIGNATURES]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    docs = read_table(spark, data_dir, "documents")
    return (
        SecretScanner()
        .scan(docs, whole_matches=True)
        .select(
            "doc_id",
            *[
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in kinds
            ],
            _digest(_listed(filter_spans(*kinds))).alias("base_sha256"),
            _listed(F.col("spans")).alias("spans"),
        )
    )


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)
