"""Benchmark decontamination using a persisted positional inverted index.

The index is sharded by document with a bounded shard size, so even the most frequent term has a
short posting list per shard instead of a single long one. Benchmark items are indexed the same
way. Spark joins the two indexes on term and groups the result by shard pair. Within each group,
the posting lists of each window's terms are shifted by their offsets and intersected, rarest term
first. The corpus index can be reused across benchmarks.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
A null text has no words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.functions.columns import get_column_type
from pairloom.llm.columns import select_id_and_text, with_row_keys
from pairloom.llm.postings import index_shards, search_shard
from pairloom.plans.limits import Limit, get_parallelism
from pairloom.plans.scratch import WRITE_OPTIONS, new_scratch_path

# Target text size per shard and broadcast threshold for the benchmark index, both in bytes.
SHARD_BYTES = Limit("spark.pairloom.indexShardBytes", 8 << 20)
BROADCAST_BYTES = Limit("spark.pairloom.indexBroadcastBytes", 32 << 20)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index whose ``table`` has one ``postings`` row per ``shard`` and ``term``."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        path: str | None = None,
    ) -> "PositionalIndex":
        """Index every word and write to ``path``, which must not exist, or to scratch space."""
        return cls._store(select_id_and_text(docs, id_column, text_column), path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load a previously built index from ``path``."""
        return cls(spark.read.parquet(path))

    @classmethod
    def _store(cls, texts: DataFrame, path: str | None = None) -> "PositionalIndex":
        spark = texts.sparkSession
        schema = (
            "shard long, term string, postings binary,"
            f" ids array<{get_column_type(texts, 'id')}>, lengths array<long>"
        )
        shards = texts.mapInArrow(
            partial(index_shards, shard_bytes=SHARD_BYTES.of(texts)), schema
        )
        path = path or new_scratch_path(spark, "index")
        shards.write.options(**WRITE_OPTIONS).parquet(path)
        return cls(spark.read.schema(schema).parquet(path))

    def texts(self) -> DataFrame:
        """Return the location (``shard``, ``slot``), ``id`` and ``n_words`` of each indexed row."""
        entries = self.table.filter("term = ''").selectExpr(
            "shard", "posexplode(arrays_zip(ids, lengths)) AS (slot, text)"
        )
        return entries.selectExpr(
            "shard", "slot", "text.ids AS id", "text.lengths AS n_words"
        )

    def matches(
        self,
        items: DataFrame,
        id_column: str = "item_id",
        text_column: str = "text",
        window: int = 10,
        slop: int = 0,
    ) -> DataFrame:
        """Find every occurrence of ``window`` consecutive words from a benchmark item.

        Items shorter than ``window`` must match in full. Words must appear in order, with at most
        ``slop`` intervening words in total. Each row has the document's ``shard``, ``slot`` and
        ``id``, the ``item``, the word offsets ``start`` and ``end`` (exclusive, for the shortest
        match from that start), and whether the match is an ``exact`` phrase.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                f"need a window of 1 or more and no negative slop: {window}, {slop}"
            )

        def search_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return search_shard(key, batches, window, slop)

        benchmark = select_id_and_text(items, id_column, text_column)
        schema = (
            f"shard long, slot int, id {get_column_type(self.texts(), 'id')}, item {get_column_type(benchmark, 'id')},"
            " start long, end long, exact boolean"
        )
        return (
            self._shared_terms(benchmark)
            .groupBy("shard", "block")
            .applyInArrow(search_group, schema)
        )

    def _shared_terms(self, benchmark: DataFrame) -> DataFrame:
        """Join ``corpus`` and ``tests`` postings on term, per ``shard`` and benchmark ``block``."""
        text_bytes = benchmark.selectExpr(
            "sum(octet_length(concat_ws(' ', string(id), text)))"
        )
        text_bytes = text_bytes.first()[0] or 0
        blocks = self._store(
            benchmark.repartition(text_bytes // SHARD_BYTES.of(benchmark) + 1)
        ).table
        postings_expr = "struct(postings, ids, lengths)"
        corpus = self.table.selectExpr("term", "shard", f"{postings_expr} AS corpus")
        blocks = blocks.selectExpr(
            "term", "shard AS block", f"{postings_expr} AS tests"
        )
        # An index is at most 32x the size of its text, even if all words are short and distinct.
        if 32 * text_bytes <= BROADCAST_BYTES.of(benchmark):
            return corpus.join(F.broadcast(blocks), "term").drop("term")
        num_salts = get_parallelism(benchmark)
        corpus = corpus.withColumn("salt", F.pmod(F.hash("shard"), F.lit(num_salts)))
        blocks = blocks.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return corpus.join(blocks, ["term", "salt"]).drop("term", "salt")


def measure_contamination(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return ``id``, ``n_words``, ``n_hit`` (matched words) and sorted ``items`` per indexed row.

    Rows with null or duplicate ids are evaluated independently. Items that share an id are listed
    once. An item with a null id counts toward ``n_hit`` but is omitted from ``items``.
    """
    doc_window = Window.partitionBy("shard", "slot").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        matches.withColumn(
            "new",
            F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0)),
        )
        .groupBy("shard", "slot")
        .agg(
            F.sum("new").alias("n_hit"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    return (
        index.texts()
        .join(hits, ["shard", "slot"], "left")
        .selectExpr(
            "id", "n_words", "nvl(n_hit, 0) AS n_hit", "nvl(items, array()) AS items"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop rows whose text contains any word window from ``items`` (``item_id``, ``text``).

    All columns are preserved, and rows with null text are kept. Duplicate rows and rows with a
    null id are evaluated on their own text.
    """
    keyed_docs = with_row_keys(docs, id_column, text_column)
    matches = PositionalIndex.build(keyed_docs, "key").matches(
        items, window=window, slop=slop
    )
    contaminated_keys = matches.select(F.col("id").alias("key")).distinct()
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")
