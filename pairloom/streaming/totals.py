"""Streaming jobs that maintain running totals: a layout's reducer load, and sparse vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.text import byte_length
from pairloom.operators.features import INFINITY
from pairloom.operators.records import replicate_cells
from pairloom.plans.layouts import DEFAULT_PRIME, AffineLayout
from pairloom.sources.store import KeyedTable, pin_settings
from pairloom.streaming.feeds import OBSERVATIONS, deduplicate_upserts
from pairloom.streaming.job import StreamJob

DAY_MICROSECONDS = 86_400_000_000


class DailyReducerLoad(StreamJob):
    """Aggregates upsert load (``copies`` and ``cost_bytes``) by affine key and UTC day."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, prime: int = DEFAULT_PRIME
    ) -> None:
        super().__init__(spark, folder)
        self._layout = AffineLayout(0, prime)
        pin_settings(self.folder, {"prime": prime})
        self._totals = KeyedTable(
            self.folder / "totals",
            "change_date date, k1 bigint, k2 bigint, copies bigint, cost_bytes bigint",
            ["change_date", "k1", "k2"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Use epoch microseconds so that the date is independent of the session time zone.
        utc_midnight = f"unix_micros(changed_at) - pmod(unix_micros(changed_at), {DAY_MICROSECONDS})"
        changes_df = deduplicate_upserts(
            stream_df.filter("changed_at IS NOT NULL")
        ).select(
            F.expr(
                f"date_from_unix_date(int(({utc_midnight}) div {DAY_MICROSECONDS})) AS change_date"
            ),
            F.expr(f"pmod(item_id, {self._layout.prime**2}) AS cell"),
            (byte_length(F.array_join("tokens", "")) + self._layout.overhead).alias(
                "bytes"
            ),
        )
        return (
            replicate_cells(changes_df, self._layout)
            .groupBy(*self._totals.keys)
            .agg(F.count("*").alias("copies"), F.sum("bytes").alias("cost_bytes"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.merge(batch_id, lambda: batch_df.hint("rebalance"))

    def result(self) -> DataFrame:
        return self._totals.read()


class VectorTable(KeyedTable):
    """Sparse vector entries. Each version holds deltas that add to a row instead of replacing it."""

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        affected_df = base_df.join(changes_df, self.keys, "left_semi").unionByName(
            changes_df.drop("part")
        )
        return _sum_observations(affected_df).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )


class LiveSparseVectors(StreamJob):
    """Maintains the total ``weight`` per item and feature; null once any weight is non-finite.

    Totals are stored only in the table. The query is stateless, and each micro-batch writes only
    its own partial sums.
    """

    feed = OBSERVATIONS

    def __init__(
        self, spark: SparkSession, folder: str, versions_per_snapshot: int = 32
    ) -> None:
        super().__init__(spark, folder)
        self._vectors = VectorTable(
            self.folder / "vectors",
            "item_id bigint, feature_id bigint, weight double, observations bigint,"
            " last_observed_at timestamp",
            ["item_id", "feature_id"],
            versions_per_snapshot=versions_per_snapshot,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("feature_id IS NOT NULL AND weight IS NOT NULL").select(
            "item_id",
            "feature_id",
            F.when(F.abs("weight") < INFINITY, F.col("weight")).alias("weight"),
            F.lit(1).alias("observations"),
            F.col("observed_at").alias("last_observed_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._vectors.merge(batch_id, lambda: _sum_observations(batch_df))

    def result(self) -> DataFrame:
        return self._vectors.read()


def _sum_observations(df: DataFrame) -> DataFrame:
    return df.groupBy("item_id", "feature_id").agg(
        F.expr("if(count(weight) = count(*), sum(weight), NULL) AS weight"),
        F.sum("observations").alias("observations"),
        F.max("last_observed_at").alias("last_observed_at"),
    )
