"""Base class for streaming jobs, with support for backfilling from a stored table."""

import itertools
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairloom.plans.limits import clamp_task_count
from pairloom.plans.scratch import materialize, scratch_scope, settings_in_force
from pairloom.plans.skew import ROWS_PER_TASK
from pairloom.sources.folders import Folder
from pairloom.sources.store import pin_settings, publish
from pairloom.streaming.feeds import CHANGES, Feed

# Deduplication state retains every change id, so store it on disk rather than on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one directory.

    On restart, Spark replays the unfinished micro-batch with the same batch id, and the tables skip
    batch ids they have already committed. This gives exactly-once semantics.
    """

    feed: ClassVar[Feed] = CHANGES
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filters and any stateful operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with a prepared, non-empty micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"1 minute"``), or process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query captures its session's configuration when it starts.
        with settings_in_force(stream_df.sparkSession, ROCKSDB_STATE_CONF):
            return (
                self.prepare(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", (self.folder / "checkpoint").path)
                .foreachBatch(self._handle)
                .trigger(**trigger)
                .start()
            )

    def backfill(self, history_df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay a stored table through the job in arrival order and return the result.

        Rows are written unchanged to the ``landing`` directory in deliveries of roughly equal size.
        The query stops after each delivery and restarts from its checkpoint.
        """
        arrival_time = F.coalesce(F.unix_seconds(self.feed.arrival), F.lit(0))
        quantiles = [step / deliveries for step in range(1, deliveries + 1)]

        def plan_backfill() -> dict:
            upper_bounds, row_count = history_df.agg(
                F.percentile_approx(arrival_time, quantiles), F.count("*")
            ).first()
            return {
                "borders": sorted(set((upper_bounds or [])[:-1])),
                "rows": row_count,
            }

        plan = pin_settings(self.folder / "backfill", {}, plan_backfill)
        landing_dir = self.folder / "landing"
        session = _create_stream_session(
            self.spark, clamp_task_count(history_df, plan["rows"] / ROWS_PER_TASK)
        )
        time_ranges = itertools.pairwise([-(2**62), *plan["borders"], 2**62])
        for delivery_id, (start, end) in enumerate(time_ranges):
            delivery_df = history_df.filter(
                (arrival_time > start) & (arrival_time <= end)
            )
            publish(landing_dir, f"delivery-{delivery_id}", lambda df=delivery_df: df)
            self.start(self.feed.read(session, landing_dir.path)).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so that the stateful operators run exactly once and to completion.
        with scratch_scope(self.spark):
            materialized_df = materialize(batch_df, self.spark)
            if not materialized_df.isEmpty():
                self.store(materialized_df, batch_id)


def _create_stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create a session with the SQL config of ``spark`` and the given state partition count."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session
