"""Streaming sources backed by directories of incoming Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Feed:
    """A streaming source, defined by its ``schema`` and its ``arrival`` timestamp column."""

    schema: str
    arrival: str

    def read(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Recursively read the files arriving under ``path`` as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


CHANGES = Feed(
    "change_id bigint, item_id bigint, change_kind string, tokens array<string>,"
    " changed_at timestamp, received_at timestamp",
    arrival="received_at",
)
OBSERVATIONS = Feed(
    "item_id bigint, feature_id bigint, weight double, observed_at timestamp",
    arrival="observed_at",
)


def deduplicate_upserts(changes_df: DataFrame) -> DataFrame:
    """Return upserts with a non-null ``item_id``, dropping duplicates however late they arrive.

    Every ``change_id`` is retained in the on-disk state store. A watermark would bound that state,
    but it would also silently drop a change whose first delivery is late.
    """
    upserts_df = changes_df.filter("change_kind = 'upsert' AND item_id IS NOT NULL")
    return upserts_df.dropDuplicates(["change_id"])
