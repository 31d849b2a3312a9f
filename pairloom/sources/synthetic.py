"""Synthetic records for testing a layout at any scale before real data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.plans.skew import BYTES_PER_TASK

# Default dataset size: characters per payload, and number of records.
DEFAULT_RECORD_SIZE = 100
DEFAULT_RECORD_COUNT = 3000


def synthetic_records(
    spark: SparkSession,
    count: int = DEFAULT_RECORD_COUNT,
    size: int = DEFAULT_RECORD_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Generate records ``1..count`` with random alphanumeric payloads of length ``size``.

    Each payload depends only on the seed and record id, so task retries produce the same rows.
    """
    if count < 0 or size < 0:
        raise ValueError(
            f"record count and size must not be negative, got {count} and {size}"
        )
    # A SHA-384 digest is 64 Base64 characters. Removing "+" and "/" leaves about 62 uniformly
    # distributed alphanumeric characters; assuming only 48 gives an ample safety margin.
    digests = F.transform(
        F.sequence(F.lit(0), F.lit(size // 48 + 1)),
        lambda index: F.base64(
            F.unhex(F.sha2(F.concat_ws(":", F.lit(seed), "id", index), 384))
        ),
    )
    payload = F.substring(
        F.regexp_replace(F.array_join(digests, ""), "[+/]", ""), 1, size
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count * size // BYTES_PER_TASK
    )
    ids_df = spark.range(1, count + 1, numPartitions=num_partitions)
    return ids_df.select(F.col("id").alias("record_id"), payload.alias("payload"))
