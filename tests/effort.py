"""Helpers for measuring shuffle volume and output size."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle writes by the block's jobs; ``rows`` and ``bytes`` are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    metrics.rows = sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    metrics.bytes = sum(
        store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def measure_parquet_bytes(df: DataFrame, output_dir: Path) -> int:
    """Write ``df`` as Parquet and return the total file size in bytes."""
    df.write.parquet(str(output_dir))
    return sum(file.stat().st_size for file in output_dir.glob("*.parquet"))
