"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
Spark accurate size statistics for broadcast decisions.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairloom.sources.folders import Folder

# Scratch tables hold mostly unsorted hashes and are read in full, so these features only add cost.
WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCRATCH_SCOPE: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _create_run_folder(spark: SparkSession, shared: str) -> Folder:
    """Create a unique folder for this run that is deleted when the application exits."""
    folder = Folder(spark, shared) / f"pairloom-{uuid.uuid4().hex}"
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    parent = _SCRATCH_SCOPE.get() or _create_run_folder(
        spark, get_checkpoint_dir(spark)
    )
    return (parent / f"{prefix}-{uuid.uuid4().hex}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Useful for long-running applications."""
    folder = Folder(spark, new_scratch_path(spark, "scope"))
    token = _SCRATCH_SCOPE.set(folder)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def settings_in_force(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring on exit those that had to be changed."""
    current = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when each query ends rather than at garbage collection."""
    return settings_in_force(spark, {SHUFFLE_CLEANUP_KEY: "true"})


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``session`` if given."""
    spark = session or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Materialize ``df``, collecting its row count (``rows``) and ``metrics`` in the same pass.

    An aggregate over no rows is reported as 0.
    """
    observation = Observation()
    metrics = {"rows": F.count("*"), **metrics}
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(df.observe(observation, *metric_cols))
    return table, SimpleNamespace(
        **{name: value or 0 for name, value in observation.get.items()}
    )
