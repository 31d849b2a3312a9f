"""Read Parquet tables stored under a common base directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or directory."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
