"""Per-task size limits. These affect execution plans but never change results."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

MAX_TASKS = 100_000


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default."""
        value = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, got {value}")
        return value


# Rows on each side of one tile of a many-to-many join.
TILE_ROWS = Limit("spark.pairloom.tileRows", 1_000)
# Maximum rows per key in a single task; larger keys are salted or sliced.
TASK_ROWS = Limit("spark.pairloom.taskRows", 200_000)
# Maximum vectors and stored values per task for a matrix multiplication.
MATRIX_ROWS = Limit("spark.pairloom.matrixRows", 16_000)
MATRIX_VALUES = Limit("spark.pairloom.matrixValues", 4_000_000)
# Maximum entries of a sparse vector to pack into a single row.
PACKED_ENTRIES = Limit("spark.pairloom.packedEntries", 10_000)
# Rows per bucket of a stored table that is looked up by key.
STORED_ROWS = Limit("spark.pairloom.storedRows", 1_000_000)
# Maximum fixed-width rows to broadcast.
BROADCAST_ROWS = Limit("spark.pairloom.broadcastRows", 500_000)


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def clamp_task_count(df: DataFrame, num_tasks: float) -> int:
    """Round ``num_tasks`` up and clamp it between the default parallelism and ``MAX_TASKS``."""
    return min(max(get_parallelism(df), math.ceil(num_tasks)), MAX_TASKS)


def require_convergence(job_name: str, iterations: int, max_iterations: int) -> None:
    """Raise ``RuntimeError`` if an iterative job reached ``max_iterations`` before converging."""
    if iterations >= max_iterations:
        raise RuntimeError(
            f"{job_name} did not converge in {max_iterations} iterations; allow more"
        )
