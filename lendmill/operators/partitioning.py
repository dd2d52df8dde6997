"""Helpers for choosing partition and task counts for the Spark session."""

import math

from pyspark.sql import DataFrame

# A task can comfortably sort this many narrow rows in memory.
ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    df: DataFrame, total_size: int, max_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that saturates the cluster and keeps each task within ``max_per_task``.

    Unlike the shuffle partition setting, this scales with the data, so task memory stays bounded.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / max_per_task),
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to just enough partitions to saturate the cluster, without a shuffle.

    Every task sends a full sketch to a single merge task. With one task per file split, the cost
    of that merge would grow with the data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(get_shuffle_partitions(df), 4 * num_cores))
