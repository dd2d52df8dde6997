"""Repartition by day so that a per-key operation and the subsequent write share one shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    pmod,
    split,
    unix_date,
    xxhash64,
)

from lendmill.operators import joins
from lendmill.operators.partitioning import estimate_task_count
from lendmill.session import run_concurrently

TASK_COLUMN = "_task"

# Dates are bucketed modulo this many days, which bounds the rows collected to the driver.
_CYCLE_DAYS = 512


def count_rows_by_day(df: DataFrame) -> list[int]:
    """Return the row count of each day bucket, followed by the count of rows with a null ``date``."""
    counts = dict(df.groupBy(_day_in_cycle()).count().collect())
    return [counts.get(day, 0) for day in range(_CYCLE_DAYS + 1)]


def cluster_by_day(
    df: DataFrame, keys: Sequence[str], day_counts: Sequence[int] | None = None
) -> DataFrame:
    """Repartition ``df`` evenly with few days per partition, adding the partition id as ``TASK_COLUMN``.

    Rows are range-partitioned by day and, within each day, by a hash of ``keys``. Grouping by
    ``TASK_COLUMN``, date and keys then needs no shuffle, and a write partitioned by day produces
    about one file per day plus one per task. Pass the result of ``count_rows_by_day`` as
    ``day_counts`` if it is already available.
    """
    offsets = [0, *accumulate(day_counts or count_rows_by_day(df))]
    total = max(offsets[-1], 1)
    num_partitions = min(
        estimate_task_count(df, total), max(total // joins.SMALLEST_PIECE_ROWS, 1)
    )
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    start = offsets_array[_day_in_cycle()]
    end = offsets_array[_day_in_cycle() + 1]
    position = start + pmod(xxhash64(*keys), greatest(end - start, lit(1)))
    partition_id = least(
        (position / total * num_partitions).cast("int"), lit(num_partitions - 1)
    )
    return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
        num_partitions, TASK_COLUMN
    )


def with_max_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add to each ``left`` row the maximum ``value_col`` of the ``right`` rows with the same key.

    ``keys`` must include ``date`` and be non-null on the right. Unmatched rows get null. Each side
    is shuffled once, with hot keys salted, and the result is clustered by day.
    """
    hot_keys, day_counts = run_concurrently(
        left.sparkSession,
        lambda: joins.find_hot_keys(left, keys),
        lambda: count_rows_by_day(left.select("date").union(right.select("date"))),
    )
    salted, replicated, salt_cols = joins.salt_hot_keys(
        left, right.select(*keys, value_col), keys, hot_keys, "_salt"
    )
    combined = salted.withColumn("_is_left", lit(True)).unionByName(
        replicated, allowMissingColumns=True
    )
    max_value = F.max(value_col).over(
        Window.partitionBy(*keys, *salt_cols, TASK_COLUMN)
    )
    return (
        cluster_by_day(combined, [*keys, *salt_cols], day_counts)
        .withColumn(value_col, max_value)
        .filter("_is_left")
        .select(
            *keys, *(column for column in left.columns if column not in keys), value_col
        )
    )


def _day_in_cycle() -> Column:
    return coalesce(pmod(unix_date("date"), lit(_CYCLE_DAYS)), lit(_CYCLE_DAYS))
