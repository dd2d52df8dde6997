"""Running aggregates and exact order statistics for groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows into ordered slices, splitting large groups as needed. Each slice computes its own window and
combines the result with the carry-over from the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    when,
    zeroifnull,
)

from lendmill.operators.joins import equi_join
from lendmill.session import checkpoint_with_metrics

Order = Sequence[Column | str]


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value`` per group, including the current row.

    The group total is added as ``{output_col}_total``. A constant value of 1 gives row numbers.
    ``order_by`` must be unique within each group.
    """
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        value,
        output_col,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of non-null ``value`` per group, including the current row."""
    return _with_running_aggregate(
        df, keys, order_by, value, output_col, F.max, greatest
    ).drop(f"{output_col}_total")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, for exact quantiles with ``value_at_rank``.

    ``copies`` is the value's row count, ``rank`` is the position of its last row in ascending
    order, and ``rank_total`` is the group size. ``extra_aggs`` are additional aggregates.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        count("*").alias("copies"), *extra_aggs
    )
    return with_running_total(histogram, keys, [value_col], col("copies"), "rank")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate ``rank_distinct_values`` output to the value at a 1-based ascending rank."""
    return F.min(when(col("rank") >= rank, col(value_col)))


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are nondeterministic, so checkpoint the slices before reading them twice.
    sliced, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_value": value}
        ),
        slices="coalesce(max(_slice), 0) + 1",
    )
    slice_keys = ["_slice", *keys]

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only the first and last group of a slice can span other slices. That leaves at most two
    # rows per shuffle partition, which bounds the broadcast size.
    carryovers = (
        sliced.groupBy(*slice_keys)
        .agg(agg_fn("_value").alias("_value"))
        .select(
            *slice_keys,
            agg_fn("_value").over(preceding_slices).alias("_carry"),
            agg_fn("_value").over(all_slices).alias("_whole"),
            count("*").over(all_slices).alias("_slices"),
        )
        .filter("_slices > 1")
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep one slice per task: hash partitioning could co-locate several slices of a hot group.
    repartitioned = sliced.repartitionById(metrics["slices"], "_slice")
    return equi_join(
        repartitioned, broadcast(carryovers), slice_keys, "left", null_safe=True
    ).select(
        *df.columns,
        combine_fn(agg_fn("_value").over(running_window), col("_carry")).alias(
            output_col
        ),
        coalesce("_whole", agg_fn("_value").over(full_window)).alias(
            f"{output_col}_total"
        ),
    )
