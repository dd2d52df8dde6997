"""Deduplicate rows by key.

These operators use aggregations rather than ranking windows. With map-side partial aggregation,
even a key with billions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Sorting ascending by these columns orders rows from earliest to latest delivery.
DELIVERY_ORDER = ("ingested_at", "input_file", "line_no")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. The other columns break ties."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the earliest row for each key according to ``order_by``. The other columns break ties."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
