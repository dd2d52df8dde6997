"""Deduplication and gap filling for customer snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, last, lead, sequence

from lendmill.operators.dedup import DELIVERY_ORDER, latest_per_key
from lendmill.plans.cleaning import SNAPSHOT_DEFAULTS, fill_defaults

SNAPSHOT_KEY = ("customer_id", "date")
SNAPSHOT_VALUE_COLUMNS = tuple(SNAPSHOT_DEFAULTS)


def has_key() -> Column:
    return col("customer_id").isNotNull() & col("date").isNotNull()


def daily_snapshots(
    snapshots: DataFrame, value_cols: Sequence[str] = SNAPSHOT_VALUE_COLUMNS
) -> DataFrame:
    """Return ``value_cols`` from the latest delivery per customer and day, preserving nulls.

    Each customer has at most one row per calendar day regardless of redeliveries, so the result
    is safe to use in a window partitioned by customer.
    """
    valid_df = snapshots.filter(has_key()).select(
        *SNAPSHOT_KEY, *DELIVERY_ORDER, *value_cols
    )
    return latest_per_key(valid_df, SNAPSHOT_KEY).drop(*DELIVERY_ORDER)


def get_latest_snapshots(
    snapshots: DataFrame, value_cols: Sequence[str] = SNAPSHOT_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest delivery for each customer's most recent date, preserving nulls."""
    valid_df = snapshots.filter(has_key()).select(
        *SNAPSHOT_KEY, *DELIVERY_ORDER, *value_cols
    )
    return latest_per_key(valid_df, ["customer_id"], ["date", *DELIVERY_ORDER]).drop(
        *DELIVERY_ORDER
    )


def fill_gaps(snapshots: DataFrame) -> DataFrame:
    """Return a row for every day from each customer's first snapshot to their last.

    Values are forward-filled per customer, with defaults used before the first non-null value.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = daily_snapshots(snapshots).select(
        "customer_id",
        col("date").alias("delivered_on"),
        coalesce(date_sub(lead("date").over(customer_window), 1), "date").alias(
            "holds_until"
        ),
        *[
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in SNAPSHOT_VALUE_COLUMNS
        ],
    )
    exploded = fill_defaults(forward_filled).withColumn(
        "date", explode(sequence("delivered_on", "holds_until"))
    )
    return exploded.selectExpr(
        *SNAPSHOT_KEY, "date = delivered_on AS delivered", *SNAPSHOT_VALUE_COLUMNS
    )
