"""Loan features: loans enriched with a snapshot of the customer's finances.

The functions differ in which snapshot is joined to a loan. All take snapshots as delivered and
use salted joins, because a single account can hold a large share of the loans.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, last, lit, struct, when, xxhash64

from lendmill.functions.dates import utc_day
from lendmill.operators.days import with_max_per_key
from lendmill.operators.dedup import DELIVERY_ORDER
from lendmill.operators.joins import (
    find_hot_keys_from_counts,
    many_to_many_join,
    salted_join,
)
from lendmill.operators.key_filter import KeyBloomFilter
from lendmill.plans.cleaning import fill_defaults, flag_high_risk, flag_risky
from lendmill.plans.customers import drop_null_customer_ids
from lendmill.plans.snapshots import (
    SNAPSHOT_KEY,
    SNAPSHOT_VALUE_COLUMNS,
    daily_snapshots,
    has_key,
)
from lendmill.session import checkpoint_with_metrics

LOAN_VALUE_COLUMNS = (
    "payment_period",
    "loan_amount",
    "currency_type",
    "evaluation_chan",
    "interest_rate",
)
FEATURE_COLUMNS = ("date", "customer_id", *LOAN_VALUE_COLUMNS, *SNAPSHOT_VALUE_COLUMNS)


def build_same_load_features(loans: DataFrame, delivered: DataFrame) -> DataFrame:
    """Join each loan to all of its customer's snapshot rows ingested on the same UTC day.

    The daily run uses this join. Output rows take the snapshot date; the loan date is ignored, and
    loans whose customer has no snapshot in that day's loads are dropped. All rows for a loan
    share a ``loan_key``, a hash identifying its source line.
    """
    load_day = utc_day("ingested_at").alias("load_day")
    loan_key = xxhash64(*DELIVERY_ORDER).alias("loan_key")
    left = drop_null_customer_ids(loans).select(
        "customer_id", load_day, loan_key, *LOAN_VALUE_COLUMNS
    )
    right = drop_null_customer_ids(delivered).select(
        *SNAPSHOT_KEY, load_day, *SNAPSHOT_VALUE_COLUMNS
    )
    joined = many_to_many_join(left, fill_defaults(right), ["customer_id", "load_day"])
    return flag_risky(joined.select(*FEATURE_COLUMNS, "loan_key"))


def build_same_day_features(
    loans: DataFrame, delivered: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each dated loan to its customer's same-day snapshot and add both risk flags.

    With ``how="left"``, unmatched loans are kept with nulls in the added columns. The delivery
    order columns are optional if snapshots are already unique per customer and day. The result is
    clustered by day, so it can be written without another shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            f"A loan meets its snapshot in an inner or a left join, not {how!r}"
        )
    order_cols = [name for name in DELIVERY_ORDER if name in delivered.columns]
    snapshots = delivered.filter(has_key()).withColumn(
        "latest", struct(*order_cols, *SNAPSHOT_VALUE_COLUMNS)
    )
    if how == "inner":
        # Before the shuffle, filter out rows on either side that cannot match.
        loans = loans.filter(has_key())
        snapshots = KeyBloomFilter(loans, SNAPSHOT_KEY).passing(snapshots)
    has_snapshot = col("latest").isNotNull()
    joined = with_max_per_key(loans, snapshots, SNAPSHOT_KEY, "latest").filter(
        has_snapshot | (how == "left")
    )
    flattened = joined.withColumns(
        {name: col("latest")[name] for name in SNAPSHOT_VALUE_COLUMNS}
    )
    flagged = flag_high_risk(flag_risky(fill_defaults(flattened)))
    added_cols = [name for name in flagged.columns if name not in joined.columns]
    return flagged.withColumns(
        {name: when(has_snapshot, col(name)) for name in added_cols}
    ).drop("latest")


def as_of_features(loans: DataFrame, delivered: DataFrame) -> DataFrame:
    """Left-join each dated loan to its customer's latest snapshot on or before the loan date.

    The as-of lookup runs over each customer's distinct loan dates rather than individual loans, so
    a window holds at most two rows per calendar day. The result is then equi-joined to the loans.
    """
    snapshots = fill_defaults(daily_snapshots(delivered)).select(
        *SNAPSHOT_KEY,
        lit(False).alias("borrowed"),
        struct(col("date").alias("snapshot_date"), *SNAPSHOT_VALUE_COLUMNS).alias(
            "snapshot"
        ),
    )
    daily_counts, metrics = checkpoint_with_metrics(
        loans.groupBy(*SNAPSHOT_KEY).count(), loans="coalesce(sum(count), 0)"
    )
    loan_days = daily_counts.filter(has_key()).drop("count")
    timeline = snapshots.unionByName(
        loan_days.withColumn("borrowed", lit(True)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("date", "borrowed")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_snapshots = (
        timeline.withColumn(
            "snapshot", last("snapshot", ignorenulls=True).over(running_window)
        )
        .filter("borrowed AND snapshot IS NOT NULL")
        .select(*SNAPSHOT_KEY, "snapshot.*")
    )
    hot_keys = find_hot_keys_from_counts(daily_counts, SNAPSHOT_KEY, metrics["loans"])
    joined = salted_join(loans, as_of_snapshots, SNAPSHOT_KEY, "left", hot=hot_keys)
    return joined.withColumn("snapshot_age_days", datediff("date", "snapshot_date"))
