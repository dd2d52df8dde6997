"""Approximate aggregations that scan the input once and shuffle mergeable sketches instead of rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from lendmill.operators.partitioning import coalesce_for_sketching
from lendmill.operators.running import with_running_total
from lendmill.plans.customers import drop_null_customer_ids
from lendmill.plans.snapshots import has_key
from lendmill.session import checkpoint

# A theta sketch of 2^14 hashes is exact up to that many borrowers, with a 0.8% standard error above
# that. It retains the smallest hashes, so duplicates and row order do not affect the result.
SKETCH_LG_NOM_ENTRIES = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# This many counters keep the count error below 0.05% of the channel's loans.
MAX_TRACKED_BORROWERS = 6_000
COUNT_ERROR = 0.001


def distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct borrowers per channel and date."""
    daily_sketches = (
        loans.filter(has_key())
        .groupBy("evaluation_chan", "date")
        .agg(count("*").alias("loans"), _borrower_sketch())
    )
    date_window = Window.partitionBy("evaluation_chan").orderBy(unix_date("date"))
    merged_sketch = theta_union_agg("borrowers", SKETCH_LG_NOM_ENTRIES)
    sketches = {
        "borrowers_day": col("borrowers"),
        "borrowers_7d": merged_sketch.over(date_window.rangeBetween(-6, 0)),
        "borrowers_to_date": merged_sketch.over(date_window),
    }
    estimates = [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return daily_sketches.select("evaluation_chan", "date", "loans", *estimates)


def channel_overlap(loans: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of borrowers for each pair of channels.

    Only the per-channel sketches are joined, pairing each channel with those that sort after it.
    """
    sketches = (
        coalesce_for_sketching(drop_null_customer_ids(loans))
        .filter("evaluation_chan IS NOT NULL")
        .groupBy("evaluation_chan")
        .agg(_borrower_sketch())
    )
    single_group = checkpoint(sketches.withColumn("list", lit(0)))
    channels = with_running_total(
        single_group, ["list"], ["evaluation_chan"], lit(1), "number"
    )
    left = channels.filter("number < number_total").selectExpr(
        "evaluation_chan AS channel_a",
        "borrowers AS a",
        "explode(sequence(number + 1, number_total)) AS number",
    )
    right = channels.selectExpr(
        "evaluation_chan AS channel_b", "borrowers AS b", "number"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_LG_NOM_ENTRIES))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(right, "number").select(
        "channel_a",
        "channel_b",
        union_size.alias("borrowers_either"),
        least(intersection_size, union_size).alias("borrowers_both"),
    )


def _borrower_sketch() -> Column:
    # Hash the id first, because the sketch ignores empty strings.
    return theta_sketch_agg(xxhash64("customer_id"), SKETCH_LG_NOM_ENTRIES).alias(
        "borrowers"
    )


def amount_quantiles(features: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 loan amounts per currency, channel and category."""
    group_keys = ["currency_type", "evaluation_chan", "category"]
    estimates = percentile_approx(
        "loan_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        features.filter("loan_amount IS NOT NULL")
        .groupBy(*group_keys)
        .agg(count("*").alias("loans"), estimates.alias("amounts"))
        .select(
            *group_keys,
            "loans",
            *[col("amounts")[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def heavy_borrowers(loans: DataFrame, share: float = 0.01) -> DataFrame:
    """Return customers with at least ``share`` of a channel's loans, and their estimated counts.

    There are no false negatives, but a customer who is below the threshold by less than 0.2% of
    the channel's loans may be included.
    """
    threshold = share - COUNT_ERROR
    top_k = expr(
        f"approx_top_k(customer_id, {int(2 / threshold)}, {MAX_TRACKED_BORROWERS})"
    )
    return (
        coalesce_for_sketching(drop_null_customer_ids(loans))
        .groupBy("evaluation_chan")
        .agg(count("*").alias("channel_loans"), top_k.alias("leaders"))
        .select(
            "evaluation_chan",
            inline("leaders").alias("customer_id", "estimated_loans"),
            "channel_loans",
        )
        .filter(col("estimated_loans") >= threshold * col("channel_loans"))
    )
