"""Lending volume, pricing and concentration reports built from the loan feature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from lendmill.functions.dates import month_start, week_start
from lendmill.functions.numbers import cents, int_div, ceil_div, sum_where
from lendmill.functions.text import folded
from lendmill.operators.joins import equi_join
from lendmill.operators.partitioning import estimate_task_count
from lendmill.operators.running import (
    rank_distinct_values,
    with_running_total,
    value_at_rank,
)

# The bank's sales channels, in lower case.
CHANNELS = ("web", "app", "branch", "phone", "dealer")

CUBE_DIMENSIONS = ("month", "payment_period", "evaluation_chan", "category")

# A task keeps up to 16 subtotals per loan in memory. Affects performance only, not results.
CUBE_LOANS_PER_TASK = 100_000


def kpi_cube(features: DataFrame) -> DataFrame:
    """Compute KPIs per currency for every subset of month, term, channel and category.

    ``rolled_up`` is a bitmask of the aggregated dimensions (8, 4, 2 and 1, respectively). With
    grouping sets, the exact borrower count would shuffle every customer once per subtotal.
    Instead, partial aggregates are repartitioned by customer and expanded into all subtotals
    within each partition. The partition count scales with the number of loans.
    """
    avg_columns = {
        "avg_loan_amount": "loan_amount",
        "avg_interest_rate": "interest_rate",
        "avg_score": "health_score",
    }
    partial_aggs = {
        "loans": F.count("*"),
        **{name: F.sum(name) for name in avg_columns.values()},
        **{f"{name}_count": F.count(name) for name in avg_columns.values()},
    }
    merge_aggs = [F.sum(name).alias(name) for name in partial_aggs]
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(1 << bit) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    group_keys = ["currency_type", "rolled_up", *CUBE_DIMENSIONS]
    return (
        features.withColumn("month", month_start("date"))
        .groupBy("currency_type", *CUBE_DIMENSIONS, "customer_id")
        .agg(*[expr.alias(name) for name, expr in partial_aggs.items()])
        .repartition(
            estimate_task_count(features, features.count(), CUBE_LOANS_PER_TASK),
            "customer_id",
        )
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(2 ** len(masked_dimensions) - 1)))
        )
        .withColumns(masked_dimensions)
        .groupBy(*group_keys, "customer_id")
        .agg(*merge_aggs)
        .groupBy(*group_keys)
        .agg(F.count("customer_id").alias("borrowers"), *merge_aggs)
        .select(
            *group_keys,
            "loans",
            "borrowers",
            col("loan_amount").alias("total_loan_amount"),
            *[
                try_divide(name, f"{name}_count").alias(alias)
                for alias, name in avg_columns.items()
            ],
        )
    )


def channel_mix(features: DataFrame) -> DataFrame:
    """Aggregate weekly lending by currency and category, pivoted by sales channel."""
    group_keys = ["week_start", "currency_type", "category"]
    normalized_channel = folded("evaluation_chan")
    return (
        features.withColumn("week_start", week_start("date"))
        .groupBy(*group_keys, "evaluation_chan")
        .agg(F.count("*").alias("loans"), F.sum("loan_amount").alias("amount"))
        .withColumn(
            "channel",
            when(normalized_channel.isin(*CHANNELS), normalized_channel).otherwise(
                "other"
            ),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("loans").alias("loans"),
            *[
                sum_where(col("channel") == channel, "amount").alias(
                    f"{channel}_amount"
                )
                for channel in (*CHANNELS, "other")
            ],
        )
    )


def rolling_volume(features: DataFrame) -> DataFrame:
    """Compute daily lending per currency and channel, with 7-day, month-to-date and week-ago totals."""
    group_keys = ["currency_type", "evaluation_chan"]
    daily_totals = (
        _drop_null_dates(features)
        .groupBy(*group_keys, "date")
        .agg(
            F.count("*").alias("loans"),
            zeroifnull(F.sum("loan_amount")).alias("amount"),
        )
    )
    date_window = Window.partitionBy(*group_keys).orderBy(unix_date("date"))
    month_window = Window.partitionBy(*group_keys, month_start("date")).orderBy("date")
    return daily_totals.withColumns(
        {
            "loans_7d": F.sum("loans").over(date_window.rangeBetween(-6, 0)),
            "amount_7d": F.sum("amount").over(date_window.rangeBetween(-6, 0)),
            "month_to_date": F.sum("amount").over(month_window),
            "amount_week_before": F.sum("amount").over(
                date_window.rangeBetween(-7, -7)
            ),
        }
    )


def top_borrowers(features: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest borrowers per month, currency and category, with their share of the total.

    Spark applies the rank limit before the shuffle, so a group's task receives only the
    top rows from each partition.
    """
    group_keys = ["month", "currency_type", "category"]
    loans = _with_positive_cents(_drop_null_dates(features)).withColumn(
        "month", month_start("date")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_cents"), "customer_id"
    )
    top_ranked = (
        loans.groupBy(*group_keys, "customer_id")
        .agg(F.count("*").alias("loans"), F.sum("cents").alias("total_cents"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
    )
    group_totals = loans.groupBy(*group_keys).agg(F.sum("cents").alias("group_cents"))
    return equi_join(
        top_ranked, group_totals, group_keys, "inner", null_safe=True
    ).select(
        *group_keys,
        "position",
        "customer_id",
        "loans",
        "total_cents",
        try_divide("total_cents", "group_cents").alias("share"),
    )


def exposure_concentration(features: DataFrame) -> DataFrame:
    """Bucket each currency's borrowers into percentiles by total amount borrowed, largest first."""
    borrowers = (
        _with_positive_cents(features)
        .groupBy("currency_type", "customer_id")
        .agg(F.sum("cents").alias("cents"))
    )
    ranked = with_running_total(
        borrowers, ["currency_type"], [desc("cents"), "customer_id"], lit(1), "rank"
    )
    percentile = ceil_div(100 * col("rank"), col("rank_total")).cast("int")
    percentiles = ranked.groupBy("currency_type", percentile.alias("percentile")).agg(
        F.count("*").alias("borrowers"),
        F.sum("cents").alias("total_cents"),
        F.min("cents").alias("min_cents"),
    )
    currency_window = Window.partitionBy("currency_type")
    exposure = F.sum("total_cents")
    share = try_divide(
        exposure.over(currency_window.orderBy("percentile")),
        exposure.over(currency_window),
    )
    return percentiles.withColumn("cumulative_share", share)


def rates_by_score_band(features: DataFrame, band_width: int = 20) -> DataFrame:
    """Compute the amount-weighted and exact median rates by currency, term and health score band."""
    group_keys = ["currency_type", "payment_period", "score_band"]
    priced_loans = features.filter(
        "loan_amount > 0 AND interest_rate IS NOT NULL"
    ).withColumn("score_band", floor(col("health_score") / band_width) * band_width)
    rates = rank_distinct_values(
        priced_loans, group_keys, "interest_rate", F.sum("loan_amount").alias("amount")
    )
    group_size = col("rank_total")
    lower_median = value_at_rank("interest_rate", ceil_div(group_size, 2))
    upper_median = value_at_rank("interest_rate", int_div(group_size, 2) + 1)
    return rates.groupBy(*group_keys).agg(
        F.sum("copies").alias("loans"),
        F.sum("amount").alias("total_amount"),
        F.expr("sum(amount * interest_rate) / sum(amount)").alias("weighted_rate"),
        ((lower_median + upper_median) / 2).alias("median_rate"),
    )


def borrower_cohorts(features: DataFrame) -> DataFrame:
    """Compute weekly repeat borrowing for cohorts defined by the week of a customer's first loan."""
    weekly_counts = (
        _drop_null_dates(features)
        .groupBy("customer_id", week_start("date").alias("week"))
        .count()
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = (
        weekly_counts.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.sum("count").alias("loans"), F.count("*").alias("borrowers"))
    )
    # Every member borrows in the cohort's first week, so the maximum weekly count is its size.
    cohort_size = F.max("borrowers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "repeat_share": col("borrowers") / cohort_size}
    )


def _drop_null_dates(features: DataFrame) -> DataFrame:
    return features.filter("date IS NOT NULL")


def _with_positive_cents(features: DataFrame) -> DataFrame:
    return features.filter("loan_amount > 0").withColumn(
        "cents", cents(col("loan_amount"))
    )
