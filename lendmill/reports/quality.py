"""Data quality reports on the completeness, timeliness and validity of feed deliveries.

Loan dates must already be parsed, unless a function states that it takes data "as delivered".
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendmill.functions.dates import utc_day
from lendmill.functions.numbers import cents, ceil_div, sum_where
from lendmill.operators.dedup import DELIVERY_ORDER, earliest_per_key
from lendmill.operators.joins import Lookup
from lendmill.operators.running import rank_distinct_values, value_at_rank
from lendmill.plans.cleaning import column_or_default, is_risky
from lendmill.plans.snapshots import SNAPSHOT_KEY, SNAPSHOT_VALUE_COLUMNS, has_key
from lendmill.plans.validation import is_record
from lendmill.session import checkpoint
from lendmill.sources.feeds import LOANS, Feed
from lendmill.warehouse.marks import LoadWindow


def column_profile(histories: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute null count, distinct count and top value frequency per feed, load day and column.

    Takes the feeds as delivered. Each is scanned once, regardless of its number of columns.
    """
    return reduce(
        DataFrame.union, [_profile_feed(feed, df) for feed, df in histories.items()]
    )


def _profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        f"{i}, {_text_and_number_sql(name, dtypes[name])}"
        for i, name in enumerate(feed.columns)
    )
    is_null = isnull("text") & isnull("number")
    return (
        df.withColumn("load_day", utc_day("ingested_at"))
        .selectExpr(
            "load_day",
            f"stack({len(feed.columns)}, {stack_args}) AS (place, text, number)",
        )
        .groupBy("load_day", "place", "text", "number")
        .count()
        .groupBy(
            lit(feed.name).alias("feed"),
            "load_day",
            lit(feed.columns)[col("place")].alias("column_name"),
        )
        .agg(
            F.sum("count").alias("records"),
            sum_where(is_null, "count").alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_value_records"),
        )
    )


def _text_and_number_sql(column: str, data_type: str) -> str:
    """Build SQL that represents a column as a (text, number) pair, with the unused side null.

    This avoids the cost of casting numbers to strings.
    """
    if data_type == "string":
        return f"{column}, NULL"
    numeric_sql = f"unix_date({column})" if data_type == "date" else column
    return f"NULL, double({numeric_sql})"


def backlog(
    marks: Mapping[str, datetime], lines: DataFrame, histories: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Report each feed's ingest and merge backlog, and the files its watermarks would skip."""
    feed_backlogs = [
        _compute_feed_backlog(
            LoadWindow.of(feed, marks), lines.filter(col("feed") == feed.name), df
        )
        for feed, df in histories.items()
    ]
    return reduce(DataFrame.union, feed_backlogs)


def _compute_feed_backlog(
    window: LoadWindow, lines: DataFrame, history: DataFrame
) -> DataFrame:
    is_new = col("file_time") > window.last
    landed = lines.select(
        "file_name", is_new.alias("waits"), (is_new & is_record()).alias("record")
    )
    ingested = history.select(
        col("input_file").alias("file_name"),
        col("ingested_at").between(window.first, window.last).alias("pending"),
        (col("ingested_at") > window.last).alias("unmarked"),
    )
    file_stats = (
        landed.unionByName(ingested, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            bool_or("waits").alias("waits"),
            count("pending").alias("loaded_rows"),
            *[count_if(name).alias(name) for name in ("record", "pending", "unmarked")],
        )
    )
    return file_stats.select(
        lit(window.feed.name).alias("feed"),
        lit(window.last).alias("ingest_mark"),
        lit(window.first).alias("transform_mark"),
        F.expr("count_if(waits) AS waiting_files"),
        F.expr("coalesce(sum(record), 0) AS waiting_records"),
        F.expr("count_if(NOT waits AND loaded_rows = 0) AS skipped_files"),
        F.expr("coalesce(sum(pending), 0) AS pending_rows"),
        F.expr("coalesce(sum(unmarked), 0) AS unmarked_rows"),
    )


def loan_outcomes(loans: DataFrame, delivered: DataFrame) -> DataFrame:
    """Summarize loans per load day and currency by their outcome in the same-day feature join.

    The outcome is ``matched`` or the reason no snapshot matched. Loans are pre-aggregated per
    customer and day before they are joined to the snapshots.
    """
    group_cols = ["load_day", "currency_type"]
    loan_totals = (
        loans.withColumn("load_day", utc_day("ingested_at"))
        .groupBy(*group_cols, *SNAPSHOT_KEY)
        .agg(count("*").alias("loans"), F.sum("loan_amount").alias("total_amount"))
    )
    snapshot_keys = (
        delivered.select(*SNAPSHOT_KEY).distinct().withColumn("has_day", lit(True))
    )
    customers = (
        delivered.select("customer_id").distinct().withColumn("is_known", lit(True))
    )
    outcome = (
        when(col("customer_id").isNull(), "missing_id")
        .when(col("date").isNull(), "bad_date")
        .when(col("is_known").isNull(), "unknown_customer")
        .when(col("has_day").isNull(), "no_snapshot")
        .otherwise("matched")
    )
    return (
        loan_totals.join(snapshot_keys, list(SNAPSHOT_KEY), "left")
        .join(customers, "customer_id", "left")
        .groupBy(*group_cols, outcome.alias("outcome"))
        .agg(F.sum("loans").alias("loans"), F.sum("total_amount").alias("total_amount"))
    )


def arrival_lags(histories: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute the distribution of days from business date to ingestion for each dated feed."""
    lag = datediff(utc_day("ingested_at"), "date").alias("lag_days")
    feed_lags = [
        df.select(lit(feed.name).alias("feed"), lag)
        for feed, df in histories.items()
        if "date" in feed.columns
    ]
    lag_counts = reduce(DataFrame.union, feed_lags).groupBy("feed", "lag_days").count()
    has_lag = col("lag_days").isNotNull()
    dated_count = F.sum(when(has_lag, col("count")))
    feed_window = Window.partitionBy("feed")
    share = dated_count.over(feed_window.orderBy("lag_days")) / dated_count.over(
        feed_window
    )
    return lag_counts.select(
        "feed",
        "lag_days",
        col("count").alias("records"),
        when(has_lag, share).alias("cumulative_share"),
    )


def resent_deliveries(loans: DataFrame) -> DataFrame:
    """Return deliveries that duplicate an earlier one, comparing their loans as delivered.

    A delivery's fingerprint is its row count and two sums of independent 64-bit row hashes. The
    sums are order-independent, sensitive to duplicate rows and computed without shuffling loans.
    """
    delivery_key = ["ingested_at", "input_file"]
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    hash_cols = [*[col(name).isNull() for name in LOANS.columns], *LOANS.columns]
    checksums = {
        f"sum_{seed}": F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(20, 0)"))
        for seed in (1, 2)
    }
    fingerprint_cols = ["loans", *checksums]
    deliveries = checkpoint(
        loans.groupBy(*delivery_key).agg(
            count("*").alias("loans"),
            *[expr.alias(name) for name, expr in checksums.items()],
        )
    )
    originals = earliest_per_key(
        deliveries, fingerprint_cols, delivery_key
    ).withColumnsRenamed(
        {"ingested_at": "original_ingested_at", "input_file": "original_file"}
    )
    return (
        Lookup(originals, fingerprint_cols)
        .attach_to(deliveries)
        .filter("ingested_at != original_ingested_at OR input_file != original_file")
        .select(*delivery_key, "original_ingested_at", "original_file", "loans")
    )


def compute_imputation_impact(delivered: DataFrame) -> DataFrame:
    """Count imputed values per day and category, with the means before and after imputation."""
    columns_by_metric = {
        "salary_defaults": "monthly_salary",
        "score_defaults": "health_score",
        "debt_defaults": "current_debt",
        "category_defaults": "category",
    }
    return delivered.groupBy(
        "date", column_or_default("category").alias("category")
    ).agg(
        count("*").alias("records"),
        *[
            count_if(isnull(column)).alias(name)
            for name, column in columns_by_metric.items()
        ],
        avg("monthly_salary").alias("avg_salary_reported"),
        avg(column_or_default("monthly_salary")).alias("avg_salary_filled"),
        avg("health_score").alias("avg_score_reported"),
        avg(column_or_default("health_score")).alias("avg_score_filled"),
    )


def snapshot_corrections(delivered: DataFrame) -> DataFrame:
    """Count redelivered snapshots per day, and the changes from their first to last version.

    This indicates how reliable a report built from a day's first deliveries is.
    """
    version = struct(
        *DELIVERY_ORDER, struct(*SNAPSHOT_VALUE_COLUMNS).alias("reported"), "outcome"
    )
    outcome = struct(
        is_risky().alias("risky"), column_or_default("category").alias("category")
    )
    snapshots = (
        delivered.filter(has_key())
        .withColumn("outcome", outcome)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("deliveries"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
    )
    return snapshots.groupBy("date").agg(
        F.expr("count(*) AS snapshots"),
        F.expr("count_if(deliveries > 1) AS redelivered"),
        F.expr("count_if(first.reported != last.reported) AS corrected"),
        F.expr("count_if(first.outcome.risky != last.outcome.risky) AS risk_flips"),
        F.expr(
            "count_if(first.outcome.category != last.outcome.category) AS category_moves"
        ),
    )


def restated_totals(
    loans: DataFrame, period_end: date, closed_at: datetime
) -> DataFrame:
    """Return totals through ``period_end`` restated by loans ingested after ``closed_at``."""
    is_on_time = col("ingested_at") <= closed_at
    return (
        loans.filter(col("date") <= period_end)
        .groupBy("date", "currency_type", "evaluation_chan")
        .agg(
            count_if(is_on_time).alias("loans_at_close"),
            sum_where(is_on_time, "loan_amount").alias("amount_at_close"),
            count("*").alias("loans_now"),
            zeroifnull(F.sum("loan_amount")).alias("amount_now"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter("loans_now > loans_at_close")
    )


def amount_outliers(loans: DataFrame, spreads: int = 3) -> DataFrame:
    """Return loans whose amount is more than ``spreads`` interquartile ranges above Q3.

    Exact quartiles are computed per currency and term.
    """
    group_cols = ["currency_type", "payment_period"]
    amounts = (
        loans.filter("loan_amount > 0")
        .withColumn("amount_cents", cents(col("loan_amount")))
        .select(*DELIVERY_ORDER, "customer_id", *group_cols, "amount_cents")
    )
    group_size = col("rank_total")
    quartiles = (
        rank_distinct_values(amounts, group_cols, "amount_cents")
        .groupBy(*group_cols)
        .agg(
            value_at_rank("amount_cents", ceil_div(group_size, 4)).alias("q1_cents"),
            value_at_rank("amount_cents", ceil_div(3 * group_size, 4)).alias(
                "q3_cents"
            ),
        )
    )
    upper_bound = col("q3_cents") + spreads * (col("q3_cents") - col("q1_cents"))
    return (
        Lookup(quartiles, group_cols, null_safe=True)
        .attach_to(amounts)
        .filter(col("amount_cents") > upper_bound)
        .select(*amounts.columns, "q1_cents", "q3_cents")
    )


def merge_conflicts(conflicts: DataFrame) -> DataFrame:
    """Summarize feature merge conflicts not yet resolved by a backfill, per day and currency.

    A loan that matched several same-day snapshot rows counts once per match in ``pairs``, but
    only once in the other totals.
    """
    loan_cols = ["date", "currency_type", "customer_id", "loan_key", "loan_amount"]
    return (
        conflicts.groupBy(*loan_cols)
        .count()
        .groupBy("date", "currency_type")
        .agg(
            F.sum("count").alias("pairs"),
            count("*").alias("loans"),
            count_distinct("customer_id").alias("customers"),
            F.sum("loan_amount").alias("total_amount"),
        )
    )
