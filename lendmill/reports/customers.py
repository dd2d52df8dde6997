"""Reports that combine customers, financial snapshots and loans. Loan dates must already be parsed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    when,
    zeroifnull,
)

from lendmill.functions.dates import utc_day
from lendmill.functions.numbers import sum_where
from lendmill.functions.text import folded, is_active
from lendmill.operators.dedup import DELIVERY_ORDER, earliest_per_key, latest_per_key
from lendmill.plans.cleaning import fill_defaults, is_risky
from lendmill.plans.customers import get_current_customers, drop_null_customer_ids
from lendmill.plans.snapshots import get_latest_snapshots


def overview(records: DataFrame, delivered: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row per customer with their name, status, latest snapshot and loan totals."""
    detail_columns = ["first_name", "last_name", "active_status"]
    currency = col("currency_type")
    loan_totals = loans.groupBy("customer_id").agg(
        count("*").alias("loans"),
        sum_where(currency == "USD", "loan_amount").alias("usd_amount"),
        sum_where(currency == "EUR", "loan_amount").alias("eur_amount"),
        F.max("date").alias("last_loan_date"),
    )
    snapshots = fill_defaults(get_latest_snapshots(delivered)).withColumnRenamed(
        "date", "snapshot_date"
    )
    return (
        get_current_customers(records, *detail_columns)
        .select("customer_id", *detail_columns)
        .join(snapshots, "customer_id", "left")
        .join(loan_totals, "customer_id", "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("loans", "usd_amount", "eur_amount")}
        )
    )


def marketing_audience(
    records: DataFrame,
    delivered: DataFrame,
    loans: DataFrame,
    quiet_from: date,
    quiet_to: date,
) -> DataFrame:
    """Return active, non-risky customers with no loan between ``quiet_from`` and ``quiet_to``.

    Deduplicates by email, keeping the highest health score and breaking ties by lowest customer id.
    """
    contactable = (
        get_current_customers(records, "email", "active_status")
        .filter(is_active("active_status") & col("email").contains("@"))
        .select("customer_id", folded("email").alias("email"))
    )
    snapshots = fill_defaults(
        get_latest_snapshots(delivered, ["health_score", "category"])
    )
    borrowers = loans.filter(col("date").between(quiet_from, quiet_to)).select(
        "customer_id"
    )
    eligible = (
        contactable.join(snapshots.filter(~is_risky()), "customer_id")
        .join(borrowers.distinct(), "customer_id", "left_anti")
        .selectExpr(
            "email", "customer_id", "health_score", "category", "-health_score AS worse"
        )
    )
    return earliest_per_key(eligible, ["email"], ["worse", "customer_id"]).drop("worse")


def lending_by_status(loans: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate loans by load day, currency and the customer's status as of ingestion time.

    Both feeds are reduced to one row per customer and load (and currency, for loans) before the
    union, so each window partition grows with the number of loads rather than the number of loans.
    """
    load_keys = ["customer_id", "ingested_at"]
    status = when(is_active("active_status"), "active").otherwise("inactive")
    statuses = latest_per_key(
        drop_null_customer_ids(records).select(
            "customer_id", *DELIVERY_ORDER, status.alias("status")
        ),
        load_keys,
        ["input_file", "line_no"],
    )
    loan_totals = loans.groupBy(*load_keys, "currency_type").agg(
        count("*").alias("loans"), F.sum("loan_amount").alias("amount")
    )
    # Status rows have a null loan count, so they sort before loan rows from the same load.
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("ingested_at", "loans")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_status = coalesce(
        last("status", ignorenulls=True).over(as_of_window), lit("unknown")
    )
    return (
        loan_totals.unionByName(
            statuses.select(*load_keys, "status"), allowMissingColumns=True
        )
        .withColumn("customer_status", as_of_status)
        .filter("loans IS NOT NULL")
        .groupBy(
            utc_day("ingested_at").alias("load_day"), "currency_type", "customer_status"
        )
        .agg(
            F.sum("loans").alias("loans"),
            count_distinct("customer_id").alias("borrowers"),
            F.sum("amount").alias("total_amount"),
        )
    )
