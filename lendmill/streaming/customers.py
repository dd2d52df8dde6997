"""Streams that track per-customer state over time."""

from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from lendmill.functions.numbers import sum_where
from lendmill.operators.dedup import DELIVERY_ORDER, earliest_per_key
from lendmill.operators.joins import Lookup
from lendmill.plans.cleaning import (
    RISKY_THRESHOLD,
    parse_loan_dates,
    fill_defaults,
    is_risky,
)
from lendmill.plans.customers import DETAIL_COLUMNS, drop_null_customer_ids
from lendmill.plans.snapshots import SNAPSHOT_KEY, has_key
from lendmill.session import checkpoint, checkpoint_with_metrics
from lendmill.sources.feeds import CUSTOMERS
from lendmill.streaming.live import (
    LiveTable,
    live_table_from_aggregate,
    live_table_from_batches,
)
from lendmill.warehouse import Change, Warehouse
from lendmill.warehouse.layout import LINEAGE_SCHEMA

SEEN_STATS_SCHEMA = {"first_seen": "timestamp", "records": "bigint"}

LAST_SCORE_SCHEMA = {"customer_id": "string", "date": "date", "health_score": "int"}
ALERT_SCHEMA = {
    "customer_id": "string",
    "date": "date",
    "alert": "string",
    "health_score": "int",
    "previous_date": "date",
    "previous_score": "int",
}

STREAK_SCHEMA = {
    "customer_id": "string",
    "start_date": "date",
    "end_date": "date",
    "loans": "bigint",
    "usd_amount": "double",
    "eur_amount": "double",
}
MIN_BURST_LOANS = 3


def live_master(warehouse: Warehouse, records: DataFrame) -> LiveTable:
    """Maintain the latest record for each customer, regardless of arrival order."""
    table = warehouse.by_customer(
        "live_customers_master", CUSTOMERS.schema | LINEAGE_SCHEMA | SEEN_STATS_SCHEMA
    )
    customers = (
        drop_null_customer_ids(records)
        .groupBy("customer_id")
        .agg(
            F.max(struct(*DELIVERY_ORDER, *DETAIL_COLUMNS)).alias("latest"),
            F.min("ingested_at").alias("first_seen"),
            count("*").alias("records"),
        )
        .select("customer_id", "latest.*", *SEEN_STATS_SCHEMA)
    )
    return live_table_from_aggregate(warehouse, table, customers)


def live_risk_alerts(warehouse: Warehouse, delivered: DataFrame) -> LiveTable:
    """Emit an alert whenever a snapshot with a newer date changes a customer's risk status.

    Batches must arrive in delivery order. Late rows, duplicates and corrections raise no alert.
    """
    alerts = warehouse.by_day("live_risk_alerts", ALERT_SCHEMA)
    last_scores = warehouse.by_customer("live_last_scores", LAST_SCORE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stored_scores = last_scores.matching(batch, ["customer_id"])
        risk_changed = is_risky() != (col("previous_score") < RISKY_THRESHOLD)
        updates = checkpoint(
            _get_accepted_scores(stored_scores, batch).filter(
                risk_changed | col("is_last")
            )
        )
        # Write alerts first: once the scores are stored, a replayed batch finds no newer snapshots.
        alert = when(is_risky(), "became_risky").otherwise("cleared")
        alerts.append_missing(
            updates.filter(risk_changed).withColumn("alert", alert), SNAPSHOT_KEY
        )
        last_scores.upsert(updates.filter("is_last"))

    scores = fill_defaults(
        delivered.filter(has_key()).select(*LAST_SCORE_SCHEMA, *DELIVERY_ORDER)
    )
    return live_table_from_batches(
        warehouse, alerts, scores, process_batch, appended=[alerts, last_scores]
    )


def _get_accepted_scores(stored_scores: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored scores plus the batch scores that advance a customer's latest date.

    Each row includes the previous date and score. Only the first delivery for a day can advance
    the date, so a customer's window holds at most one row per day. Stored scores have null
    delivery columns and therefore sort first.
    """
    scores = stored_scores.unionByName(
        earliest_per_key(batch, SNAPSHOT_KEY), allowMissingColumns=True
    )
    delivery_window = Window.partitionBy("customer_id").orderBy(*DELIVERY_ORDER)
    previous_max_date = F.max("date").over(
        delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted = scores.withColumn("newest", previous_max_date).filter(
        "newest IS NULL OR date > newest"
    )
    return accepted.select(
        *LAST_SCORE_SCHEMA,
        lag("date").over(delivery_window).alias("previous_date"),
        lag("health_score").over(delivery_window).alias("previous_score"),
        lead("date").over(delivery_window).isNull().alias("is_last"),
    )


def live_borrowing_bursts(warehouse: Warehouse, loans: DataFrame) -> LiveTable:
    """Track streaks of consecutive days in which a customer took three or more loans in total.

    A second table keeps all streaks, including those below the threshold, since a late loan can
    extend or merge them. Both tables are partitioned by the week in which a streak ends. A batch
    replaces only those streaks of its customers that contain or are adjacent to one of its dates.
    """
    weekly_layout = (
        "end_week",
        "int(floor(unix_date(end_date) / 7))",
        ("customer_id", "end_date"),
    )
    bursts = warehouse.table("live_borrowing_bursts", STREAK_SCHEMA, *weekly_layout)
    streaks = warehouse.table(
        "live_borrowing_streaks", STREAK_SCHEMA | {"batch_id": "bigint"}, *weekly_layout
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def plan_change() -> Change | None:
            days = [day for (day,) in batch.select("date").distinct().collect()]
            borrowers = Lookup(batch.select("customer_id").distinct(), ["customer_id"])
            borrower_streaks = streaks.read(
                sift=lambda rows: borrowers.attach_to(rows, "left_semi")
            )
            affected, metrics = checkpoint_with_metrics(
                borrower_streaks.filter(_overlaps_or_adjoins(days)),
                done=f"count_if(batch_id = {batch_id})",
            )
            # Skip replayed batches to avoid double counting. Streaks are committed last and
            # atomically, so any row with this batch ID means the whole batch was processed.
            if metrics["done"]:
                return None
            merged = _merge_streaks(
                affected.select(*STREAK_SCHEMA).unionByName(
                    _build_one_day_streaks(batch)
                )
            )
            merged = checkpoint(merged.withColumn("batch_id", lit(batch_id)))
            is_burst = col("loans") >= MIN_BURST_LOANS
            bursts.upsert(merged.filter(is_burst), removed=affected.filter(is_burst))
            return Change(streaks.revision(None, replacing=merged, removed=affected))

        warehouse.staging.apply(streaks, plan_change)

    parsed_loans = parse_loan_dates(
        loans.select(*SNAPSHOT_KEY, "currency_type", "loan_amount")
    )
    parsed_loans = parsed_loans.filter(has_key())
    return live_table_from_batches(
        warehouse, bursts, parsed_loans, process_batch, appended=[bursts, streaks]
    )


def _overlaps_or_adjoins(days: list[date]) -> Column:
    """Build a Parquet pushdown predicate for streaks that contain or adjoin any of ``days``."""
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
        )
    ]
    predicates = [
        f"start_date <= DATE '{date_range[-1]}' + 1 AND end_date >= DATE '{date_range[0]}' - 1"
        for date_range in date_ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def _build_one_day_streaks(loans: DataFrame) -> DataFrame:
    currency = col("currency_type")
    daily_totals = loans.groupBy("customer_id", col("date").alias("start_date")).agg(
        count("*").alias("loans"),
        sum_where(currency == "USD", "loan_amount").alias("usd_amount"),
        sum_where(currency == "EUR", "loan_amount").alias("eur_amount"),
    )
    return daily_totals.withColumn("end_date", col("start_date"))


def _merge_streaks(streaks: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or adjacent streaks. A customer has at most two per day."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "start_date", "end_date"
    )
    previous_max_end = F.max("end_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = streaks.withColumn(
        "after_gap", datediff("start_date", previous_max_end) > 1
    ).withColumn("streak", count_if("after_gap").over(customer_window))
    return numbered.groupBy("customer_id", "streak").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        *[F.sum(name).alias(name) for name in ("loans", "usd_amount", "eur_amount")],
    )
