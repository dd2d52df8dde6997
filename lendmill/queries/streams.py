"""Streaming queries that populate the live tables by replaying the extract.

Rows arrive in batches. The stream stops after each batch and resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendmill.queries import shared_sql as sql
from lendmill.queries.by_day import KPIS_WITH_TOTAL_SQL
from lendmill.queries.sandbox import Sandbox
from lendmill.sources.feeds import LOANS
from lendmill.sources.landing import restore_landing
from lendmill.streaming import audit, customers, ingest, loans
from lendmill.streaming.live import LiveTable
from lendmill.streaming.replay import replay, build_time_range_filters


def _replay_extract(
    spark: SparkSession,
    data_dir: str,
    live_table_factory: Callable[..., LiveTable],
    *table_names: str,
    time: str = "ingested_at",
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    source_dfs = [sandbox.extract(table_name) for table_name in table_names]
    return replay(
        sandbox,
        live_table_factory,
        source_dfs,
        build_time_range_filters(source_dfs[0], time),
    )


def stream_ingest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each loan file exactly once as it lands.

    The oldest files arrive last, and a final restart finds no new files to process.
    """
    sandbox = Sandbox(spark, data_dir)
    lines = sandbox.extract("landing_lines").filter(f"feed = '{LOANS.name}'")
    for batch_filter in reversed(build_time_range_filters(lines, "file_time", count=2)):
        restore_landing(lines.filter(batch_filter), sandbox.landing)
        ingest.live_silver(sandbox, LOANS, sandbox.landing).catch_up()
    restarted = ingest.live_silver(sandbox, LOANS, sandbox.landing)
    restarted.catch_up()
    return restarted.table.read()


ALL_LANDED_LOANS_SQL = f"SELECT * EXCLUDE (file_time) FROM {sql.LANDED_LOANS}"


def stream_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and changed records into the customer master."""
    return _replay_extract(spark, data_dir, customers.live_master, "bronze_customers")


LIVE_MASTER_SQL = f"""
SELECT * EXCLUDE (line_no) FROM {sql.CURRENT_CUSTOMERS}
JOIN (SELECT customer_id, min(ingested_at) AS first_seen, count(*) AS records
    FROM bronze_customers GROUP BY ALL) USING (customer_id)
"""


def stream_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of snapshots, dropping exact duplicates but keeping corrections."""
    return _replay_extract(
        spark, data_dir, ingest.live_distinct_snapshots, "bronze_drivers"
    )


DISTINCT_SNAPSHOTS_SQL = f"""
SELECT DISTINCT date, customer_id, {sql.SNAPSHOT_VALUES}, health_score < 100 AS risky_customer_flag
FROM {sql.fill_defaults("bronze_drivers")}
"""


def stream_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the loan and snapshot streams to build loan features, regardless of arrival order."""
    return _replay_extract(
        spark, data_dir, loans.live_features, "bronze_loans", "bronze_drivers"
    )


LIVE_FEATURES_SQL = f"""
SELECT l.ingested_at, l.input_file, l.line_no, date, customer_id, {sql.LOAN_VALUE_COLUMNS},
    {sql.SNAPSHOT_VALUES}, health_score < 100 AS risky_customer_flag
FROM {sql.DATED_LOANS} l LEFT JOIN {sql.fill_defaults(sql.DAILY_SNAPSHOTS)} USING (customer_id, date)
"""


def stream_loan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update loan KPIs by date, term, currency and channel from the loan stream."""
    return _replay_extract(spark, data_dir, loans.live_loan_kpis, "bronze_loans")


LIVE_LOAN_KPIS_SQL = f"""
SELECT date, payment_period, currency_type, evaluation_chan, count(*) AS loans,
    sum(loan_amount) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount,
    avg(interest_rate) AS avg_interest_rate, min(interest_rate) AS min_interest_rate,
    max(interest_rate) AS max_interest_rate
FROM {sql.DATED_LOANS} GROUP BY ALL
"""


def stream_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the full KPI report, recategorizing loans as snapshot corrections arrive."""
    return _replay_extract(
        spark, data_dir, loans.live_category_kpis, "bronze_loans", "bronze_drivers"
    )


LIVE_CATEGORY_KPIS_SQL = KPIS_WITH_TOTAL_SQL


def stream_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a new snapshot sets or clears a customer's risk flag."""
    return _replay_extract(
        spark, data_dir, customers.live_risk_alerts, "bronze_drivers"
    )


RISK_ALERTS_SQL = f"""
WITH accepted AS (
    SELECT * FROM {sql.fill_defaults(sql.KEYED_SNAPSHOTS)}
    QUALIFY coalesce(date > max(date) OVER (PARTITION BY customer_id
        ORDER BY ingested_at, input_file, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT customer_id, date,
    CASE WHEN health_score < 100 THEN 'became_risky' ELSE 'cleared' END AS alert, health_score,
    lag(date) OVER days AS previous_date, lag(health_score) OVER days AS previous_score
FROM accepted WINDOW days AS (PARTITION BY customer_id ORDER BY date)
QUALIFY (health_score < 100) <> (previous_score < 100)
"""


def stream_borrowing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers in the loan stream who take several loans in quick succession."""
    return _replay_extract(
        spark, data_dir, customers.live_borrowing_bursts, "bronze_loans"
    )


BORROWING_BURSTS_SQL = f"""
SELECT customer_id, min(date) AS start_date, max(date) AS end_date, count(*) AS loans,
    coalesce(sum(loan_amount) FILTER (currency_type = 'USD'), 0) AS usd_amount,
    coalesce(sum(loan_amount) FILTER (currency_type = 'EUR'), 0) AS eur_amount
FROM (
    SELECT *, date - (dense_rank() OVER (PARTITION BY customer_id ORDER BY date))::INT AS burst
    FROM {sql.DATED_LOANS} WHERE customer_id IS NOT NULL AND date IS NOT NULL)
GROUP BY customer_id, burst HAVING count(*) >= 3
"""


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of attempts in the audit stream over sliding one-hour windows."""
    windows = _replay_extract(
        spark, data_dir, audit.live_failure_windows, "audit_log", time="end_time"
    )
    return windows.drop("date")


FAILURE_WINDOWS_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS attempts,
    count(*) FILTER (status = 'Failed') AS failures, failures / attempts AS failure_share
FROM (
    SELECT status,
        time_bucket(INTERVAL 15 MINUTE, end_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM (SELECT DISTINCT job_id, task_run_id, status, end_time FROM audit_log))
GROUP BY window_start
"""
