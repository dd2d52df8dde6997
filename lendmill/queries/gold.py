"""Queries that merge the extract's loads into its existing customer master and feature table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill.jobs import customers as customer_jobs
from lendmill.jobs.refresh import refresh_features, refresh_kpis, refresh_master
from lendmill.operators.merge import AmbiguousMerge
from lendmill.queries import shared_sql as sql
from lendmill.queries.ingestion import RUN_TIME
from lendmill.queries.sandbox import Sandbox, get_load_time_range
from lendmill.reports.quality import merge_conflicts
from lendmill.session import run_concurrently
from lendmill.sources.feeds import CUSTOMERS
from lendmill.warehouse import Run


def refresh_customer_master(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert pending records into the customer master and return the full table.

    Pending records are those between the transform and ingest watermarks.
    """
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.adopt_marks, sandbox.adopt_master)
    refresh_master(sandbox, Run(run_time), sandbox.extract("bronze_customers"))
    return sandbox.master.read()


def _pending_rows_sql(source_table: str, process: str) -> str:
    return f"""(SELECT * FROM {source_table} WHERE ingested_at
        BETWEEN {sql.mark(f"transform {process}")} AND {sql.mark(f"Ingest {process}")})"""


MERGED_MASTER_SQL = sql.merge_master(_pending_rows_sql("bronze_customers", "customers"))


def reject_ambiguous_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Attempt a strict merge of all customer records and return the IDs with ambiguous matches."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.adopt_master()
    records = sandbox.extract("bronze_customers")
    start_time, end_time = get_load_time_range(records)
    sandbox.marks.move(
        {CUSTOMERS.transform_process: start_time, CUSTOMERS.ingest_process: end_time}
    )
    try:
        refresh_master(sandbox, Run(run_time), records, strict=True)
    except AmbiguousMerge as exc:
        return exc.keys
    return sandbox.master.empty().selectExpr(
        "customer_id", "0L AS source_rows", "0L AS stored_rows"
    )


AMBIGUOUS_IDS_SQL = """
SELECT * FROM (
    SELECT customer_id, count(*) AS source_rows
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM bronze_customers) GROUP BY ALL)
JOIN (SELECT customer_id, count(*) AS stored_rows FROM stored_customers GROUP BY ALL)
    USING (customer_id)
WHERE source_rows > 1
"""


def insert_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers without updating existing rows and return the full master table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.adopt_master()
    customer_jobs.insert_missing_customers(sandbox, sandbox.extract("bronze_customers"))
    return customer_jobs.read_master_with_inserted_flag(sandbox)


EXTENDED_MASTER_SQL = f"""
SELECT *, false AS inserted FROM stored_customers
UNION ALL
SELECT * EXCLUDE (line_no), true
FROM {sql.CURRENT_CUSTOMERS} ANTI JOIN stored_customers USING (customer_id)
UNION ALL
SELECT * EXCLUDE (line_no), true FROM bronze_customers WHERE customer_id IS NULL
"""


def _build_sandbox_with_features(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> Sandbox:
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.adopt_marks, sandbox.adopt_features)
    loans = sandbox.extract("bronze_loans")
    snapshots = sandbox.extract("bronze_drivers")
    refresh_features(sandbox, Run(run_time), loans, snapshots)
    return sandbox


def refresh_loan_features(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Incrementally refresh the feature table and return the full table.

    Loans and snapshots within their watermark ranges are joined, then merged into the table.
    """
    return _build_sandbox_with_features(spark, data_dir, run_time).features.read()


_NEW_PAIRS_SQL = f"""
SELECT s.date, s.customer_id, {sql.LOAN_VALUE_COLUMNS}, {sql.SNAPSHOT_VALUES},
    (l.ingested_at, l.input_file, l.line_no) AS loan
FROM {_pending_rows_sql("bronze_loans", "transactions")} l
JOIN {sql.fill_defaults(_pending_rows_sql("bronze_drivers", "customer_drivers"))} s
    ON l.customer_id = s.customer_id AND l.ingested_at::DATE = s.ingested_at::DATE
"""

NEW_FEATURES_SQL = f"SELECT * EXCLUDE (loan) FROM ({_NEW_PAIRS_SQL})"

MERGED_FEATURES_SQL = f"""
WITH pairs AS ({NEW_FEATURES_SQL})
SELECT *, health_score < 100 AS risky_customer_flag
FROM ({sql.merge_features("stored_features", "pairs")})
"""


def feature_merge_conflicts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the features and return a daily summary of merge conflicts that need a backfill."""
    return merge_conflicts(
        _build_sandbox_with_features(spark, data_dir, run_time).conflicts.read()
    )


MERGE_CONFLICTS_SQL = f"""
SELECT date, currency_type, count(*) AS pairs, count(DISTINCT loan) AS loans,
    count(DISTINCT customer_id) AS customers, sum(loan_amount) FILTER (pair = 1) AS total_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY date, loan) AS pair
    FROM ({_NEW_PAIRS_SQL}) SEMI JOIN stored_features USING (customer_id, date)
    QUALIFY count(*) OVER (PARTITION BY customer_id, date) > 1)
GROUP BY ALL
"""


def refresh_loan_kpis(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the KPI table from all features by date, term, currency, channel and category."""
    sandbox = Sandbox(spark, data_dir)
    refresh_kpis(sandbox, Run(run_time), sandbox.extract("stored_features"))
    return sandbox.kpis.read()


LOAN_KPIS_SQL = (
    f"SELECT {sql.KPI_KEYS}, {sql.KPI_MEASURES} FROM stored_features GROUP BY ALL"
)
