"""Queries that run the daily pipeline on consecutive days over the extract's landed files."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lendmill.functions.dates import utc_day
from lendmill.jobs.daily import run_daily
from lendmill.jobs.setup import set_mark
from lendmill.queries import shared_sql as sql
from lendmill.queries.ingestion import RUN_TIMES
from lendmill.queries.sandbox import Sandbox
from lendmill.session import checkpoint
from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS
from lendmill.warehouse import Run
from lendmill.warehouse.marks import START


def _build_sandbox_after_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> Sandbox:
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_files(*FEEDS)
    for run_id, run_time in enumerate(run_times, start=1):
        run_daily(sandbox, sandbox.landing, Run(run_time, job_run_id=run_id))
    return sandbox


def _join_runs_sql(landed_sql: str) -> str:
    return f"""SELECT * FROM {landed_sql} JOIN runs ON file_time > since AND file_time <= run_time"""


# pairs_N is the merge source for run N; features_N is the feature table after that run.
_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, lag(run_time, 1, {sql.INITIAL_WATERMARK}) OVER (ORDER BY run) AS since
    FROM (SELECT run, TIMESTAMPTZ '2024-03-11 12:00:00+00' + to_days(run::INT) AS run_time
        FROM range(1, 4) AS numbers(run))),
customers AS ({_join_runs_sql(sql.LANDED_CUSTOMERS)}),
snapshots AS ({_join_runs_sql(sql.LANDED_SNAPSHOTS)}),
loans AS ({_join_runs_sql(sql.LANDED_LOANS)}),
pairs AS (
    SELECT run, s.date, customer_id, {sql.LOAN_VALUE_COLUMNS}, {sql.SNAPSHOT_VALUES}
    FROM loans JOIN snapshots s USING (run, customer_id)),
features_1 AS (SELECT * EXCLUDE (run) FROM pairs WHERE run = 1),
pairs_2 AS (SELECT * EXCLUDE (run) FROM pairs WHERE run = 2),
features_2 AS ({sql.merge_features("features_1", "pairs_2")}),
pairs_3 AS (SELECT * EXCLUDE (run) FROM pairs WHERE run = 3),
features_3 AS ({sql.merge_features("features_2", "pairs_3")}),
features AS (
    SELECT 1 AS run, * FROM features_1 UNION ALL SELECT 2, * FROM features_2
    UNION ALL SELECT 3, * FROM features_3),
silver_customers AS (SELECT DISTINCT * FROM customers)
"""


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run all six jobs at each run time in a new warehouse and return the final KPI table."""
    return _build_sandbox_after_runs(spark, data_dir, run_times).kpis.read()


FINAL_KPIS_SQL = f"""{_RUNS_SQL}
SELECT {sql.KPI_KEYS}, {sql.KPI_MEASURES} FROM features_3 GROUP BY ALL
"""


def daily_run_audit_trail(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run all six jobs at each run time and return their row counts from the audit table."""
    audit = _build_sandbox_after_runs(spark, data_dir, run_times).log.audit.read()
    return audit.select(
        "run_time",
        "target",
        "task_run_id",
        "status",
        "operation",
        "rows_read",
        "rows_written",
    )


# Excludes task_run_id because it is randomly generated.
AUDITED_COUNTS_SQL = f"""{_RUNS_SQL},
merged_keys AS (
    SELECT run, offered, CASE WHEN stored IS NULL THEN offered WHEN offered = 1 THEN stored
        ELSE 0 END AS written
    FROM (SELECT run, customer_id, date, count(*) AS offered FROM pairs GROUP BY ALL)
    LEFT JOIN (SELECT run + 1 AS run, customer_id, date, count(*) AS stored FROM features
        GROUP BY ALL) USING (run, customer_id, date)),
counts AS (
    SELECT run, 'silver_customers' AS target, 1 AS read, 0 AS written FROM customers
    UNION ALL SELECT run, 'silver_customers', 0, 1 FROM silver_customers
    UNION ALL SELECT run, 'silver_drivers', 1, 1 FROM snapshots
    UNION ALL SELECT run, 'silver_loans', 1, 1 FROM loans
    UNION ALL SELECT run, 'customers_master', count(*),
        count(DISTINCT customer_id) + count(*) - count(customer_id)
        FROM silver_customers GROUP BY run
    UNION ALL SELECT run, 'feature_loan_txn', offered, written FROM merged_keys
    UNION ALL SELECT run, 'agg_loan_txn', count(*), 1 FROM features GROUP BY run, {sql.KPI_KEYS}
    UNION ALL SELECT run, unnest(['silver_customers', 'silver_drivers', 'silver_loans',
        'customers_master', 'feature_loan_txn', 'agg_loan_txn']), 0, 0 FROM runs)
SELECT run_time, target, 'Success' AS status,
    CASE WHEN target LIKE 'silver%' THEN 'APPEND' WHEN target = 'agg_loan_txn' THEN 'OVERWRITE'
        ELSE 'MERGE' END AS operation,
    sum(read)::BIGINT AS rows_read, sum(written)::BIGINT AS rows_written
FROM counts JOIN runs USING (run) GROUP BY ALL
"""


def reprocess_through_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily loads with ingest watermark resets and return the final control totals.

    Reprocessing is idempotent for the gold tables: rereading the files does not change them.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_files(*FEEDS)
    resets_by_run = [], [SNAPSHOTS], [CUSTOMERS, LOANS]
    for run_id, (run_time, feeds) in enumerate(zip(RUN_TIMES, resets_by_run), start=1):
        for feed in feeds:
            set_mark(sandbox, feed.ingest_process, START)
        run_daily(sandbox, sandbox.landing, Run(run_time, job_run_id=run_id))

    load_date = utc_day("ingested_at")
    business_date = col("date")
    null_col = lit(None)
    totals = [
        table.read()
        .groupBy(
            lit(table.name).alias("table_name"), date_col.cast("date").alias("day")
        )
        .agg(count("*").alias("table_rows"), F.sum(amount_col).alias("control_total"))
        for table, date_col, amount_col in (
            (sandbox.silver(CUSTOMERS), load_date, null_col),
            (sandbox.silver(SNAPSHOTS), load_date, null_col),
            (sandbox.silver(LOANS), load_date, "loan_amount"),
            (sandbox.master, null_col, null_col),
            (sandbox.features, business_date, "loan_amount"),
            (sandbox.kpis, business_date, "avg_loan_amount"),
        )
    ]
    return reduce(DataFrame.union, totals)


REPLAYED_TOTALS_SQL = f"""{_RUNS_SQL},
stored(table_name, day, amount) AS (
    SELECT 'silver_loans', DATE '2024-03-14', loan_amount FROM loans
    UNION ALL SELECT 'silver_customers', DATE '2024-03-14', NULL FROM silver_customers
    UNION ALL SELECT 'silver_drivers', greatest(run_time::DATE, DATE '2024-03-13'), NULL
        FROM snapshots
    UNION ALL SELECT 'customers_master', NULL, NULL FROM silver_customers
        QUALIFY customer_id IS NULL OR row_number() OVER (PARTITION BY customer_id) = 1
    UNION ALL SELECT 'feature_loan_txn', date, loan_amount FROM features_3
    UNION ALL SELECT 'agg_loan_txn', date, avg(loan_amount) FROM features_3
        GROUP BY {sql.KPI_KEYS})
SELECT table_name, day, count(*) AS table_rows, sum(amount) AS control_total
FROM stored GROUP BY ALL
"""


def publish_sql_tables(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run the daily pipeline and return counts from the nine published SQL tables after each run."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_files(*FEEDS)
    control_tables = sandbox.log.audit, sandbox.log.errors, sandbox.marks.table
    counts_by_run = []
    for run_id, run_time in enumerate(run_times, start=1):
        run_daily(sandbox, sandbox.landing, Run(run_time, job_run_id=run_id))
        counts = (
            _count_published_rows(spark, t.name)
            for t in (*sandbox.daily_run_tables(), *control_tables)
        )
        run_counts = reduce(DataFrame.union, counts).select(
            lit(run_time).alias("run_time"), "*"
        )
        counts_by_run.append(checkpoint(run_counts))
    return reduce(DataFrame.union, counts_by_run)


def _count_published_rows(spark: SparkSession, name: str) -> DataFrame:
    if "customer_id" not in spark.table(name).columns:
        return spark.sql(
            f"SELECT '{name}', count(*), bigint(NULL), bigint(NULL) FROM {name}"
        )
    return spark.sql(f"""
        SELECT '{name}' AS table_name, nvl(sum(size), 0) AS table_rows,
            count(customer_id) AS customers, count(customer_id) - count(known) AS unknown_customers
        FROM (SELECT customer_id, count(*) AS size FROM {name} GROUP BY ALL)
        LEFT JOIN (SELECT DISTINCT customer_id, true AS known FROM customers_master)
            USING (customer_id)""")


PUBLISHED_SIZES_SQL = f"""{_RUNS_SQL},
silver AS (
    SELECT runs.run, table_name, customer_id FROM (
        SELECT run, 'silver_customers' AS table_name, customer_id FROM silver_customers
        UNION ALL SELECT run, 'silver_drivers', customer_id FROM snapshots
        UNION ALL SELECT run, 'silver_loans', customer_id FROM loans) loaded
    JOIN runs ON loaded.run <= runs.run),
master AS (
    SELECT run, customer_id, true AS known FROM silver WHERE table_name = 'silver_customers'
    QUALIFY customer_id IS NULL OR row_number() OVER (PARTITION BY run, customer_id) = 1),
keyed AS (
    SELECT *, 1 AS size FROM silver
    UNION ALL SELECT run, 'customers_master', customer_id, 1 FROM master
    UNION ALL SELECT run, 'feature_loan_txn', customer_id, 1 FROM features
    UNION ALL SELECT run, unnest(['silver_customers', 'silver_drivers', 'silver_loans',
        'customers_master', 'feature_loan_txn']), NULL, 0 FROM runs),
sizes AS (
    SELECT run, table_name, sum(size)::BIGINT AS table_rows,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (known IS NULL) AS unknown_customers
    FROM keyed LEFT JOIN master USING (run, customer_id) GROUP BY ALL
    UNION ALL SELECT run, unnest(['agg_loan_txn', 'audit_table', 'job_errors', 'watermarks']),
        unnest([kpis, 6 * run, 0, 6]), NULL, NULL
    FROM (SELECT run, count(DISTINCT ({sql.KPI_KEYS})) FILTER (category IS NOT NULL) AS kpis
        FROM runs LEFT JOIN features USING (run) GROUP BY run))
SELECT run_time, sizes.* EXCLUDE (run) FROM sizes JOIN runs USING (run)
"""
