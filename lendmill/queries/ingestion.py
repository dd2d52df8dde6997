"""Queries that set up a warehouse and ingest the extract's landed files."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from lendmill.functions.dates import utc
from lendmill.jobs.ingest import ingest, land_raw, validate_lines
from lendmill.jobs.setup import set_mark, set_up
from lendmill.queries import shared_sql as sql
from lendmill.queries.sandbox import Sandbox
from lendmill.session import run_concurrently
from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS, Feed
from lendmill.warehouse import Run, Warehouse
from lendmill.warehouse.layout import FIRST_LOAD_SCHEMA
from lendmill.warehouse.marks import get_current_watermarks

RUN_TIMES = (utc("2024-03-12 12:00"), utc("2024-03-13 12:00"), utc("2024-03-14 12:00"))
RUN_TIME = RUN_TIMES[-1]
_RUN_TIME_SQL = "TIMESTAMPTZ '2024-03-14 12:00:00+00'"


def _ingest_and_read_silver(
    spark: SparkSession, data_dir: str, feed: Feed, run_time: datetime
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, partial(sandbox.restore_files, feed), sandbox.adopt_marks)
    ingest(sandbox, feed, sandbox.landing, Run(run_time))
    return sandbox.silver(feed).read().drop("line_no", *FIRST_LOAD_SCHEMA)


def ingest_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest customer files newer than the watermark, deduplicating rows within each file."""
    return _ingest_and_read_silver(spark, data_dir, CUSTOMERS, run_time)


SILVER_CUSTOMERS_SQL = f"""
SELECT DISTINCT {sql.CUSTOMER_FIELDS}, {_RUN_TIME_SQL} AS ingested_at, input_file
FROM {sql.LANDED_CUSTOMERS}
WHERE file_time > {sql.mark("Ingest customers")} AND file_time <= {_RUN_TIME_SQL}
"""


def ingest_drivers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest snapshot files newer than the watermark, filling defaults and adding the risk flag."""
    return _ingest_and_read_silver(spark, data_dir, SNAPSHOTS, run_time)


SILVER_SNAPSHOTS_SQL = f"""
SELECT date, customer_id, {sql.SNAPSHOT_VALUES}, health_score < 100 AS risky_customer_flag,
    {_RUN_TIME_SQL} AS ingested_at, input_file
FROM {sql.LANDED_SNAPSHOTS}
WHERE file_time > {sql.mark("Ingest customer_drivers")} AND file_time <= {_RUN_TIME_SQL}
"""


def ingest_loans(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest loan files newer than the watermark, normalizing dates to yyyy-MM-dd."""
    return _ingest_and_read_silver(spark, data_dir, LOANS, run_time)


SILVER_LOANS_SQL = f"""
SELECT date, customer_id, {sql.LOAN_VALUE_COLUMNS}, {_RUN_TIME_SQL} AS ingested_at, input_file
FROM {sql.LANDED_LOANS}
WHERE file_time > {sql.mark("Ingest transactions")} AND file_time <= {_RUN_TIME_SQL}
"""


def reprocess_after_mark_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshots, rewind the watermark by a day, re-ingest and return row counts per file.

    A reprocessed file overwrites its existing rows, so the counts match those of a single load.
    """
    reset_time, first_run_time, second_run_time = RUN_TIMES
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_files(SNAPSHOTS)
    ingest(sandbox, SNAPSHOTS, sandbox.landing, Run(first_run_time, job_run_id=1))
    set_mark(sandbox, SNAPSHOTS.ingest_process, reset_time)
    ingest(sandbox, SNAPSHOTS, sandbox.landing, Run(second_run_time, job_run_id=2))
    return (
        sandbox.silver(SNAPSHOTS)
        .read()
        .groupBy("input_file", "ingested_at")
        .agg(
            count("*").alias("records"),
            count_if("risky_customer_flag").alias("risky_records"),
        )
    )


REPROCESSED_FILES_SQL = f"""
SELECT input_file,
    CASE WHEN file_time > TIMESTAMPTZ '2024-03-12 12:00:00+00' THEN {_RUN_TIME_SQL}
        ELSE TIMESTAMPTZ '2024-03-13 12:00:00+00' END AS ingested_at,
    count(*) AS records, count(*) FILTER (health_score < 100) AS risky_records
FROM {sql.LANDED_SNAPSHOTS}
WHERE file_time > {sql.INITIAL_WATERMARK} AND file_time <= {_RUN_TIME_SQL}
GROUP BY ALL
"""


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into the three bronze tables and return their union by field position."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_files(*FEEDS)
    load_feed = partial(land_raw, sandbox, landing=sandbox.landing, run=Run(RUN_TIME))
    run_concurrently(spark, *(partial(load_feed, feed) for feed in FEEDS))
    bronze_dfs = []
    for feed in FEEDS:
        fields = [
            f"{name} AS field_{index}"
            for index, name in enumerate(feed.columns, start=1)
        ]
        bronze_df = sandbox.bronze(feed).read().withColumn("feed", lit(feed.name))
        bronze_dfs.append(
            bronze_df.selectExpr("feed", "input_file", "file_time", *fields)
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), bronze_dfs)


RAW_FIELDS_SQL = f"""
SELECT feed, file_name AS input_file, file_time, f[1] AS field_1, f[2] AS field_2,
    f[3] AS field_3, f[4] AS field_4, f[5] AS field_5, f[6] AS field_6,
    CASE WHEN feed <> 'drivers' THEN f[7] END AS field_7,
    CASE WHEN feed = 'customers' THEN f[8] END AS field_8
FROM {sql.LANDED_RECORDS} WHERE feed IN ('customers', 'drivers', 'loans')
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed line and return the quarantined lines with their rejection reasons."""
    sandbox = Sandbox(spark, data_dir)
    validate_lines(sandbox, sandbox.extract("landing_lines"), Run(RUN_TIME))
    return sandbox.quarantine.read().drop("file_day")


BAD_LINES_SQL = f"""
SELECT file_name, line_no, feed,
    CASE
        WHEN len(f) <> CASE feed WHEN 'customers' THEN 8 WHEN 'drivers' THEN 6 ELSE 7 END
            THEN 'field_count'
        WHEN f[CASE feed WHEN 'customers' THEN 1 ELSE 2 END] IS NULL THEN 'missing_id'
        WHEN feed = 'drivers' AND {sql.SNAPSHOT_DATE_FIELD} IS NULL
            OR feed = 'loans' AND {sql.parse_loan_date("f[1]")} IS NULL THEN 'bad_date'
        WHEN feed <> 'customers' AND f[3] IS NOT NULL AND {sql.parse_int_field(3)} IS NULL
            OR feed = 'drivers' AND f[4] IS NOT NULL AND {sql.parse_int_field(4)} IS NULL
            OR feed = 'drivers' AND f[5] IS NOT NULL AND {sql.parse_decimal_field(5)} IS NULL
            OR feed = 'loans' AND f[4] IS NOT NULL AND {sql.parse_decimal_field(4)} IS NULL
            OR feed = 'loans' AND f[7] IS NOT NULL AND {sql.parse_decimal_field(7)} IS NULL
            THEN 'bad_number'
    END AS reason, line_text
FROM {sql.LANDED_RECORDS}
WHERE feed IN ('customers', 'drivers', 'loans') AND reason IS NOT NULL
"""


def setup_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a new and an existing warehouse; return watermarks and log row counts."""
    fresh = Sandbox(spark, data_dir)
    existing = Sandbox(spark, data_dir)
    existing.adopt_marks()
    existing.adopt_audit_log()
    existing.adopt_error_log()
    for warehouse in (fresh, fresh, existing, existing):
        set_up(warehouse)
    return _get_control_state("fresh", fresh).union(
        _get_control_state("used", existing)
    )


def _get_control_state(label: str, warehouse: Warehouse) -> DataFrame:
    return get_current_watermarks(warehouse.marks.table.read()).select(
        lit(label).alias("area"),
        "process_name",
        "watermark_time",
        lit(warehouse.log.audit.read().count()).cast("bigint").alias("audit_rows"),
        lit(warehouse.log.errors.read().count()).cast("bigint").alias("error_rows"),
    )


CONTROL_STATE_SQL = f"""
WITH processes AS (
    SELECT unnest(['Ingest customers', 'Ingest customer_drivers', 'Ingest transactions',
        'transform customers', 'transform customer_drivers', 'transform transactions'])
        AS process_name)
SELECT 'fresh' AS area, process_name, {sql.INITIAL_WATERMARK} AS watermark_time,
    0::BIGINT AS audit_rows, 0::BIGINT AS error_rows
FROM processes
UNION ALL
SELECT 'used', process_name, coalesce(max(watermark_time), {sql.INITIAL_WATERMARK}),
    (SELECT count(*) FROM audit_log), (SELECT count(*) FROM error_log)
FROM processes LEFT JOIN watermarks USING (process_name) GROUP BY process_name
"""
