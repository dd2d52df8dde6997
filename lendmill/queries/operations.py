"""Queries that log the extract's task runs and report on its audit and error logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill.jobs.run_records import log_task_errors, log_task_runs
from lendmill.plans.run_records import get_latest_commits
from lendmill.queries.ingestion import RUN_TIME
from lendmill.queries.sandbox import Sandbox
from lendmill.reports import operations
from lendmill.sources.extract import read_extract
from lendmill.warehouse.run_log import ATTEMPT_SCHEMA


def _extract_tag_sql(tag_name: str) -> str:
    return f"CASE WHEN json_valid(run_context) THEN run_context ->> '$.tags.{tag_name}' END"


def _parse_bigint_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d+') THEN try_cast({expr} AS BIGINT) END"


def _parse_epoch_millis_sql(expr: str) -> str:
    millis = _parse_bigint_sql(expr)
    return (
        f"CASE WHEN {millis} < 253402300800000 THEN epoch_ms({millis})::TIMESTAMPTZ END"
    )


_TASK_RUNS_SQL = f"""(
    SELECT row_number() OVER () AS run, target, rows_read, error_text,
        {_extract_tag_sql("jobId")} AS job_id, {_extract_tag_sql("jobRunId")} AS job_run_id,
        {_extract_tag_sql("runId")} AS task_run_id, {_parse_epoch_millis_sql(_extract_tag_sql("startTimestamp"))} AS start_time,
        {_parse_epoch_millis_sql(_extract_tag_sql("endTimestamp"))} AS end_time
    FROM (SELECT DISTINCT * FROM task_runs))"""

_COMMITS_SQL = r"""(
    SELECT target, version, operation,
        coalesce(try_cast(regexp_extract(operation_metrics['numOutputRows'], '^[+-]?\d+$')
            AS BIGINT), 0) AS rows_written,
        commit_time AS time_stamp
    FROM table_history)"""


def append_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log finished task runs as Success or Failed rows and return the full audit table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.adopt_audit_log()
    log_task_runs(
        sandbox, sandbox.extract("task_runs"), sandbox.extract("table_history")
    )
    return sandbox.log.audit.read().select(*ATTEMPT_SCHEMA)


EXTENDED_AUDIT_SQL = f"""
SELECT * FROM audit_log
UNION ALL BY NAME
SELECT job_id, job_run_id, task_run_id, 'Failed' AS status, start_time, end_time
FROM {_TASK_RUNS_SQL} WHERE error_text IS NOT NULL
UNION ALL BY NAME
SELECT job_id, job_run_id, task_run_id, 'Success' AS status, rows_read, operation, rows_written,
    r.target, start_time, end_time, time_stamp
FROM {_TASK_RUNS_SQL} r
LEFT JOIN {_COMMITS_SQL} c ON r.target = c.target AND time_stamp <= end_time
WHERE error_text IS NULL
QUALIFY row_number() OVER (PARTITION BY run ORDER BY version DESC) = 1
"""


def append_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each failed task run with its full error message and return the new error rows."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.adopt_error_log()
    log_task_errors(sandbox, sandbox.extract("task_runs"))
    return sandbox.log.errors.read().join(
        sandbox.extract("error_log"), "log_id", "left_anti"
    )


# Excludes log_id because it is randomly generated.
NEW_ERRORS_SQL = f"""
SELECT {_parse_bigint_sql("job_id")} AS job_id, {_parse_bigint_sql("job_run_id")} AS job_run_id,
    {_parse_bigint_sql("task_run_id")} AS task_run_id, 'Error:' || error_text AS error_message,
    start_time, end_time
FROM {_TASK_RUNS_SQL} WHERE error_text IS NOT NULL
"""


def latest_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest commit, with its operation, timestamp and rows written."""
    return get_latest_commits(read_extract(spark, data_dir, "table_history"))


LATEST_COMMITS_SQL = f"""
SELECT * FROM {_COMMITS_SQL} QUALIFY version = max(version) OVER (PARTITION BY target)
"""


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability, duration and output metrics for each job."""
    return operations.job_health(read_extract(spark, data_dir, "audit_log"))


JOB_HEALTH_SQL = """
WITH jobs AS (
    SELECT job_id, count(*) AS attempts, count(*) FILTER (status = 'Failed') AS failures,
        count(DISTINCT job_run_id) AS runs,
        count(DISTINCT job_run_id) FILTER (status = 'Success') AS finished_runs,
        list_sort(list(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000)::BIGINT)
            FILTER (status = 'Success')) AS ms,
        max(end_time) FILTER (status = 'Success') AS last_success,
        coalesce(sum(rows_written) FILTER (status = 'Success'), 0)::BIGINT AS rows_written
    FROM (SELECT DISTINCT * FROM audit_log) GROUP BY job_id)
SELECT job_id, attempts, failures, runs, runs - finished_runs AS lost_runs,
    ms[(len(ms) + 1) // 2] AS median_ms, ms[(95 * len(ms) + 99) // 100] AS p95_ms,
    last_success, rows_written
FROM jobs
"""


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's outages (consecutive failed attempts) and their time to recovery."""
    return operations.outages(read_extract(spark, data_dir, "audit_log"))


OUTAGES_SQL = """
WITH attempts AS (
    SELECT *, count(*) FILTER (status = 'Success') OVER job AS streak,
        CASE WHEN lead(status) OVER job = 'Success' THEN lead(end_time) OVER job END AS recovery
    FROM (SELECT DISTINCT job_id, task_run_id, status, start_time, end_time FROM audit_log
        WHERE status IN ('Success', 'Failed'))
    WINDOW job AS (PARTITION BY job_id ORDER BY start_time, end_time, task_run_id, status))
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY streak))::INT AS outage_no,
    count(*) AS failures, min(start_time) AS started_at, max(recovery) AS recovered_at,
    floor((epoch_us(recovered_at) - epoch_us(started_at)) / 1000)::BIGINT AS downtime_ms
FROM attempts WHERE status = 'Failed' GROUP BY job_id, streak
"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged errors by cause and count those missing from the audit table."""
    errors, audit = (
        read_extract(spark, data_dir, name) for name in ("error_log", "audit_log")
    )
    return operations.failure_causes(errors, audit)


FAILURE_CAUSES_SQL = """
SELECT regexp_replace(regexp_replace(split_part(error_message, chr(10), 1), '^Error:', ''),
        '[0-9]+', '#', 'g') AS cause,
    count(*) AS errors, count(DISTINCT task_run_id) AS attempts, count(DISTINCT job_id) AS jobs,
    min(end_time) AS first_seen, max(end_time) AS last_seen,
    count(*) FILTER (task_run_id::VARCHAR NOT IN (
        SELECT task_run_id FROM audit_log WHERE status = 'Failed')) AS unaudited
FROM error_log GROUP BY 1
"""


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads whose input row count is far above or below the trailing median."""
    return operations.volume_anomalies(read_extract(spark, data_dir, "audit_log"))


VOLUME_ANOMALIES_SQL = """
WITH loads AS (
    SELECT *, list_sort(list(rows_read) OVER (PARTITION BY target
        ORDER BY end_time, task_run_id, rows_read ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
        AS earlier
    FROM (SELECT DISTINCT target, end_time, task_run_id, rows_read FROM audit_log
        WHERE status = 'Success' AND target IS NOT NULL AND rows_read IS NOT NULL))
SELECT * EXCLUDE (earlier), earlier[4] AS usual_rows,
    CASE WHEN rows_read > 3 * usual_rows THEN 'high' WHEN 3 * rows_read < usual_rows THEN 'low'
    END AS direction
FROM loads WHERE len(earlier) = 7 AND direction IS NOT NULL
"""


def unaudited_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes in the table history with no audit record or a mismatched row count."""
    history, audit = (
        read_extract(spark, data_dir, n) for n in ("table_history", "audit_log")
    )
    return operations.find_unaudited_writes(history, audit)


UNAUDITED_WRITES_SQL = f"""
SELECT c.*, max(a.rows_written) AS logged_rows,
    CASE WHEN count(a.status) > 0 THEN 'count_differs'
        WHEN c.time_stamp > (SELECT max(end_time) FROM audit_log) THEN 'not_logged_yet'
        ELSE 'not_logged' END AS finding
FROM {_COMMITS_SQL} c
SEMI JOIN (SELECT * FROM table_history WHERE map_contains(operation_metrics, 'numOutputRows'))
    USING (target, version)
LEFT JOIN audit_log a
    ON a.status = 'Success' AND a.target = c.target AND a.time_stamp = c.time_stamp
GROUP BY 1, 2, 3, 4, 5 HAVING logged_rows IS DISTINCT FROM c.rows_written
"""


def table_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each table's latest audited write and its age in hours at ``as_of``."""
    return operations.table_freshness(read_extract(spark, data_dir, "audit_log"), as_of)


FRESHNESS_SQL = """
SELECT target, time_stamp, task_run_id, operation, rows_written,
    (epoch_us(TIMESTAMPTZ '2024-03-14 12:00:00+00') - epoch_us(time_stamp)) / 36e8 AS hours_behind
FROM audit_log WHERE status = 'Success' AND target IS NOT NULL AND time_stamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target
    ORDER BY time_stamp DESC, task_run_id DESC, operation DESC, rows_written DESC) = 1
"""
