"""Operational reports on job runs, built from the audit and error tables."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    regexp_replace,
    sequence,
    sort_array,
    substring_index,
    unix_micros,
    when,
)

from lendmill.functions.dates import millis_between
from lendmill.functions.numbers import int_div, ceil_div, sum_where
from lendmill.operators.dedup import latest_per_key
from lendmill.operators.joins import salted_join
from lendmill.operators.running import (
    rank_distinct_values,
    with_running_total,
    value_at_rank,
)
from lendmill.plans.run_records import ROWS_WRITTEN_METRIC, parse_commits
from lendmill.warehouse.run_log import ERROR_PREFIX

BASELINE_LOAD_COUNT = 7
LOADS_PER_BLOCK = 10_000


def job_health(audit: DataFrame) -> DataFrame:
    """Summarize failures, unsuccessful runs, exact duration quantiles and rows written per job."""
    attempts = audit.distinct()
    succeeded = col("status") == "Success"
    run_stats = attempts.groupBy("job_id", "job_run_id").agg(
        count("*").alias("attempts"),
        count_if(col("status") == "Failed").alias("failures"),
        F.max(when(succeeded, col("end_time"))).alias("last_success"),
        sum_where(succeeded, "rows_written").alias("rows_written"),
    )
    job_stats = run_stats.groupBy("job_id").agg(
        *[F.sum(name).alias(name) for name in ("attempts", "failures", "rows_written")],
        count("*").alias("runs"),
        count_if(isnull("last_success")).alias("lost_runs"),
        F.max("last_success").alias("last_success"),
    )
    durations = attempts.filter(succeeded).withColumn(
        "ms", millis_between("start_time", "end_time")
    )
    group_size = col("rank_total")
    quantiles = (
        rank_distinct_values(durations, ["job_id"], "ms")
        .groupBy("job_id")
        .agg(
            value_at_rank("ms", ceil_div(group_size, 2)).alias("median_ms"),
            value_at_rank("ms", ceil_div(95 * group_size, 100)).alias("p95_ms"),
        )
    )
    return job_stats.join(quantiles, "job_id", "left").select(
        "job_id",
        "attempts",
        "failures",
        "runs",
        "lost_runs",
        "median_ms",
        "p95_ms",
        "last_success",
        "rows_written",
    )


def outages(audit: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failed attempts, with the time to recovery."""
    order_cols = ["start_time", "end_time", "task_run_id", "status"]
    attempts = (
        audit.filter("status IN ('Success', 'Failed')")
        .select("job_id", *order_cols)
        .distinct()
    )
    succeeded = col("status") == "Success"
    with_success_count = with_running_total(
        attempts, ["job_id"], order_cols, succeeded.cast("int"), "successes"
    )
    # The count of prior successes groups consecutive failures with the success that follows them.
    streak_id = (col("successes") - succeeded.cast("int")).alias("streak")
    streaks = (
        with_success_count.groupBy("job_id", streak_id)
        .agg(
            count_if(~succeeded).alias("failures"),
            F.min("start_time").alias("started_at"),
            F.max(when(succeeded, col("end_time"))).alias("recovered_at"),
        )
        .filter("failures > 0")
    )
    return with_running_total(
        streaks, ["job_id"], ["streak"], lit(1), "outage_no"
    ).select(
        "job_id",
        col("outage_no").cast("int"),
        "failures",
        "started_at",
        "recovered_at",
        millis_between("started_at", "recovered_at").alias("downtime_ms"),
    )


def failure_causes(errors: DataFrame, audit: DataFrame) -> DataFrame:
    """Group errors by the first line of their message, with numbers masked.

    ``unaudited`` counts the errors that have no matching failed attempt in the audit table.
    """
    first_line = substring_index("error_message", "\n", 1)
    cause = regexp_replace(
        regexp_replace(first_line, rf"\A{ERROR_PREFIX}", ""), "[0-9]+", "#"
    )
    logged_errors = errors.select(
        cause.alias("cause"),
        "log_id",
        "job_id",
        col("task_run_id").cast("string"),
        "end_time",
    )
    audited_failures = audit.filter("status = 'Failed'").selectExpr(
        "task_run_id", "true AS audited"
    )
    return (
        salted_join(logged_errors, audited_failures.distinct(), ["task_run_id"], "left")
        .groupBy("cause")
        .agg(
            count("*").alias("errors"),
            count_distinct("task_run_id").alias("attempts"),
            count_distinct("job_id").alias("jobs"),
            F.min("end_time").alias("first_seen"),
            F.max("end_time").alias("last_seen"),
            count_if(isnull("audited")).alias("unaudited"),
        )
    )


def volume_anomalies(
    audit: DataFrame, factor: int = 3, loads_per_block: int = LOADS_PER_BLOCK
) -> DataFrame:
    """Return loads whose ``rows_read`` is more than ``factor`` times above or below the baseline.

    The baseline is the median of the target's previous seven loads. Loads are numbered and split
    into blocks that overlap by seven, so no window partition has to hold a target's full history.
    """
    order_cols = ["end_time", "task_run_id", "rows_read"]
    loads = audit.filter(
        "status = 'Success' AND target IS NOT NULL AND rows_read IS NOT NULL"
    )
    numbered_loads = with_running_total(
        loads.select("target", *order_cols).distinct(),
        ["target"],
        order_cols,
        lit(1),
        "number",
    )
    primary_block = int_div(col("number"), loads_per_block)
    last_block = int_div(col("number") + BASELINE_LOAD_COUNT, loads_per_block)
    baseline_window = (
        Window.partitionBy("target", "block")
        .orderBy("number")
        .rowsBetween(-BASELINE_LOAD_COUNT, -1)
    )
    median = get(
        sort_array(collect_list("rows_read").over(baseline_window)),
        BASELINE_LOAD_COUNT // 2,
    )
    actual, baseline = (
        col(name).cast("decimal(20, 0)") for name in ("rows_read", "usual_rows")
    )
    direction = when(actual > factor * baseline, "high").when(
        factor * actual < baseline, "low"
    )
    return (
        numbered_loads.withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumn("usual_rows", median)
        .filter((col("block") == primary_block) & (col("number") > BASELINE_LOAD_COUNT))
        .select("target", *order_cols, "usual_rows", direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def find_unaudited_writes(history: DataFrame, audit: DataFrame) -> DataFrame:
    """Return write commits that do not reconcile with the audit table.

    ``finding`` is ``count_differs`` if an audit row matches the commit's target and timestamp but
    not its row count. If no audit row matches, it is ``not_logged``, or ``not_logged_yet`` when
    the commit is newer than every logged attempt.
    """
    latest_audit_micros = audit.selectExpr("unix_micros(max(end_time))").first()[0]
    writes = history.filter(map_contains_key("operation_metrics", ROWS_WRITTEN_METRIC))
    audited_writes = (
        audit.filter("status = 'Success'")
        .groupBy("target", "time_stamp")
        .agg(F.max("rows_written").alias("logged_rows"), count("*").alias("audit_rows"))
    )
    finding = (
        when(isnotnull("audit_rows"), "count_differs")
        .when(unix_micros("time_stamp") > lit(latest_audit_micros), "not_logged_yet")
        .otherwise("not_logged")
    )
    return (
        salted_join(
            parse_commits(writes), audited_writes, ["target", "time_stamp"], "left"
        )
        .filter("logged_rows IS DISTINCT FROM rows_written")
        .select(*parse_commits(writes).columns, "logged_rows", finding.alias("finding"))
    )


def table_freshness(audit: DataFrame, as_of: datetime) -> DataFrame:
    """Return each table's latest logged write and its age in hours at ``as_of``."""
    writes = audit.filter(
        "status = 'Success' AND target IS NOT NULL AND time_stamp IS NOT NULL"
    )
    latest_writes = latest_per_key(
        writes.select(
            "target", "time_stamp", "task_run_id", "operation", "rows_written"
        ),
        ["target"],
        ["time_stamp", "task_run_id"],
    )
    age_micros = unix_micros(lit(as_of)) - unix_micros("time_stamp")
    return latest_writes.withColumn("hours_behind", age_micros / 3_600_000_000)
