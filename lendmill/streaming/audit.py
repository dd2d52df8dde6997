"""Streaming failure-rate monitoring for the audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from lendmill.functions.dates import utc_day
from lendmill.functions.predicates import is_one_of
from lendmill.streaming.live import LiveTable, live_table_from_batches
from lendmill.warehouse import Warehouse

ATTEMPT_SCHEMA = {
    "job_id": "string",
    "task_run_id": "string",
    "status": "string",
    "end_time": "timestamp",
}
FAILURE_WINDOW_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "attempts": "bigint",
    "failures": "bigint",
    "failure_share": "double",
}
DAY = timedelta(days=1)


def compute_failure_windows(attempts: DataFrame) -> DataFrame:
    """Compute the failure rate of attempts over one-hour windows that slide every 15 minutes."""
    window_counts = attempts.groupBy(
        window("end_time", "60 minutes", "15 minutes")
    ).agg(
        count("*").alias("attempts"),
        count_if(col("status") == "Failed").alias("failures"),
    )
    return window_counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "attempts",
        "failures",
        "failures / attempts AS failure_share",
    )


def live_failure_windows(warehouse: Warehouse, audit: DataFrame) -> LiveTable:
    """Apply ``compute_failure_windows`` to an audit stream with duplicate and days-late rows."""
    attempts = warehouse.by_day("live_attempts", ATTEMPT_SCHEMA | {"date": "date"})
    windows = warehouse.by_day(
        "live_failure_windows", FAILURE_WINDOW_SCHEMA | {"date": "date"}
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        attempts.append_missing(batch.distinct(), list(ATTEMPT_SCHEMA))
        # Windows are partitioned by start date and may extend past midnight.
        batch_days = attempts.partitions_of(batch)
        affected_days = batch_days | {day - DAY for day in batch_days}
        rates = compute_failure_windows(
            attempts.read(affected_days | {day + DAY for day in affected_days})
        )
        dated_rates = rates.withColumn("date", utc_day("window_start"))
        windows.overwrite_partitions(
            dated_rates.filter(is_one_of("date", affected_days))
        )

    stream = audit.select(*ATTEMPT_SCHEMA, utc_day("end_time").alias("date"))
    return live_table_from_batches(
        warehouse, windows, stream, process_batch, appended=[attempts]
    )
