"""Audit and error log tables shared by all jobs."""

import secrets
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql.functions import lit

from lendmill.sources.tables import Table

ERROR_PREFIX = "Error:"

ATTEMPT_SCHEMA = {
    "job_id": "string",
    "job_run_id": "string",
    "task_run_id": "string",
    "status": "string",
    "rows_read": "bigint",
    "operation": "string",
    "rows_written": "bigint",
    "target": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "time_stamp": "timestamp",
}
AUDIT_SCHEMA = ATTEMPT_SCHEMA | {"run_time": "timestamp"}

ERROR_SCHEMA = {
    "log_id": "string",
    "job_id": "bigint",
    "job_run_id": "bigint",
    "task_run_id": "bigint",
    "error_message": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
}


@dataclass(frozen=True)
class Run:
    """Caller-supplied run metadata. ``time`` is the run's cutoff, never the wall-clock time.

    If ``task_run_id`` is omitted, a new one is generated for every job attempt.
    """

    time: datetime
    job_id: int = 0
    job_run_id: int = 0
    task_run_id: int | None = None

    def __post_init__(self):
        if self.time.tzinfo is None:
            raise ValueError("The run time needs a time zone")


class Counts(NamedTuple):
    rows_read: int = 0
    rows_written: int = 0

    def plus(self, other: "Counts") -> "Counts":
        return Counts(
            self.rows_read + other.rows_read, self.rows_written + other.rows_written
        )


class RunLog:
    def __init__(self, audit: Table, errors: Table):
        self.audit = audit
        self.errors = errors

    def create(self) -> None:
        """Create any missing log table as an empty table with a readable schema."""
        for table in (self.audit, self.errors):
            if not table.exists():
                table.append_entry(table.empty())

    def attempt(
        self, run: Run, target: Table, operation: str, job_fn: Callable[[], Counts]
    ) -> Counts:
        """Run ``job_fn`` and log the outcome.

        On success, write an audit row with the row counts. On an exception, write an error row
        and a ``Failed`` audit row, then re-raise.
        """
        attempt = {
            "job_id": run.job_id,
            "job_run_id": run.job_run_id,
            "task_run_id": (
                secrets.randbits(62) if run.task_run_id is None else run.task_run_id
            ),
            "start_time": datetime.now(UTC),
        }
        try:
            counts = job_fn()
        except Exception as error:
            self._record_failure(attempt | {"end_time": datetime.now(UTC)}, error)
            raise
        now = datetime.now(UTC)
        outcome = {"status": "Success", "operation": operation, "target": target.name}
        timestamps = {"end_time": now, "time_stamp": now, "run_time": run.time}
        _append_row(self.audit, attempt | outcome | timestamps | counts._asdict())
        return counts

    def _record_failure(self, attempt: dict, error: Exception) -> None:
        error_fields = {
            "log_id": str(uuid.uuid4()),
            "error_message": f"{ERROR_PREFIX}{error}",
        }
        for table, values in (
            (self.errors, error_fields),
            (self.audit, {"status": "Failed"}),
        ):
            try:
                _append_row(table, attempt | values)
            except Exception as logging_error:
                error.add_note(
                    f"It could not be logged in {table.name}: {logging_error}"
                )


def _append_row(table: Table, values: dict) -> None:
    """Append one row, with nulls for any columns missing from ``values``."""
    columns = [lit(values.get(name)).alias(name) for name in table.schema]
    table.append_entry(table.spark.range(1, numPartitions=1).select(*columns))
