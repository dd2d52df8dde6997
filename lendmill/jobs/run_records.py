"""Batch logging of externally executed task runs."""

from pyspark.sql import DataFrame

from lendmill.plans.run_records import audit_rows, error_rows
from lendmill.warehouse import Warehouse


def log_task_runs(
    warehouse: Warehouse, task_runs_df: DataFrame, commit_history_df: DataFrame
) -> None:
    """Append an audit row for each finished task run, using the target tables' commit history."""
    audit_table = warehouse.log.audit
    audit_df = audit_rows(task_runs_df, commit_history_df)
    audit_table.append_aside(
        audit_table.empty().unionByName(audit_df, allowMissingColumns=True)
    )


def log_task_errors(warehouse: Warehouse, task_runs_df: DataFrame) -> None:
    """Append an error row for each failed task run."""
    warehouse.log.errors.append_aside(error_rows(task_runs_df))
