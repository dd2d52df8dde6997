"""Audit and error log rows built from orchestrator task runs and table commit history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from lendmill.functions.dates import from_epoch_millis
from lendmill.functions.numbers import parse_unsigned_long, whole_number
from lendmill.operators.dedup import latest_per_key
from lendmill.operators.running import with_running_max
from lendmill.warehouse.run_log import ATTEMPT_SCHEMA, ERROR_PREFIX

# The run context tag for each id and timestamp column. runId identifies the task attempt.
ID_TAGS = {"job_id": "jobId", "job_run_id": "jobRunId", "task_run_id": "runId"}
TIME_TAGS = {"start_time": "startTimestamp", "end_time": "endTimestamp"}

ROWS_WRITTEN_METRIC = "numOutputRows"


def with_run_fields(runs: DataFrame) -> DataFrame:
    """Replace the ``run_context`` JSON with three string id columns and two timestamp columns.

    Missing tags and timestamps that are not epoch milliseconds become null. Invalid JSON makes
    all five columns null.
    """
    tags_ddl = ", ".join(
        f"{tag} string" for tag in (*ID_TAGS.values(), *TIME_TAGS.values())
    )
    # Spark stops parsing after the first JSON value, so append a sentinel field. It is reached
    # only if the context is one complete value, with no truncation or trailing garbage.
    wrapped_json = concat(lit('{"context":'), "run_context", lit(',"whole":true}'))
    parsed = from_json(
        wrapped_json,
        f"context struct<tags struct<{tags_ddl}>>, whole boolean",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    tags = when(col("parsed.whole"), col("parsed.context.tags"))
    id_cols = {name: tags[tag_name] for name, tag_name in ID_TAGS.items()}
    time_cols = {
        name: from_epoch_millis(parse_unsigned_long(tags[tag_name]))
        for name, tag_name in TIME_TAGS.items()
    }
    return (
        runs.withColumn("parsed", parsed)
        .withColumns(id_cols | time_cols)
        .drop("parsed", "run_context")
    )


def rows_written() -> Column:
    """Return the number of rows written by a commit, or 0 if the metric is unavailable."""
    metric = try_element_at("operation_metrics", lit(ROWS_WRITTEN_METRIC))
    return zeroifnull(whole_number(metric, "bigint"))


def parse_commits(history: DataFrame) -> DataFrame:
    """Map the commits in a table history to the audit table's columns."""
    return history.select(
        "target",
        "version",
        "operation",
        rows_written().alias("rows_written"),
        col("commit_time").alias("time_stamp"),
    )


def get_latest_commits(history: DataFrame) -> DataFrame:
    """Return the highest-version commit for each table, including maintenance commits."""
    return latest_per_key(parse_commits(history), ["target"], ["version"])


def audit_rows(task_runs: DataFrame, history: DataFrame) -> DataFrame:
    """Build one audit row per distinct task run.

    A successful run is matched to the highest version of its target committed by its end time.
    Runs and commits are unioned into one timeline per table, which avoids a range join.
    """
    runs = with_run_fields(task_runs.distinct())
    failed_runs = runs.filter("error_text IS NOT NULL").select(
        *ID_TAGS, *TIME_TAGS, lit("Failed").alias("status")
    )

    successful_runs = runs.filter("error_text IS NULL").drop("error_text")
    successful_runs = successful_runs.withColumns(
        {"status": lit("Success"), "time": col("end_time")}
    )
    commits = parse_commits(history).select(
        "target",
        col("time_stamp").alias("time"),
        struct("version", "operation", "rows_written", "time_stamp").alias("commit"),
    )
    # Nulls sort first, so a run with no end time precedes every commit, and a commit (null
    # status) precedes a run that ends at the same timestamp.
    timeline = with_running_max(
        successful_runs.unionByName(commits, allowMissingColumns=True),
        ["target"],
        ["time", "status", "task_run_id", "commit"],
        col("commit"),
        "latest",
    )
    runs_with_commits = timeline.filter("status IS NOT NULL").select("*", "latest.*")
    return runs_with_commits.select(*ATTEMPT_SCHEMA).unionByName(
        failed_runs, allowMissingColumns=True
    )


def error_rows(task_runs: DataFrame) -> DataFrame:
    """Build one error row per distinct failed task run, each with a new UUID."""
    failed_runs = with_run_fields(task_runs.filter("error_text IS NOT NULL").distinct())
    return failed_runs.select(
        expr("uuid()").alias("log_id"),
        *[parse_unsigned_long(col(name)).alias(name) for name in ID_TAGS],
        concat(lit(ERROR_PREFIX), "error_text").alias("error_message"),
        *TIME_TAGS,
    )
