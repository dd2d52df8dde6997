"""Ingest CSV files from the landing zone into the bronze and silver tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from lendmill.functions.dates import ONE_MICROSECOND, from_epoch_micros, utc_day
from lendmill.operators.joins import Lookup
from lendmill.plans.cleaning import clean, deduplicate_within_files
from lendmill.plans.validation import check_lines
from lendmill.session import checkpoint_with_metrics
from lendmill.sources.feeds import CUSTOMERS, FEEDS, Feed, list_landed_files, read_feed
from lendmill.sources.tables import Table
from lendmill.warehouse import Change, Counts, Run, Warehouse
from lendmill.warehouse.layout import FILE_SCHEMA

_COUNT_EXPRESSIONS = {
    "rows_read": "coalesce(sum(copies), 0)",
    "rows_written": "count(*)",
}


def ingest(warehouse: Warehouse, feed: Feed, landing: str, run: Run) -> Counts:
    """Append the feed's files modified after its watermark, and up to the run time, to silver.

    The watermark advances to the run time rather than the wall-clock time, so files arriving
    mid-run are left for the next run. A run at or before the watermark loads nothing. Files are
    identified by their path relative to the feed directory.
    """
    silver = warehouse.silver(feed)
    new_watermarks = {feed.ingest_process: run.time}

    def job() -> Counts:
        recovered_counts = warehouse.staging.settle(silver)
        watermark = warehouse.marks.read()[feed.ingest_process]
        if run.time <= watermark:
            return recovered_counts
        raw = read_feed(warehouse.spark, feed, landing, after=watermark, until=run.time)
        rows = _build_silver_rows(feed, raw, run.time)
        # Loads past the watermark exist only if a run stopped before advancing it, or it was reset.
        if later_loads := silver.loads_from(watermark + ONE_MICROSECOND):
            plan_reload = partial(
                _replace_reloaded_rows, silver, later_loads, rows, new_watermarks
            )
            return recovered_counts.plus(warehouse.staging.apply(silver, plan_reload))
        observation = Observation()
        silver.append(
            rows.observe(
                observation,
                *[expr(sql).alias(name) for name, sql in _COUNT_EXPRESSIONS.items()],
            )
        )
        warehouse.marks.move(new_watermarks)
        return recovered_counts.plus(Counts(**observation.get))

    return warehouse.attempt(run, silver, "APPEND", job)


def _build_silver_rows(feed: Feed, raw: DataFrame, run_time: datetime) -> DataFrame:
    """Build silver rows, with ``copies`` counting the source records each row represents."""
    rows = clean(feed, raw).withColumn("copies", lit(1))
    rows = deduplicate_within_files(rows) if feed is CUSTOMERS else rows
    return rows.withColumns(
        dict.fromkeys(["ingested_at", "first_ingested_at"], lit(run_time))
    )


def _replace_reloaded_rows(
    silver: Table, loads: list[str], rows: DataFrame, marks: dict[str, datetime]
) -> Change:
    """Build a change in which ``rows`` replace rows from the same files in earlier ``loads``.

    Unmodified files keep their original ``first_ingested_at``.
    """
    rows, counts = checkpoint_with_metrics(rows, **_COUNT_EXPRESSIONS)
    existing = silver.read(loads)
    first_ingest_times = existing.groupBy(*FILE_SCHEMA).agg(
        F.min("first_ingested_at").alias("loaded_before")
    )
    rows = Lookup(first_ingest_times, list(FILE_SCHEMA)).attach_to(rows, "left")
    rows = rows.withColumn(
        "first_ingested_at", least("first_ingested_at", "loaded_before")
    )
    reloaded_files = Lookup(rows.select("input_file").distinct(), ["input_file"])
    unaffected_rows = reloaded_files.attach_to(existing, "left_anti")
    return Change(
        unaffected_rows.unionByName(silver.conform(rows)),
        loads,
        marks,
        Counts(**counts),
    )


def land_raw(warehouse: Warehouse, feed: Feed, landing: str, run: Run) -> Counts:
    """Append new files to bronze unchanged, identifying them by path and modification time.

    No watermark is used, so backdated files are also picked up. Only files within the time range
    of the new ones are read. A file is committed once it appears in the feed's file manifest,
    which is written last.
    """
    bronze = warehouse.bronze(feed)
    manifest = warehouse.bronze_files(feed)

    def job() -> Counts:
        files = list_landed_files(warehouse.spark, feed, landing).distinct()
        untracked_files = files.join(manifest.read(), list(FILE_SCHEMA), "left_anti")
        new_files = Lookup(
            untracked_files.withColumn("file_day", utc_day("file_time")),
            list(FILE_SCHEMA),
            days="collect_set(file_day)",
            first="unix_micros(min(file_time))",
            last="unix_micros(max(file_time))",
        )
        warehouse.staging.apply(
            bronze, partial(_remove_orphaned_rows, bronze, new_files)
        )
        if not new_files.measured["days"]:
            return Counts()
        min_time, max_time = (
            from_epoch_micros(new_files.measured[bound]) for bound in ("first", "last")
        )
        rows = new_files.attach_to(
            read_feed(
                warehouse.spark, feed, landing, min_time - ONE_MICROSECOND, max_time
            )
        )
        bronze.append(rows)
        row_count = new_files.attach_to(
            bronze.read(new_files.measured["days"]), "left_semi"
        ).count()
        manifest.append_aside(new_files.rows)
        return Counts(row_count, row_count)

    return warehouse.attempt(run, bronze, "APPEND", job)


def _remove_orphaned_rows(bronze: Table, new_files: Lookup) -> Change | None:
    """Build a change removing any rows left by a run that stopped before updating the manifest."""
    orphaned_rows = new_files.attach_to(
        bronze.read(new_files.measured["days"]), "left_semi"
    )
    days = bronze.partitions_of(orphaned_rows)
    return (
        Change(new_files.attach_to(bronze.read(days), "left_anti"), days)
        if days
        else None
    )


def validate_lines(warehouse: Warehouse, lines: DataFrame, run: Run) -> Counts:
    """Validate raw lines, routing each to its feed's typed table or to quarantine.

    Previously processed lines are not written again. The returned counts are the number of
    records checked and the number rejected.
    """
    line_key = ["file_day", "file_name", "line_no"]

    def job() -> Counts:
        rejected_dfs, counts = [], Counts()
        for feed in FEEDS:
            checked, metrics = checkpoint_with_metrics(
                check_lines(feed, lines).withColumn("file_day", utc_day("file_time")),
                rows_read="count(*)",
                rows_written="count(reason)",
            )
            warehouse.validated(feed).append_missing(
                checked.filter("reason IS NULL"), line_key
            )
            rejected_dfs.append(
                warehouse.quarantine.conform(checked.filter("reason IS NOT NULL"))
            )
            counts = counts.plus(Counts(**metrics))
        warehouse.quarantine.append_missing(
            reduce(DataFrame.union, rejected_dfs), ["feed", *line_key]
        )
        return counts

    return warehouse.attempt(run, warehouse.quarantine, "APPEND", job)
