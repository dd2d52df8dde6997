"""Daily jobs for tables partitioned by business date, each with its own watermark and audit row.

Each job processes rows ingested after its watermark and up to the run time. Sources default to
the silver tables. All writes are idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from lendmill.functions.dates import ONE_MICROSECOND
from lendmill.jobs import by_day
from lendmill.jobs.setup import set_up
from lendmill.operators.dedup import DELIVERY_ORDER
from lendmill.plans.features import build_same_day_features
from lendmill.plans.snapshots import SNAPSHOT_KEY
from lendmill.session import run_concurrently, checkpoint_with_metrics
from lendmill.sources.feeds import LOANS, SNAPSHOTS, Feed
from lendmill.warehouse import Change, Counts, Run, Warehouse
from lendmill.warehouse.marks import (
    ALL_PROCESSES,
    LOAD_LOANS,
    LOAD_SNAPSHOTS,
    MATCH_LOANS,
    REFRESH_KPIS,
    START,
)


def run_partitioned(
    warehouse: Warehouse,
    run: Run,
    loans: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> dict[str, Counts]:
    """Run both loads concurrently, refresh the KPIs if they succeed, and return the row counts."""
    set_up(warehouse)
    counts = load_days(warehouse, run, loans, delivered)
    return counts | {
        warehouse.daily_kpis.name: refresh_kpis(warehouse, run, loans, delivered)
    }


def load_days(
    warehouse: Warehouse,
    run: Run,
    loans: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> dict[str, Counts]:
    """Load snapshots and loans concurrently, and return row counts by target table."""
    counts = run_concurrently(
        warehouse.spark,
        lambda: load_snapshots(warehouse, run, delivered),
        lambda: load_loans(warehouse, run, loans),
    )
    return dict(
        zip([warehouse.daily_snapshots.name, warehouse.daily_loans.name], counts)
    )


def load_snapshots(
    warehouse: Warehouse, run: Run, delivered: DataFrame | None = None
) -> Counts:
    """Upsert new snapshots by date. Each distinct (customer, date) counts as one row written."""

    def load(new_snapshots: DataFrame) -> Counts:
        by_day.load_snapshots(warehouse, new_snapshots)
        return Counts(
            *new_snapshots.agg(count("*"), count_distinct(*SNAPSHOT_KEY)).first()
        )

    job = _make_incremental_job(
        warehouse, run, LOAD_SNAPSHOTS, {SNAPSHOTS: delivered}, load
    )
    return warehouse.attempt(run, warehouse.daily_snapshots, "MERGE", job)


def load_loans(
    warehouse: Warehouse, run: Run, loans: DataFrame | None = None
) -> Counts:
    """Append new loans to their date partitions."""

    def load(new_loans: DataFrame) -> Counts:
        by_day.load_loans(warehouse, new_loans)
        row_count = new_loans.count()
        return Counts(row_count, row_count)

    job = _make_incremental_job(warehouse, run, LOAD_LOANS, {LOANS: loans}, load)
    return warehouse.attempt(run, warehouse.daily_loans, "APPEND", job)


def refresh_kpis(
    warehouse: Warehouse,
    run: Run,
    loans: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> Counts:
    """Recompute KPIs for dates with new rows, up to the earlier of the two load watermarks."""

    def refresh(*batches: DataFrame) -> Counts:
        return by_day.refresh_daily_kpis(warehouse, by_day.get_affected_days(*batches))

    histories = {LOANS: loans, SNAPSHOTS: delivered}
    upstream = (LOAD_LOANS, LOAD_SNAPSHOTS)
    job = _make_incremental_job(
        warehouse, run, REFRESH_KPIS, histories, refresh, behind=upstream
    )
    return warehouse.attempt(run, warehouse.daily_kpis, "OVERWRITE", job)


def match_loans(
    warehouse: Warehouse,
    run: Run,
    loans: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> Counts:
    """Append each loan to ``matched_features`` in the first run that has its same-day snapshot.

    Unmatched loans stay in ``waiting_loans``. Each run reads only the dates with new rows, and
    later corrections never update a matched loan. Both tables record the ``job_run_id``.
    """
    pending_table = warehouse.waiting_loans

    def match(new_loans: DataFrame, new_snapshots: DataFrame) -> Counts:
        by_day.load_snapshots(warehouse, new_snapshots)
        new_loans = pending_table.conform(
            new_loans.withColumn("loaded_run", lit(run.job_run_id))
        )
        days = pending_table.partitions_of(
            new_loans.select("date").union(new_snapshots.select("date"))
        )
        return warehouse.staging.apply(
            pending_table,
            lambda: _append_matched_loans(warehouse, run, new_loans, days),
        )

    histories = {LOANS: loans, SNAPSHOTS: delivered}
    job = _make_incremental_job(warehouse, run, MATCH_LOANS, histories, match)
    return warehouse.attempt(run, warehouse.matched_features, "APPEND", job)


def _append_matched_loans(
    warehouse: Warehouse, run: Run, new_loans: DataFrame, days: set
) -> Change:
    """Append the matched loans for ``days`` and return a change retaining the unmatched ones."""
    pending = warehouse.waiting_loans.read(days)
    # A run that stopped before advancing its watermark may have already written its pending loans.
    candidates = pending.unionByName(
        new_loans.join(pending, list(DELIVERY_ORDER), "left_anti")
    )
    snapshots = warehouse.daily_snapshots.read(days).drop(*DELIVERY_ORDER)
    joined, counts = checkpoint_with_metrics(
        build_same_day_features(candidates, snapshots, "left"),
        rows_read="count(*)",
        rows_written="count(category)",
    )
    matched = joined.filter("category IS NOT NULL").withColumn(
        "matched_run", lit(run.job_run_id)
    )
    warehouse.matched_features.unshuffled().append_missing(matched, DELIVERY_ORDER)
    return Change(
        joined.filter("category IS NULL"), days, counts=Counts(**counts), clustered=True
    )


def _make_incremental_job(
    warehouse: Warehouse,
    run: Run,
    process: str,
    histories: Mapping[Feed, DataFrame | None],
    write_batch: Callable[..., Counts],
    behind: Sequence[str] = (),
) -> Callable[[], Counts]:
    """Build a job that calls ``write_batch`` with the new rows, then advances the watermark.

    The watermark is capped by those of the upstream processes in ``behind`` and of any ingest
    whose silver table the job reads.
    """
    ingest_processes = [
        feed.ingest_process for feed, history in histories.items() if history is None
    ]

    def job() -> Counts:
        watermarks = warehouse.marks.read(ALL_PROCESSES)
        end_time = min(
            [
                run.time,
                *(watermarks[upstream] for upstream in (*behind, *ingest_processes)),
            ]
        )
        if end_time <= watermarks[process]:
            return Counts()
        start_time = (
            None
            if watermarks[process] == START
            else watermarks[process] + ONE_MICROSECOND
        )
        ingested_at = col("ingested_at")
        is_new = (
            ingested_at.between(start_time, end_time)
            if start_time
            else ingested_at <= end_time
        )
        sources = (
            warehouse.history(feed, start_time) if history is None else history
            for feed, history in histories.items()
        )
        counts = write_batch(*(source.filter(is_new) for source in sources))
        warehouse.marks.move({process: end_time})
        return counts

    return job
