"""Silver-to-gold refresh jobs for the customer master, loan feature and KPI tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from lendmill.operators.merge import Merge
from lendmill.plans.customers import MASTER_COLUMNS, get_latest_changes
from lendmill.plans.features import build_same_load_features
from lendmill.plans.kpis import loan_kpis
from lendmill.plans.snapshots import SNAPSHOT_KEY
from lendmill.sources.feeds import CUSTOMERS, LOANS, SNAPSHOTS
from lendmill.sources.keyed import KeyedTable, Revision
from lendmill.sources.tables import UNPARTITIONED_LABEL, Batch
from lendmill.warehouse import Change, Counts, Run, Warehouse
from lendmill.warehouse.marks import LoadWindow

# Compact a table's fragmented partitions after this many merges that overwrote rows.
REVISIONS_PER_COMPACTION = 16


def refresh_master(
    warehouse: Warehouse,
    run: Run,
    customers_df: DataFrame | None = None,
    strict: bool = False,
) -> Counts:
    """Upsert the customer records loaded since the last refresh into the master table.

    ``customers_df`` is the load history and defaults to the silver table. By default, the latest
    record for each id is kept. With ``strict``, multiple distinct records for an existing id raise
    ``AmbiguousMerge`` instead, leaving the master table and its watermark unchanged.
    """
    master = warehouse.master

    def plan_merge() -> Change | None:
        window = LoadWindow.of(CUSTOMERS, warehouse.marks.read())
        if window.is_empty:
            return None
        incremental_df = _select_load_window(warehouse, window, customers_df)
        source = master.prepare(
            incremental_df.select(*MASTER_COLUMNS).distinct()
            if strict
            else get_latest_changes(incremental_df)
        )
        merge = Merge(master.read(source.partitions), source.rows, ["customer_id"])
        if strict:
            merge.refuse_if_ambiguous()
        counts = Counts(incremental_df.count(), merge.rows_written(source.size))
        return Change(
            _build_revision(master, merge, source),
            marks=window.mark_after(),
            counts=counts,
        )

    return _merge_into(warehouse, master, run, plan_merge)


def refresh_features(
    warehouse: Warehouse,
    run: Run,
    loans: DataFrame | None = None,
    snapshots: DataFrame | None = None,
) -> Counts:
    """Join the newly loaded loans and snapshots, and merge them into the feature table.

    ``loans`` and ``snapshots`` are the load histories and default to the silver tables. Only days
    with new rows are read. Loans have no id, so multiple new rows for an existing customer and day
    cannot be matched to target rows and are written to the conflict table. The merge is skipped
    until both feeds have a new load, so neither watermark advances without the other.
    """
    features = warehouse.features

    def plan_merge() -> Change | None:
        watermarks = warehouse.marks.read()
        loan_window = LoadWindow.of(LOANS, watermarks)
        snapshot_window = LoadWindow.of(SNAPSHOTS, watermarks)
        if loan_window.is_empty or snapshot_window.is_empty:
            return None
        source = features.prepare(
            build_same_load_features(
                _select_load_window(warehouse, loan_window, loans),
                _select_load_window(warehouse, snapshot_window, snapshots),
            )
        )
        merge = Merge(features.read(source.partitions), source.rows, SNAPSHOT_KEY)
        if merge.is_ambiguous:
            # Use one partition per load window so that a retry overwrites its own conflicts.
            conflicts_df = merge.set_aside().withColumn(
                "merged_from", lit(loan_window.first)
            )
            warehouse.staging.finish(warehouse.conflicts)
            warehouse.conflicts.overwrite_partitions(conflicts_df)
            warehouse.conflicts.register(warehouse.database)
        return Change(
            _build_revision(features, merge, source),
            marks=loan_window.mark_after() | snapshot_window.mark_after(),
            counts=Counts(source.size, merge.rows_written(source.size)),
        )

    return _merge_into(warehouse, features, run, plan_merge)


def refresh_kpis(
    warehouse: Warehouse, run: Run, features: DataFrame | None = None
) -> Counts:
    """Fully rebuild the KPI table from ``features``, which defaults to the warehouse's table.

    Any interrupted feature merge is completed first. The old KPIs remain in place until the new
    ones are fully written.
    """

    def execute() -> Counts:
        warehouse.staging.finish(warehouse.features)
        kpis_df = loan_kpis(warehouse.features.read() if features is None else features)
        observation = Observation()
        metrics = zeroifnull(F.sum("loans")).alias("rows_read"), count("*").alias(
            "rows_written"
        )
        warehouse.kpis.overwrite_partitions(
            kpis_df.observe(observation, *metrics), [UNPARTITIONED_LABEL]
        )
        return Counts(**observation.get)

    return warehouse.attempt(run, warehouse.kpis, "OVERWRITE", execute)


def _merge_into(
    warehouse: Warehouse,
    table: KeyedTable,
    run: Run,
    plan_merge: Callable[[], Change | None],
) -> Counts:
    def execute() -> Counts:
        counts = warehouse.staging.apply(table, plan_merge)
        if (table.latest_version() + 1) % REVISIONS_PER_COMPACTION == 0:
            warehouse.staging.compact(table)
        return counts

    return warehouse.attempt(run, table, "MERGE", execute)


def _build_revision(table: KeyedTable, merge: Merge, source: Batch) -> Revision:
    """Build a revision of only the inserted and updated rows, leaving existing files untouched."""
    updated_df = merge.overwritten() if merge.overwrites else None
    return table.revision(source.partitions, merge.inserted(), updated_df)


def _select_load_window(
    warehouse: Warehouse, window: LoadWindow, history_df: DataFrame | None
) -> DataFrame:
    if history_df is None:
        history_df = warehouse.history(window.feed, window.first)
    return window.select(history_df)
