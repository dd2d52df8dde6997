"""Manually triggered table maintenance jobs: backfill, rollback, compaction and rebucketing."""

import math
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lendmill.jobs import by_day
from lendmill.operators.dedup import DELIVERY_ORDER
from lendmill.operators.joins import Lookup
from lendmill.plans.features import build_same_day_features
from lendmill.sources.tables import Table
from lendmill.warehouse import Change, Counts, Run, Warehouse
from lendmill.warehouse.layout import LINEAGE_SCHEMA

ROWS_PER_BUCKET = 5_000_000


def rebuild_feature_days(
    warehouse: Warehouse, run: Run, start_date: date, end_date: date
) -> Counts:
    """Backfill the feature table from the daily tables for ``start_date`` through ``end_date``.

    This picks up loans that previously missed their snapshot and clears the conflicts in the date
    range. A day on which no loan has a matching snapshot ends up empty.
    """
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    features = warehouse.features
    conflicts = warehouse.conflicts

    def execute() -> Counts:
        loans_df, snapshots_df = by_day.read_day_partitions(warehouse, days)
        warehouse.staging.settle(features)
        features.overwrite_partitions(
            build_same_day_features(loans_df, snapshots_df), days
        )
        in_date_range = col("date").between(start_date, end_date)
        warehouse.staging.apply(
            conflicts, lambda: _plan_delete(conflicts, in_date_range)
        )
        return Counts(loans_df.count(), features.read(days).count())

    return warehouse.attempt(run, features, "OVERWRITE", execute)


def roll_back_deliveries(
    warehouse: Warehouse, run: Run, deliveries_df: DataFrame
) -> Counts:
    """Delete loan deliveries, keyed by ``ingested_at`` and ``input_file``, from the daily tables.

    Only the day partitions containing their loans change. Deleted feature rows are archived in
    ``withdrawn_features``. Loans are deleted last, so a retry after an interruption finds the same
    partitions. Returns the loan counts of those partitions before and after the delete.
    """
    loans = warehouse.daily_loans
    features = warehouse.daily_features

    def plan_rollback() -> Change | None:
        lookup = Lookup(
            deliveries_df.select(*LINEAGE_SCHEMA).distinct(), list(LINEAGE_SCHEMA)
        )

        def exclude_deliveries(df: DataFrame) -> DataFrame:
            return lookup.attach_to(df, "left_anti")

        if not (
            days := loans.partitions_of(lookup.attach_to(loans.read(), "left_semi"))
        ):
            return None
        warehouse.staging.settle(features)
        withdrawn_df = lookup.attach_to(features.read(days), "left_semi")
        warehouse.withdrawn_features.append_missing(withdrawn_df, DELIVERY_ORDER)
        warehouse.staging.apply(
            features,
            lambda: Change(
                exclude_deliveries(features.read(days)), days, clustered=lookup.is_small
            ),
        )
        by_day.refresh_daily_kpis(warehouse, days - {None}, exclude_deliveries)
        before_df = loans.read(days)
        after_df = exclude_deliveries(loans.read(days))
        counts = Counts(before_df.count(), after_df.count())
        return Change(after_df, days, counts=counts, clustered=lookup.is_small)

    return warehouse.attempt(
        run, loans, "DELETE", lambda: warehouse.staging.apply(loans, plan_rollback)
    )


def compact(
    warehouse: Warehouse, run: Run, table: Table, rows_per_file: int = 1_000_000
) -> Counts:
    """Compact partitions that have more than ``ceil(rows / rows_per_file)`` files.

    Rows are staged first, so an interruption cannot lose or duplicate them. Returns the row counts
    of the rewritten partitions.
    """
    if table.partition is None:
        raise ValueError(f"Table {table.name} has no partitions to compact")
    target_table = replace(table, rows_per_file=rows_per_file)
    return warehouse.attempt(
        run, table, "OPTIMIZE", lambda: warehouse.staging.compact(target_table)
    )


def resize_master(
    warehouse: Warehouse, run: Run, rows_per_bucket: int = ROWS_PER_BUCKET
) -> Counts:
    """Rebucket the customer master into ``ceil(rows / rows_per_bucket)`` buckets.

    If the bucket count changes, the table is rewritten and reads as empty during the rewrite. Rows
    are staged first, so after an interruption the next job that writes the master restores them.
    """

    def execute() -> Counts:
        current_table = warehouse.master
        recovered_counts = warehouse.staging.settle(current_table)
        master_df = current_table.read()
        row_count = master_df.count()
        num_buckets = math.ceil(row_count / rows_per_bucket)
        resized_table = warehouse.in_buckets(
            current_table.name, current_table.schema, num_buckets
        )
        if not row_count or resized_table == current_table:
            return recovered_counts
        rewrite_counts = warehouse.staging.make(
            resized_table,
            Change(master_df, counts=Counts(row_count, row_count), whole=True),
        )
        warehouse.master = resized_table
        return recovered_counts.plus(rewrite_counts)

    if rows_per_bucket < 1:
        raise ValueError("A bucket must hold one row at least")
    return warehouse.attempt(run, warehouse.master, "OPTIMIZE", execute)


def _plan_delete(table: Table, condition: Column) -> Change | None:
    partitions = table.partitions_of(table.read().filter(condition))
    return (
        Change(table.read(partitions).filter(~condition), partitions)
        if partitions
        else None
    )
