"""Load steps for tables partitioned by business date.

Each load is idempotent and reads and writes only the partitions that its input affects.
Loan dates must already be parsed, as by ``plans.cleaning.parse_loan_dates``.
``jobs.partitioned`` runs these steps as jobs, with watermarks and audit rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lendmill.operators.days import TASK_COLUMN, cluster_by_day
from lendmill.operators.dedup import DELIVERY_ORDER, earliest_per_key, latest_per_key
from lendmill.plans.cleaning import fill_defaults, flag_high_risk, flag_risky
from lendmill.plans.features import build_same_day_features
from lendmill.plans.kpis import same_day_kpis
from lendmill.plans.snapshots import SNAPSHOT_KEY, has_key
from lendmill.session import run_concurrently
from lendmill.sources.tables import RowFilter, every_row
from lendmill.warehouse import Change, Counts, Warehouse


def load_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert the latest snapshot per customer and date, quarantining rows missing either key."""
    table = warehouse.daily_snapshots
    warehouse.rejected_snapshots.append_missing(
        snapshots.filter(~has_key()), DELIVERY_ORDER
    )
    updates = flag_high_risk(flag_risky(fill_defaults(snapshots.filter(has_key()))))

    def plan_upsert() -> Change:
        existing = table.read(table.partitions_of(updates))
        return Change(
            _get_latest_daily_snapshots(existing.unionByName(updates)), clustered=True
        )

    if table.exists():
        warehouse.staging.apply(table, plan_upsert)
    else:
        table.unshuffled().append(_get_latest_daily_snapshots(updates))


def _get_latest_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per customer and date, clustered by date."""
    clustered = cluster_by_day(snapshots, SNAPSHOT_KEY)
    return latest_per_key(clustered, [*SNAPSHOT_KEY, TASK_COLUMN]).drop(TASK_COLUMN)


def insert_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Insert the earliest snapshot per customer and date, never updating existing rows."""
    earliest = earliest_per_key(snapshots.filter(has_key()), SNAPSHOT_KEY)
    warehouse.first_snapshots.append_missing(fill_defaults(earliest), SNAPSHOT_KEY)


def load_loans(warehouse: Warehouse, loans: DataFrame) -> None:
    """Append loans to their date partitions, using the null partition for undated loans.

    Identical records may be different loans, so each loan is keyed by its source line.
    """
    warehouse.staging.settle(warehouse.daily_loans)
    warehouse.daily_loans.suited_to(loans).append_missing(loans, DELIVERY_ORDER)


def build_daily_features(
    warehouse: Warehouse, loans: DataFrame, snapshots: DataFrame
) -> None:
    """Rebuild the daily feature table from all loans that have a same-day snapshot."""
    warehouse.daily_features.unshuffled().overwrite(
        build_same_day_features(loans, snapshots)
    )


def build_daily_kpis(
    warehouse: Warehouse, loans: DataFrame, snapshots: DataFrame
) -> None:
    """Rebuild the KPIs for all dates."""
    kpis = same_day_kpis(loans, snapshots, measured=True)
    warehouse.daily_kpis.overwrite(kpis.withColumn("refreshed", lit(False)))


def get_affected_days(new_loans: DataFrame, new_snapshots: DataFrame) -> set[date]:
    """Return the non-null business dates that have new rows in either feed."""
    days = new_loans.select("date").union(new_snapshots.select("date")).distinct()
    return {day for (day,) in days.collect() if day is not None}


def read_day_partitions(
    warehouse: Warehouse, days: Collection[date]
) -> tuple[DataFrame, DataFrame]:
    """Read the loans and snapshots for ``days`` without listing or scanning other partitions.

    Snapshots are already unique per customer and date, so their delivery order columns are dropped.
    """
    tables = warehouse.daily_loans, warehouse.daily_snapshots
    for table in tables:
        warehouse.staging.finish(table)
    return tables[0].read(days), tables[1].read(days).drop(*DELIVERY_ORDER)


def refresh_daily_kpis(
    warehouse: Warehouse, days: Collection[date], loan_filter: RowFilter = every_row
) -> Counts:
    """Recompute the KPIs for ``days`` from the stored rows and flag them as ``refreshed``.

    Whole partitions are overwritten, so groups emptied by a correction are removed.
    ``loan_filter`` selects the loans to include.
    """
    loans, snapshots = read_day_partitions(warehouse, days)
    loans = loan_filter(loans)
    kpis = same_day_kpis(loans, snapshots, measured=True).withColumn(
        "refreshed", lit(True)
    )

    def write_kpis() -> int:
        warehouse.daily_kpis.overwrite_partitions(kpis, days)
        return warehouse.daily_kpis.read(days).count()

    return Counts(*run_concurrently(warehouse.spark, loans.count, write_kpis))
