"""Streaming queries for loan features and KPIs. Input loan dates are in dd/MM/yyyy format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from lendmill.operators.dedup import DELIVERY_ORDER
from lendmill.plans.cleaning import parse_loan_dates
from lendmill.plans.features import build_same_day_features
from lendmill.plans.kpis import PRODUCT_KEYS, loan_kpis
from lendmill.plans.snapshots import SNAPSHOT_KEY, SNAPSHOT_VALUE_COLUMNS, has_key
from lendmill.session import run_concurrently, checkpoint_with_metrics
from lendmill.sources.feeds import SNAPSHOTS
from lendmill.streaming.live import (
    LiveTable,
    live_table_from_aggregate,
    live_table_from_batches,
)
from lendmill.warehouse import Warehouse
from lendmill.warehouse.layout import (
    DATED_LOAN_SCHEMA,
    DELIVERY_SCHEMA,
    KPI_KEY_SCHEMA,
    KPI_MEASURES_SCHEMA,
    KPI_TOTAL_SCHEMA,
    LOAN_WITH_SNAPSHOT_SCHEMA,
    RISKY_FLAG_SCHEMA,
)

DAILY_PRODUCT_KEYS = ("date", *PRODUCT_KEYS)


def live_loan_kpis(warehouse: Warehouse, loans: DataFrame) -> LiveTable:
    """Aggregate the KPIs that need no snapshot data by date, term, currency and channel."""
    kpis = (
        parse_loan_dates(loans)
        .groupBy(*DAILY_PRODUCT_KEYS)
        .agg(
            count("*").alias("loans"),
            F.sum("loan_amount").alias("total_loan_amount"),
            avg("loan_amount").alias("avg_loan_amount"),
            avg("interest_rate").alias("avg_interest_rate"),
            F.min("interest_rate").alias("min_interest_rate"),
            F.max("interest_rate").alias("max_interest_rate"),
        )
    )
    table = warehouse.by_day("live_loan_kpis", dict(kpis.dtypes), DAILY_PRODUCT_KEYS)
    return live_table_from_aggregate(warehouse, table, kpis)


def live_features(
    warehouse: Warehouse, loans: DataFrame, delivered: DataFrame
) -> LiveTable:
    """Left join loans to the latest snapshot per customer and date, updating as they arrive."""
    join = _LiveJoin(warehouse, "live_features")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        join.take_in(batch_df)

    stream_df = _union_streams(parse_loan_dates(loans), delivered)
    return live_table_from_batches(
        warehouse, join.features, stream_df, process_batch, appended=join.tables
    )


def live_category_kpis(
    warehouse: Warehouse, loans: DataFrame, delivered: DataFrame
) -> LiveTable:
    """Maintain the full KPI report, recategorizing loans when a snapshot is corrected.

    A minimum cannot be updated incrementally when a loan leaves its group, so each date and product
    with a new or changed loan is recomputed and its rows for all categories are replaced together.
    """
    join = _LiveJoin(warehouse, "live_category_features")
    schema = KPI_KEY_SCHEMA | KPI_TOTAL_SCHEMA | KPI_MEASURES_SCHEMA
    table = warehouse.by_day("live_category_kpis", schema, DAILY_PRODUCT_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = join.take_in(batch_df).filter("category IS NOT NULL")
        affected_groups_df = join.features.matching(changed_df, DAILY_PRODUCT_KEYS)
        table.upsert(loan_kpis(affected_groups_df.filter("category IS NOT NULL")))

    stream_df = _union_streams(parse_loan_dates(loans).filter(has_key()), delivered)
    return live_table_from_batches(
        warehouse, table, stream_df, process_batch, appended=[*join.tables, table]
    )


class _LiveJoin:
    """Table-backed join of loans to snapshots, since stream-stream joins cannot retract rows."""

    def __init__(self, warehouse: Warehouse, name: str):
        schema = DELIVERY_SCHEMA | LOAN_WITH_SNAPSHOT_SCHEMA | RISKY_FLAG_SCHEMA
        self.features = warehouse.by_day(name, schema, keys=DELIVERY_ORDER)
        self.snapshots = warehouse.by_day(
            f"{name}_snapshots", SNAPSHOTS.schema | DELIVERY_SCHEMA
        )
        self.tables = [self.snapshots, self.features]

    def take_in(self, batch_df: DataFrame) -> DataFrame:
        """Append a micro-batch's loans and update the stored loans that its snapshots change.

        Returns the batch's loans and every stored loan its snapshots may affect, changed or not,
        so a batch that is retried after an interruption returns them again.
        """
        new_snapshots = batch_df.filter("NOT is_loan")
        loan_columns = [*DELIVERY_SCHEMA, *DATED_LOAN_SCHEMA]

        def append_and_read_snapshots() -> DataFrame:
            self.snapshots.suited_to(new_snapshots).append_missing(
                new_snapshots, DELIVERY_ORDER
            )
            return self.snapshots.possibly_matching(batch_df, SNAPSHOT_KEY)

        # The batch's keys include its snapshot keys, so if a stored loan passes the key filter as
        # a false positive, its snapshots pass too.
        snapshots, candidate_loans = run_concurrently(
            batch_df.sparkSession,
            append_and_read_snapshots,
            lambda: self.features.possibly_matching(new_snapshots, SNAPSHOT_KEY),
        )
        snapshot_struct = f"struct({', '.join(SNAPSHOT_VALUE_COLUMNS)})"
        loans = candidate_loans.selectExpr(
            *loan_columns, f"{snapshot_struct} AS stored"
        )
        loans = loans.union(
            batch_df.filter("is_loan").selectExpr(*loan_columns, "NULL")
        )

        is_updated = f"stored IS NOT NULL AND stored IS DISTINCT FROM {snapshot_struct}"
        joined_df = build_same_day_features(loans, snapshots, "left")
        joined_df, metrics = checkpoint_with_metrics(
            joined_df, revised=f"count_if({is_updated})"
        )
        self.features.unshuffled().append_missing(
            joined_df.filter("stored IS NULL"), DELIVERY_ORDER
        )
        if metrics["revised"]:
            self.features.unshuffled().upsert(joined_df.filter(is_updated))
        return joined_df


def _union_streams(loans: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union both feeds into one query so that their tables have a single writer."""
    snapshots = delivered.filter(has_key()).withColumn("is_loan", lit(False))
    return loans.withColumn("is_loan", lit(True)).unionByName(
        snapshots, allowMissingColumns=True
    )
