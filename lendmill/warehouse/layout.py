"""Warehouse table definitions. Each table has its own directory under a common root."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS, Feed
from lendmill.sources.keyed import KeyedTable
from lendmill.sources.storage import Storage
from lendmill.sources.tables import UNPARTITIONED_LABEL, Schema, Table
from lendmill.warehouse.marks import WATERMARK_SCHEMA, WatermarkStore
from lendmill.warehouse.run_log import AUDIT_SCHEMA, ERROR_SCHEMA, Counts, Run, RunLog
from lendmill.warehouse.staging import Staging

LINEAGE_SCHEMA = {"ingested_at": "timestamp", "input_file": "string"}
DELIVERY_SCHEMA = LINEAGE_SCHEMA | {"line_no": "bigint"}
RISKY_FLAG_SCHEMA = {"risky_customer_flag": "boolean"}
HIGH_RISK_FLAG_SCHEMA = {"is_risk_customer": "boolean"}
FIRST_LOAD_SCHEMA = {"file_time": "timestamp", "first_ingested_at": "timestamp"}
LOADED_RUN_SCHEMA = {"loaded_run": "bigint"}
MATCHED_RUN_SCHEMA = {"matched_run": "bigint"}

DATED_LOAN_SCHEMA = LOANS.schema | {"date": "date"}
LOAN_WITH_SNAPSHOT_SCHEMA = DATED_LOAN_SCHEMA | SNAPSHOTS.schema

KPI_KEY_SCHEMA = {
    "date": "date",
    "payment_period": "int",
    "currency_type": "string",
    "evaluation_chan": "string",
    "category": "string",
}
KPI_TOTAL_SCHEMA = {"total_loan_amount": "double"}
KPI_MEASURES_SCHEMA = {
    "avg_loan_amount": "double",
    "sum_current_debt": "double",
    "avg_interest_rate": "double",
    "min_interest_rate": "double",
    "max_interest_rate": "double",
    "avg_score": "double",
    "avg_monthly_salary": "double",
}

VALIDITY_SCHEMA = {
    "version": "int",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}

FILE_SCHEMA = {"input_file": "string", "file_time": "timestamp"}
LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "file_day": "date"}
BAD_LINE_SCHEMA = LINE_SCHEMA | {
    "feed": "string",
    "reason": "string",
    "line_text": "string",
}


class Warehouse:
    """The tables stored under ``root``. This object holds only their layout.

    Tables keyed by customer are hash-bucketed, so a change reads only the affected buckets. A new
    table gets ``customer_buckets`` buckets, by default one per cluster core. The ``resize_master``
    job adjusts the bucket count to the row count. If ``database`` is given, the tables are also
    registered there as views.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        customer_buckets: int | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customer_buckets = (
            customer_buckets or spark.sparkContext.defaultParallelism
        )
        self.database = database

        self.marks = WatermarkStore(self.table("watermarks", WATERMARK_SCHEMA))
        self.log = RunLog(
            self.table("audit_table", AUDIT_SCHEMA),
            self.table("job_errors", ERROR_SCHEMA),
        )
        self.staging = Staging(f"{self.root}/staging", self.marks)

        # Gold tables written by the daily run.
        self.master = self.by_customer(
            "customers_master", CUSTOMERS.schema | LINEAGE_SCHEMA
        )
        self.features = self.by_day(
            "feature_loan_txn",
            LOAN_WITH_SNAPSHOT_SCHEMA | RISKY_FLAG_SCHEMA,
            keys=("customer_id", "date"),
        )
        self.conflicts = self.table(
            "feature_conflicts",
            LOAN_WITH_SNAPSHOT_SCHEMA
            | RISKY_FLAG_SCHEMA
            | {"loan_key": "bigint", "merged_from": "timestamp"},
            partition="merged_from",
        )
        self.kpis = self.table(
            "agg_loan_txn",
            KPI_KEY_SCHEMA | KPI_MEASURES_SCHEMA,
            "whole",
            UNPARTITIONED_LABEL,
        )

        # Tables partitioned by business date, regardless of when their rows arrived.
        self.daily_snapshots = self.by_day(
            "daily_snapshots",
            SNAPSHOTS.schema
            | RISKY_FLAG_SCHEMA
            | HIGH_RISK_FLAG_SCHEMA
            | DELIVERY_SCHEMA,
        )
        self.first_snapshots = self.by_day(
            "first_snapshots", SNAPSHOTS.schema | LINEAGE_SCHEMA
        )
        self.daily_loans = self.by_day(
            "daily_loans", DATED_LOAN_SCHEMA | DELIVERY_SCHEMA
        )
        self.daily_features = self.by_day(
            "daily_features",
            DELIVERY_SCHEMA | LOAN_WITH_SNAPSHOT_SCHEMA | HIGH_RISK_FLAG_SCHEMA,
        )
        self.daily_kpis = self.by_day(
            "daily_kpis",
            KPI_KEY_SCHEMA
            | KPI_TOTAL_SCHEMA
            | KPI_MEASURES_SCHEMA
            | {"refreshed": "boolean"},
        )
        self.withdrawn_features = self.by_day(
            "withdrawn_features", self.daily_features.schema
        )
        self.waiting_loans = self.by_day(
            "waiting_loans", DELIVERY_SCHEMA | DATED_LOAN_SCHEMA | LOADED_RUN_SCHEMA
        )
        self.matched_features = self.by_day(
            "matched_features",
            DELIVERY_SCHEMA
            | LOAN_WITH_SNAPSHOT_SCHEMA
            | RISKY_FLAG_SCHEMA
            | LOADED_RUN_SCHEMA
            | MATCHED_RUN_SCHEMA,
        )

        self.customer_history = self.table(
            "customer_history", CUSTOMERS.schema | VALIDITY_SCHEMA
        )
        self.rejected_snapshots = self.table(
            "rejected_snapshots", SNAPSHOTS.schema | DELIVERY_SCHEMA
        )
        self.quarantine = self.table(
            "quarantine", BAD_LINE_SCHEMA, partition="file_day"
        )

    def bronze(self, feed: Feed) -> Table:
        """Return a feed's raw table, with every source field stored as a string."""
        schema = feed.raw_schema | FILE_SCHEMA | {"file_day": "date"}
        return self.table(f"bronze_{feed.name}", schema, partition="file_day")

    def bronze_files(self, feed: Feed) -> Table:
        """Return the table that tracks which of a feed's files are fully loaded into bronze."""
        return self.table(f"bronze_{feed.name}_files", FILE_SCHEMA)

    def silver(self, feed: Feed) -> Table:
        """Return a feed's cleaned history table, with one partition per load."""
        schema = (
            feed.schema
            | (RISKY_FLAG_SCHEMA if feed is SNAPSHOTS else {})
            | DELIVERY_SCHEMA
            | FIRST_LOAD_SCHEMA
        )
        return self.table(f"silver_{feed.name}", schema, partition="ingested_at")

    def history(self, feed: Feed, since: datetime | None = None) -> DataFrame:
        """Read a feed's history, optionally only the rows loaded at or after ``since``.

        Loan dates are cast to the date type. ``ingested_at`` is when a file's current version was
        first loaded, so a file reprocessed after a watermark reset is not treated as new data.
        """
        silver = self.silver(feed)
        df = silver.read(since and silver.loads_from(since))
        df = df.withColumn("ingested_at", col("first_ingested_at")).drop(
            *FIRST_LOAD_SCHEMA
        )
        if feed is LOANS:
            df = df.withColumn("date", col("date").cast("date"))
        return df.filter(col("ingested_at") >= since) if since else df

    def validated(self, feed: Feed) -> Table:
        """Return the table of a feed's typed records that passed validation."""
        return self.table(
            f"validated_{feed.name}", feed.schema | LINE_SCHEMA, partition="file_day"
        )

    def table(
        self,
        name: str,
        schema: Schema,
        partition: str | None = None,
        partition_expr: str | None = None,
        keys: tuple[str, ...] = (),
    ) -> Table | KeyedTable:
        """Return a table under the root. If ``keys`` is given, it supports upserts on them."""
        table_args = (
            self.spark,
            f"{self.root}/{name}",
            schema,
            partition,
            partition_expr,
        )
        return KeyedTable(*table_args, keys=keys) if keys else Table(*table_args)

    def by_day(
        self, name: str, schema: Schema, keys: tuple[str, ...] = ()
    ) -> Table | KeyedTable:
        return self.table(name, schema, partition="date", keys=keys)

    def by_customer(self, name: str, schema: Schema) -> KeyedTable:
        """Return a bucketed table, reusing the bucket count in any existing directory names."""
        bucket_dir = Storage(self.spark, self.root).first_match(
            f"{self.root}/{name}/bucket_of_*"
        )
        num_buckets = bucket_dir and int(
            bucket_dir.partition("=")[0].removeprefix("bucket_of_")
        )
        return self.in_buckets(name, schema, num_buckets or self.customer_buckets)

    def in_buckets(self, name: str, schema: Schema, num_buckets: int) -> KeyedTable:
        # The constant salt keeps the buckets independent of Spark's hash partitioning by customer.
        bucket_expr = f"pmod(hash(customer_id, 'bucket'), {num_buckets})"
        return self.table(
            name, schema, f"bucket_of_{num_buckets}", bucket_expr, keys=("customer_id",)
        )

    def daily_run_tables(self) -> list[Table]:
        """Return the target tables of the six daily jobs."""
        return [*map(self.silver, FEEDS), self.master, self.features, self.kpis]

    def data_tables(self) -> list[Table]:
        """Return every table a batch job can write, excluding the watermark and log tables."""
        declared_tables = [
            table for table in vars(self).values() if isinstance(table, Table)
        ]
        layers = self.bronze, self.validated, self.silver
        return [*(layer(feed) for layer in layers for feed in FEEDS), *declared_tables]

    def attempt(
        self, run: Run, target: Table, operation: str, job_fn: Callable[[], Counts]
    ) -> Counts:
        """Run ``job_fn`` with audit logging, then register ``target`` as a SQL view."""

        def run_and_register() -> Counts:
            counts = job_fn()
            target.register(self.database)
            return counts

        return self.log.attempt(run, target, operation, run_and_register)

    def stream_checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the streaming query that writes to ``table``."""
        return f"{self.root}/checkpoints/{table.name}"
