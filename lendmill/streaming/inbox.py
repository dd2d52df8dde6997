"""Run live tables by name, streaming from inbox folders that receive Parquet files."""

from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS
from lendmill.sources.tables import schema_to_ddl
from lendmill.streaming import audit, customers, ingest, loans
from lendmill.streaming.live import LiveTable
from lendmill.warehouse import Warehouse
from lendmill.warehouse.layout import DELIVERY_SCHEMA

# Schema of each inbox folder. Feed rows are parsed but not cleaned, and loan dates are dd/MM/yyyy.
FOLDER_SCHEMAS = {feed.name: feed.schema | DELIVERY_SCHEMA for feed in FEEDS} | {
    "audit": audit.ATTEMPT_SCHEMA
}

# Maps each live table name to its builder function and source folders.
LIVE_TABLES = {
    "master": (customers.live_master, CUSTOMERS.name),
    "snapshots": (ingest.live_distinct_snapshots, SNAPSHOTS.name),
    "risk-alerts": (customers.live_risk_alerts, SNAPSHOTS.name),
    "bursts": (customers.live_borrowing_bursts, LOANS.name),
    "loan-kpis": (loans.live_loan_kpis, LOANS.name),
    "features": (loans.live_features, LOANS.name, SNAPSHOTS.name),
    "category-kpis": (loans.live_category_kpis, LOANS.name, SNAPSHOTS.name),
    "failures": (audit.live_failure_windows, "audit"),
}


def stream_from_inbox(warehouse: Warehouse, name: str, inbox: str) -> LiveTable:
    """Build one of the ``LIVE_TABLES``, streaming from its source folders under ``inbox``."""
    build_live_table, *folders = LIVE_TABLES[name]
    streams = [
        warehouse.spark.readStream.schema(
            schema_to_ddl(FOLDER_SCHEMAS[folder])
        ).parquet(f"{inbox}/{folder}")
        for folder in folders
    ]
    return build_live_table(warehouse, *streams)
