"""Warehouse initialization, catalog registration and manual watermark overrides."""

from datetime import datetime

from lendmill.warehouse import Warehouse


def set_up(warehouse: Warehouse) -> None:
    """Create the watermark, audit and error tables if missing, and register them in the catalog.

    Existing data is left unchanged.
    """
    warehouse.log.create()
    warehouse.marks.seed()
    _register_control_tables(warehouse)


def register_tables(warehouse: Warehouse) -> None:
    """Register the daily run's tables and all other existing batch tables in the catalog.

    No data is written, so any session can do this given only the warehouse location.
    """
    _register_control_tables(warehouse)
    for table in warehouse.data_tables():
        if table in warehouse.daily_run_tables() or table.exists():
            table.register(warehouse.database)


def set_mark(warehouse: Warehouse, process: str, watermark: datetime) -> None:
    """Set a process's watermark, usually to an earlier time so the next run reprocesses data."""
    warehouse.marks.move({process: watermark})


def _register_control_tables(warehouse: Warehouse) -> None:
    for table in (warehouse.marks, warehouse.log.audit, warehouse.log.errors):
        table.register(warehouse.database)
