"""Warehouse tables, watermarks, run logs and crash-safe staged writes."""

from lendmill.warehouse.layout import Warehouse
from lendmill.warehouse.run_log import Counts, Run
from lendmill.warehouse.staging import Change

__all__ = ["Change", "Counts", "Run", "Warehouse"]
