"""Incremental loan analytics on Spark: from daily CSV feeds to KPIs, reports and models."""

__version__ = "0.1.0"
