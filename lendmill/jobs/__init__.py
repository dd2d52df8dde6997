"""Batch jobs. Each reads stored tables, writes its target and is safe to rerun."""
