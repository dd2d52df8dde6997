"""Readers and writers for CSV feeds, landing directories, Parquet tables and extracts."""
