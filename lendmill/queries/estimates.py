"""Approximate counts and quantiles over the extract. Tests verify their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.queries.sandbox import read_dated_loans
from lendmill.reports import estimates
from lendmill.sources.extract import read_extract


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct borrowers per channel."""
    return estimates.distinct_borrowers(read_dated_loans(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile loan amounts by currency, channel and category."""
    return estimates.amount_quantiles(read_extract(spark, data_dir, "stored_features"))


def approx_heavy_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: borrowers with an estimated 1% or more of a channel's loans."""
    return estimates.heavy_borrowers(read_extract(spark, data_dir, "bronze_loans"))


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many borrowers each two sales channels share."""
    return estimates.channel_overlap(read_extract(spark, data_dir, "bronze_loans"))
