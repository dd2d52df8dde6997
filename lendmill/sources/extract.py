"""Reader for extracts: directories that store the bank's tables as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_extract(spark: SparkSession, extract_dir: str, table: str) -> DataFrame:
    """Read one table from the extract in ``extract_dir``."""
    return spark.read.parquet(f"{extract_dir}/{table}.parquet")
