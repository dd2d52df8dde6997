"""Current, point-in-time and version history views of the customer change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from lendmill.operators.dedup import DELIVERY_ORDER, latest_per_key
from lendmill.sources.feeds import CUSTOMERS

DETAIL_COLUMNS = tuple(name for name in CUSTOMERS.columns if name != "customer_id")
MASTER_COLUMNS = (*CUSTOMERS.columns, "ingested_at", "input_file")


def drop_null_customer_ids(records: DataFrame) -> DataFrame:
    return records.filter(col("customer_id").isNotNull())


def get_current_customers(records: DataFrame, *detail_cols: str) -> DataFrame:
    """Return the latest record per customer id, with lineage and ``detail_cols`` (default: all)."""
    selected = drop_null_customer_ids(records).select(
        "customer_id", *(detail_cols or DETAIL_COLUMNS), *DELIVERY_ORDER
    )
    return latest_per_key(selected, ["customer_id"]).drop("line_no")


def get_latest_changes(records: DataFrame) -> DataFrame:
    """Return a load's master table changes: the latest record per id and all null-id records."""
    null_id_records = records.filter(col("customer_id").isNull()).select(
        *MASTER_COLUMNS
    )
    return get_current_customers(records).unionByName(null_id_records)


def customers_at(records: DataFrame, time: datetime) -> DataFrame:
    """Rebuild the customer master table as of ``time`` from the load history."""
    return get_current_customers(records.filter(col("ingested_at") <= time))


def changes_since(records: DataFrame, time: datetime) -> DataFrame:
    """Return one row per customer and field whose current value differs from that at ``time``."""
    record = struct(*DELIVERY_ORDER, *DETAIL_COLUMNS)
    versions = (
        drop_null_customer_ids(records)
        .groupBy("customer_id")
        .agg(
            F.max(when(col("ingested_at") <= time, record)).alias("old"),
            F.max(record).alias("new"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in DETAIL_COLUMNS
    )
    unpivoted = versions.selectExpr(
        "customer_id",
        "IF(old IS NULL, 'insert', 'update') AS change_type",
        f"stack({len(DETAIL_COLUMNS)}, {stack_args}) AS (field, old_value, new_value)",
    )
    changed = unpivoted.filter("old_value IS DISTINCT FROM new_value")
    return changed.select(
        "customer_id", "field", "change_type", "old_value", "new_value"
    )


def customer_versions(records: DataFrame) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2).

    Records are first deduplicated per customer and load, which bounds the window partition size.
    """
    latest_per_load = latest_per_key(
        drop_null_customer_ids(records).select(*CUSTOMERS.columns, *DELIVERY_ORDER),
        ["customer_id", "ingested_at"],
        ["input_file", "line_no"],
    )
    customer_window = Window.partitionBy("customer_id").orderBy("ingested_at")
    details = struct(*DETAIL_COLUMNS)
    is_unchanged = details.eqNullSafe(lag(details).over(customer_window))
    versions = latest_per_load.withColumn("unchanged", is_unchanged).filter(
        "NOT unchanged"
    )
    return versions.select(
        *CUSTOMERS.columns,
        row_number().over(customer_window).alias("version"),
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(customer_window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())
