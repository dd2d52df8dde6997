"""Customer jobs outside the daily run."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendmill.plans.customers import get_current_customers, customer_versions
from lendmill.sources.tables import Table
from lendmill.warehouse import Warehouse

# Preserve leading and trailing whitespace, which Spark trims on write by default.
EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def insert_missing_customers(warehouse: Warehouse, records: DataFrame) -> None:
    """Append customers missing from the master table without rewriting existing files.

    Each new id is inserted once, from its latest record. Records with a null id never match and
    are inserted on every run. New rows are flagged; see ``read_master_with_inserted_flag``.
    """
    warehouse.staging.settle(warehouse.master)
    master = _with_inserted_column(warehouse.master)
    existing_ids = (
        master.read(master.partitions_of(records)).select("customer_id").distinct()
    )
    new_customers = get_current_customers(records).join(
        existing_ids, "customer_id", "left_anti"
    )
    null_id_records = records.filter(col("customer_id").isNull()).select(
        *new_customers.columns
    )
    master.append(
        new_customers.unionByName(null_id_records).withColumn("inserted", lit(True))
    )


def read_master_with_inserted_flag(warehouse: Warehouse) -> DataFrame:
    """Read the master table, with ``inserted`` true for rows added by an insert-only load.

    The flag persists until a merge overwrites the row, or its bucket is compacted or resized.
    """
    return _with_inserted_column(warehouse.master).read().fillna({"inserted": False})


def _with_inserted_column(master: Table) -> Table:
    return replace(master, schema={**master.schema, "inserted": "boolean"})


def build_customer_history(warehouse: Warehouse, records: DataFrame) -> None:
    """Rebuild the table of all customer versions from the load history."""
    warehouse.customer_history.overwrite(customer_versions(records))


def export_mailing_list(audience: DataFrame, output_dir: str) -> DataFrame:
    """Write a mailing list to a new directory as CSV with headers, then read it back."""
    audience.write.options(**EXPORT_OPTIONS).csv(output_dir)
    # Read only unquoted empty fields as null, so empty strings survive the round trip.
    reader = audience.sparkSession.read.options(
        **EXPORT_OPTIONS, multiLine="true", nullValue="\0"
    )
    return reader.schema(audience.schema).csv(output_dir)
