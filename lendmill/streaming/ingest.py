"""Streams that clean a feed."""

from pyspark.sql import DataFrame

from lendmill.plans.cleaning import clean, fill_defaults, flag_risky
from lendmill.sources.feeds import SNAPSHOTS, Feed, stream_feed
from lendmill.streaming.live import LiveTable, live_table_from_batches
from lendmill.warehouse import Warehouse
from lendmill.warehouse.layout import RISKY_FLAG_SCHEMA


def live_silver(warehouse: Warehouse, feed: Feed, landing: str) -> LiveTable:
    """Stream cleaned records into a silver table, processing each landed file exactly once.

    The stream tracks files by path, whereas the batch job uses modification time, so the stream
    ingests backdated files and ignores modified ones. The two therefore never share a table.
    """
    rows = clean(feed, stream_feed(warehouse.spark, feed, landing))
    table = warehouse.table(f"live_silver_{feed.name}", dict(rows.dtypes))
    writer = rows.writeStream.format("parquet").options(
        path=table.path, checkpointLocation=warehouse.stream_checkpoint(table)
    )
    return LiveTable(table, writer)


def live_distinct_snapshots(warehouse: Warehouse, delivered: DataFrame) -> LiveTable:
    """Fill snapshot defaults and drop exact duplicates, however late. Corrections are kept."""
    table = warehouse.by_day(
        "live_distinct_snapshots", SNAPSHOTS.schema | RISKY_FLAG_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append_missing(flag_risky(batch.distinct()), SNAPSHOTS.columns)

    snapshots = fill_defaults(delivered.select(*SNAPSHOTS.columns))
    return live_table_from_batches(
        warehouse, table, snapshots, process_batch, appended=[table]
    )
