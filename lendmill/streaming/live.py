"""Shared helpers for starting streaming queries and writing micro-batches to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendmill.sources.keyed import KeyedTable
from lendmill.sources.tables import Table
from lendmill.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class LiveTable:
    """A table and the stream that writes to it. Each run resumes from the stream's checkpoint."""

    table: Table
    writer: DataStreamWriter

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Update the table at the given trigger interval until the returned query is stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def live_table_from_batches(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    appended: Sequence[Table] = (),
) -> LiveTable:
    """Write to ``table`` through ``batch_handler``. The last batch may be replayed on restart.

    Handlers read their batch several times, so it is materialized as Parquet first. The stream's
    operators then run only once, and the handler's queries can use adaptive query execution, which
    a stateful stream disables.

    The ``appended`` tables gain one file per batch and day, and are compacted periodically.
    Compaction runs first in its batch, so an interrupted one completes before any further append.
    """

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for appended_table in appended:
                warehouse.staging.compact(appended_table)
        with table.storage.work_folder(warehouse.staging.folder) as folder:
            batch.write.parquet(f"{folder}/rows")
            batch_handler(
                warehouse.spark.read.schema(batch.schema).parquet(f"{folder}/rows"),
                batch_id,
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        materialize_and_process
    )
    return LiveTable(
        table, writer.option("checkpointLocation", warehouse.stream_checkpoint(table))
    )


def live_table_from_aggregate(
    warehouse: Warehouse, table: KeyedTable, aggregate: DataFrame
) -> LiveTable:
    """Write a streaming aggregate to ``table``, upserting the groups that each batch changes."""

    def upsert_batch(updated_groups: DataFrame, batch_id: int) -> None:
        table.upsert(updated_groups)

    return live_table_from_batches(
        warehouse, table, aggregate, upsert_batch, "update", appended=[table]
    )
