"""Crash-safe staged writes to Parquet tables.

New rows are first written to a staging directory, followed by a manifest. Only then are they
published to the table and the watermarks updated. A job that fails before the manifest exists has
changed nothing. If it fails later, the next writer finds the manifest and completes the change
instead of recomputing it. This assumes one writer per table at a time.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from lendmill.functions.dates import utc
from lendmill.sources.keyed import Revision
from lendmill.sources.tables import Partition, Table, schema_to_ddl, partition_label
from lendmill.warehouse.marks import WatermarkStore
from lendmill.warehouse.run_log import Counts

READY_MARKER = "ready.json"
PUBLISHED_MARKER = "published.json"


@dataclass(frozen=True)
class Change:
    """An overwrite of the partitions present in ``rows``, or a ``Revision`` of a keyed table.

    An overwrite also replaces ``partitions`` even if ``rows`` has no data for them; with ``whole``,
    it replaces the entire table. A revision is written once and its files are moved into the table.
    ``marks`` are the watermarks to set after the write, and ``counts`` are the row counts for the
    audit table. Rows that are already ``clustered`` by partition are copied without a shuffle.
    """

    rows: DataFrame | Revision
    partitions: Collection[Partition] = ()
    marks: Mapping[str, datetime] = field(default_factory=dict)
    counts: Counts = Counts()
    whole: bool = False
    clustered: bool = False


class Staging:
    def __init__(self, folder: str, marks: WatermarkStore):
        self.folder = folder
        self.marks = marks

    def apply(self, table: Table, plan_change: Callable[[], Change | None]) -> Counts:
        """Recover any interrupted change to ``table``, then apply the one from ``plan_change``.

        ``plan_change`` is called once the table and watermarks are consistent, and may read both.
        Returns the total row counts of all changes published by this call.
        """
        counts = self.settle(table)
        change = plan_change()
        return counts if change is None else counts.plus(self.make(table, change))

    def make(self, table: Table, change: Change) -> Counts:
        """Stage and publish a change. The table must already have been prepared by ``settle``."""
        with table.storage.work_folder(
            f"{self.folder}/{table.name}", "change"
        ) as change_dir:
            manifest = {
                "partitions": [partition_label(value) for value in change.partitions],
                "marks": {
                    process: time.isoformat() for process, time in change.marks.items()
                },
                "counts": change.counts._asdict(),
                "whole": change.whole,
                "clustered": change.clustered,
            }
            if isinstance(change.rows, Revision):
                table.stage(change.rows.rows, f"{change_dir}/rows")
                manifest["file_prefix"] = change.rows.file_prefix
            else:
                table.conform(change.rows).write.parquet(f"{change_dir}/rows")
            table.storage.write_text(
                f"{change_dir}/{READY_MARKER}", json.dumps(manifest)
            )
            return self._publish(table, change_dir)

    def compact(self, table: Table) -> Counts:
        """Compact partitions fragmented by appends, without changing their rows."""

        def plan_compaction() -> Change | None:
            if not (fragmented := table.fragmented_partitions()):
                return None
            df = table.read(fragmented)
            return Change(df, fragmented, counts=Counts(*[df.count()] * 2))

        return self.apply(table, plan_compaction)

    def settle(self, table: Table) -> Counts:
        """Prepare ``table`` for writes: recover any interrupted change and validate the schema."""
        counts = self.finish(table)
        table.verify()
        return counts

    def finish(self, table: Table) -> Counts:
        """Prepare ``table`` for reads: recover any interrupted change and return its row counts."""
        staging_dir = f"{self.folder}/{table.name}"
        counts = Counts()
        for name in table.storage.children(staging_dir):
            if table.storage.exists(f"{staging_dir}/{name}/{READY_MARKER}"):
                counts = counts.plus(self._publish(table, f"{staging_dir}/{name}"))
        return counts

    def _publish(self, table: Table, change_dir: str) -> Counts:
        manifest = json.loads(table.storage.read_text(f"{change_dir}/{READY_MARKER}"))
        if "file_prefix" in manifest:
            table.take_in(f"{change_dir}/rows", manifest["file_prefix"])
        else:
            staged_df = table.spark.read.schema(schema_to_ddl(table.schema)).parquet(
                f"{change_dir}/rows"
            )
            target = table.unshuffled() if manifest.get("clustered") else table
            if manifest.get("whole"):
                target.overwrite(staged_df)
            else:
                target.overwrite_partitions(staged_df, manifest["partitions"])
        if manifest["marks"]:
            self.marks.move(
                {process: utc(time) for process, time in manifest["marks"].items()}
            )
        table.storage.move(
            f"{change_dir}/{READY_MARKER}", f"{change_dir}/{PUBLISHED_MARKER}"
        )
        return Counts(**manifest["counts"])
