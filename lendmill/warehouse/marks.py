"""Watermarks that track the progress of each incremental process.

An ``Ingest`` watermark is the time up to which landed files have been loaded. A ``transform``
watermark is the first load time that has not been merged yet. A merge therefore reads the loads
from the transform watermark to the ingest watermark, inclusive, and advances the transform
watermark just past them. A business-date job's watermark is the load time up to which it has
processed its input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    zeroifnull,
)

from lendmill.functions.dates import ONE_MICROSECOND, from_epoch_micros, utc
from lendmill.sources.feeds import FEEDS, Feed
from lendmill.sources.tables import Table

# Initial watermark for a process that has never run.
START = utc("1999-12-31 00:00:00.313")

DAILY_RUN_PROCESSES = (
    *(feed.ingest_process for feed in FEEDS),
    *(feed.transform_process for feed in FEEDS),
)

LOAD_SNAPSHOTS = "load daily_snapshots"
LOAD_LOANS = "load daily_loans"
REFRESH_KPIS = "refresh daily_kpis"
MATCH_LOANS = "match loans"
ALL_PROCESSES = (
    *DAILY_RUN_PROCESSES,
    LOAD_SNAPSHOTS,
    LOAD_LOANS,
    REFRESH_KPIS,
    MATCH_LOANS,
)

WATERMARK_SCHEMA = {
    "process_name": "string",
    "watermark_time": "timestamp",
    "revision": "bigint",
}


def get_current_watermarks(
    history_df: DataFrame, processes: Sequence[str] = DAILY_RUN_PROCESSES
) -> DataFrame:
    """Return the watermark with the latest revision for each of ``processes`` that has one.

    Rows without a revision, as in legacy watermark tables, are treated as the oldest. Ties are
    broken by the latest watermark time.
    """
    revision = zeroifnull("revision") if "revision" in history_df.columns else lit(0)
    latest_watermark = max_by("watermark_time", struct(revision, "watermark_time"))
    # The table grows by only a few rows a day, so read it in one task and avoid a shuffle.
    filtered_df = history_df.filter(col("process_name").isin(*processes)).coalesce(1)
    return filtered_df.groupBy("process_name").agg(
        latest_watermark.alias("watermark_time")
    )


def get_watermark_times(
    history_df: DataFrame, processes: Sequence[str] = DAILY_RUN_PROCESSES
) -> dict[str, datetime]:
    """Map each of ``processes`` to its current watermark, or to ``START`` if it has none."""
    current_df = get_current_watermarks(history_df, processes)
    micros_df = current_df.select("process_name", unix_micros("watermark_time"))
    watermarks = {
        process: from_epoch_micros(micros) for process, micros in micros_df.collect()
    }
    return dict.fromkeys(processes, START) | watermarks


@dataclass(frozen=True)
class LoadWindow:
    """The time range of a feed's unmerged loads, from ``first`` to ``last`` inclusive."""

    feed: Feed
    first: datetime
    last: datetime

    @classmethod
    def of(cls, feed: Feed, marks: Mapping[str, datetime]) -> "LoadWindow":
        return cls(feed, marks[feed.transform_process], marks[feed.ingest_process])

    @property
    def is_empty(self) -> bool:
        return self.first > self.last

    def select(self, history_df: DataFrame) -> DataFrame:
        return history_df.filter(col("ingested_at").between(self.first, self.last))

    def mark_after(self) -> dict[str, datetime]:
        """Return the watermark to store once these loads are merged."""
        return {self.feed.transform_process: self.last + ONE_MICROSECOND}


class WatermarkStore:
    """Append-only watermark table, which also serves as the watermark history."""

    def __init__(self, table: Table):
        self.table = table

    def read(
        self, processes: Sequence[str] = DAILY_RUN_PROCESSES
    ) -> dict[str, datetime]:
        return get_watermark_times(self.table.read(), processes)

    def move(self, watermarks: Mapping[str, datetime]) -> None:
        """Advance or rewind the given watermarks in a single write."""
        if unknown := set(watermarks) - set(ALL_PROCESSES):
            raise ValueError(
                f"Unknown processes {sorted(unknown)}; choose from {ALL_PROCESSES}"
            )
        entries = [
            struct(
                lit(process).alias("process_name"), lit(time).alias("watermark_time")
            )
            for process, time in watermarks.items()
        ]
        history_df = self.table.read().coalesce(1)
        next_revision_df = history_df.selectExpr(
            "coalesce(max(revision), 0) + 1 AS revision"
        )
        self.table.append_entry(
            next_revision_df.select(inline(array(*entries)), "revision")
        )

    def seed(self) -> None:
        """Initialize missing daily-run watermarks to ``START``, leaving existing ones unchanged."""
        existing = {
            row.process_name
            for row in get_current_watermarks(self.table.read()).collect()
        }
        if missing := [
            process for process in DAILY_RUN_PROCESSES if process not in existing
        ]:
            self.move(dict.fromkeys(missing, START))

    def register(self, database: str | None = None) -> None:
        """Register a view of each process's current watermark under the table's name."""
        self.table.register(
            database,
            """SELECT process_name,
                max_by(watermark_time, (nvl(revision, 0), watermark_time)) AS watermark_time
            FROM ({}) GROUP BY process_name""",
        )
