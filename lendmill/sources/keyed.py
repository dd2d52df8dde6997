"""Parquet tables with merge-on-read upserts, which replace rows by key without rewriting files."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import avg, col, expr, lit

from lendmill.operators.joins import Lookup
from lendmill.operators.key_filter import KeyBloomFilter
from lendmill.sources.tables import (
    Partition,
    Schema,
    RowFilter,
    Table,
    every_row,
    scanned_partition_label,
)

VERSION_COLUMN = "_version"
REVISED_PREFIX = "revised-"
_LATEST = f"max(abs({VERSION_COLUMN})) AS _latest"
_IS_CURRENT = f"_latest IS NULL OR _latest = {VERSION_COLUMN}"

# Compact a partition once replacements and tombstones make up this fraction of its rows.
COMPACTION_THRESHOLD = 0.2


class Revision(NamedTuple):
    """Rows to append to a keyed table, and their version (0 for an insert-only revision)."""

    rows: DataFrame
    version: int

    @property
    def file_prefix(self) -> str:
        return f"{REVISED_PREFIX}{self.version}-" if self.version else ""


@dataclass(frozen=True)
class KeyedTable(Table):
    """A partitioned merge-on-read table: writes append, and reads return each key's latest version.

    Rows carry a hidden version: 0 for a new key, positive for a replacement, and negative for a
    tombstone that marks the key as deleted. Files with revisions have a name prefix, so a reader
    can find the revised keys without sorting the table. Rewriting a partition resets it to
    version 0. A key may have several rows, and must always map to the same partition.
    """

    keys: tuple[str, ...] = ()

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        sift: RowFilter = every_row,
    ) -> DataFrame:
        rows = sift(self._scan(partitions))
        if self.latest_version(partitions):
            revised_rows = sift(self._scan(partitions, f"{REVISED_PREFIX}*")).filter(
                col(VERSION_COLUMN) != 0
            )
            latest_versions = revised_rows.groupBy(*self.keys).agg(expr(_LATEST))
            rows = _current(rows, Lookup(latest_versions, self.keys, null_safe=True))
        return rows.select(*self.schema)

    def revision(
        self,
        partitions: Collection[Partition] | None,
        inserted: DataFrame | None = None,
        replacing: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> Revision:
        """Build the versioned rows to append for a change within the given partitions.

        ``inserted`` contains new keys. ``replacing`` supersedes all stored rows for its keys.
        Keys in ``removed`` are deleted unless they are also in ``replacing``.
        """
        is_insert_only = replacing is None and removed is None
        version = 0 if is_insert_only else self.latest_version(partitions) + 1
        versioned_dfs = [
            self.conform(rows).withColumn(VERSION_COLUMN, lit(row_version))
            for rows, row_version in (
                (inserted, 0),
                (replacing, version),
                (removed, -version),
            )
            if rows is not None
        ]
        return Revision(reduce(DataFrame.union, versioned_dfs), version)

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Build a ``revision`` and append it immediately. Safe to retry after an interruption."""
        if self.exists():
            revision = self.revision(None, replacing=rows, removed=removed)
        else:
            revision = self.revision(None, inserted=rows)
        self.append_aside(revision.rows, revision.file_prefix)

    def latest_version(self, partitions: Collection[Partition] | None = None) -> int:
        folders = (
            [f"{self.path}/*=*"] if partitions is None else self._folders(partitions)
        )
        file_names = (
            n
            for folder in folders
            for n in self.storage.matches(f"{folder}/{REVISED_PREFIX}*")
        )
        return max((int(name.split("-")[1]) for name in file_names), default=0)

    def fragmented_partitions(self) -> set[str]:
        """Return the labels of partitions to compact, including those with many revised rows."""
        fragmented = super().fragmented_partitions()
        if not self.latest_version():
            return fragmented
        revised_ratio = avg((col(VERSION_COLUMN) != 0).cast("int")).alias("share")
        ratios = (
            self._scan(None)
            .groupBy(scanned_partition_label().alias("label"))
            .agg(revised_ratio)
        )
        return fragmented | {
            row.label
            for row in ratios.filter(f"share >= {COMPACTION_THRESHOLD}").collect()
        }

    @property
    def _file_schema(self) -> Schema:
        return {**self.schema, VERSION_COLUMN: "int"}

    @property
    def _rows_in_sql(self) -> str:
        source_sql = super()._rows_in_sql
        key_sql = f"struct({', '.join(self.keys)})"
        return f"""{source_sql} LEFT JOIN (
            SELECT {key_sql} AS _key, {_LATEST} FROM {source_sql} WHERE {VERSION_COLUMN} != 0 GROUP BY ALL
        ) ON {key_sql} = _key WHERE {_IS_CURRENT}"""

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if VERSION_COLUMN not in rows.columns:
            rows = rows.withColumn(VERSION_COLUMN, lit(0))
        return super()._writer(rows)


def _current(rows: DataFrame, latest_versions: Lookup) -> DataFrame:
    """Drop superseded and deleted rows. For a large lookup, join only Bloom filter matches."""

    def filter_current(candidates: DataFrame) -> DataFrame:
        return (
            latest_versions.attach_to(candidates, "left")
            .filter(_IS_CURRENT)
            .select(*rows.columns)
        )

    if latest_versions.is_small:
        return filter_current(rows)
    bloom_filter = KeyBloomFilter(latest_versions.rows, latest_versions.keys)
    return bloom_filter.failing(rows).union(filter_current(bloom_filter.passing(rows)))
