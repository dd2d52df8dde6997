"""Parquet tables with a declared schema."""

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    pmod,
    regexp_extract,
    spark_partition_id,
    unix_micros,
    url_decode,
    xxhash64,
)

from lendmill.functions.dates import from_epoch_micros
from lendmill.functions.predicates import PartitionValue
from lendmill.operators.joins import Lookup, equi_join
from lendmill.operators.key_filter import KeyBloomFilter
from lendmill.session import checkpoint_with_metrics
from lendmill.sources.storage import VISIBLE_GLOB, Storage, for_each_parallel

Schema = Mapping[str, str]
RowFilter = Callable[[DataFrame], DataFrame]

# A partition is identified by its value or its label (the value as formatted in a folder name).
Partition = PartitionValue | str

# Use as ``derived_from`` for a single-partition table. Spark replaces a partition only once its
# new files are complete, whereas it truncates an unpartitioned table before writing.
UNPARTITIONED_LABEL = "0"

MANY_FILES = 16
SMALL_FILE_BYTES = 4 * 1024 * 1024

# Shuffle before writing if the output files would otherwise average fewer rows than this.
FEW_FILE_ROWS = 5_000


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def partition_label(value: Partition) -> str:
    """Format a partition value as Spark does in folder names. Time labels sort chronologically."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(value, datetime):
        text = value.astimezone(UTC).strftime("%Y-%m-%d %H%%3A%M%%3A%S.%f")
        return text.rstrip("0").rstrip(".")
    return str(value)


def every_row(rows: DataFrame) -> DataFrame:
    return rows


class Batch(NamedTuple):
    rows: DataFrame
    size: int
    partitions: set[PartitionValue]


@dataclass(frozen=True)
class Table:
    """A table stored as a folder of Parquet files. Reads return no rows until the first write.

    ``partition`` names the partition column. If ``derived_from`` is set, that column is not part
    of the schema but is an int computed by this SQL expression. With ``rows_per_file``, a write
    produces at most ``ceil(row count / rows_per_file)`` files per partition; otherwise Spark sizes
    the files, unless the table is ``unshuffled``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition: str | None = None
    derived_from: str | None = None
    rows_per_file: int | None = None
    rebalances: bool = True

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark, self.path)

    @property
    def _partition_sql(self) -> str:
        return self.derived_from or self.partition

    def unshuffled(self) -> Self:
        """Return a copy that skips rebalancing, for rows already clustered by partition."""
        return replace(self, rebalances=False)

    def suited_to(self, rows: DataFrame) -> Self:
        """Return this table, ``unshuffled`` if ``rows`` would still produce large enough files.

        The check scans the partition column of ``rows``, so they should be cheap to read.
        """
        file_row_counts = rows.groupBy(
            spark_partition_id(), expr(self._partition_sql)
        ).count()
        mean_rows = file_row_counts.agg(avg("count")).first()[0] or 0
        return self.unshuffled() if mean_rows >= FEW_FILE_ROWS else self

    def exists(self) -> bool:
        return self.storage.exists(self.path)

    def empty(self) -> DataFrame:
        return self.spark.sql(_empty_table_sql(self.schema))

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        sift: RowFilter = every_row,
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        ``sift`` filters by key immediately after the scan.
        """
        return sift(self._scan(partitions)).select(*self.schema)

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that share a key with ``rows``, using null-safe equality.

        A key must always map to the same partition, as only the partitions of ``rows`` are read.
        For a small batch they are filtered without a shuffle. If the ingestion time is part of
        the key, Parquet statistics are used to skip files from other loads.
        """
        if not self.exists():
            return self.empty()
        ingested_at_sql = "ingested_at" if "ingested_at" in keys else "NULL"
        key_lookup = Lookup(
            rows.selectExpr(
                *keys, f"{self._partition_sql or 0} AS _partition"
            ).distinct(),
            keys,
            null_safe=True,
            partitions="collect_set(array(_partition))",
            first=f"unix_micros(timestamp(min({ingested_at_sql})))",
            last=f"unix_micros(timestamp(max({ingested_at_sql})))",
        )

        def filter_by_keys(existing: DataFrame) -> DataFrame:
            if key_lookup.measured["first"] is not None:
                time_range = (
                    from_epoch_micros(key_lookup.measured[bound])
                    for bound in ("first", "last")
                )
                existing = existing.filter(col(ingested_at_sql).between(*time_range))
            return key_lookup.attach_to(existing, "left_semi")

        partitions = {value for (value,) in key_lookup.measured["partitions"]}
        return self.read(partitions if self.partition else None, filter_by_keys)

    def possibly_matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a Bloom-filtered superset of ``matching``, with no shuffle at any key count."""
        if not self.exists():
            return self.empty()
        typed_keys = rows.selectExpr(
            *_cast_expressions({key: self.schema[key] for key in keys})
        )
        partitions = self.partitions_of(rows) if self.partition else None
        return self.read(partitions, KeyBloomFilter(typed_keys, keys).passing)

    def loads_from(self, start_time: datetime) -> list[str]:
        """Return labels at or after ``start_time``, for a table partitioned by ingestion time."""
        labels = (name.partition("=")[2] for name in self.storage.children(self.path))
        return [label for label in labels if label >= partition_label(start_time)]

    def files(self) -> DataFrame:
        """Return each partition's ``label``, number of data ``files`` and their ``mean_bytes``."""
        if not self.exists():
            schema = {"label": "string", "files": "bigint", "mean_bytes": "double"}
            return self.spark.sql(_empty_table_sql(schema))
        files = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        by_partition = files.groupBy(scanned_partition_label().alias("label"))
        return by_partition.agg(
            count("*").alias("files"), avg("length").alias("mean_bytes")
        )

    def fragmented_partitions(self) -> set[str]:
        """Return the labels of the partitions that need compaction.

        These have more files than ``rows_per_file`` allows or, if it is unset, many small files.
        """
        if self.rows_per_file and self.exists():
            row_counts = (
                self._scan(None)
                .groupBy(scanned_partition_label().alias("label"))
                .count()
            )
            has_excess_files = col("files") > ceil(col("count") / self.rows_per_file)
            fragmented = self.files().join(row_counts, "label").filter(has_excess_files)
        else:
            has_many_small_files = (
                f"files >= {MANY_FILES} AND mean_bytes < {SMALL_FILE_BYTES}"
            )
            fragmented = self.files().filter(has_many_small_files)
        return {row.label for row in fragmented.collect()}

    def verify(self) -> None:
        """Raise if a sampled file lacks a declared column, which would be read as nulls."""
        sample = self.storage.first_match(f"{self.path}/{VISIBLE_GLOB}")
        if sample is None:
            return
        try:
            sample_df = self.spark.read.option("basePath", self.path).parquet(
                f"{self.path}/{sample}"
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        if missing := {*self._file_schema, self.partition} - {*sample_df.columns, None}:
            raise ValueError(f"Table {self.path} lacks the columns {sorted(missing)}")

    def partitions_of(self, rows: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values of ``rows``: one per day, load or bucket."""
        return {
            value
            for (value,) in rows.selectExpr(self._partition_sql).distinct().collect()
        }

    def prepare(self, rows: DataFrame) -> Batch:
        """Checkpoint rows to be written to this table, recording their count and partitions."""
        rows, metrics = checkpoint_with_metrics(
            rows,
            size="count(*)",
            partitions=f"collect_set(array({self._partition_sql}))",
        )
        return Batch(
            rows, metrics["size"], {value for (value,) in metrics["partitions"]}
        )

    def append(self, rows: DataFrame) -> None:
        # Hadoop commits every finished task under the job's attempt ID, which defaults to 0.
        # Use a random ID to avoid committing the tasks of an earlier job that was killed.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(rows).options(**attempt_options).mode("append").parquet(self.path)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table, using null-safe equality.

        ``rows`` must be unique by key, and a key must always map to the same partition. The
        operation is idempotent and never rewrites existing files.
        """
        if self.exists() and not self._is_new_load(rows, keys):
            existing_keys = self.matching(rows, keys).select(*keys)
            new_rows = equi_join(rows, existing_keys, keys, "left_anti", null_safe=True)
            # Rebalance, since the join may have shuffled rows that were clustered by partition.
            replace(self, rebalances=True).append(new_rows)
        else:
            self.append(rows)

    def append_entry(self, rows: DataFrame) -> None:
        """Append a few control rows from a single task, using ``append_aside``."""
        self.append_aside(rows.coalesce(1))

    def append_aside(self, rows: DataFrame, file_prefix: str = "") -> None:
        """Append to a table that may have concurrent writers.

        Concurrent appends to one folder would share Spark's temporary directory, so the files are
        written to a staging folder and then moved into the table.
        """
        with self.storage.work_folder(self.path) as folder:
            self.stage(rows, f"{folder}/rows")
            self.take_in(f"{folder}/rows", file_prefix)

    def stage(self, rows: DataFrame, folder: str) -> None:
        """Write rows to a new staging folder with the table's partition layout."""
        self._writer(rows).parquet(folder)

    def take_in(self, folder: str, file_prefix: str = "") -> None:
        """Move any staged files in ``folder`` into the table, adding a prefix to their names."""

        def move_files(subfolder: str) -> None:
            source = f"{folder}/{subfolder}"
            target = f"{self.path}/{subfolder}"
            self.storage.make_folder(target)
            for name in self.storage.children(source):
                self.storage.move(f"{source}/{name}", f"{target}/{file_prefix}{name}")

        self.storage.make_folder(self.path)
        for_each_parallel(
            move_files, self.storage.children(folder) if self.partition else ["."]
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` must not be read from this table."""
        self._overwrite(rows, "static")

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows``.

        Any partition listed in ``partitions`` that receives no rows is truncated.
        """
        folders = map(self._folder, partitions)
        old_files = {
            folder: self.storage.first_match(f"{folder}/{VISIBLE_GLOB}")
            for folder in folders
        }
        self._overwrite(rows, "dynamic")
        # Dynamic overwrite replaces only partitions that receive rows; the others keep their files.
        for folder, old_file in old_files.items():
            if old_file and self.storage.exists(f"{folder}/{old_file}"):
                empty_df = self.spark.sql(_empty_table_sql(self._file_schema)).drop(
                    self.partition
                )
                empty_df.write.mode("overwrite").parquet(folder)

    def register(self, database: str | None = None, query_template: str = "{}") -> None:
        """Register the table as a temporary view, and as a permanent view in ``database`` if given.

        The view lists the files again for every query. A table with no files yet must be
        registered again after its first write. ``query_template`` can wrap the view's base query.
        """
        query = f"SELECT {', '.join(_cast_expressions(self.schema))} FROM {self._rows_in_sql}"
        if not self.storage.first_match(f"{self.path}/{VISIBLE_GLOB}"):
            query = _empty_table_sql(self.schema)
        query = query_template.format(query)
        conf_key = f"lendmill.view.{self.name}"
        # Creating a view lists all the table's files, so cache its definition in the session conf.
        is_defined = self.spark.conf.get(conf_key, None) == f"{database}: {query}"
        if is_defined and self.spark.catalog.tableExists(self.name):
            return
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{self.name}` AS {query}")
        if database:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{self.name}` AS {query}"
            )
        self.spark.conf.set(conf_key, f"{database}: {query}")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns from ``rows``, in order and cast to their declared types."""
        return rows.selectExpr(*_cast_expressions(self.schema))

    @property
    def _file_schema(self) -> Schema:
        return self.schema

    @property
    def _rows_in_sql(self) -> str:
        return f"parquet.`{self.path}` WITH ('timeZone' = 'UTC')"

    def _scan(
        self, partitions: Collection[Partition] | None, file_glob: str = "*"
    ) -> DataFrame:
        folders = [
            folder
            for folder in self._folders(partitions)
            if self.storage.exists(folder)
        ]
        schema = {
            **self._file_schema,
            **({self.partition: "int"} if self.derived_from else {}),
        }
        if not folders:
            return self.spark.sql(_empty_table_sql(schema))
        reader = self.spark.read.schema(schema_to_ddl(schema)).options(
            basePath=self.path, timeZone="UTC"
        )
        return reader.parquet(*folders, pathGlobFilter=file_glob)

    def _folders(self, partitions: Collection[Partition] | None) -> list[str]:
        return (
            [self.path] if partitions is None else sorted(map(self._folder, partitions))
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.partition}={partition_label(partition)}"

    def _overwrite(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", overwrite_mode)
        writer.mode("overwrite").parquet(self.path)

    def _is_new_load(self, rows: DataFrame, keys: Sequence[str]) -> bool:
        """Return whether ingestion times alone prove that all keys in ``rows`` are new."""
        if "ingested_at" not in keys:
            return False
        micros = unix_micros("ingested_at")
        partition_set = expr(f"collect_set(array({self._partition_sql or 0}))")
        min_micros, max_micros, partitions = rows.agg(
            F.min(micros), F.max(micros), partition_set
        ).first()
        if min_micros is None:
            return not partitions
        existing = self._scan(
            {value for (value,) in partitions} if self.partition else None
        )
        time_range = from_epoch_micros(min_micros), from_epoch_micros(max_micros)
        return existing.filter(col("ingested_at").between(*time_range)).count() == 0

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.selectExpr(*_cast_expressions(self._file_schema))
        if self.partition is None:
            return rows.write
        if self.derived_from:
            rows = rows.withColumn(self.partition, expr(self.derived_from))
        return (
            self._arranged(rows)
            .write.partitionBy(self.partition)
            .option("timeZone", "UTC")
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition so that small partitions get one task and file, and large ones several."""
        if self.rows_per_file:
            max_files = ceil(count("*") / self.rows_per_file).alias("_files")
            file_limits = Lookup(
                rows.groupBy(self.partition).agg(max_files), [self.partition], True
            )
            file_index = pmod(xxhash64(*rows.columns), col("_files"))
            return (
                file_limits.attach_to(rows)
                .repartition(self.partition, file_index)
                .drop("_files")
            )
        # A table partitioned by ingestion time gets one partition per write and needs no shuffle.
        if (
            self.schema.get(self.partition) == "timestamp"
            or self.derived_from == UNPARTITIONED_LABEL
        ):
            return rows
        return rows.hint("rebalance", self.partition) if self.rebalances else rows


def scanned_partition_label() -> Column:
    """Extract the partition label from the scanned file's path."""
    return url_decode(regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1))


def _cast_expressions(schema: Schema) -> list[str]:
    return [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]


def _empty_table_sql(schema: Schema) -> str:
    null_columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return f"SELECT {', '.join(null_columns)} WHERE false"
