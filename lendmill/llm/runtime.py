"""Helpers for running NumPy code in Spark tasks and materializing intermediate results."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lendmill.llm.arrays import bounded_slices
from lendmill.session import checkpoint, new_scratch_path, get_shared_dir
from lendmill.sources.storage import Storage

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

BATCH_BYTES = 2 << 20
_PACKAGE_LABEL = "lendmill-code"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package = Path(__file__).parents[1]
    sc = spark.sparkContext
    if not package.is_dir() or any(_PACKAGE_LABEL in name for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE_LABEL)}.zip"
    storage = Storage(spark, path)
    storage.write_bytes(path, buffer.getvalue())
    sc.addPyFile(storage.uri(path))


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function for tasks that orders and casts named columns to match a DDL ``schema``."""
    fields = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in fields.names}
    ).cast(fields)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the record batches of each partition."""
    ship_package(rows.sparkSession)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from build_table(columns).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches of up to ``batch_bytes`` of ``text``, or one oversized text."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                function(batch[part])
                for part in slice_by_bytes(batch["text"], batch_bytes)
            )

    return map_partitions(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must ensure that groups are small."""
    ship_package(rows.sparkSession)
    build_table = make_table_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return build_table(function(group))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    function: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs on size-limited batches. Its first argument must be text."""
    ship_package(SparkSession.active())
    dtype = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(column[part] for column in columns))
            for part in slice_by_bytes(columns[0])
        )
        return pa.chunked_array(
            [pa.array(part, dtype) for part in results], dtype
        ).combine_chunks()

    return arrow_udf(run, return_type)


def slice_by_bytes(column: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of up to ``max_bytes``, or one oversized value."""
    return bounded_slices(pc.binary_length(column).fill_null(0).to_numpy(), max_bytes)


def sum_counts(
    rows: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the integer arrays of a fixed ``shape`` that ``count_fn`` returns for each batch."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(map(count_fn, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_idx = np.flatnonzero(counts)
        yield {"cell": nonzero_idx, "amount": counts[nonzero_idx]}

    partial_sums = map_partitions(rows, sum_partition, "cell long, amount long")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return totals


def num_splits(total_size: int, split_size: int) -> int:
    """Return the number of splits needed to cover ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / split_size))


def work_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a shared temporary directory for tables needed only within the ``with`` block."""
    shared_dir = get_shared_dir(spark)
    return Storage(spark, shared_dir).work_folder(shared_dir, label)


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table, clean up the shuffle files, and read it back."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.option("parquet.block.size", 16 << 20).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the resulting shuffle files."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        # A DataFrame reads the cleanup setting at creation, so create a new one here.
        return checkpoint(rows.select("*"))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
