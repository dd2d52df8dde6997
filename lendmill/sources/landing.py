"""Read a landing folder into a DataFrame with one row per line, and restore the files from it."""

import math
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    unix_micros,
    when,
)

from lendmill.functions.numbers import int_div
from lendmill.functions.text import is_blank
from lendmill.operators.joins import Lookup
from lendmill.session import checkpoint
from lendmill.sources.feeds import (
    FEEDS,
    PART_DIR_PREFIX,
    Feed,
    scanned_file,
    scanned_part,
)
from lendmill.sources.storage import Storage, for_each_parallel

LINES_PER_PART = 1_000_000
PLACEHOLDER_HEADER = "header"


def read_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read every line of the landed files, including blank lines, numbered from 1 per file.

    File blocks are read in parallel. A line's number is its position in its block plus the line
    count of the preceding blocks, which avoids shuffling the lines themselves.
    """
    scans = [_scan_lines(spark, feed, landing) for feed in FEEDS]
    lines = checkpoint(reduce(DataFrame.union, scans))
    block_keys = ["feed", "file_name", "part", "block_start"]
    # Each part after the first starts with its own header, which is not in the original file.
    extra_header = ((col("part") > 0) & (col("block_start") == 0)).cast("int")
    file_window = Window.partitionBy("feed", "file_name").orderBy("part", "block_start")
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(
            (F.min("row") + extra_header).alias("first_row"),
            (count("*") - extra_header).alias("lines"),
        )
        .withColumn("lines_before", F.sum("lines").over(file_window) - col("lines"))
    )
    lines_with_offsets = (
        Lookup(block_offsets, block_keys).attach_to(lines).filter("row >= first_row")
    )
    line_no = expr("lines_before + row - first_row + 1 AS line_no")
    return lines_with_offsets.select(
        "file_name", line_no, "feed", "file_time", "line_text"
    )


def _scan_lines(spark: SparkSession, feed: Feed, landing: str) -> DataFrame:
    return spark.read.text(f"{landing}/{feed.name}", recursiveFileLookup=True).select(
        lit(feed.name).alias("feed"),
        scanned_file(spark, feed, landing).alias("file_name"),
        scanned_part().alias("part"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("row"),
        col("_metadata.file_modification_time").alias("file_time"),
        col("value").alias("line_text"),
    )


def restore_landing(
    lines: DataFrame, landing: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived lines to ``landing/<feed>/<file_name>``, preserving modification times.

    File names may include subfolders.

    Executors write the text, splitting large files into parts so that no single task handles one
    in full. The driver fetches only the file list, to set each name and modification time.
    """
    storage = Storage(lines.sparkSession, landing)
    for feed in FEEDS:
        storage.make_folder(f"{landing}/{feed.name}")

    part_index = int_div(col("line_no") - 1, lines_per_part)
    lines = lines.filter(col("feed").isin([feed.name for feed in FEEDS])).withColumns(
        {
            "part": part_index,
            "piece": md5(concat_ws("/", "feed", part_index, "file_name")),
        }
    )
    file_parts = lines.groupBy("piece", "feed", "part", "file_name").agg(
        F.max(unix_micros("file_time")).alias("micros")
    )

    def move_to_landing(file_part: Row) -> None:
        subfolder, name = posixpath.split(_validate_file_name(file_part.file_name))
        part_folder = f"{PART_DIR_PREFIX}{file_part.part}" if file_part.part else ""
        target_folder = posixpath.join(landing, file_part.feed, subfolder, part_folder)
        storage.make_folder(target_folder)
        staged_folder = f"{work_folder}/text/piece={file_part.piece}"
        (staged_file,) = storage.children(staged_folder)
        # File systems store milliseconds. Round up so a file just after a cutoff stays after it.
        storage.set_modified(
            f"{staged_folder}/{staged_file}", math.ceil(file_part.micros / 1000)
        )
        storage.move(
            f"{staged_folder}/{staged_file}", posixpath.join(target_folder, name)
        )

    with storage.work_folder(landing) as work_folder:
        _write_parts(lines, f"{work_folder}/text", lines_per_part)
        for_each_parallel(move_to_landing, file_parts.toLocalIterator())


def _write_parts(lines: DataFrame, folder: str, lines_per_part: int) -> None:
    # The CSV reader drops the first non-blank line of every part, so each must have a header.
    needs_header = (col("part") > 0) & (
        col("line_no") == col("part") * lines_per_part + 1
    )
    text = (
        when(needs_header, concat(lit(f"{PLACEHOLDER_HEADER}\n"), "line_text"))
        .when((col("line_no") == 1) & is_blank("line_text"), PLACEHOLDER_HEADER)
        .otherwise(col("line_text"))
    )
    (
        lines.select("piece", "line_no", text.alias("text"))
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .drop("line_no")
        .write.partitionBy("piece")
        .option("maxRecordsPerFile", 0)
        .text(folder, compression="none")
    )


def _validate_file_name(file_name: str) -> str:
    if any(
        not segment or segment.startswith((".", "_"))
        for segment in file_name.split("/")
    ):
        raise ValueError(f"{file_name!r} cannot be the name of a landed file")
    return file_name
