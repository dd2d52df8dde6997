"""Data quality checks on the raw lines of landed files, for issues that ingestion silently accepts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    when,
    xxhash64,
)

from lendmill.functions.text import is_blank
from lendmill.operators.dedup import earliest_per_key
from lendmill.operators.joins import Lookup
from lendmill.operators.running import with_running_total
from lendmill.plans.validation import is_record
from lendmill.session import checkpoint
from lendmill.sources.feeds import FEEDS

FILE_KEY = ("feed", "file_name")


def file_checks(lines: DataFrame) -> DataFrame:
    """Validate each landed file's header and count its records, blank lines and repeated headers.

    ``header`` is ``expected``, ``respelled`` (only case or punctuation differ), ``reordered`` or
    ``different``. Fields are mapped by position, so the last two may load values into the wrong
    columns. A line is a repeated header if it equals the file's first line or has the expected
    column names.
    """
    headers = {
        feed.name: ",".join(field.header for field in feed.fields) for feed in FEEDS
    }
    expected = create_map(*[lit(x) for entry in headers.items() for x in entry])[
        col("feed")
    ]
    line = col("line_text")
    has_expected_columns = sort_array(_parse_header(line)) == sort_array(
        _parse_header(expected)
    )
    header_status = (
        when(line == expected, "expected")
        .when(_parse_header(line) == _parse_header(expected), "respelled")
        .when(has_expected_columns, "reordered")
        .otherwise("different")
    )
    # Every header has a customer id column. Check for it first to avoid parsing ordinary records.
    is_header = (line == col("first_line")) | lower(line).contains(
        "customer"
    ) & has_expected_columns
    first_lines = lines.filter("line_no = 1").selectExpr(
        *FILE_KEY, "line_text AS first_line"
    )
    return (
        Lookup(first_lines, FILE_KEY)
        .attach_to(lines.filter(col("feed").isin(*headers)), "left")
        .groupBy("feed", "file_name", "file_time")
        .agg(
            F.max(when(col("line_no") == 1, header_status)).alias("header"),
            count_if(is_record()).alias("records"),
            count_if(is_blank(line)).alias("blank_lines"),
            count_if(is_record() & is_header).alias("repeated_headers"),
        )
    )


def _parse_header(header: Column) -> Column:
    return split(regexp_replace(lower(header), "[^a-z0-9,]", ""), ",")


def copied_files(lines: DataFrame) -> DataFrame:
    """Find files whose records are a prefix of another file in the same feed.

    Such a file is a duplicate or a partial transfer, and loading it double-counts its records. Its
    last record may be truncated, and blank lines are ignored. The original is the longest file
    with that prefix, with ties broken by earliest file time.

    To avoid pairwise file comparisons, each record is fingerprinted with a running sum of the
    preceding records' hashes, then joined on that fingerprint to the last record of each file.
    """
    records = checkpoint(_fingerprint_records(lines))
    prefix_keys = ["feed", "number", "fingerprint"]
    match_keys = [*prefix_keys, "line_text"]
    last_records = records.filter("number = records")
    last_record_lengths = last_records.select(
        *prefix_keys, length("line_text").alias("cut")
    ).distinct()
    candidates = (
        Lookup(last_record_lengths, prefix_keys)
        .attach_to(records)
        .withColumn("line_text", left("line_text", "cut"))
        .selectExpr(
            *match_keys, "-characters AS shorter", "file_time", "file_name", "records"
        )
    )
    longest_files = earliest_per_key(
        candidates, match_keys, ["shorter", "file_time", "file_name"]
    )
    originals = longest_files.selectExpr(
        *match_keys, "file_name AS original_file", "records AS original_records"
    )
    return (
        Lookup(originals, match_keys)
        .attach_to(last_records)
        .filter("file_name != original_file")
        .select(*FILE_KEY, "records", "original_file", "original_records")
    )


def _fingerprint_records(lines: DataFrame) -> DataFrame:
    """Return each record with its row ``number``, prefix ``fingerprint`` and file size."""
    numbered = with_running_total(
        lines.filter(is_record()), FILE_KEY, ["line_no"], lit(1), "number"
    )
    record_hash = xxhash64("number", "line_text").cast("decimal(20, 0)")
    running_hashes = with_running_total(
        numbered, FILE_KEY, ["number"], record_hash, "hashes"
    )
    file_sizes = numbered.groupBy(*FILE_KEY).agg(
        F.sum(length("line_text")).alias("characters")
    )
    return (
        Lookup(file_sizes, FILE_KEY)
        .attach_to(running_hashes)
        .select(
            *FILE_KEY,
            "file_time",
            "line_text",
            "number",
            (col("hashes") - record_hash).alias("fingerprint"),
            col("number_total").alias("records"),
            "characters",
        )
    )
