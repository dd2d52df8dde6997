"""Definitions and readers for the three daily CSV feeds."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from lendmill.functions.dates import day_first_date, iso_date
from lendmill.functions.numbers import plain_decimal, whole_number
from lendmill.sources.storage import Storage
from lendmill.sources.tables import schema_to_ddl

# Maps each field kind to its storage type and parser. Parsers return null for invalid input.
# Loan dates arrive as dd/MM/yyyy and are stored as yyyy-MM-dd strings.
FIELD_KINDS = {
    "text": ("string", lambda text: text),
    "int": ("int", whole_number),
    "decimal": ("double", plain_decimal),
    "iso_date": ("date", iso_date),
    "day_first_date": ("string", lambda text: day_first_date(text).cast("string")),
}

CSV_OPTIONS = {"header": "true", "recursiveFileLookup": "true"}

# A very large file may be split into parts, each with a header. The first part uses the file's own
# path; the others use the same file name in the adjacent subdirectories part-1, part-2 and so on.
PART_DIR_PREFIX = "part-"
MAX_PART_BYTES = 1 << 44
FIRST_RECORD_LINE = 2


class Field(NamedTuple):
    header: str
    column: str
    kind: str = "text"

    def parse(self, text: Column) -> Column:
        return FIELD_KINDS[self.kind][1](text)


@dataclass(frozen=True)
class Feed:
    """A feed definition: its directory name, watermark process name and ordered fields."""

    name: str
    process: str
    fields: tuple[Field, ...]

    @property
    def ingest_process(self) -> str:
        return f"Ingest {self.process}"

    @property
    def transform_process(self) -> str:
        return f"transform {self.process}"

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> dict[str, str]:
        return {field.column: FIELD_KINDS[field.kind][0] for field in self.fields}

    @property
    def raw_schema(self) -> dict[str, str]:
        return dict.fromkeys(self.columns, "string")

    @property
    def file_schema(self) -> str:
        """The DDL schema using CSV header names, so that Spark warns on a header mismatch."""
        return schema_to_ddl({field.header: "string" for field in self.fields})

    def renamed_fields(self) -> list[Column]:
        return [col(field.header).alias(field.column) for field in self.fields]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the feed's string columns into their types. Invalid values become null."""
        return raw_df.withColumns(
            {f.column: f.parse(col(f.column)) for f in self.fields}
        )


CUSTOMERS = Feed(
    "customers",
    "customers",
    (
        Field("customerId", "customer_id"),
        Field("firstName", "first_name"),
        Field("lastName", "last_name"),
        Field("phone", "phone_number"),
        Field("email", "email"),
        Field("gender", "gender"),
        Field("address", "customer_address"),
        Field("is_active", "active_status"),
    ),
)

# The daily snapshot of each customer's finances, which the bank calls "customer drivers".
SNAPSHOTS = Feed(
    "drivers",
    "customer_drivers",
    (
        Field("date", "date", "iso_date"),
        Field("customerId", "customer_id"),
        Field("monthly_salary", "monthly_salary", "int"),
        Field("health_score", "health_score", "int"),
        Field("current_debt", "current_debt", "decimal"),
        Field("category", "category"),
    ),
)

LOANS = Feed(
    "loans",
    "transactions",
    (
        Field("date", "date", "day_first_date"),
        Field("customerId", "customer_id"),
        Field("paymentPeriod", "payment_period", "int"),
        Field("loanAmount", "loan_amount", "decimal"),
        Field("currencyType", "currency_type"),
        Field("evaluationChannel", "evaluation_chan"),
        Field("interest_rate", "interest_rate", "decimal"),
    ),
)

FEEDS = (CUSTOMERS, SNAPSHOTS, LOANS)


def read_feed(
    spark: SparkSession,
    feed: Feed,
    landing: str,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read raw string records from files in ``landing/<feed>`` modified in ``(after, until]``.

    Fields are mapped by position, regardless of the header. Empty and missing fields are null,
    extra fields are dropped and blank lines are skipped. Files outside the window are never
    opened. Each record includes ``input_file`` (the path relative to the feed directory),
    ``file_time`` (the file's modification time) and a ``line_no`` that increases monotonically
    within the file but may have gaps.
    """
    reader = spark.read.schema(feed.file_schema).options(**CSV_OPTIONS)
    records = reader.csv(f"{landing}/{feed.name}")
    file_time = col("_metadata.file_modification_time")
    if after is not None:
        records = records.filter(file_time > after)
    if until is not None:
        records = records.filter(file_time <= until)
    return records.select(
        *feed.renamed_fields(),
        scanned_file(spark, feed, landing).alias("input_file"),
        file_time.alias("file_time"),
        _position_in_file().alias("line_no"),
    )


def list_landed_files(spark: SparkSession, feed: Feed, landing: str) -> DataFrame:
    """List the ``input_file`` and ``file_time`` of a feed's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(f"{landing}/{feed.name}").select(
        scanned_file(spark, feed, landing).alias("input_file"),
        col("modificationTime").alias("file_time"),
    )


def stream_feed(spark: SparkSession, feed: Feed, landing: str) -> DataFrame:
    """Stream raw string records from every file that arrives in ``landing/<feed>``."""
    reader = spark.readStream.schema(feed.file_schema).options(**CSV_OPTIONS)
    # By default a stream silently skips files that are a week older than the newest it has seen.
    records = reader.option("maxFileAge", "365000d").csv(f"{landing}/{feed.name}")
    input_file = scanned_file(spark, feed, landing).alias("input_file")
    return records.select(*feed.renamed_fields(), input_file)


def scanned_file(spark: SparkSession, feed: Feed, landing: str) -> Column:
    """Return the scanned file's path relative to the feed directory, shared by all its parts."""
    feed_dir = f"{Storage(spark, landing).uri_path(f'{landing}/{feed.name}')}/"
    uri = col("_metadata.file_path")
    path = substr(uri, instr(uri, feed_dir) + len(feed_dir))
    logical_path = regexp_replace(path, f"{PART_DIR_PREFIX}[0-9]+/(?=[^/]*$)", "")
    path = when(scanned_part() > 0, logical_path).otherwise(path)
    # Spark percent-encodes the path but leaves "+" as is, which url_decode would turn into a space.
    decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded_path).otherwise(path)


def scanned_part() -> Column:
    """Return the zero-based index of the file part being scanned."""
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    part_index = substring_index(parent_dir, "-", -1).try_cast("bigint")
    return zeroifnull(when(parent_dir.startswith(PART_DIR_PREFIX), part_index))


def _position_in_file() -> Column:
    """Return a sort key for the records within a file, computed without a shuffle.

    A file block has fewer records than bytes, so the block's byte offset plus the task's row
    counter stays below the offset of the next block.
    """
    # The lower 33 bits of this ID are the row index within the task.
    row_in_task = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    block_start = scanned_part() * MAX_PART_BYTES + col("_metadata.file_block_start")
    return block_start + row_in_task + FIRST_RECORD_LINE
