"""Validation of raw CSV lines against their feed's schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_csv, inline, lit, replace, when

from lendmill.functions.text import is_blank
from lendmill.sources.feeds import Feed
from lendmill.sources.tables import schema_to_ddl


def is_record() -> Column:
    """Check whether a raw line is a data record, rather than the header or a blank line."""
    return (col("line_no") > 1) & ~is_blank("line_text")


def split_fields(feed: Feed, lines: DataFrame) -> DataFrame:
    """Add the feed's columns as strings. ``misfit`` holds the line if its field count is wrong."""
    schema = schema_to_ddl(feed.raw_schema | {"misfit": "string"})
    # from_csv treats the noncharacter U+FFFF as a line ending and would corrupt the next row too.
    sanitized_line = replace(
        "line_text", lit("\uffff"), lit("\N{REPLACEMENT CHARACTER}")
    )
    fields = from_csv(sanitized_line, schema, {"columnNameOfCorruptRecord": "misfit"})
    # Use a generator so the line is parsed once, not again in every filter on a field.
    return lines.select("*", inline(array(fields)))


def check_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the feed's typed records, each with its first rejection ``reason`` (null if valid)."""
    raw_df = split_fields(feed, lines.filter((col("feed") == feed.name) & is_record()))
    date_fields = [field for field in feed.fields if field.kind.endswith("date")]
    numeric_fields = [
        field for field in feed.fields if field.kind in ("int", "decimal")
    ]
    invalid_dates = [field.parse(col(field.column)).isNull() for field in date_fields]
    invalid_numbers = [
        col(field.column).isNotNull() & field.parse(col(field.column)).isNull()
        for field in numeric_fields
    ]
    reject_reason = (
        when(col("misfit").isNotNull(), "field_count")
        .when(col("customer_id").isNull(), "missing_id")
        .when(reduce(or_, invalid_dates, lit(False)), "bad_date")
        .when(reduce(or_, invalid_numbers, lit(False)), "bad_number")
    )
    return feed.typed(raw_df.withColumn("reason", reject_reason)).drop("misfit")
