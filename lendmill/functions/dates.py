"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)  # Spark's timestamp resolution
MAX_EPOCH_MILLIS = 253_402_300_799_999  # 9999-12-31 23:59:59.999


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def day_first_date(text: Column) -> Column:
    """Parse a strict dd/MM/yyyy date, returning null if it is malformed or invalid."""
    # Casting is faster than parsing with a date pattern, and strict under every parser policy.
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(r"\A\d\d/\d\d/(?!0000)\d{4}\z"), iso_text.try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is malformed or invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null beyond the year 9999."""
    return timestamp_millis(when(millis <= MAX_EPOCH_MILLIS, millis))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_millis(timestamp_micros(micros))
