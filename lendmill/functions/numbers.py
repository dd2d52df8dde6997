"""Strict number parsing and exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as ``data_type``; null if malformed or out of range."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))


def parse_unsigned_long(text: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null for any other input."""
    return when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double.

    A cast alone would also accept ``1e3``, ``NaN``, ``5d`` and whitespace-padded numbers.
    """
    return when(
        text.rlike(r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"), text.try_cast("double")
    )


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null if not finite."""
    # Equivalent to round(), but avoids converting every value to a decimal string.
    truncated = (amount * 100).try_cast("bigint")
    return truncated + (2 * (amount * 100 - truncated)).cast("bigint")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide positive integers, rounding up."""
    return int_div(dividend + divisor - 1, divisor)


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))
