"""Annuity calculations for loans repaid in equal monthly instalments."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, log1p, try_divide

ANNUAL_PERCENT_DIVISOR = 1200  # converts an annual percentage to a monthly rate


def present_value(monthly_rate: Column, months: Column) -> Column:
    """Return the present value of ``months`` monthly payments of 1: (1 - (1 + r)^-n) / r.

    Uses ``expm1`` and ``log1p`` to preserve precision for rates close to zero.
    """
    numerator = -expm1(-months * log1p(monthly_rate))
    return coalesce(try_divide(numerator, monthly_rate), months.cast("double"))
