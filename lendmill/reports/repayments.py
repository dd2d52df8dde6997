"""Repayment reports that model each loan in the feature table as an annuity."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lendmill.functions.annuity import ANNUAL_PERCENT_DIVISOR, present_value
from lendmill.functions.dates import month_start
from lendmill.functions.numbers import cents
from lendmill.functions.text import folded
from lendmill.plans.cleaning import is_risky

MAX_TERM_MONTHS = 600
MAX_INTEREST_RATE = 100
BISECTION_ITERATIONS = 56

# Upper bound of each band, with instalments expressed as a percentage of salary.
BURDEN_BANDS = {"light": 20, "moderate": 40, "heavy": 100}


def cash_flow(features: DataFrame) -> DataFrame:
    """Compute the instalment count, principal and interest due per month and currency.

    An amortization schedule is linear in the loan amount, so loans with identical terms are
    aggregated before the schedule is generated.
    """
    tranches = (
        _get_amortizable_loans(features)
        .groupBy("currency_type", "month", "term", "rate")
        .agg(count("*").alias("loans"), F.sum("instalment").alias("instalment"))
    )
    schedule = tranches.withColumn("number", explode(sequence(lit(1), "term")))
    rate = col("rate")
    instalment = col("instalment")
    # The outstanding balance before a payment is the present value of the remaining instalments.
    remaining_periods = col("term") - col("number") + 1
    due_month = add_months("month", col("number")).alias("due_month")
    return schedule.groupBy("currency_type", due_month).agg(
        F.sum("loans").alias("instalments"),
        F.sum(instalment * F.pow(1 + rate, -remaining_periods)).alias("principal"),
        F.sum(instalment * present_value(rate, remaining_periods) * rate).alias(
            "interest"
        ),
    )


def pool_yields(features: DataFrame) -> DataFrame:
    """Compute the annual internal rate of return, in percent, per month, currency and category.

    A pool's cash flow is determined by its total instalment per term, with at most
    ``MAX_TERM_MONTHS`` distinct terms. Present value falls as the rate rises, so bisection between
    the pool's lowest and highest rates finds the rate at which it equals the principal.
    """
    pool_key = ["month", "currency_type", "category"]
    term_totals = (
        _get_amortizable_loans(features)
        .groupBy(*pool_key, "term")
        .agg(
            count("*").alias("loans"),
            F.sum("loan_amount").alias("principal"),
            F.sum("instalment").alias("instalment"),
            F.min("interest_rate").alias("low"),
            F.max("interest_rate").alias("high"),
        )
    )
    pools = term_totals.groupBy(*pool_key).agg(
        F.sum("loans").alias("loans"),
        F.sum("principal").alias("principal"),
        collect_list(struct("term", "instalment")).alias("flows"),
        array(F.min("low"), F.max("high")).alias("bounds"),
    )
    iterations = sequence(lit(1), lit(BISECTION_ITERATIONS))
    annual_yield = aggregate(
        iterations, "bounds", lambda bounds, _: _bisect_bounds(bounds), _midpoint
    )
    return pools.select(
        *pool_key, "loans", "principal", annual_yield.alias("annual_yield")
    )


def repayment_burden(
    features: DataFrame, month: date, usd_rates: Mapping[str, float] | None = None
) -> DataFrame:
    """Summarize borrowers by category and payment-to-income band for ``month``.

    Salaries are in USD, and ``usd_rates`` maps other currency codes (case-insensitive) to USD per
    unit. A borrower with a loan that has no exchange rate falls in the ``unconverted`` band, and
    such loans are excluded from ``instalments_due``. Salary, category and risk come from the
    borrower's latest active loan.
    """
    fx_rate = when(folded("currency_type") == "usd", 1.0)
    for currency, usd_rate in (usd_rates or {}).items():
        fx_rate = fx_rate.when(folded("currency_type") == currency.lower(), usd_rate)
    months_elapsed = months_between(lit(month.replace(day=1)), "month")
    borrowers = (
        _get_amortizable_loans(features)
        .filter(months_elapsed.between(1, col("term")))
        .groupBy("customer_id")
        .agg(
            count("*").alias("loans"),
            count_if(fx_rate.isNull()).alias("unconverted"),
            zeroifnull(F.sum(col("instalment") * fx_rate)).alias("due"),
            F.max(struct("date", "monthly_salary", "health_score", "category")).alias(
                "newest"
            ),
        )
        .select("loans", "unconverted", "due", "newest.*")
    )
    # Compare in cents so that floating-point summation order cannot change a borrower's band.
    due_cents = cents(col("due"))
    salary = col("monthly_salary").cast("bigint")
    band = when(col("unconverted") > 0, "unconverted").when(salary <= 0, "no_income")
    for name, max_percent in BURDEN_BANDS.items():
        band = band.when(due_cents <= max_percent * salary, name)
    return borrowers.groupBy(
        "category", band.otherwise("over_income").alias("burden")
    ).agg(
        count("*").alias("borrowers"),
        count_if(is_risky()).alias("risky_borrowers"),
        F.sum("loans").alias("loans"),
        F.sum("unconverted").alias("unconverted_loans"),
        F.sum("due").alias("instalments_due"),
    )


def _midpoint(bounds: Column) -> Column:
    return (bounds[0] + bounds[1]) / 2


def _bisect_bounds(bounds: Column) -> Column:
    """Return the half of ``bounds`` that contains the pool's yield."""
    midpoint = _midpoint(bounds)
    rate = midpoint / ANNUAL_PERCENT_DIVISOR
    discounted_value = aggregate(
        "flows",
        lit(0.0),
        lambda acc, flow: acc + flow["instalment"] * present_value(rate, flow["term"]),
    )
    upper_half = array(midpoint, bounds[1])
    lower_half = array(bounds[0], midpoint)
    return when(discounted_value > col("principal"), upper_half).otherwise(lower_half)


def _get_amortizable_loans(features: DataFrame) -> DataFrame:
    """Return dated loans with valid terms, adding the monthly rate and instalment."""
    term = col("payment_period")
    rate = col("interest_rate") / ANNUAL_PERCENT_DIVISOR
    is_valid = (
        col("date").isNotNull()
        & (col("loan_amount") > 0)
        & term.between(1, MAX_TERM_MONTHS)
        & col("interest_rate").between(0, MAX_INTEREST_RATE)
    )
    return features.filter(is_valid).withColumns(
        {
            "month": month_start("date"),
            "term": term,
            "rate": rate,
            "instalment": col("loan_amount") / present_value(rate, term),
        }
    )
