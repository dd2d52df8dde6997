"""Loan KPIs by date, term, currency, channel and customer category.

Averages are unweighted and ignore nulls. A customer's debt is counted once per loan, and
currencies are never converted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from lendmill.plans.cleaning import fill_defaults
from lendmill.plans.features import LOAN_VALUE_COLUMNS, build_same_day_features
from lendmill.plans.snapshots import SNAPSHOT_KEY, daily_snapshots

PRODUCT_KEYS = ("payment_period", "currency_type", "evaluation_chan")
KPI_KEYS = ("date", *PRODUCT_KEYS, "category")


def loan_kpis(features: DataFrame) -> DataFrame:
    """Aggregate a feature table into KPIs, including the ``loans`` count and total loan amount."""
    return features.groupBy(*KPI_KEYS).agg(
        count("*").alias("loans"),
        F.sum("loan_amount").alias("total_loan_amount"),
        avg("loan_amount").alias("avg_loan_amount"),
        F.sum("current_debt").alias("sum_current_debt"),
        avg("interest_rate").alias("avg_interest_rate"),
        F.min("interest_rate").alias("min_interest_rate"),
        F.max("interest_rate").alias("max_interest_rate"),
        avg("health_score").alias("avg_score"),
        avg("monthly_salary").alias("avg_monthly_salary"),
    )


def same_day_kpis(
    loans: DataFrame, delivered: DataFrame, measured: bool = False
) -> DataFrame:
    """Compute ``loan_kpis`` for dated loans that have a same-day snapshot.

    With ``measured``, the keys are scanned first so that fewer rows are shuffled, and only once.
    The delivery order columns are then optional if snapshots are unique per customer and day.
    """
    if measured:
        return loan_kpis(
            build_same_day_features(
                loans.select(*SNAPSHOT_KEY, *LOAN_VALUE_COLUMNS), delivered
            )
        )
    snapshots = fill_defaults(daily_snapshots(delivered)).withColumn(
        "snapshots", lit(1)
    )
    return _compute_join_kpis(loans, snapshots, SNAPSHOT_KEY)


def compute_catch_up_kpis(loans: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compute ``loan_kpis`` as if each loan were joined to all of its customer's snapshot rows.

    This matches a single run over a long backlog. The ``loans`` column counts loan-snapshot pairs.
    """
    snapshot_sums = (
        fill_defaults(delivered)
        .groupBy(*SNAPSHOT_KEY, "category")
        .agg(
            count("*").alias("snapshots"),
            *[
                F.sum(name).alias(name)
                for name in ("current_debt", "health_score", "monthly_salary")
            ],
        )
    )
    return _compute_join_kpis(loans, snapshot_sums, ["customer_id"])


def _compute_join_kpis(
    loans: DataFrame, snapshot_sums: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Compute KPIs over a join without materializing every loan-snapshot pair.

    Both sides are pre-aggregated: a sum over pairs equals one side's sum times the other side's row
    count. Regardless of its loan count, an account enters the join with one row per product.
    """
    loan_sums = loans.groupBy(*join_keys, *PRODUCT_KEYS).agg(
        count("*").alias("taken"),
        F.sum("loan_amount").alias("amount"),
        count("loan_amount").alias("amounts"),
        F.sum("interest_rate").alias("rate"),
        count("interest_rate").alias("rates"),
        F.min("interest_rate").alias("min_rate"),
        F.max("interest_rate").alias("max_rate"),
    )
    kpi_exprs = {
        "loans": "sum(taken * snapshots)",
        "total_loan_amount": "sum(amount * snapshots)",
        "avg_loan_amount": "try_divide(sum(amount * snapshots), sum(amounts * snapshots))",
        "sum_current_debt": "sum(current_debt * taken)",
        "avg_interest_rate": "try_divide(sum(rate * snapshots), sum(rates * snapshots))",
        "min_interest_rate": "min(min_rate)",
        "max_interest_rate": "max(max_rate)",
        "avg_score": "sum(double(health_score) * taken) / sum(taken * snapshots)",
        "avg_monthly_salary": "sum(double(monthly_salary) * taken) / sum(taken * snapshots)",
    }
    joined = loan_sums.join(snapshot_sums, list(join_keys))
    return joined.groupBy(*KPI_KEYS).agg(
        *[expr(sql).alias(name) for name, sql in kpi_exprs.items()]
    )
