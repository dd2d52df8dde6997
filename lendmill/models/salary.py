"""Estimate salaries for customers with no reported salary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    substring,
)

from lendmill.functions.text import folded
from lendmill.models.linear import FeatureSpec, clip, safe_log1p, with_ridge_prediction
from lendmill.plans.cleaning import MAX_HEALTH_SCORE
from lendmill.plans.snapshots import get_latest_snapshots
from lendmill.session import checkpoint

HOLDOUT_SUFFIXES = ("0", "1")
MAX_LOG_SALARY = 21.0

# Training salaries below this, including zero, are raised to it so their logs don't dominate the fit.
SALARY_FLOOR = 300


def salary_estimates(delivered: DataFrame) -> DataFrame:
    """Estimate each customer's salary from the category, score and debt in their latest snapshot.

    Customers whose id ends in 0 or 1 are marked ``held_out`` and reserved for validation. The model
    is fitted on log salary, so it targets the typical salary rather than the arithmetic mean.
    """
    customers = checkpoint(
        get_latest_snapshots(delivered)
        .withColumnRenamed("monthly_salary", "reported_salary")
        .withColumn("held_out", substring("customer_id", -1, 1).isin(*HOLDOUT_SUFFIXES))
    )
    log_debt = safe_log1p("current_debt")
    feature_spec = FeatureSpec(
        numbers=[
            clip("health_score", 0, MAX_HEALTH_SCORE),
            isnull("health_score"),
            log_debt,
            log_debt * log_debt,
            log_debt > 0,
        ],
        levels=[coalesce(folded("category"), lit(""))],
    )
    train_df = customers.filter("NOT held_out AND reported_salary IS NOT NULL")
    label = log1p(greatest("reported_salary", lit(SALARY_FLOOR)))
    predictions = with_ridge_prediction(
        customers, "log_salary", feature_spec, train_df, label
    )
    estimate = expm1(clip("log_salary", 0.0, MAX_LOG_SALARY)).alias("estimated_salary")
    return predictions.select("customer_id", "reported_salary", "held_out", estimate)
