"""Models trained on the extract. Each returns actual values alongside its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmill.models import early_warning, forecast, pricing, salary, segments, uptake
from lendmill.queries.sandbox import read_dated_loans
from lendmill.sources.extract import read_extract

HOLDOUT_START_DATE = date(2024, 2, 1)
SCORING_DATE = date(2024, 3, 3)


def predict_interest_rate(
    spark: SparkSession, data_dir: str, priced_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a pricing model on earlier loans and predict interest rates for later ones."""
    return pricing.expected_rates(
        read_extract(spark, data_dir, "stored_features"), priced_from
    )


def predict_risk_next_week(
    spark: SparkSession, data_dir: str, today: date = SCORING_DATE
) -> DataFrame:
    """Predict each customer's probability of being flagged risky in a week, for early warning."""
    return early_warning.risk_outlook(
        read_extract(spark, data_dir, "bronze_drivers"), today
    )


def predict_loan_uptake(
    spark: SparkSession, data_dir: str, today: date = SCORING_DATE
) -> DataFrame:
    """Predict each customer's probability of taking a loan in the coming week, for marketing."""
    snapshots = read_extract(spark, data_dir, "bronze_drivers")
    return uptake.uptake_outlook(read_dated_loans(spark, data_dir), snapshots, today)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by salary, health score and debt."""
    return segments.customer_segments(read_extract(spark, data_dir, "bronze_drivers"))


def estimate_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salaries from category, score and debt, to improve on imputing a fixed default."""
    return salary.salary_estimates(read_extract(spark, data_dir, "bronze_drivers"))


def forecast_daily_loans(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast daily loan counts per sales channel over a two-week horizon."""
    return forecast.daily_loan_forecast(
        read_extract(spark, data_dir, "stored_features"), first_day
    )
