"""Predict a loan's interest rate from the bank's historical pricing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from lendmill.functions.text import folded
from lendmill.models.linear import FeatureSpec, clip, safe_log1p, with_ridge_prediction
from lendmill.plans.cleaning import SNAPSHOT_DEFAULTS, MAX_HEALTH_SCORE

# How many days back the rate trend is fitted, and how many days ahead it is extrapolated.
TREND_DAYS_BACK = 365
TREND_DAYS_AHEAD = 30


def expected_rates(features: DataFrame, priced_from: date) -> DataFrame:
    """Train on loans before ``priced_from`` and return loans from that date on with ``predicted_rate``."""
    score = clip("health_score", 0, MAX_HEALTH_SCORE)
    day_offset = datediff("date", lit(priced_from))
    feature_spec = FeatureSpec(
        numbers=[
            score,
            score * score,
            safe_log1p("loan_amount"),
            safe_log1p("monthly_salary"),
            safe_log1p("current_debt"),
            clip(day_offset, -TREND_DAYS_BACK, TREND_DAYS_AHEAD),
        ],
        levels=[
            col("payment_period"),
            folded("currency_type"),
            folded("evaluation_chan"),
            folded("category"),
            # The default score is usually an imputed value, so it says little about the rate.
            col("health_score") == SNAPSHOT_DEFAULTS["health_score"],
        ],
    )
    has_finite_rate = F.abs("interest_rate") < float("inf")
    train_df = features.filter((col("date") < priced_from) & has_finite_rate)
    scoring_df = features.filter(col("date") >= priced_from)
    return with_ridge_prediction(
        scoring_df, "predicted_rate", feature_spec, train_df, col("interest_rate")
    )
