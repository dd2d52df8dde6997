"""Predict the probability that a customer is flagged as risky one week ahead."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    last,
    lit,
    rint,
    unix_date,
    when,
    zeroifnull,
)

from lendmill.models.linear import clip, decay_weight, with_logistic_probability
from lendmill.plans.cleaning import RISKY_THRESHOLD, MAX_HEALTH_SCORE, is_risky
from lendmill.plans.snapshots import daily_snapshots
from lendmill.session import checkpoint

HORIZON = timedelta(days=7)
HALF_LIFE_DAYS = 28
SCORE_STEP = 5


def risk_outlook(delivered: DataFrame, today: date) -> DataFrame:
    """Score each customer who has a snapshot dated ``today``, using snapshots up to that date.

    The model is trained on all earlier snapshots whose outcome is known by ``today``. The actual
    outcome of the scored rows, ``risky_next_week``, is returned where available but is never used
    for training.
    """
    window = Window.partitionBy("customer_id").orderBy(unix_date("date"))
    score = col("health_score")
    margin = when(score.between(0, MAX_HEALTH_SCORE), score - RISKY_THRESHOLD)
    weight = when(
        margin.isNotNull(), decay_weight(datediff(lit(today), "date"), HALF_LIFE_DAYS)
    )
    next_week_score = F.max(score).over(window.rangeBetween(HORIZON.days, HORIZON.days))
    snapshots = daily_snapshots(
        delivered.filter(col("date") <= today + HORIZON), ["health_score"]
    )
    features_df = checkpoint(
        snapshots.select(
            "customer_id",
            "date",
            is_risky().alias("risky_now"),
            (next_week_score < RISKY_THRESHOLD).alias("risky_next_week"),
            last(margin, ignorenulls=True).over(window).alias("margin"),
            (F.sum(margin * weight).over(window) / F.sum(weight).over(window)).alias(
                "usual_margin"
            ),
            F.max(margin).over(window).alias("best_margin"),
        )
    )

    latest, average, best = (
        zeroifnull(name) for name in ("margin", "usual_margin", "best_margin")
    )
    # The odds change quickly near the threshold and slowly far from it, and scores tend to revert
    # after a recent drop.
    feature_cols = [
        clip(latest, -20, 20),
        clip(latest, -60, 60),
        rint((average - latest) / SCORE_STEP),
        rint((best - latest) / SCORE_STEP),
        isnull("margin"),
    ]
    train_df = features_df.filter(
        (col("date") <= today - HORIZON) & isnotnull("risky_next_week")
    )
    current_df = features_df.filter(col("date") == today)
    predictions = with_logistic_probability(
        current_df, "risk_probability", feature_cols, train_df, col("risky_next_week")
    )
    return predictions.select(
        "customer_id", "risky_now", "risky_next_week", "risk_probability"
    )
