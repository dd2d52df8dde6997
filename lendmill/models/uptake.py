"""Predict the probability that a customer takes out a loan in the next week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    isnull,
    lead,
    least,
    lit,
    log,
)

from lendmill.models.linear import decay_weight, with_logistic_probability
from lendmill.plans.snapshots import has_key
from lendmill.session import checkpoint

DAYS_PER_WEEK = 7
HALF_LIFE_WEEKS = 8


def uptake_outlook(loans: DataFrame, delivered: DataFrame, today: date) -> DataFrame:
    """Score each customer with a snapshot on or before ``today``, using loans dated up to that day.

    Each past customer-week is a training example: the features describe borrowing frequency up to
    that week, and the label is whether the customer borrowed the following week. Both the history
    and the examples have weights that halve every ``HALF_LIFE_WEEKS``. The actual outcome of the
    scored rows, ``borrowed``, is returned but is never used for training.
    """
    weight = decay_weight(col("week"), HALF_LIFE_WEEKS)
    # Weeks are numbered backwards from today, with at most one row per customer and week.
    window = Window.partitionBy("customer_id").orderBy(desc("week"))
    has_next_week = lead("week").over(window) == col("week") - 1
    features_df = _aggregate_customer_weeks(loans, delivered, today).select(
        "customer_id",
        "week",
        bool_or("has_snapshot").over(window).alias("is_known"),
        (F.sum(col("days") * weight).over(window) / F.sum(weight).over(window)).alias(
            "pace"
        ),
        coalesce(has_next_week & (lead("days").over(window) > 0), lit(False)).alias(
            "borrowed"
        ),
    )
    customer_weeks = checkpoint(features_df.filter("is_known AND week >= 0"))
    frequency = F.round("pace", 2)
    feature_cols = [log(frequency + 0.1), least(frequency, lit(4.0)), frequency > 0]
    current_df = customer_weeks.filter("week = 0")
    train_df = customer_weeks.filter("week > 0")
    predictions = with_logistic_probability(
        current_df,
        "uptake_probability",
        feature_cols,
        train_df,
        col("borrowed"),
        weight,
    )
    return predictions.select("customer_id", "borrowed", "uptake_probability")


def _aggregate_customer_weeks(
    loans: DataFrame, delivered: DataFrame, today: date
) -> DataFrame:
    """Count the distinct ``days`` with a loan per customer and week.

    Covers each week in which a customer has a loan or snapshot, plus the current week for customers
    with a snapshot. Week 0 ends today, and week -1 is next week.
    """
    week = floor(datediff(lit(today), "date") / DAYS_PER_WEEK).alias("week")
    loan_days = loans.filter(has_key() & (week >= -1)).select(
        "customer_id", week, "date"
    )
    snapshot_weeks = delivered.filter(has_key() & (week >= 0)).select(
        "customer_id", explode(array(week, lit(0))).alias("week")
    )
    activity = loan_days.unionByName(
        snapshot_weeks, allowMissingColumns=True
    ).distinct()
    return activity.groupBy("customer_id", "week").agg(
        count("date").alias("days"), bool_or(isnull("date")).alias("has_snapshot")
    )
