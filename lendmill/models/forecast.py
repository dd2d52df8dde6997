"""Forecast daily loan counts per sales channel."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from lendmill.models.linear import MIN_WEIGHT, decay_weight
from lendmill.session import checkpoint

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 56

# Shrinkage: at this many loans, channel and bank-wide weekday seasonality have equal weight.
POOLED_LOANS = 2_000

# Ridge penalty on the trend, which halves the slope when the history spans only two full weeks.
SLOPE_PRIOR = (2 * DAYS_PER_WEEK) ** 3 / 12


def daily_loan_forecast(
    features: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` for each channel with a loan before that date.

    Bank-wide volume is modelled with weekday seasonality and a linear trend, and each channel gets
    a share of each weekday. The full history is used, with weights that halve every
    ``HALF_LIFE_DAYS``. Actual loan counts are returned alongside the forecast.
    """
    daily_counts = checkpoint(
        features.filter(col("date") < first_day + timedelta(days=days))
        .groupBy("evaluation_chan", datediff("date", lit(first_day)).alias("day"))
        .agg(count("*").alias("loans"))
    )
    daily_totals = dict(
        daily_counts.filter("day < 0").groupBy("day").sum("loans").collect()
    ) or {-1: 1}
    weekday_shares, scale_factors = _fit_bank_seasonality(daily_totals, days)

    day = col("day")
    weighted = when(
        day < 0, col("loans") * decay_weight(max(daily_totals) - day, HALF_LIFE_DAYS)
    )
    by_weekday = [
        F.sum(when(pmod(day, DAYS_PER_WEEK) == n, weighted))
        for n in range(DAYS_PER_WEEK)
    ]
    channel_stats = daily_counts.groupBy("evaluation_chan").agg(
        F.sum(weighted).alias("total"),
        array(*map(zeroifnull, by_weekday)).alias("by_weekday"),
        collect_list(when(day >= 0, struct(day, "loans"))).alias("actual"),
    )
    total = col("total")
    weekday = day % DAYS_PER_WEEK
    pooled = col("by_weekday")[weekday] + POOLED_LOANS * lit(weekday_shares)[weekday]
    return (
        channel_stats.filter(total.isNotNull())
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "evaluation_chan",
            date_add(lit(first_day), day).alias("date"),
            zeroifnull(try_element_at(map_from_entries("actual"), day)).alias(
                "actual_loans"
            ),
            (total * pooled / (total + POOLED_LOANS) * lit(scale_factors)[day]).alias(
                "forecast_loans"
            ),
        )
    )


def _fit_bank_seasonality(
    daily_totals: dict[int, int], days: int
) -> tuple[list[float], list[float]]:
    """Return each weekday's share of weighted loans and a scale factor for each forecast day.

    A scale factor converts a weekday's weighted loan count into that day's expected count. Only
    days with loans count as observed, so an outlier date does not extend the history.
    """
    day, loans = np.array(sorted(daily_totals.items())).T
    weight = np.maximum(0.5 ** ((day[-1] - day) / HALF_LIFE_DAYS), MIN_WEIGHT)
    weighted, exposure = (
        np.bincount(day % DAYS_PER_WEEK, x, DAYS_PER_WEEK)
        for x in (weight * loans, weight)
    )
    # Floor the exposure: a weekday with only old loans has had zero volume since, not missing data.
    exposure = np.maximum(exposure, exposure.max() / 2)

    baseline = (weighted / exposure)[day % DAYS_PER_WEEK]
    mean_day = np.average(day, weights=weight)
    denominator = (
        weight * baseline * (day - mean_day) ** 2
    ).sum() + SLOPE_PRIOR * baseline.max()
    slope = (weight * (day - mean_day) * (loans - baseline)).sum() / denominator
    horizon = np.arange(days)
    trend = np.maximum(1 + slope * (horizon - mean_day), 0)
    return (weighted / weighted.sum()).tolist(), (
        trend / exposure[horizon % DAYS_PER_WEEK]
    ).tolist()
