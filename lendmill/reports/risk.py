"""Reports on customer risk over time, using the last delivered snapshot per customer and day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lead,
    lit,
    ln,
    max_by,
    weekday,
    when,
    zeroifnull,
)

from lendmill.functions.numbers import sum_where
from lendmill.operators.markov import project_state_counts
from lendmill.plans.cleaning import (
    HIGH_RISK_THRESHOLD,
    fill_defaults,
    column_or_default,
    is_risky,
)
from lendmill.plans.snapshots import daily_snapshots
from lendmill.session import checkpoint

# The health scores at which a new band begins. Null scores get a separate band.
SCORE_BAND_LIMITS = (40, 100, 150, 200, 250)


def daily_summary(delivered: DataFrame) -> DataFrame:
    """Summarize total, risky and high-risk customer counts and debt per day and category."""
    snapshots = daily_snapshots(delivered, ["health_score", "current_debt", "category"])
    risky = is_risky()
    high_risk = is_risky(HIGH_RISK_THRESHOLD)
    return (
        fill_defaults(snapshots)
        .groupBy("date", "category")
        .agg(
            count("*").alias("customers"),
            F.sum("current_debt").alias("total_debt"),
            count_if(risky).alias("risky_customers"),
            sum_where(risky, "current_debt").alias("risky_debt"),
            count_if(high_risk).alias("high_risk_customers"),
            sum_where(high_risk, "current_debt").alias("high_risk_debt"),
        )
    )


def risk_spells(delivered: DataFrame) -> DataFrame:
    """Return each customer's streaks of consecutive risky snapshots, with the recovery date."""
    snapshots = fill_defaults(
        daily_snapshots(delivered, ["health_score", "current_debt"])
    )
    window = Window.partitionBy("customer_id").orderBy("date")
    with_spell_id = snapshots.withColumns(
        {
            "spell": count_if(~is_risky()).over(window),
            "next_date": lead("date").over(window),
        }
    )
    return (
        with_spell_id.filter(is_risky())
        .groupBy("customer_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("snapshots"),
            F.min("health_score").alias("min_score"),
            F.max("current_debt").alias("max_debt"),
            max_by("next_date", "date").alias("recovered_on"),
        )
        .drop("spell")
    )


def category_migration(delivered: DataFrame) -> DataFrame:
    """Summarize customers and debt by category transition between consecutive Mondays."""
    mondays = daily_snapshots(
        delivered.filter(weekday("date") == 0), ["current_debt", "category"]
    )
    window = Window.partitionBy("customer_id").orderBy("date")
    has_next_week = datediff(lead("date").over(window), "date") == 7
    transitions = (
        fill_defaults(mondays)
        .withColumn("to_category", when(has_next_week, lead("category").over(window)))
        .withColumnsRenamed({"date": "week_start", "category": "from_category"})
        .groupBy("week_start", "from_category", "to_category")
        .agg(count("*").alias("customers"), F.sum("current_debt").alias("debt"))
    )
    cohort_size = F.sum("customers").over(
        Window.partitionBy("week_start", "from_category")
    )
    return transitions.withColumn("share", col("customers") / cohort_size)


def score_drift(delivered: DataFrame, baseline_before: date) -> DataFrame:
    """Compute the population stability index (PSI) of health scores per day and category.

    The baseline is the category's snapshots before ``baseline_before``. Additive smoothing of 0.5
    per band keeps the index finite when a band is empty.
    """
    band = sum(
        (col("health_score") >= limit).cast("int") for limit in SCORE_BAND_LIMITS
    )
    bands = [None, *range(len(SCORE_BAND_LIMITS) + 1)]
    # Set baseline dates to null so that they aggregate into one row per category.
    report_date = when(col("date") >= baseline_before, col("date"))
    band_counts = (
        daily_snapshots(delivered, ["health_score", "category"])
        .select(
            report_date.alias("date"),
            column_or_default("category").alias("category"),
            band.alias("band"),
        )
        .groupBy("date", "category")
        .agg(
            count("*").alias("snapshots"),
            array(*[count_if(col("band").eqNullSafe(b)) for b in bands]).alias(
                "counts"
            ),
        )
    )
    category_window = Window.partitionBy("category")
    is_baseline = isnull("date")
    with_baseline = band_counts.withColumns(
        {
            "baseline_snapshots": zeroifnull(
                F.max(when(is_baseline, col("snapshots"))).over(category_window)
            ),
            "baseline_counts": F.max(when(is_baseline, col("counts"))).over(
                category_window
            ),
        }
    )
    psi = lit(0.0)
    for band_index in range(len(bands)):
        p, q = (
            (zeroifnull(col(counts)[band_index]) + 0.5) / (col(total) + len(bands) / 2)
            for counts, total in (
                ("counts", "snapshots"),
                ("baseline_counts", "baseline_snapshots"),
            )
        )
        psi += (p - q) * ln(p / q)
    return with_baseline.filter(~is_baseline).select(
        "date",
        "category",
        "snapshots",
        "baseline_snapshots",
        psi.alias("stability_index"),
    )


def category_projection(delivered: DataFrame, days_ahead: int = 90) -> DataFrame:
    """Project daily customer counts per category from the observed daily transition rates."""
    snapshots = daily_snapshots(delivered, ["category"]).filter("category IS NOT NULL")
    window = Window.partitionBy("customer_id").orderBy("date")
    gap_days = datediff(lead("date").over(window), "date")
    state_pair_counts = checkpoint(
        snapshots.select(
            col("category").alias("state"),
            when(gap_days == 1, lead("category").over(window)).alias("next_state"),
            gap_days.isNull().alias("is_newest"),
        )
        .groupBy("state", "next_state")
        .agg(count("*").alias("moves"), count_if("is_newest").alias("members"))
    )
    initial_counts = state_pair_counts.groupBy("state").agg(
        F.sum("members").alias("members")
    )
    transitions = state_pair_counts.filter("next_state IS NOT NULL").drop("members")
    return project_state_counts(initial_counts, transitions, days_ahead).toDF(
        "days_ahead", "category", "expected_customers"
    )
