"""Finance reports over the extract's feature table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmill.queries import shared_sql as sql
from lendmill.reports import lending, repayments
from lendmill.sources.extract import read_extract

_MONTHLY_SQL = (
    "(SELECT *, date_trunc('month', date)::DATE AS month FROM stored_features)"
)

_ANNUITIES_SQL = f"""(
    SELECT *, interest_rate / 1200 AS r,
        CASE WHEN r = 0 THEN loan_amount / payment_period
            ELSE loan_amount * r / (1 - pow(1 + r, -payment_period)) END AS instalment
    FROM {_MONTHLY_SQL}
    WHERE date IS NOT NULL AND loan_amount > 0 AND payment_period BETWEEN 1 AND 600
        AND interest_rate BETWEEN 0 AND 100)"""


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "stored_features")


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan KPIs per currency, with subtotals by month, term, channel and category."""
    return lending.kpi_cube(_read_features(spark, data_dir))


KPI_CUBE_SQL = f"""
SELECT currency_type, grouping(month, payment_period, evaluation_chan, category)::INT AS rolled_up,
    month, payment_period, evaluation_chan, category, count(*) AS loans,
    count(DISTINCT customer_id) AS borrowers, sum(loan_amount) AS total_loan_amount,
    avg(loan_amount) AS avg_loan_amount, avg(interest_rate) AS avg_interest_rate,
    avg(health_score) AS avg_score
FROM {_MONTHLY_SQL}
GROUP BY currency_type, CUBE (month, payment_period, evaluation_chan, category)
"""


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly lending by currency and customer category, pivoted on sales channel."""
    return lending.channel_mix(_read_features(spark, data_dir))


CHANNEL_MIX_SQL = f"""
SELECT date_trunc('week', date)::DATE AS week_start, currency_type, category, count(*) AS loans,
    coalesce(sum(loan_amount) FILTER (channel = 'web'), 0) AS web_amount,
    coalesce(sum(loan_amount) FILTER (channel = 'app'), 0) AS app_amount,
    coalesce(sum(loan_amount) FILTER (channel = 'branch'), 0) AS branch_amount,
    coalesce(sum(loan_amount) FILTER (channel = 'phone'), 0) AS phone_amount,
    coalesce(sum(loan_amount) FILTER (channel = 'dealer'), 0) AS dealer_amount,
    coalesce(sum(loan_amount) FILTER (channel IS NULL
        OR channel NOT IN ('web', 'app', 'branch', 'phone', 'dealer')), 0) AS other_amount
FROM (SELECT *, {sql.normalize_text("evaluation_chan")} AS channel FROM stored_features) GROUP BY ALL
"""


def rolling_loan_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and week-ago volume per currency and channel."""
    return lending.rolling_volume(_read_features(spark, data_dir))


ROLLING_VOLUME_SQL = """
WITH daily AS (
    SELECT currency_type, evaluation_chan, date, count(*) AS loans,
        sum(coalesce(loan_amount, 0)) AS amount
    FROM stored_features WHERE date IS NOT NULL GROUP BY ALL)
SELECT d.currency_type, d.evaluation_chan, d.date, any_value(d.loans) AS loans,
    any_value(d.amount) AS amount,
    (sum(e.loans) FILTER (d.date - e.date < 7))::BIGINT AS loans_7d,
    sum(e.amount) FILTER (d.date - e.date < 7) AS amount_7d,
    sum(e.amount) FILTER (last_day(e.date) = last_day(d.date)) AS month_to_date,
    sum(e.amount) FILTER (d.date - e.date = 7) AS amount_week_before
FROM daily d JOIN daily e ON d.currency_type IS NOT DISTINCT FROM e.currency_type
    AND d.evaluation_chan IS NOT DISTINCT FROM e.evaluation_chan AND e.date <= d.date
GROUP BY 1, 2, 3
"""


def top_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten borrowers by amount for each month, currency and customer category."""
    return lending.top_borrowers(_read_features(spark, data_dir))


TOP_BORROWERS_SQL = f"""
SELECT month, currency_type, category,
    (row_number() OVER (peers ORDER BY total_cents DESC, customer_id))::INT AS position,
    customer_id, loans, total_cents, total_cents / nullif(sum(total_cents) OVER peers, 0) AS share
FROM (
    SELECT month, currency_type, category, customer_id, count(*) AS loans,
        sum(round(loan_amount * 100)::BIGINT)::BIGINT AS total_cents
    FROM {_MONTHLY_SQL} WHERE date IS NOT NULL AND loan_amount > 0 GROUP BY ALL)
WINDOW peers AS (PARTITION BY month, currency_type, category)
QUALIFY position <= 10
"""


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exposure concentration by ranking each currency's borrowers into percentiles."""
    return lending.exposure_concentration(_read_features(spark, data_dir))


CONCENTRATION_SQL = """
WITH ranked AS (
    SELECT *, ceil(100 * row_number() OVER (currency ORDER BY cents DESC, customer_id)
        / count(*) OVER currency)::INT AS percentile
    FROM (SELECT currency_type, customer_id, sum(round(loan_amount * 100)::BIGINT)::BIGINT AS cents
        FROM stored_features WHERE loan_amount > 0 GROUP BY ALL)
    WINDOW currency AS (PARTITION BY currency_type))
SELECT *, sum(total_cents) OVER (PARTITION BY currency_type ORDER BY percentile)
    / nullif(sum(total_cents) OVER (PARTITION BY currency_type), 0) AS cumulative_share
FROM (SELECT currency_type, percentile, count(*) AS borrowers, sum(cents)::BIGINT AS total_cents,
    min(cents) AS min_cents FROM ranked GROUP BY ALL)
"""


def rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check risk-based pricing via weighted and median rates by currency, term and score band."""
    return lending.rates_by_score_band(_read_features(spark, data_dir))


RATES_BY_BAND_SQL = """
SELECT currency_type, payment_period, (floor(health_score / 20) * 20)::BIGINT AS score_band,
    count(*) AS loans, sum(loan_amount) AS total_amount,
    sum(loan_amount * interest_rate) / sum(loan_amount) AS weighted_rate,
    median(interest_rate) AS median_rate
FROM stored_features WHERE loan_amount > 0 AND interest_rate IS NOT NULL GROUP BY ALL
"""


def borrower_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly repeat borrowing for cohorts defined by the week of their first loan."""
    return lending.borrower_cohorts(_read_features(spark, data_dir))


COHORTS_SQL = """
WITH weekly AS (
    SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (SELECT customer_id, date_trunc('week', date)::DATE AS week FROM stored_features
        WHERE date IS NOT NULL))
SELECT *, borrowers / cohort_size AS repeat_share
FROM (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS loans,
    count(DISTINCT customer_id) AS borrowers FROM weekly GROUP BY ALL)
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weekly GROUP BY ALL)
    USING (cohort_week)
"""


def projected_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the loan book's monthly principal and interest repayments."""
    return repayments.cash_flow(_read_features(spark, data_dir))


CASH_FLOW_SQL = f"""
WITH schedule AS (
    SELECT *, (loan_amount * r - instalment) * pow(1 + r, k - 1) + instalment AS interest
    FROM (SELECT *, unnest(generate_series(1, payment_period))::INT AS k FROM {_ANNUITIES_SQL}))
SELECT currency_type, (month + to_months(k))::DATE AS due_month, count(*) AS instalments,
    sum(instalment - schedule.interest) AS principal, sum(schedule.interest) AS interest
FROM schedule GROUP BY ALL
"""


def pooled_loan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal rate of return of loans pooled by month, currency and category."""
    return repayments.pool_yields(_read_features(spark, data_dir))


def repayment_burden(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2024, 3, 1),
    usd_rates: Mapping[str, float] | None = None,
) -> DataFrame:
    """Count borrowers by category and payment-to-income band for the given month."""
    return repayments.repayment_burden(
        _read_features(spark, data_dir), month, usd_rates
    )


REPAYMENT_BURDEN_SQL = f"""
WITH borrowers AS (
    SELECT *, count(*) OVER customer AS n, count(*) FILTER (in_usd) OVER customer AS converted,
        coalesce(sum(instalment) FILTER (in_usd) OVER customer, 0) AS due
    FROM (SELECT *, upper(trim(currency_type, ' ')) = 'USD' AS in_usd FROM {_ANNUITIES_SQL})
    WHERE date_diff('month', month, DATE '2024-03-01') BETWEEN 1 AND payment_period
    WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (
        customer ORDER BY date DESC, monthly_salary DESC, health_score DESC, category DESC) = 1)
SELECT category,
    CASE WHEN converted < n THEN 'unconverted' WHEN monthly_salary <= 0 THEN 'no_income'
        WHEN round(due * 100) / monthly_salary <= 20 THEN 'light'
        WHEN round(due * 100) / monthly_salary <= 40 THEN 'moderate'
        WHEN round(due * 100) / monthly_salary <= 100 THEN 'heavy' ELSE 'over_income' END AS burden,
    count(*) AS borrowers, count(*) FILTER (health_score < 100) AS risky_borrowers,
    sum(n)::BIGINT AS loans, sum(n - converted)::BIGINT AS unconverted_loans,
    sum(due) AS instalments_due
FROM borrowers GROUP BY ALL
"""
