"""Risk reports over the extract's snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmill.queries import shared_sql as sql
from lendmill.reports import risk
from lendmill.sources.extract import read_extract


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "bronze_drivers")


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky customers and sum their debt per day and category, at both risk thresholds."""
    return risk.daily_summary(_snapshots(spark, data_dir))


DAILY_RISK_SQL = f"""
SELECT date, category, count(*) AS customers, sum(current_debt) AS total_debt,
    count(*) FILTER (health_score < 100) AS risky_customers,
    coalesce(sum(current_debt) FILTER (health_score < 100), 0) AS risky_debt,
    count(*) FILTER (health_score < 40) AS high_risk_customers,
    coalesce(sum(current_debt) FILTER (health_score < 40), 0) AS high_risk_debt
FROM {sql.fill_defaults(sql.DAILY_SNAPSHOTS)} GROUP BY ALL
"""


def risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period a customer was flagged risky, with its recovery date."""
    return risk.risk_spells(_snapshots(spark, data_dir))


RISK_PERIODS_SQL = f"""
SELECT customer_id, min(date) AS start_date, max(date) AS end_date, count(*) AS snapshots,
    min(health_score) AS min_score, max(current_debt) AS max_debt, recovered_on
FROM (
    SELECT *, min(date) FILTER (health_score >= 100)
        OVER (PARTITION BY customer_id ORDER BY date DESC) AS recovered_on
    FROM {sql.fill_defaults(sql.DAILY_SNAPSHOTS)})
WHERE health_score < 100 GROUP BY customer_id, recovered_on
"""


def category_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week migration of customers and their debt between categories."""
    return risk.category_migration(_snapshots(spark, data_dir))


CATEGORY_MIGRATION_SQL = f"""
WITH snapshots AS {sql.fill_defaults(sql.DAILY_SNAPSHOTS)}
SELECT a.date AS week_start, a.category AS from_category, b.category AS to_category,
    count(*) AS customers, sum(a.current_debt) AS debt,
    count(*) / sum(count(*)) OVER (PARTITION BY a.date, a.category) AS share
FROM snapshots a LEFT JOIN snapshots b ON a.customer_id = b.customer_id AND b.date = a.date + 7
WHERE isodow(a.date) = 1 GROUP BY 1, 2, 3
"""


def score_drift(
    spark: SparkSession, data_dir: str, baseline_before: date = date(2024, 2, 19)
) -> DataFrame:
    """Measure health score drift (PSI) from the first week's baseline, per day and category."""
    return risk.score_drift(_snapshots(spark, data_dir), baseline_before)


SCORE_DRIFT_SQL = f"""
WITH banded AS (
    SELECT date, coalesce(category, 'OTHERS') AS category,
        CASE WHEN health_score IS NULL THEN 0 WHEN health_score < 40 THEN 1
            WHEN health_score < 100 THEN 2 WHEN health_score < 150 THEN 3
            WHEN health_score < 200 THEN 4 WHEN health_score < 250 THEN 5 ELSE 6 END AS band
    FROM {sql.DAILY_SNAPSHOTS}),
baseline AS (SELECT * FROM banded WHERE date < DATE '2024-02-19'),
cells AS (
    SELECT date, category, count(*) AS snapshots, unnest(range(7)) AS band
    FROM banded WHERE date >= DATE '2024-02-19' GROUP BY date, category),
shares AS (
    SELECT *,
        (SELECT count(*) FROM baseline b WHERE b.category = c.category) AS baseline_snapshots,
        (SELECT count(*) + 0.5 FROM baseline b
            WHERE b.category = c.category AND b.band = c.band)::DOUBLE AS then_count,
        (SELECT count(*) + 0.5 FROM banded b
            WHERE b.category = c.category AND b.band = c.band AND b.date = c.date)::DOUBLE
            AS now_count
    FROM cells c)
SELECT date, category, snapshots, baseline_snapshots, sum((p - q) * ln(p / q)) AS stability_index
FROM (SELECT *, now_count / (snapshots + 3.5) AS p, then_count / (baseline_snapshots + 3.5) AS q
    FROM shares)
GROUP BY ALL
"""


def category_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customer counts per category for the next 90 days from observed transition rates."""
    return risk.category_projection(_snapshots(spark, data_dir))


CATEGORY_PROJECTION_SQL = f"""
WITH RECURSIVE snapshots AS (SELECT * FROM {sql.DAILY_SNAPSHOTS} WHERE category IS NOT NULL),
observed AS (
    SELECT a.category, b.category AS next,
        count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS rate
    FROM snapshots a JOIN snapshots b ON a.customer_id = b.customer_id AND b.date = a.date + 1
    GROUP BY 1, 2),
rates AS (
    SELECT * FROM observed
    UNION ALL
    SELECT DISTINCT category, category, (category NOT IN (SELECT category FROM observed))::DOUBLE
    FROM snapshots),
projected AS (
    SELECT 0 AS days_ahead, category, (count(*) FILTER (is_newest))::DOUBLE AS expected_customers
    FROM (SELECT *, date = max(date) OVER (PARTITION BY customer_id) AS is_newest FROM snapshots)
    GROUP BY category
    UNION ALL
    SELECT days_ahead + 1, next, sum(expected_customers * rate)
    FROM projected JOIN rates USING (category) WHERE days_ahead < 90 GROUP BY 1, 2)
SELECT * FROM projected
"""
