"""Data quality checks on the extract's feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill.functions.dates import utc
from lendmill.queries import shared_sql as sql
from lendmill.queries.sandbox import read_dated_loans
from lendmill.reports import landing, quality
from lendmill.sources.extract import read_extract
from lendmill.sources.feeds import FEEDS, LOANS, SNAPSHOTS, Feed
from lendmill.warehouse.marks import get_watermark_times

CLOSED_AT = utc("2024-03-01 12:00")


def _read_histories(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {
        feed: read_extract(spark, data_dir, f"bronze_{feed.name}") for feed in FEEDS
    }


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three feeds per load day to detect bad loads."""
    return quality.column_profile(_read_histories(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, load_day, '{column}' AS column_name, sum(n)::BIGINT AS records,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_values,
        count(value) AS distinct_values,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_records
    FROM (SELECT ingested_at::DATE AS load_day, {column} AS value, count(*) AS n
        FROM bronze_{feed.name} GROUP BY ALL)
    GROUP BY load_day""" for feed in FEEDS for column in feed.columns)


def watermark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's ingest and merge backlog, and the files its watermarks would skip."""
    watermarks = get_watermark_times(read_extract(spark, data_dir, "watermarks"))
    lines = read_extract(spark, data_dir, "landing_lines")
    return quality.backlog(watermarks, lines, _read_histories(spark, data_dir))


BACKLOG_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, ingest_mark, transform_mark,
        (SELECT count(DISTINCT file_name) FROM landing_lines
            WHERE feed = '{feed.name}' AND file_time > ingest_mark) AS waiting_files,
        (SELECT count(*) FROM {sql.LANDED_RECORDS}
            WHERE feed = '{feed.name}' AND file_time > ingest_mark) AS waiting_records,
        (SELECT count(DISTINCT file_name) FROM landing_lines
            WHERE feed = '{feed.name}' AND file_time <= ingest_mark
            AND file_name NOT IN (SELECT input_file FROM bronze_{feed.name})) AS skipped_files,
        (SELECT count(*) FROM bronze_{feed.name}
            WHERE ingested_at BETWEEN transform_mark AND ingest_mark) AS pending_rows,
        (SELECT count(*) FROM bronze_{feed.name} WHERE ingested_at > ingest_mark) AS unmarked_rows
    FROM (SELECT {sql.mark(feed.ingest_process)} AS ingest_mark,
        {sql.mark(feed.transform_process)} AS transform_mark)""" for feed in FEEDS)


def loan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingested loans with the same-day features, grouping unmatched loans by reason."""
    snapshots = read_extract(spark, data_dir, "bronze_drivers")
    return quality.loan_outcomes(read_dated_loans(spark, data_dir), snapshots)


LOAN_OUTCOMES_SQL = f"""
SELECT load_day, currency_type, outcome, count(*) AS loans, sum(loan_amount) AS total_amount
FROM (
    SELECT ingested_at::DATE AS load_day, currency_type, loan_amount,
        CASE WHEN customer_id IS NULL THEN 'missing_id'
            WHEN date IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (SELECT 1 FROM bronze_drivers s WHERE s.customer_id = l.customer_id)
                THEN 'unknown_customer'
            WHEN NOT EXISTS (SELECT 1 FROM bronze_drivers s
                WHERE s.customer_id = l.customer_id AND s.date = l.date) THEN 'no_snapshot'
            ELSE 'matched' END AS outcome
    FROM {sql.DATED_LOANS} l)
GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between business date and ingestion for loans and snapshots."""
    snapshots = read_extract(spark, data_dir, "bronze_drivers")
    return quality.arrival_lags(
        {LOANS: read_dated_loans(spark, data_dir), SNAPSHOTS: snapshots}
    )


ARRIVAL_LAGS_SQL = f"""
WITH lags AS (
    SELECT 'loans' AS feed, (ingested_at::DATE - date)::INT AS lag_days FROM {sql.DATED_LOANS}
    UNION ALL SELECT 'drivers', (ingested_at::DATE - date)::INT FROM bronze_drivers)
SELECT feed, lag_days, count(*) AS records,
    max(share) FILTER (lag_days IS NOT NULL) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed, lag_days IS NULL ORDER BY lag_days) AS share
    FROM lags)
GROUP BY ALL
"""


def resent_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan files that were ingested more than once, regardless of file name."""
    return quality.resent_deliveries(read_extract(spark, data_dir, "bronze_loans"))


DUPLICATE_DELIVERIES_SQL = f"""
WITH deliveries AS (
    SELECT ingested_at, input_file, count(*) AS loans,
        list_sort(list(to_json(struct_pack(date, customer_id, {sql.LOAN_VALUE_COLUMNS}))::VARCHAR))
        AS content
    FROM bronze_loans GROUP BY ALL)
SELECT ingested_at, input_file, first(ingested_at) OVER copies AS original_ingested_at,
    first(input_file) OVER copies AS original_file, loans
FROM deliveries WINDOW copies AS (PARTITION BY content ORDER BY ingested_at, input_file)
QUALIFY row_number() OVER copies > 1
"""


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot values imputed with defaults and compare the means before and after."""
    return quality.compute_imputation_impact(
        read_extract(spark, data_dir, "bronze_drivers")
    )


IMPUTATION_IMPACT_SQL = """
SELECT date, coalesce(s.category, 'OTHERS') AS category, count(*) AS records,
    count(*) - count(monthly_salary) AS salary_defaults,
    count(*) - count(health_score) AS score_defaults,
    count(*) - count(current_debt) AS debt_defaults,
    count(*) - count(s.category) AS category_defaults,
    avg(monthly_salary) AS avg_salary_reported,
    avg(coalesce(monthly_salary, 1500)) AS avg_salary_filled,
    avg(health_score) AS avg_score_reported, avg(coalesce(health_score, 100)) AS avg_score_filled
FROM bronze_drivers s GROUP BY 1, 2
"""


def restated_loan_totals(
    spark: SparkSession,
    data_dir: str,
    period_end: date = date(2024, 2, 29),
    closed_at: datetime = CLOSED_AT,
) -> DataFrame:
    """Return daily loan totals restated by records that arrived after the period closed."""
    return quality.restated_totals(
        read_dated_loans(spark, data_dir), period_end, closed_at
    )


RESTATED_TOTALS_SQL = f"""
SELECT date, currency_type, evaluation_chan, count(*) FILTER (NOT late) AS loans_at_close,
    coalesce(sum(loan_amount) FILTER (NOT late), 0) AS amount_at_close, count(*) AS loans_now,
    coalesce(sum(loan_amount), 0) AS amount_now, max(ingested_at) AS last_ingested_at
FROM (SELECT *, ingested_at > TIMESTAMPTZ '2024-03-01 12:00:00+00' AS late FROM {sql.DATED_LOANS})
WHERE date <= DATE '2024-02-29'
GROUP BY ALL HAVING bool_or(late)
"""


def loan_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose amount exceeds Q3 + 3 * IQR for their currency and term."""
    return quality.amount_outliers(read_extract(spark, data_dir, "bronze_loans"))


AMOUNT_OUTLIERS_SQL = """
WITH amounts AS (
    SELECT ingested_at, input_file, line_no, customer_id, currency_type, payment_period,
        round(loan_amount * 100)::BIGINT AS amount_cents
    FROM bronze_loans WHERE loan_amount > 0),
peers AS (
    SELECT currency_type, payment_period,
        list_sort(list(amount_cents))[(count(*) + 3) // 4] AS q1_cents,
        list_sort(list(amount_cents))[(3 * count(*) + 3) // 4] AS q3_cents
    FROM amounts GROUP BY currency_type, payment_period)
SELECT a.*, q1_cents, q3_cents
FROM amounts a JOIN peers p ON a.currency_type IS NOT DISTINCT FROM p.currency_type
    AND a.payment_period IS NOT DISTINCT FROM p.payment_period
WHERE amount_cents > q3_cents + 3 * (q3_cents - q1_cents)
"""


def snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered snapshots per day, and how many changed risk flag or category."""
    return quality.snapshot_corrections(read_extract(spark, data_dir, "bronze_drivers"))


SNAPSHOT_CORRECTIONS_SQL = f"""
SELECT date, count(*) AS snapshots,
    count(*) FILTER ((a.ingested_at, a.input_file, a.line_no)
        <> (z.ingested_at, z.input_file, z.line_no)) AS redelivered,
    count(*) FILTER (a.monthly_salary IS DISTINCT FROM z.monthly_salary
        OR a.health_score IS DISTINCT FROM z.health_score
        OR a.current_debt IS DISTINCT FROM z.current_debt
        OR a.category IS DISTINCT FROM z.category) AS corrected,
    count(*) FILTER (coalesce(a.health_score < 100, false)
        <> coalesce(z.health_score < 100, false)) AS risk_flips,
    count(*) FILTER (coalesce(a.category, 'OTHERS')
        <> coalesce(z.category, 'OTHERS')) AS category_moves
FROM (SELECT * FROM {sql.KEYED_SNAPSHOTS} QUALIFY row_number() OVER (
    PARTITION BY customer_id, date ORDER BY ingested_at, input_file, line_no) = 1) a
JOIN {sql.DAILY_SNAPSHOTS} z USING (customer_id, date)
GROUP BY date
"""


def landed_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header and count its blank lines and repeated headers."""
    return landing.file_checks(read_extract(spark, data_dir, "landing_lines"))


FILE_CHECKS_SQL = """
WITH lines AS (
    SELECT *, line_no > 1 AND trim(line_text, ' ') <> '' AS is_record,
        split(regexp_replace(lower(line_text), '[^a-z0-9,]', '', 'g'), ',') AS names,
        split(replace(lower(expected), '_', ''), ',') AS expected_names,
        line_text = arg_min(line_text, line_no) OVER (PARTITION BY file_name) AS like_first
    FROM landing_lines JOIN (VALUES
        ('customers', 'customerId,firstName,lastName,phone,email,gender,address,is_active'),
        ('drivers', 'date,customerId,monthly_salary,health_score,current_debt,category'),
        ('loans', 'date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,'
            || 'interest_rate')) AS headers(feed, expected) USING (feed))
SELECT feed, file_name, file_time,
    any_value(CASE WHEN line_text = expected THEN 'expected'
        WHEN names = expected_names THEN 'respelled'
        WHEN list_sort(names) = list_sort(expected_names) THEN 'reordered'
        ELSE 'different' END) FILTER (line_no = 1) AS header,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
    count(*) FILTER (is_record AND (like_first OR list_sort(names) = list_sort(expected_names)))
        AS repeated_headers
FROM lines GROUP BY ALL
"""


def copied_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that are full or truncated duplicates of others, before ingestion."""
    return landing.copied_files(read_extract(spark, data_dir, "landing_lines"))


DUPLICATE_FILES_SQL = """
WITH files AS (
    SELECT feed, file_name, file_time, count(*) AS records,
        string_agg(line_text, chr(10) ORDER BY line_no) AS content
    FROM landing_lines WHERE line_no > 1 AND trim(line_text, ' ') <> '' GROUP BY ALL)
SELECT feed, c.file_name, c.records, o.file_name AS original_file, o.records AS original_records
FROM files c JOIN files o USING (feed) WHERE starts_with(o.content, c.content)
QUALIFY c.file_name <> o.file_name AND row_number() OVER (
    PARTITION BY c.file_name
    ORDER BY length(o.content) - o.records DESC, o.file_time, o.file_name) = 1
"""
