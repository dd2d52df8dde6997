"""Queries over current and historical customer data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill.functions.dates import utc
from lendmill.jobs.customers import build_customer_history, export_mailing_list
from lendmill.plans.customers import changes_since, customers_at
from lendmill.queries import shared_sql as sql
from lendmill.queries.sandbox import Sandbox, read_dated_loans
from lendmill.reports import customers, identity
from lendmill.session import new_scratch_path
from lendmill.sources.extract import read_extract

AS_OF_TIME = utc("2024-02-26 12:00")


def _read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "bronze_customers")


def _read_all_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    snapshots = read_extract(spark, data_dir, "bronze_drivers")
    return (
        _read_customer_records(spark, data_dir),
        snapshots,
        read_dated_loans(spark, data_dir),
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, time: datetime = AS_OF_TIME
) -> DataFrame:
    """Reconstruct the customer master as of `time` from the load history."""
    return customers_at(_read_customer_records(spark, data_dir), time)


AS_OF_MASTER_SQL = f"""
SELECT * EXCLUDE (line_no) FROM bronze_customers
WHERE customer_id IS NOT NULL AND ingested_at <= TIMESTAMPTZ '2024-02-26 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {sql.LATEST_FIRST}) = 1
"""


def customer_version_diff(
    spark: SparkSession, data_dir: str, time: datetime = AS_OF_TIME
) -> DataFrame:
    """Return field-level changes to the customer master since `time`."""
    return changes_since(_read_customer_records(spark, data_dir), time)


CHANGED_FIELDS_SQL = f"""
SELECT * FROM (
    SELECT n.customer_id,
        unnest(['first_name', 'last_name', 'phone_number', 'email', 'gender',
            'customer_address', 'active_status']) AS field,
        CASE WHEN o.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
        unnest([o.first_name, o.last_name, o.phone_number, o.email, o.gender,
            o.customer_address, o.active_status]) AS old_value,
        unnest([n.first_name, n.last_name, n.phone_number, n.email, n.gender,
            n.customer_address, n.active_status]) AS new_value
    FROM {sql.CURRENT_CUSTOMERS} n
    LEFT JOIN ({AS_OF_MASTER_SQL}) o ON n.customer_id = o.customer_id)
WHERE old_value IS DISTINCT FROM new_value
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with a validity period for each version."""
    sandbox = Sandbox(spark, data_dir)
    build_customer_history(sandbox, _read_customer_records(spark, data_dir))
    return sandbox.customer_history.read()


CUSTOMER_VERSIONS_SQL = f"""
WITH per_load AS (
    SELECT *, to_json([{sql.CUSTOMER_FIELDS}])::VARCHAR AS record
    FROM bronze_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingested_at ORDER BY {sql.LATEST_FIRST}) = 1),
starts AS (
    SELECT * FROM per_load QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY customer_id ORDER BY ingested_at))
SELECT {sql.CUSTOMER_FIELDS}, (row_number() OVER loads)::INT AS version,
    ingested_at AS valid_from, lead(ingested_at) OVER loads AS valid_to,
    valid_to IS NULL AS is_current
FROM starts WINDOW loads AS (PARTITION BY customer_id ORDER BY ingested_at)
"""


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with master data, the latest snapshot and loan totals."""
    return customers.overview(*_read_all_feeds(spark, data_dir))


OVERVIEW_SQL = f"""
SELECT customer_id, first_name, last_name, active_status, s.date AS snapshot_date,
    {sql.SNAPSHOT_VALUES}, count(l.line_no) AS loans,
    coalesce(sum(loan_amount) FILTER (currency_type = 'USD'), 0) AS usd_amount,
    coalesce(sum(loan_amount) FILTER (currency_type = 'EUR'), 0) AS eur_amount,
    max(l.date) AS last_loan_date
FROM {sql.CURRENT_CUSTOMERS}
LEFT JOIN {sql.fill_defaults(sql.LATEST_SNAPSHOTS)} s USING (customer_id)
LEFT JOIN {sql.DATED_LOANS} l USING (customer_id)
GROUP BY ALL
"""


def marketing_audience(
    spark: SparkSession,
    data_dir: str,
    quiet_from: date = date(2024, 2, 26),
    quiet_to: date = date(2024, 3, 10),
    folder: str | None = None,
) -> DataFrame:
    """Export a CSV mailing list of active, non-risky customers with no loans in the date range."""
    audience = customers.marketing_audience(
        *_read_all_feeds(spark, data_dir), quiet_from, quiet_to
    )
    return export_mailing_list(
        audience, folder or new_scratch_path(spark, "mailing-list")
    )


AUDIENCE_SQL = f"""
SELECT * FROM (
    SELECT {sql.normalize_text("email")} AS email, customer_id, health_score, category
    FROM {sql.CURRENT_CUSTOMERS} c
    JOIN {sql.fill_defaults(sql.LATEST_SNAPSHOTS)} USING (customer_id)
    ANTI JOIN (SELECT customer_id FROM {sql.DATED_LOANS}
        WHERE date BETWEEN DATE '2024-02-26' AND DATE '2024-03-10') USING (customer_id)
    WHERE {sql.IS_ACTIVE} AND contains(c.email, '@') AND health_score >= 100)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY health_score DESC, customer_id) = 1
"""


def loans_by_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by the customer's status at ingestion time: active, inactive or unknown."""
    loans = read_extract(spark, data_dir, "bronze_loans")
    return customers.lending_by_status(loans, _read_customer_records(spark, data_dir))


LENDING_BY_STATUS_SQL = f"""
WITH known AS (
    SELECT l.*, CASE WHEN c.customer_id IS NULL THEN 'unknown'
        WHEN {sql.IS_ACTIVE} THEN 'active' ELSE 'inactive' END AS customer_status
    FROM bronze_loans l
    ASOF LEFT JOIN (
        SELECT * FROM bronze_customers QUALIFY row_number() OVER (
            PARTITION BY customer_id, ingested_at ORDER BY {sql.LATEST_FIRST}) = 1) c
        ON l.customer_id = c.customer_id AND l.ingested_at >= c.ingested_at)
SELECT ingested_at::DATE AS load_day, currency_type, customer_status, count(*) AS loans,
    count(DISTINCT customer_id) AS borrowers, sum(loan_amount) AS total_amount
FROM known GROUP BY ALL
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked by a shared phone or email to find households and duplicates."""
    return identity.identity_clusters(_read_customer_records(spark, data_dir))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE customers AS {sql.CURRENT_CUSTOMERS},
contacts AS (
    SELECT * FROM (
        SELECT customer_id, unnest(['phone', 'email']) AS kind,
            unnest([regexp_replace(phone_number, '[^0-9]', '', 'g'), {sql.normalize_text("email")}])
            AS contact
        FROM customers)
    WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)),
reach AS (
    SELECT customer_id, customer_id AS reached FROM customers
    UNION SELECT customer_id, other FROM reach JOIN links ON reached = one)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy matching on names and contact details."""
    return identity.double_entries(_read_customer_records(spark, data_dir))
