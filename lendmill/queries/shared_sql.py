"""DuckDB SQL fragments shared by several query definitions. All assume UTC."""

LATEST_FIRST = "ingested_at DESC, input_file DESC, line_no DESC"

CUSTOMER_FIELDS = """customer_id, first_name, last_name, phone_number, email, gender,
    customer_address, active_status"""

INITIAL_WATERMARK = "TIMESTAMPTZ '1999-12-31 00:00:00.313+00'"


def mark(process_name: str) -> str:
    """Build SQL for a process's maximum watermark, defaulting to the initial watermark."""
    return f"""(SELECT coalesce(max(watermark_time), {INITIAL_WATERMARK})
        FROM watermarks WHERE process_name = '{process_name}')"""


def parse_loan_date(expr: str) -> str:
    """Build SQL that strictly parses a dd/MM/yyyy date, returning NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}') AND {expr} NOT LIKE '%0000'
        THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"""


def normalize_text(expr: str) -> str:
    """Build SQL that trims surrounding spaces and lowercases ASCII letters."""
    return f"""translate(trim({expr}, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def fill_defaults(snapshots: str) -> str:
    """Build SQL that fills null snapshot values with defaults."""
    return f"""(SELECT * REPLACE (
        coalesce(monthly_salary, 1500) AS monthly_salary,
        coalesce(health_score, 100) AS health_score,
        coalesce(current_debt, 0) AS current_debt,
        coalesce(category, 'OTHERS') AS category) FROM {snapshots})"""


IS_ACTIVE = f"coalesce({normalize_text('active_status')} IN ('true', 'y', '1'), false)"

DATED_LOANS = (
    f"(SELECT * REPLACE ({parse_loan_date('date')} AS date) FROM bronze_loans)"
)

CURRENT_CUSTOMERS = f"""(SELECT * FROM bronze_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1)"""

KEYED_SNAPSHOTS = """(SELECT * FROM bronze_drivers
    WHERE customer_id IS NOT NULL AND date IS NOT NULL)"""

DAILY_SNAPSHOTS = f"""(SELECT * FROM {KEYED_SNAPSHOTS}
    QUALIFY row_number() OVER (PARTITION BY customer_id, date ORDER BY {LATEST_FIRST}) = 1)"""

LATEST_SNAPSHOTS = f"""(SELECT * FROM {KEYED_SNAPSHOTS}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date DESC, {LATEST_FIRST}) = 1)"""

LOAN_VALUE_COLUMNS = (
    "payment_period, loan_amount, currency_type, evaluation_chan, interest_rate"
)
SNAPSHOT_VALUES = "monthly_salary, health_score, current_debt, category"

SAME_DAY_FEATURES = f"""(
    SELECT l.ingested_at, l.input_file, l.line_no, date, customer_id,
        {LOAN_VALUE_COLUMNS}, {SNAPSHOT_VALUES}
    FROM {DATED_LOANS} l JOIN {fill_defaults(DAILY_SNAPSHOTS)} s USING (customer_id, date))"""

KPI_KEYS = "date, payment_period, currency_type, evaluation_chan, category"

KPI_MEASURES = """avg(loan_amount) AS avg_loan_amount, sum(current_debt) AS sum_current_debt,
    avg(interest_rate) AS avg_interest_rate, min(interest_rate) AS min_interest_rate,
    max(interest_rate) AS max_interest_rate, avg(health_score) AS avg_score,
    avg(monthly_salary) AS avg_monthly_salary"""

# Records from the landed files, with their unquoted CSV fields in the list column f.
LANDED_RECORDS = r"""(
    SELECT *, [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '\"', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS f
    FROM landing_lines WHERE line_no > 1 AND trim(line_text, ' ') <> '')"""


def parse_int_field(position: int) -> str:
    return rf"""CASE WHEN regexp_full_match(f[{position}], '[+-]?\d+')
        THEN try_cast(f[{position}] AS INT) END"""


def parse_decimal_field(position: int) -> str:
    return rf"""CASE WHEN regexp_full_match(f[{position}], '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(f[{position}] AS DOUBLE) END"""


SNAPSHOT_DATE_FIELD = r"""CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d')
    AND f[1] NOT LIKE '0000%' THEN try_cast(f[1] AS DATE) END"""

LANDED_CUSTOMERS = f"""(
    SELECT f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS phone_number,
        f[5] AS email, f[6] AS gender, f[7] AS customer_address, f[8] AS active_status,
        file_name AS input_file, file_time
    FROM {LANDED_RECORDS} WHERE feed = 'customers')"""

LANDED_SNAPSHOTS = fill_defaults(f"""(
    SELECT {SNAPSHOT_DATE_FIELD} AS date, f[2] AS customer_id, {parse_int_field(3)} AS monthly_salary,
        {parse_int_field(4)} AS health_score, {parse_decimal_field(5)} AS current_debt, f[6] AS category,
        file_name AS input_file, file_time
    FROM {LANDED_RECORDS} WHERE feed = 'drivers')""")

LANDED_LOANS = f"""(
    SELECT ({parse_loan_date("f[1]")})::VARCHAR AS date, f[2] AS customer_id,
        {parse_int_field(3)} AS payment_period, {parse_decimal_field(4)} AS loan_amount, f[5] AS currency_type,
        f[6] AS evaluation_chan, {parse_decimal_field(7)} AS interest_rate,
        file_name AS input_file, file_time
    FROM {LANDED_RECORDS} WHERE feed = 'loans')"""


def merge_features(target: str, source: str) -> str:
    """Build SQL for the feature rows after merging table ``source`` into table ``target``."""
    join_condition = "p.customer_id = s.customer_id AND p.date = s.date"
    unique_key_rows = f"(SELECT * FROM {source} QUALIFY count(*) OVER (PARTITION BY customer_id, date) = 1)"
    return f"""
    SELECT s.* FROM {target} s ANTI JOIN {unique_key_rows} p ON {join_condition}
    UNION ALL SELECT p.* FROM {target} s JOIN {unique_key_rows} p ON {join_condition}
    UNION ALL SELECT p.* FROM {source} p ANTI JOIN {target} s ON {join_condition}"""


def merge_master(records: str) -> str:
    """Build SQL for the customer master after upserting the latest record per customer ID."""
    return f"""
    WITH source AS (
        SELECT * EXCLUDE (line_no) FROM {records} QUALIFY customer_id IS NULL
            OR row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1)
    SELECT t.* FROM stored_customers t ANTI JOIN source USING (customer_id)
    UNION ALL
    SELECT s.* FROM source s LEFT JOIN stored_customers t ON s.customer_id = t.customer_id"""
