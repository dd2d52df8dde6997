"""Augment a small extract with hot keys, duplicates and edge cases for every rule.

All added rows, including the corrupted text and JSON, are synthetic test data.
"""

from pathlib import Path

from tests.support import connect_duckdb

HOT_CUSTOMER_ID = "'C000070001'"
LATE = "TIMESTAMPTZ '2024-03-10 06:00:00+00'"

EDGE_CASE_LINES = {
    ("customers", "odd +100% é.csv"): [
        "",
        r'C1,"Ann \"Nan\"",Lee,,"",F,"1 Oak St, Reno", true',
        r'C1,"Ann \"Nan\"",Lee,,"",F,"1 Oak St, Reno", true',
        "#C2,Bo",
        "   ",
        ",,,,,,,",
        "C3,Cy,Okoro,1,2,3,4,5,",
    ],
    ("drivers", "odd drivers.csv"): [
        "day,who,pay,score,debt,kind",
        "2024-03-12,C1,+5,-0,.5,BASIC",
        "2024-3-12,C1,2147483648, 7,1e3,",
        "2024-02-30,C1,-2147483648,39,NaN,BASIC",
        "2024-03-12 10:00,C2,1.0,99,5.,BASIC",
        "0000-01-01,C2,1,100,5d,BASIC",
    ],
    ("loans", "odd loans.csv"): [
        "date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate",
        "29/02/2024,C\uffff,12,100,USD,WEB,5",
        "29/02/2024,C1,12,100,USD,WEB,5",
        "29/02/2023,C1,١٢,Infinity,USD,WEB,0x10",
        " 12/03/2024,C2,12,-0.0,USD,WEB,+.5",
        "12/03/20245,C2,12,1.2.3,USD,WEB,.",
    ],
    ("cards", "other feed.csv"): ["a,b", "1,2"],
}

TABLE_QUERIES = {
    "bronze_customers": f"""
        SELECT * REPLACE (IF(line_no % 3 = 0, {HOT_CUSTOMER_ID}, customer_id) AS customer_id)
        FROM bronze_customers
        UNION ALL VALUES
            ('', '', NULL, '', ' É@X ', '', '', ' Y ', {LATE}, 'odd.csv', 1),
            ('C9', NULL, NULL, NULL, NULL, NULL, NULL, NULL, {LATE}, 'odd.csv', 2),
            (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, {LATE}, 'odd.csv', 3),
            (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, {LATE}, 'odd.csv', 4),
            (' C8 ', 'A', 'B', '1', 'a",\\b' || chr(10) || '@x', 'F', 'x', '1',
                {LATE}, 'odd.csv', 5)""",
    "bronze_drivers": f"""
        SELECT * REPLACE (IF(line_no % 3 = 0, {HOT_CUSTOMER_ID}, customer_id) AS customer_id)
        FROM bronze_drivers
        UNION ALL VALUES
            (DATE '2024-03-09', '', 2147483647, 2147483647, -0.0::DOUBLE, '', {LATE}, 'odd.csv', 1),
            (DATE '2023-12-25', ' C8 ', NULL, (-2147483648)::INT, 0, 'GONE', {LATE}, 'odd.csv', 2),
            (DATE '2024-03-09', ' C8 ', NULL, NULL, NULL, 'NEW', {LATE}, 'odd.csv', 3),
            (NULL, NULL, NULL, NULL, NULL, NULL, {LATE}, 'odd.csv', 4)""",
    "bronze_loans": f"""
        SELECT * REPLACE (IF(line_no % 3 = 0, {HOT_CUSTOMER_ID}, customer_id) AS customer_id) FROM bronze_loans
        UNION ALL VALUES
            ('01/01/0000', '', 12, 0.004::DOUBLE, '', '', 0::DOUBLE, {LATE}, 'a.csv', 1),
            ('09/03/2024' || chr(10), NULL, NULL, NULL, 'USD', NULL, NULL, {LATE}, 'a.csv', 2),
            ('09/03/2024' || chr(10), NULL, NULL, NULL, 'USD', NULL, NULL, {LATE}, 'b.csv', 1),
            ('01/01/0000', '', 12, 0.004, '', '', 0, {LATE}, 'b.csv', 2),
            ('01/01/0000', '', 12, 0.004, '', '', 0, {LATE}, 'c.csv', 1),
            ('09/03/2024' || chr(10), NULL, NULL, NULL, NULL, 'USD', NULL, {LATE}, 'c.csv', 2),
            ('31/12/9999', {HOT_CUSTOMER_ID}, 1, 1, 'EUR', 'WEB', 1, {LATE}, 'd.csv', 1),
            ('01/01/0024', {HOT_CUSTOMER_ID}, 1, 1, 'EUR', 'WEB', 1, {LATE}, 'd.csv', 2)""",
    "stored_customers": f"""
        SELECT * FROM stored_customers
        UNION ALL SELECT * REPLACE ({HOT_CUSTOMER_ID} AS customer_id) FROM stored_customers
            WHERE hash(customer_id) % 2 = 0""",
    "stored_features": f"""
        SELECT * FROM stored_features
        UNION ALL SELECT * REPLACE ({HOT_CUSTOMER_ID} AS customer_id) FROM stored_features
            WHERE hash(loan_amount) % 2 = 0
        UNION ALL VALUES
            (NULL, '', NULL, NULL::DOUBLE, NULL, NULL, NULL::DOUBLE, 0, -1, 0::DOUBLE, ''),
            (DATE '2024-02-03', 'C9', 600, 0.004, 'XXX', ' wEb ', 0, 0, -21, -5, 'NEW'),
            (DATE '2024-02-03', 'C9', NULL, NULL, NULL, 'UNSEEN', NULL, -1, 999, 0, 'NEW'),
            (DATE '2024-01-31', 'C8', 1, 10, 'USD', 'WEB', 100, 0, 20, 0, 'NEW')""",
    "watermarks": "SELECT * FROM watermarks UNION ALL VALUES ('ingest Customers', now())",
    "audit_log": """
        SELECT * FROM audit_log
        UNION ALL SELECT * REPLACE ('1' AS job_id, 'hot' AS target) FROM audit_log
        UNION ALL SELECT * REPLACE ('2' AS job_id, 'success' AS status) FROM audit_log
            WHERE hash(task_run_id) % 20 = 0
        UNION ALL SELECT * REPLACE ('3' AS job_id, rows_written + 1 AS rows_written,
            start_time - INTERVAL 1500 MICROSECONDS AS end_time)
            FROM audit_log WHERE hash(task_run_id) % 20 = 1""",
    "error_log": f"""
        SELECT * FROM error_log
        UNION ALL VALUES ('a', 1, 1, 1, 'Error:Error:12 ٣', {LATE}, {LATE}),
            ('b', 1, 1, 1, chr(10) || 'Error:1', {LATE}, {LATE})""",
    "task_runs": """
        SELECT * FROM task_runs
        UNION ALL SELECT context, 'odd', 1, unnest([NULL, 'a "b"' || chr(10)]) FROM (VALUES
            ('{"tags":{"jobId":"1","endTimestamp":"1710050400000"}}'),
            ('{"tags":{"jobId":"1","endTimestamp":"1710050399999"}}'),
            ('{"tags":{"jobId":"-1","runId":"99999999999999999999","startTimestamp":"1e3"}}'),
            ('{"tags":{"jobId":"1","endTimestamp":"999999999999999999"}}'),
            ('{"tags":{"jobId":"1"},"extra":{'), ('{"tags":{"jobId":"1"}'),
            ('{"tags":{"jobId":"1"}} junk'), ('{"tags":{"jobId":"1"}}}'),
            ('{''tags'':{''jobId'':''1''}}'), ('{"tags":"none","runId":"7"}'),
            ('[{"tags":{"jobId":"1"}}]'), ('null'), ('')) AS contexts(context)""",
    "table_history": f"""
        SELECT * FROM table_history
        UNION ALL VALUES ('odd', 0, {LATE}, 'WRITE', MAP {{'numOutputRows': '5'}}),
            ('odd', 1, {LATE} - INTERVAL 1 HOUR, 'WRITE', MAP {{'numOutputRows': '1.5'}}),
            ('odd', 2, {LATE}, 'WRITE', MAP {{'NumOutputRows': '7'}})""",
}


def write_edge_case_extract(source_dir: str, target_dir: Path) -> None:
    connection = connect_duckdb(source_dir)
    connection.execute("CREATE TABLE lines AS SELECT * FROM landing_lines")
    for (feed, file_name), lines in EDGE_CASE_LINES.items():
        for line_no, line_text in enumerate(lines, start=1):
            connection.execute(
                "INSERT INTO lines VALUES (?, ?, ?, TIMESTAMPTZ '2024-03-13 12:00:00.001+00', ?)",
                [file_name, line_no, feed, line_text],
            )
    for table, sql in (
        TABLE_QUERIES | {"landing_lines": "SELECT * FROM lines"}
    ).items():
        connection.execute(f"COPY ({sql}) TO '{target_dir / table}.parquet'")
