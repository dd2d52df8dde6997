"""Snapshot, feature and KPI queries by business date, built from the extract's load histories."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from lendmill.functions.dates import ONE_MICROSECOND, utc, utc_day
from lendmill.jobs import by_day, partitioned, repairs
from lendmill.operators.dedup import DELIVERY_ORDER
from lendmill.operators.joins import equi_join
from lendmill.plans.features import as_of_features
from lendmill.plans.kpis import KPI_KEYS, compute_catch_up_kpis, same_day_kpis
from lendmill.plans.snapshots import SNAPSHOT_VALUE_COLUMNS, fill_gaps
from lendmill.queries import shared_sql as sql
from lendmill.queries.ingestion import RUN_TIME
from lendmill.queries.quality import DUPLICATE_DELIVERIES_SQL, resent_loan_files
from lendmill.queries.sandbox import (
    Sandbox,
    get_load_time_range,
    read_dated_loans,
    split_by_load_time,
)
from lendmill.session import checkpoint, run_concurrently
from lendmill.sources.extract import read_extract
from lendmill.warehouse import Counts, Run, Warehouse, marks

SECOND_LOAD_START = utc("2024-03-09")
SECOND_INSERT_START = utc("2024-02-24")
MIDNIGHT_RUNS = (utc("2024-03-10"), utc("2024-03-11"), utc("2024-03-12"))
LATER_RUN_STARTS = (utc("2024-03-05"), utc("2024-03-08"))


def _read_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dated_loans(spark, data_dir), read_extract(
        spark, data_dir, "bronze_drivers"
    )


def _load_by_day(sandbox: Sandbox, *extra_tasks: Callable[[], None]) -> None:
    """Load loans and snapshots into daily partitions, running any extra tasks concurrently."""
    loans, snapshots = _read_histories(sandbox.spark, sandbox.data_dir)
    run_concurrently(
        sandbox.spark,
        lambda: by_day.load_loans(sandbox, loans),
        lambda: by_day.load_snapshots(sandbox, snapshots),
        *extra_tasks,
    )


def load_snapshot_partitions(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Load snapshots into daily partitions in two batches, then replay the second batch.

    The latest delivery for each customer and date is kept.
    """
    sandbox = Sandbox(spark, data_dir)
    first_batch, second_batch = split_by_load_time(
        sandbox.extract("bronze_drivers"), second_load_from
    )
    for batch in (first_batch, second_batch, second_batch):
        by_day.load_snapshots(sandbox, batch)
    return sandbox.daily_snapshots.read().drop("line_no")


LATEST_SNAPSHOTS_SQL = f"""
SELECT date, customer_id, {sql.SNAPSHOT_VALUES}, health_score < 100 AS risky_customer_flag,
    health_score < 40 AS is_risk_customer, ingested_at, input_file
FROM {sql.fill_defaults(sql.DAILY_SNAPSHOTS)}
"""


def insert_missing_snapshots(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_INSERT_START
) -> DataFrame:
    """Load two insert-only snapshot batches, keeping the first delivery per customer and date."""
    sandbox = Sandbox(spark, data_dir)
    for batch in split_by_load_time(
        sandbox.extract("bronze_drivers"), second_load_from
    ):
        by_day.insert_snapshots(sandbox, batch)
    return sandbox.first_snapshots.read()


FIRST_SNAPSHOTS_SQL = f"""
SELECT * EXCLUDE (line_no) FROM {sql.fill_defaults(sql.KEYED_SNAPSHOTS)}
QUALIFY row_number() OVER (
    PARTITION BY customer_id, date ORDER BY ingested_at, input_file, line_no) = 1
"""


def fill_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete daily series for each customer, forward-filling missing values."""
    return fill_gaps(read_extract(spark, data_dir, "bronze_drivers"))


COMPLETE_SERIES_SQL = f"""
WITH snapshots AS {sql.DAILY_SNAPSHOTS},
calendar AS (
    SELECT customer_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM snapshots GROUP BY customer_id),
carried AS (
    SELECT customer_id, date, line_no IS NOT NULL AS delivered,
        last_value(monthly_salary IGNORE NULLS) OVER days AS monthly_salary,
        last_value(health_score IGNORE NULLS) OVER days AS health_score,
        last_value(current_debt IGNORE NULLS) OVER days AS current_debt,
        last_value(category IGNORE NULLS) OVER days AS category
    FROM calendar LEFT JOIN snapshots USING (customer_id, date)
    WINDOW days AS (PARTITION BY customer_id ORDER BY date))
SELECT * FROM {sql.fill_defaults("carried")}
"""


def load_loan_partitions(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Load loans into daily partitions in two batches, then replay the second batch.

    Return control totals for each date.
    """
    sandbox = Sandbox(spark, data_dir)
    first_batch, second_batch = split_by_load_time(
        read_dated_loans(spark, data_dir), second_load_from
    )
    for batch in (first_batch, second_batch, second_batch):
        by_day.load_loans(sandbox, batch)
    return (
        sandbox.daily_loans.read()
        .groupBy("date")
        .agg(
            count("*").alias("loans"),
            count_if(col("ingested_at") >= second_load_from).alias("second_load_loans"),
            count_distinct("customer_id").alias("borrowers"),
            F.sum("loan_amount").alias("control_total"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


LOANS_PER_DAY_SQL = f"""
SELECT date, count(*) AS loans,
    count(*) FILTER (ingested_at >= TIMESTAMPTZ '2024-03-09 00:00:00+00') AS second_load_loans,
    count(DISTINCT customer_id) AS borrowers, sum(loan_amount) AS control_total,
    max(ingested_at) AS last_ingested_at
FROM {sql.DATED_LOANS} GROUP BY date
"""


def loan_features_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feature table by joining loans to snapshots on customer and loan date."""
    sandbox = Sandbox(spark, data_dir)
    by_day.build_daily_features(sandbox, *_read_histories(spark, data_dir))
    return sandbox.daily_features.read()


SAME_DAY_FEATURES_SQL = f"""
SELECT *, health_score < 40 AS is_risk_customer FROM {sql.SAME_DAY_FEATURES}
"""


def loans_asof_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every loan to its customer's latest snapshot on or before the loan date."""
    return as_of_features(*_read_histories(spark, data_dir)).select(
        *DELIVERY_ORDER,
        "date",
        "customer_id",
        "loan_amount",
        "snapshot_date",
        "snapshot_age_days",
        *SNAPSHOT_VALUE_COLUMNS,
    )


AS_OF_FEATURES_SQL = f"""
SELECT l.ingested_at, l.input_file, l.line_no, l.date, l.customer_id, loan_amount,
    s.date AS snapshot_date, (l.date - s.date)::INT AS snapshot_age_days, {sql.SNAPSHOT_VALUES}
FROM {sql.DATED_LOANS} l
ASOF LEFT JOIN {sql.fill_defaults(sql.DAILY_SNAPSHOTS)} s
    ON l.customer_id = s.customer_id AND l.date >= s.date
"""


def rebuild_feature_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 13),
    last: date = date(2024, 3, 3),
) -> DataFrame:
    """Backfill a date range in the existing feature table and return the full table."""
    sandbox = Sandbox(spark, data_dir)
    _load_by_day(sandbox, sandbox.adopt_features)
    repairs.rebuild_feature_days(sandbox, Run(RUN_TIME), first, last)
    return sandbox.features.read()


BACKFILLED_FEATURES_SQL = f"""
SELECT *, health_score < 100 AS risky_customer_flag FROM (
    SELECT * FROM stored_features
    WHERE date IS NULL OR date NOT BETWEEN DATE '2024-02-13' AND DATE '2024-03-03'
    UNION ALL
    SELECT * EXCLUDE (ingested_at, input_file, line_no) FROM {sql.SAME_DAY_FEATURES}
    WHERE date BETWEEN DATE '2024-02-13' AND DATE '2024-03-03')
"""


def loan_kpis_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by loan date, including the total amount, directly from the load histories."""
    return same_day_kpis(*_read_histories(spark, data_dir)).drop("loans")


KPIS_WITH_TOTAL_SQL = f"""
SELECT {sql.KPI_KEYS}, sum(loan_amount) AS total_loan_amount, {sql.KPI_MEASURES}
FROM {sql.SAME_DAY_FEATURES} GROUP BY ALL
"""


def loan_kpis_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over the full history in one run, with customer_id as the only join key."""
    kpis = compute_catch_up_kpis(*_read_histories(spark, data_dir))
    return kpis.withColumnRenamed("loans", "pairs").drop("total_loan_amount")


CATCH_UP_KPIS_SQL = f"""
SELECT {sql.KPI_KEYS}, count(*) AS pairs, {sql.KPI_MEASURES}
FROM (SELECT * EXCLUDE (date) FROM bronze_loans)
JOIN {sql.fill_defaults("bronze_drivers")} USING (customer_id)
GROUP BY ALL
"""


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Build KPIs from the first batch, then recompute only the dates affected by the second."""
    sandbox = Sandbox(spark, data_dir)
    loans, snapshots = _read_histories(spark, data_dir)
    old_loans, new_loans = split_by_load_time(loans, second_load_from)
    old_snapshots, new_snapshots = split_by_load_time(snapshots, second_load_from)
    _load_by_day(
        sandbox, lambda: by_day.build_daily_kpis(sandbox, old_loans, old_snapshots)
    )
    by_day.refresh_daily_kpis(
        sandbox, by_day.get_affected_days(new_loans, new_snapshots)
    )
    return sandbox.daily_kpis.read().drop("total_loan_amount")


REFRESHED_KPIS_SQL = f"""
WITH touched AS (
    SELECT date FROM (
        SELECT date, ingested_at FROM {sql.DATED_LOANS}
        UNION ALL SELECT date, ingested_at FROM bronze_drivers)
    WHERE ingested_at >= TIMESTAMPTZ '2024-03-09 00:00:00+00' AND date IS NOT NULL)
SELECT *, date IN (SELECT date FROM touched) AS refreshed
FROM (SELECT {sql.KPI_KEYS}, {sql.KPI_MEASURES} FROM {sql.SAME_DAY_FEATURES} GROUP BY ALL)
"""


def daily_partitioned_run(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = MIDNIGHT_RUNS
) -> DataFrame:
    """Run the partitioned loads and the KPI refresh at each run time.

    Return the audit record and control totals for each job run.
    """
    sandbox, run_totals = Sandbox(spark, data_dir), []
    for run_id, run_time in enumerate(run_times, start=1):
        partitioned.run_partitioned(
            sandbox, Run(run_time, 0, run_id), *_read_histories(spark, data_dir)
        )
        run_totals.append(
            checkpoint(
                _compute_control_totals(sandbox).withColumn("run_time", lit(run_time))
            )
        )
    audit = sandbox.log.audit.read().select(
        "run_time", "target", "status", *Counts._fields
    )
    return audit.join(reduce(DataFrame.union, run_totals), ["run_time", "target"])


def _compute_control_totals(warehouse: Warehouse) -> DataFrame:
    watermarks = warehouse.marks.read(marks.ALL_PROCESSES)
    totals = [
        table.read().select(
            lit(table.name).alias("target"),
            lit(watermarks[process]).alias("watermark_time"),
            count("*").alias("table_rows"),
            zeroifnull(F.sum(amount_col)).alias("control_total"),
        )
        for table, process, amount_col in (
            (warehouse.daily_snapshots, marks.LOAD_SNAPSHOTS, "current_debt"),
            (warehouse.daily_loans, marks.LOAD_LOANS, "loan_amount"),
            (warehouse.daily_kpis, marks.REFRESH_KPIS, "sum_current_debt"),
        )
    ]
    return reduce(DataFrame.union, totals)


PARTITIONED_RUNS_SQL = f"""
WITH runs AS (
    SELECT run_time, lag(run_time, 1, '-infinity') OVER (ORDER BY run_time) AS since
    FROM generate_series(TIMESTAMPTZ '2024-03-10', TIMESTAMPTZ '2024-03-12', INTERVAL 1 DAY)
        AS times(run_time)),
loans AS (
    SELECT *, ingested_at > since AS is_new
    FROM {sql.DATED_LOANS} JOIN runs ON ingested_at <= run_time),
delivered AS (
    SELECT *, ingested_at > since AS is_new
    FROM {sql.fill_defaults("bronze_drivers")} JOIN runs ON ingested_at <= run_time),
snapshots AS (
    SELECT * FROM delivered WHERE customer_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_time, customer_id, date ORDER BY {sql.LATEST_FIRST}) = 1),
touched AS (
    SELECT run_time, date, true AS is_touched FROM loans WHERE is_new
    UNION SELECT run_time, date, true FROM delivered WHERE is_new),
kpis AS (
    SELECT run_time, date, sum(current_debt) AS debt
    FROM loans JOIN snapshots USING (run_time, customer_id, date)
    GROUP BY run_time, {sql.KPI_KEYS}),
counted(run_time, target, read, written, stored, amount) AS (
    SELECT run_time, 'daily_snapshots', is_new, false, false, NULL FROM delivered
    UNION ALL SELECT run_time, 'daily_snapshots', false, is_new, true, current_debt FROM snapshots
    UNION ALL SELECT run_time, 'daily_loans', is_new, is_new, true, loan_amount FROM loans
    UNION ALL SELECT run_time, 'daily_kpis', true, false, false, NULL
        FROM loans JOIN touched USING (run_time, date)
    UNION ALL SELECT run_time, 'daily_kpis', false, is_touched, true, debt
        FROM kpis LEFT JOIN touched USING (run_time, date)
    UNION ALL SELECT run_time, unnest(['daily_snapshots', 'daily_loans', 'daily_kpis']),
        false, false, false, 0 FROM runs)
SELECT run_time, target, 'Success' AS status, count(*) FILTER (read) AS rows_read,
    count(*) FILTER (written) AS rows_written, run_time AS watermark_time,
    count(*) FILTER (stored) AS table_rows, sum(amount) AS control_total
FROM counted GROUP BY run_time, target
"""


def recover_unmatched_loans(
    spark: SparkSession,
    data_dir: str,
    later_runs_from: Sequence[datetime] = LATER_RUN_STARTS,
) -> DataFrame:
    """Match loans to late-arriving snapshots across runs and return matched and pending loans."""
    sandbox = Sandbox(spark, data_dir)
    histories = _read_histories(spark, data_dir)
    last_load_time = max(get_load_time_range(history)[1] for history in histories)
    run_times = [
        *(start_time - ONE_MICROSECOND for start_time in later_runs_from),
        last_load_time,
    ]
    for run_id, run_time in enumerate(run_times, start=1):
        partitioned.match_loans(sandbox, Run(run_time, 0, run_id), *histories)
    loans = sandbox.matched_features.read().unionByName(
        sandbox.waiting_loans.read(), True
    )
    return loans.withColumns(
        {name: col(name).cast("int") for name in ("loaded_run", "matched_run")}
    )


_RUN_SQL = """1 + (ingested_at >= TIMESTAMPTZ '2024-03-05')::INT
    + (ingested_at >= TIMESTAMPTZ '2024-03-08')::INT"""

RECOVERED_LOANS_SQL = f"""
SELECT l.ingested_at, l.input_file, l.line_no, date, customer_id, {sql.LOAN_VALUE_COLUMNS},
    {sql.SNAPSHOT_VALUES}, health_score < 100 AS risky_customer_flag, l.run AS loaded_run,
    CASE WHEN s.run IS NOT NULL THEN greatest(l.run, s.run) END AS matched_run
FROM (SELECT *, {_RUN_SQL} AS run FROM {sql.DATED_LOANS}) l
LEFT JOIN (SELECT *, {_RUN_SQL} AS run FROM {sql.fill_defaults("bronze_drivers")}) s
    USING (customer_id, date)
QUALIFY row_number() OVER (PARTITION BY l.ingested_at, l.input_file, l.line_no
    ORDER BY matched_run, s.ingested_at DESC, s.input_file DESC, s.line_no DESC) = 1
"""


def withdraw_loan_deliveries(
    spark: SparkSession, data_dir: str, faulty_day: date = date(2024, 3, 8)
) -> DataFrame:
    """Roll back duplicate loan deliveries and those ingested on `faulty_day`.

    Return the updated KPIs with the number of loans removed from each group.
    """
    sandbox, (loans, snapshots) = Sandbox(spark, data_dir), _read_histories(
        spark, data_dir
    )
    _load_by_day(
        sandbox,
        lambda: by_day.build_daily_features(sandbox, loans, snapshots),
        lambda: by_day.build_daily_kpis(sandbox, loans, snapshots),
    )
    faulty_loans = loans.filter(utc_day("ingested_at") == faulty_day)
    bad_deliveries = resent_loan_files(spark, data_dir).unionByName(
        faulty_loans, allowMissingColumns=True
    )
    repairs.roll_back_deliveries(sandbox, Run(RUN_TIME), bad_deliveries)

    withdrawn_counts = sandbox.withdrawn_features.read().groupBy(*KPI_KEYS).count()
    kpis = equi_join(
        sandbox.daily_kpis.read(), withdrawn_counts, KPI_KEYS, "left", null_safe=True
    )
    return kpis.withColumn("withdrawn_loans", zeroifnull("count")).drop(
        "refreshed", "count"
    )


KPIS_AFTER_WITHDRAWAL_SQL = f"""
WITH features AS (
    SELECT *, original_file IS NOT NULL OR ingested_at::DATE = DATE '2024-03-08' AS withdrawn,
        count(*) FILTER (withdrawn) OVER (PARTITION BY {sql.KPI_KEYS}) AS withdrawn_loans
    FROM {sql.SAME_DAY_FEATURES}
    LEFT JOIN ({DUPLICATE_DELIVERIES_SQL}) USING (ingested_at, input_file))
SELECT {sql.KPI_KEYS}, sum(loan_amount) AS total_loan_amount, {sql.KPI_MEASURES}, withdrawn_loans
FROM features WHERE NOT withdrawn GROUP BY ALL
"""
