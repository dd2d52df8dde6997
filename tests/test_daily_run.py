"""End-to-end tests for the six daily jobs, using two days of data with hand-computed results."""

import pytest
from pyspark.errors import AnalysisException

from lendmill.jobs.daily import run_daily
from lendmill.jobs.reporting import REPORTS, get_required_options, run_report
from lendmill.jobs.setup import register_tables
from lendmill.sources.feeds import CUSTOMERS, FEEDS, SNAPSHOTS
from lendmill.warehouse import Counts, Run, Warehouse
from tests.samples import LandingZone, at, day
from tests.support import assert_same_rows, collect_sorted_rows

KPI_ROWS = [
    (day(11), 12, "USD", "WEB", "PREMIUM", 2000.0, 1000.0, 6.0, 5.0, 7.0, 99.0, 4000.0),
    (day(11), 24, "EUR", "BRANCH", "OTHERS", 2000.0, 0.0, 4.5, 4.5, 4.5, 100.0, 1500.0),
    (day(12), 12, "USD", "WEB", "PREMIUM", 500.0, 700.0, 6.0, 6.0, 6.0, 39.0, 4000.0),
    (day(12), 36, "USD", "APP", "BASIC", 800.0, 0.0, 8.0, 8.0, 8.0, 100.0, 2500.0),
]


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("two-days")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    landing = LandingZone(base_dir / "landing")
    landing.deliver_first_day()
    landing.deliver_second_day()
    counts = [run_daily(warehouse, landing.path, Run(at(n), 7, n)) for n in (11, 12)]
    return warehouse, landing, counts


def test_kpis_are_queryable_with_sql(spark, two_days):
    assert_same_rows(spark.sql("SELECT * FROM agg_loan_txn"), KPI_ROWS)


def test_registers_all_tables_in_new_session(spark, two_days):
    warehouse = two_days[0]
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    register_tables(Warehouse(new_session, warehouse.root))
    for table in (
        *warehouse.daily_run_tables(),
        warehouse.log.audit,
        warehouse.log.errors,
    ):
        assert_same_rows(
            new_session.table(table.name), collect_sorted_rows(table.read())
        )
    assert (
        dict(collect_sorted_rows(new_session.table("watermarks")))
        == warehouse.marks.read()
    )


def test_master_upsert_overwrites_values_with_null(two_days):
    warehouse, _, _ = two_days
    assert_same_rows(
        warehouse.master.read().select("customer_id", "phone_number", "active_status"),
        [("C1", "555-0101", "true"), ("C2", None, "false"), ("C3", "555-0103", "true")],
    )


def test_jobs_return_and_log_row_counts(two_days):
    warehouse, _, (day1_counts, day2_counts) = two_days
    assert list(day1_counts.values()) == [
        (3, 2),
        (2, 2),
        (3, 3),
        (2, 2),
        (3, 3),
        (3, 2),
    ]
    assert list(day2_counts.values()) == [
        (2, 2),
        (2, 2),
        (3, 3),
        (2, 2),
        (2, 2),
        (5, 4),
    ]
    audit_df = warehouse.log.audit.read().filter("job_id = '7' AND job_run_id = '11'")
    assert_same_rows(
        audit_df.filter("start_time <= end_time").select(
            "target", "rows_read", "rows_written"
        ),
        [(target, *counts) for target, counts in day1_counts.items()],
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_job_output_tables(two_days, name):
    warehouse, landing, _ = two_days
    date_options = dict.fromkeys(get_required_options(name), "2024-01-12")
    run_report(warehouse, name, landing.path, **date_options).collect()


@pytest.mark.parametrize(
    "number", [12, 13], ids=["the same run again", "a day without files"]
)
def test_run_without_new_files_leaves_data_unchanged(two_days, number):
    warehouse, landing, _ = two_days
    tables = [
        *map(warehouse.silver, FEEDS),
        warehouse.master,
        warehouse.features,
        warehouse.kpis,
    ]
    rows_before = [collect_sorted_rows(table.read()) for table in tables]

    counts = run_daily(warehouse, landing.path, Run(at(number)))

    assert [collect_sorted_rows(table.read()) for table in tables] == rows_before
    assert list(counts.values()) == [*[Counts()] * 5, (5, 4)]
    assert warehouse.marks.read()[CUSTOMERS.ingest_process] == at(number)


def test_skips_downstream_jobs_after_failure(warehouse, tmp_path):
    for feed in (CUSTOMERS, SNAPSHOTS):
        (tmp_path / "no-loans" / feed.name).mkdir(parents=True)

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_daily(warehouse, str(tmp_path / "no-loans"), Run(at(11)))

    assert_same_rows(
        warehouse.log.audit.read().select("status", "target"),
        [
            ("Success", "silver_customers"),
            ("Success", "silver_drivers"),
            ("Success", "customers_master"),
            ("Failed", None),
        ],
    )
    assert warehouse.log.errors.read().count() == 1
