import pytest

from lendmill.cli import available_queries, main
from lendmill.jobs.reporting import run_report
from lendmill.sources.feeds import CUSTOMERS, LOANS, SNAPSHOTS
from tests.samples import at, day, history
from tests.support import assert_same_rows, get_data_dir


def test_daily_run_and_backfill_end_to_end(warehouse, landing, capsys):
    landing.deliver_first_day()
    landing.deliver_second_day()
    warehouse_args = ["--warehouse", warehouse.root]

    main(
        [
            "daily",
            *warehouse_args,
            "--landing",
            landing.path,
            "--run-time",
            "2024-01-12T13:00+01:00",
        ]
    )
    # Both days load in a single run, so each loan joins to its customer's snapshots from both days.
    assert warehouse.features.read().count() == 8

    main(["rebuild-days", *warehouse_args, "2024-01-11", "2024-01-12"])
    daily_counts_df = warehouse.features.read().groupBy("date").count()
    assert_same_rows(daily_counts_df, [(day(11), 3), (day(12), 1)])

    output_path = f"{warehouse.root}/top"
    main(
        ["report", "top_borrowers", "count=1", *warehouse_args, "--output", output_path]
    )
    top_borrowers_df = warehouse.spark.read.parquet(output_path).select(
        "customer_id", "total_cents"
    )
    assert_same_rows(top_borrowers_df, [("C1", 450_000), ("C2", 200_000)])

    main(["set-mark", *warehouse_args, "Ingest customers", "2024-01-11"])
    capsys.readouterr()
    main(["marks", *warehouse_args])
    watermarks = dict(
        line.rsplit(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert watermarks["Ingest customers"] == "2024-01-11T00:00:00+00:00"
    assert watermarks["Ingest transactions"] == "2024-01-12T12:00:00+00:00"


def test_backfill_resolves_conflict_and_withdraw_rolls_back_delivery(
    warehouse, landing, tmp_path
):
    warehouse_args = ["--warehouse", warehouse.root]
    for run_day in (1, 2):
        landing.deliver(
            SNAPSHOTS, f"{run_day}.csv", at(run_day), *["2024-01-01,C1"] * run_day
        )
        landing.deliver(
            LOANS, f"{run_day}.csv", at(run_day), f"01/01/2024,C1,12,{run_day}00,USD"
        )
        main(
            [
                "daily",
                *warehouse_args,
                "--landing",
                landing.path,
                "--run-time",
                str(at(run_day)),
            ]
        )
        main(["by-day", *warehouse_args, "--run-time", str(at(run_day))])
    # The second loan joins to a duplicated snapshot, producing two rows for one loan.
    assert_same_rows(
        run_report(warehouse, "merge_conflicts"), [(day(1), "USD", 2, 1, 1, 200.0)]
    )

    main(["rebuild-days", *warehouse_args, "2024-01-01", "2024-01-01"])
    assert_same_rows(run_report(warehouse, "merge_conflicts"), [])

    main(["compact", *warehouse_args, "daily_loans"])
    main(["withdraw", *warehouse_args, str(at(1)), "1.csv"])
    query = """SELECT (SELECT sum(total_loan_amount) FROM daily_kpis) AS total,
        (SELECT count(*) FROM feature_conflicts) AS conflicts,
        (SELECT count(DISTINCT operation) FROM audit_table) AS operations"""
    main(["sql", *warehouse_args, query, "--output", str(tmp_path / "result")])
    assert_same_rows(
        warehouse.spark.read.parquet(str(tmp_path / "result")), [(200.0, 0, 5)]
    )


def test_follow_streams_inbox_into_live_table(spark, warehouse, tmp_path):
    history(spark, CUSTOMERS, {1: [("C1",)]}).write.parquet(str(tmp_path / "customers"))
    main(["follow", "master", "--warehouse", warehouse.root, "--inbox", str(tmp_path)])
    assert spark.read.parquet(f"{warehouse.root}/live_customers_master").count() == 1


def test_validate_quarantines_invalid_lines(warehouse, landing):
    landing.deliver_second_day()
    main(["validate", "--warehouse", warehouse.root, "--landing", landing.path])
    quarantined_df = warehouse.quarantine.read().select("feed", "line_no", "reason")
    assert_same_rows(quarantined_df, [("loans", 4, "bad_date")])


def test_report_error_lists_required_options(warehouse):
    with pytest.raises(ValueError, match="needs the options .*baseline_before"):
        main(["report", "score_drift", "--warehouse", warehouse.root])


def test_query_writes_result_to_output_path(spark, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "latest_table_write",
            "--data",
            get_data_dir("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).columns[:2] == ["target", "version"]


def test_lists_queries_with_descriptions_and_rejects_unknown_query(spark, capsys):
    main(["queries"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == sorted(available_queries())
    with pytest.raises(SystemExit, match="Unknown query"):
        main(["query", "read_dated_loans", "--data", get_data_dir("sf0.001")])
