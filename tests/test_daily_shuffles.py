"""Check that the date-partitioned jobs shuffle a table's rows at most once before writing them."""

import pytest

from lendmill.jobs import by_day, partitioned, repairs
from lendmill.plans.cleaning import parse_loan_dates
from lendmill.sources.feeds import LOANS, SNAPSHOTS
from lendmill.warehouse import Run
from tests.samples import at, day, history
from tests.support import assert_same_rows, count_shuffles


@pytest.fixture
def loans(spark):
    records_by_day = {
        1: [("01/01/2024", "C1", 12, 10.0)],
        2: [("01/01/2024", "C2", 12, 20.0)],
    }
    return parse_loan_dates(history(spark, LOANS, records_by_day))


@pytest.fixture
def delivered(spark):
    return history(spark, SNAPSHOTS, {1: [(day(1), "C2")], 2: [(day(1), "C1")]})


def test_rollback_rewrites_partitions_without_shuffle(
    warehouse, loans, delivered, write_plans, monkeypatch
):
    monkeypatch.setattr("lendmill.sources.tables.FEW_FILE_ROWS", 1, raising=False)
    by_day.load_loans(warehouse, loans)
    by_day.load_snapshots(warehouse, delivered)
    by_day.build_daily_features(warehouse, loans, delivered)
    repairs.roll_back_deliveries(
        warehouse, Run(at(3)), loans.filter("customer_id = 'C2'")
    )

    assert_same_rows(warehouse.daily_kpis.read().select("total_loan_amount"), [(10.0,)])
    assert count_shuffles(write_plans("daily_loans")) == [0, 0, 0]
    assert count_shuffles(write_plans("daily_features")) == [1, 0, 0]
    assert count_shuffles(write_plans("daily_snapshots")) == [1]


def test_writes_matched_and_pending_loans_without_extra_shuffle(
    warehouse, loans, delivered, write_plans
):
    for run_day in (1, 2):
        partitioned.match_loans(
            warehouse, Run(at(run_day), 0, run_day), loans, delivered
        )

    matched_df = warehouse.matched_features.read().select(
        "customer_id", "loaded_run", "matched_run"
    )
    assert_same_rows(matched_df, [("C1", 1, 2), ("C2", 2, 2)])
    assert count_shuffles(write_plans("matched_features")) == [0, 0]
    assert count_shuffles(write_plans("waiting_loans")) == [0, 0, 0, 0, 0]
    assert count_shuffles(write_plans("daily_snapshots")) == [1, 1, 0]


def test_kpi_refresh_prunes_lineage_columns(warehouse, loans, delivered, write_plans):
    partitioned.run_partitioned(warehouse, Run(at(2)), loans, delivered)

    assert_same_rows(warehouse.daily_kpis.read().select("total_loan_amount"), [(30.0,)])
    (plan,) = write_plans("daily_kpis")
    assert "input_file" not in plan
    # Expect one shuffle for loans and snapshots, and one for the KPI rows.
    assert count_shuffles([plan]) == [2]
