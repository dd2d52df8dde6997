"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from lendmill.functions.dates import ONE_MICROSECOND
from lendmill.plans.kpis import loan_kpis
from lendmill.queries import by_day, customers, estimates, lending, quality, risk
from lendmill.sources.extract import read_extract
from lendmill.sources.feeds import FEEDS, LOANS
from lendmill.warehouse.layout import FIRST_LOAD_SCHEMA
from lendmill.warehouse.marks import LoadWindow
from tests.samples import at, day, history
from tests.support import get_data_dir, get_physical_plan


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (by_day.fill_snapshot_gaps, 2),
        (by_day.loan_kpis_catch_up, 5),
        (by_day.loan_kpis_with_total, 4),
        (customers.customer_overview, 3),
        (customers.customer_version_diff, 1),
        (estimates.approx_heavy_borrowers, 1),
        (lending.kpi_cube, 3),
        (lending.pooled_loan_yield, 2),
        (quality.feed_column_profile, 2 * len(FEEDS)),
        (risk.risk_spells, 2),
    ],
)
def test_plan_uses_native_operators_and_stays_within_shuffle_limit(
    spark, setting, query, shuffles
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(query(spark, get_data_dir("sf0.001")))
    assert count_operators("Exchange", plan) <= shuffles
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_kpis_use_one_shuffle_and_prune_columns(spark):
    plan = get_physical_plan(
        loan_kpis(read_extract(spark, get_data_dir("sf0.001"), "stored_features"))
    )
    assert count_operators("Exchange", plan) == 1
    assert "customer_id" not in plan


def test_customers_as_of_uses_predicate_pushdown_and_partial_aggregation(spark):
    plan = get_physical_plan(customers.customers_as_of(spark, get_data_dir("sf0.001")))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ingested_at", plan)
    assert "partial_max" in plan and "Window" not in plan


def test_top_borrowers_applies_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(lending.top_borrowers(spark, get_data_dir("sf0.001")))
    assert "row_number(), 10, Partial" in plan


def test_load_window_and_date_filters_prune_partitions(spark, warehouse):
    loans = history(
        spark, LOANS, {1: [("2024-01-01",)], 2: [("2024-01-02",)], 3: [(None,)]}
    )
    silver = warehouse.silver(LOANS)
    silver.append(
        loans.withColumns(dict.fromkeys(FIRST_LOAD_SCHEMA, loans.ingested_at))
    )
    warehouse.daily_loans.append(loans)
    window = LoadWindow(LOANS, at(1), at(2))
    assert re.search(
        "PartitionFilters: .*ingested_at",
        get_physical_plan(window.select(silver.read())),
    )
    assert len(silver.read(silver.loads_from(at(2))).inputFiles()) == 2
    assert (
        len(silver.read(silver.loads_from(at(2) + ONE_MICROSECOND)).inputFiles()) == 1
    )
    assert len(warehouse.daily_loans.read([day(1), day(9), None]).inputFiles()) == 2
