"""Tests that a job restarted after a failure at any step matches an uninterrupted run."""

from contextlib import contextmanager

import pytest

from lendmill.cli import main
from lendmill.jobs import by_day
from lendmill.jobs.daily import run_daily
from lendmill.jobs.ingest import ingest, land_raw
from lendmill.jobs.refresh import refresh_features, refresh_kpis, refresh_master
from lendmill.jobs.repairs import resize_master
from lendmill.jobs.setup import set_mark
from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS
from lendmill.sources.keyed import KeyedTable
from lendmill.sources.storage import Storage
from lendmill.sources.tables import Table
from lendmill.warehouse import Counts, Run, Warehouse
from lendmill.warehouse.marks import START, WatermarkStore
from tests.samples import at, day, list_partition_files, history
from tests.support import assert_same_rows


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping(owner: type, method: str, after: bool = False):
    """Inject a failure before or after a method runs, and assert that the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if after:
            original(*args)
        raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(owner, method, inject_failure)
        yield


MERGE_FAILURE_POINTS = {
    "before the receipt": (Storage, "write_text"),
    "before the write": (KeyedTable, "take_in"),
    "before the mark": (WatermarkStore, "move"),
    "after the mark": (WatermarkStore, "move", True),
}


def read_ingested_files(warehouse):
    return warehouse.silver(LOANS).read().select("input_file", "ingested_at")


class TestIngest:
    @pytest.fixture(autouse=True)
    def files(self, landing):
        for day_number in (1, 2, 3):
            landing.deliver(
                LOANS, f"{day_number}.csv", at(day_number, "06:00"), "01/01/2024,C1"
            )

    @pytest.mark.parametrize(
        "step", [(Table, "append"), (WatermarkStore, "move")], ids=["write", "mark"]
    )
    def test_restart_ingests_each_file_once(self, warehouse, landing, step):
        ingest(warehouse, LOANS, landing.path, Run(at(1)))
        with stopping(*step):
            ingest(warehouse, LOANS, landing.path, Run(at(2)))
        assert warehouse.marks.read()[LOANS.ingest_process] == at(1)
        ingest(warehouse, LOANS, landing.path, Run(at(2)))
        assert_same_rows(
            read_ingested_files(warehouse), [("1.csv", at(1)), ("2.csv", at(2))]
        )

    def test_later_run_supersedes_failed_run(self, warehouse, landing):
        with stopping(WatermarkStore, "move"):
            ingest(warehouse, LOANS, landing.path, Run(at(1, "12:00:00.25")))
        ingest(warehouse, LOANS, landing.path, Run(at(2)))
        assert_same_rows(
            read_ingested_files(warehouse), [("1.csv", at(2)), ("2.csv", at(2))]
        )

    def test_restart_does_not_duplicate_bronze_rows(self, warehouse, landing):
        with stopping(Table, "append", after=True):
            land_raw(warehouse, LOANS, landing.path, Run(at(3)))
        land_raw(warehouse, LOANS, landing.path, Run(at(3)))
        bronze_df = warehouse.bronze(LOANS).read().select("input_file")
        assert_same_rows(bronze_df, [("1.csv",), ("2.csv",), ("3.csv",)])

    def test_rerun_after_watermark_reset_keeps_earlier_files(self, warehouse, landing):
        ingest(warehouse, LOANS, landing.path, Run(at(2)))
        set_mark(warehouse, LOANS.ingest_process, at(1))
        assert ingest(warehouse, LOANS, landing.path, Run(at(2))) == (1, 1)
        assert_same_rows(
            read_ingested_files(warehouse), [("1.csv", at(2)), ("2.csv", at(2))]
        )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_watermark_reset_does_not_affect_gold_tables(warehouse, landing, feed):
    for day_number in (1, 2):
        file_name = f"{day_number}.csv"
        landed_at = at(day_number, "06:00")
        landing.deliver(
            CUSTOMERS,
            file_name,
            landed_at,
            f"C1,version {day_number}",
            f",nobody {day_number}",
        )
        landing.deliver(
            SNAPSHOTS, file_name, landed_at, f"{day(day_number)},C1", "undated,C1"
        )
        landing.deliver(
            LOANS, file_name, landed_at, f"0{day_number}/01/2024,C1,12,{day_number}00"
        )
    run_daily(warehouse, landing.path, Run(at(1)))
    set_mark(warehouse, feed.ingest_process, START)
    with stopping(Table, "overwrite_partitions", after=True):
        ingest(warehouse, feed, landing.path, Run(at(2)))
    run_daily(warehouse, landing.path, Run(at(2)))

    assert_same_rows(
        warehouse.silver(feed).read().select("ingested_at").distinct(), [(at(2),)]
    )
    assert_same_rows(
        warehouse.master.read().select("first_name"),
        [("version 2",), ("nobody 1",), ("nobody 2",)],
    )
    dated_rows = [(day(1), 100.0), (day(2), 200.0)]
    features_df = warehouse.features.read().select("date", "loan_amount")
    assert_same_rows(features_df, [*dated_rows, (None, 100.0), (None, 200.0)])
    kpis_df = warehouse.kpis.read().select("date", "avg_loan_amount")
    assert_same_rows(kpis_df, [*dated_rows, (None, 150.0)])


def test_restart_restores_files_corrupted_during_partition_overwrite(spark, warehouse):
    by_day.load_snapshots(warehouse, history(spark, SNAPSHOTS, {1: [(day(1), "C1")]}))
    late_df = history(spark, SNAPSHOTS, {2: [(day(1), "C2")]})
    with stopping(Table, "overwrite_partitions", after=True):
        by_day.load_snapshots(warehouse, late_df)
    for file in list_partition_files(warehouse.daily_snapshots):
        file.write_bytes(b"half a file")
    by_day.load_snapshots(warehouse, late_df)
    assert_same_rows(
        warehouse.daily_snapshots.read().select("customer_id"), [("C1",), ("C2",)]
    )


class TestMaster:
    MERGED = [("C1", "new"), ("C2", "kept"), (None, "nobody")]

    @pytest.fixture
    def refresh(self, spark, warehouse):
        loads = {
            1: [("C1", "old"), ("C2", "kept")],
            2: [("C1", "new"), (None, "nobody")],
            3: [("C3", "later")],
        }
        customers_df = history(spark, CUSTOMERS, loads)
        warehouse.master.append(customers_df.filter("input_file = '1.csv'"))
        warehouse.marks.move(
            {CUSTOMERS.transform_process: at(2), CUSTOMERS.ingest_process: at(2)}
        )
        return lambda: refresh_master(warehouse, Run(at(3)), customers_df)

    @staticmethod
    def names(warehouse):
        return warehouse.master.read().select("customer_id", "first_name")

    @pytest.mark.parametrize("step", MERGE_FAILURE_POINTS)
    def test_restart_completes_merge(self, warehouse, refresh, step):
        with stopping(*MERGE_FAILURE_POINTS[step]):
            refresh()
        assert refresh() == (2, 2)
        assert_same_rows(self.names(warehouse), self.MERGED)

    def test_restart_recovers_from_partial_write(self, warehouse, refresh):
        original_move, bucket_targets = Storage.move, []

        def fail_after_first_bucket(storage, source, target):
            if "bucket_of" in target:
                bucket_targets.append(target)
                if target != bucket_targets[0]:
                    raise InjectedFailure
            original_move(storage, source, target)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(Storage, "move", fail_after_first_bucket)
            refresh()
        assert refresh() == (2, 2)
        assert_same_rows(self.names(warehouse), self.MERGED)

    def test_later_run_completes_interrupted_merge_first(self, warehouse, refresh):
        with stopping(WatermarkStore, "move"):
            refresh()
        set_mark(warehouse, CUSTOMERS.ingest_process, at(3))
        assert refresh() == (3, 3)
        assert refresh() == (0, 0)
        assert_same_rows(self.names(warehouse), [*self.MERGED, ("C3", "later")])


@pytest.mark.parametrize(
    "step", ["before the receipt", "before the write", "before the mark"]
)
def test_feature_restart_does_not_duplicate_rows_or_conflicts(spark, warehouse, step):
    loans_df = history(
        spark,
        LOANS,
        {
            1: [("", "C1", 1)],
            2: [("", "C1", 2), ("", "C1", 3), ("", "C2", 4), ("", "C2", 5)],
        },
    )
    snapshots_df = history(
        spark,
        SNAPSHOTS,
        {1: [(day(1), "C1")], 2: [(day(1), "C1"), (day(2), "C2"), (None, "C2")]},
    )

    def refresh():
        refresh_features(warehouse, Run(at(3)), loans_df, snapshots_df)

    warehouse.marks.move({LOANS.ingest_process: at(1), SNAPSHOTS.ingest_process: at(1)})
    refresh()
    warehouse.marks.move({LOANS.ingest_process: at(2), SNAPSHOTS.ingest_process: at(2)})
    with stopping(*MERGE_FAILURE_POINTS[step]):
        refresh()
    refresh()

    assert_same_rows(
        warehouse.features.read().select("date", "payment_period"),
        [(day(1), 1), (day(2), 4), (day(2), 5), (None, 4), (None, 5)],
    )
    assert_same_rows(warehouse.conflicts.read().select("payment_period"), [(2,), (3,)])


def test_kpi_refresh_completes_interrupted_merge_first(spark, warehouse):
    loans_df = history(spark, LOANS, {1: [("", "C1")]})
    snapshots_df = history(spark, SNAPSHOTS, {1: [(day(1), "C1")]})
    warehouse.marks.move({LOANS.ingest_process: at(1), SNAPSHOTS.ingest_process: at(1)})
    with stopping(*MERGE_FAILURE_POINTS["before the write"]):
        refresh_features(warehouse, Run(at(1)), loans_df, snapshots_df)
    assert refresh_kpis(warehouse, Run(at(1))) == (1, 1)


class TestResize:
    LOADS = {
        1: [(f"C{n}", "first") for n in range(30)],
        2: [("C0", "second")],
        3: [("C1", "third"), ("C30", "third")],
    }

    def merge(self, warehouse: Warehouse, load_day: int) -> None:
        set_mark(warehouse, CUSTOMERS.ingest_process, at(load_day))
        refresh_master(
            warehouse,
            Run(at(load_day)),
            history(warehouse.spark, CUSTOMERS, self.LOADS),
        )

    def assert_last_load_merges(self, warehouse: Warehouse) -> None:
        self.merge(Warehouse(warehouse.spark, warehouse.root), 3)
        latest_names = dict(
            record for records in self.LOADS.values() for record in records
        )
        master_df = warehouse.spark.table("customers_master")
        assert_same_rows(
            master_df.select(master_df.columns[:2]), list(latest_names.items())
        )

    def test_bucket_count_scales_with_row_count(self, warehouse):
        assert resize_master(warehouse, Run(at(1))) == Counts()
        self.merge(warehouse, 1)
        self.merge(warehouse, 2)
        main(
            ["resize-master", "--warehouse", warehouse.root, "--rows-per-bucket", "11"]
        )
        files = list_partition_files(warehouse.master)
        assert {file.parent.name for file in files} == {
            f"bucket_of_3={n}" for n in range(3)
        }

        assert (
            resize_master(Warehouse(warehouse.spark, warehouse.root), Run(at(2)), 11)
            == Counts()
        )
        with pytest.raises(ValueError, match="lacks the columns"):
            self.merge(warehouse, 3)
        assert list_partition_files(warehouse.master) == files
        self.assert_last_load_merges(warehouse)

    def test_failure_after_truncation_loses_no_rows(self, warehouse):
        def truncate_and_fail(table: Table, df) -> None:
            table.empty().write.mode("overwrite").parquet(table.path)
            raise InjectedFailure

        self.merge(warehouse, 1)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
            patch.setattr(Table, "overwrite", truncate_and_fail)
            resize_master(warehouse, Run(at(1)), rows_per_bucket=1)
        self.assert_last_load_merges(warehouse)
