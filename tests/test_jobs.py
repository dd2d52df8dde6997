from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from lendmill.jobs import by_day, partitioned, repairs
from lendmill.jobs.customers import (
    insert_missing_customers,
    read_master_with_inserted_flag,
)
from lendmill.jobs.ingest import ingest, land_raw, validate_lines
from lendmill.jobs.refresh import refresh_features, refresh_kpis, refresh_master
from lendmill.jobs.setup import set_mark, set_up
from lendmill.operators.merge import AmbiguousMerge
from lendmill.plans.cleaning import parse_loan_dates
from lendmill.plans.features import build_same_day_features
from lendmill.sources.feeds import CUSTOMERS, LOANS, SNAPSHOTS
from lendmill.warehouse import Run, Warehouse
from lendmill.warehouse.marks import MATCH_LOANS, DAILY_RUN_PROCESSES, START
from tests.samples import (
    RAW_LINES_SCHEMA,
    at,
    day,
    list_partition_files,
    create_dataframe,
    history,
    count_parquet_rows,
)
from tests.support import assert_same_rows


class TestControlTables:
    def test_setup_seeds_only_missing_watermarks(self, spark, warehouse):
        set_mark(warehouse, LOANS.ingest_process, at(5))
        set_up(warehouse)
        set_up(warehouse)
        expected = dict.fromkeys(DAILY_RUN_PROCESSES, START) | {
            LOANS.ingest_process: at(5)
        }
        assert warehouse.marks.read() == expected
        assert warehouse.marks.table.read().count() == 6
        for log_table in (warehouse.log.audit, warehouse.log.errors):
            assert spark.read.parquet(log_table.path).dtypes == list(
                log_table.schema.items()
            )

    def test_rejects_unknown_process_name(self, warehouse):
        with pytest.raises(ValueError, match="Unknown processes"):
            set_mark(warehouse, "ingest customers", at(1))

    def test_failure_is_logged_with_full_message_and_reraised(self, warehouse):
        message = 'it\'s "broken"\n\tat é'

        def failing_task():
            raise RuntimeError(message)

        with pytest.raises(RuntimeError):
            warehouse.log.attempt(
                Run(at(1), 1, 2, 3), warehouse.master, "MERGE", failing_task
            )

        (error,) = warehouse.log.errors.read().collect()
        assert error[1:5] == (1, 2, 3, f"Error:{message}") and len(error.log_id) == 36
        (audit,) = warehouse.log.audit.read().collect()
        assert {
            name: value for name, value in audit.asDict().items() if value is not None
        } == {
            "job_id": "1",
            "job_run_id": "2",
            "task_run_id": "3",
            "status": "Failed",
            "start_time": error.start_time,
            "end_time": error.end_time,
        }


class TestLanding:
    def test_files_are_landed_once_even_if_backdated(self, warehouse, landing):
        landing.deliver(LOANS, "a b.csv", at(9), "N/A,C1")
        land_raw(warehouse, LOANS, landing.path, Run(at(9)))
        land_raw(warehouse, LOANS, landing.path, Run(at(9)))
        landing.deliver(LOANS, "old one.csv", at(1), "31/02/2024,C2")
        land_raw(warehouse, LOANS, landing.path, Run(at(9)))
        assert_same_rows(
            warehouse.bronze(LOANS).read().select("input_file", "date"),
            [("a b.csv", "N/A"), ("old one.csv", "31/02/2024")],
        )
        assert_same_rows(
            warehouse.log.audit.read().select("rows_written"), [(1,), (0,), (1,)]
        )

    def test_valid_and_quarantined_lines_are_written_once(self, spark, warehouse):
        lines = [
            "header",
            "01/01/2024,C1,12,5.5,USD,WEB,",
            "01/01/2024,C1,x,5.5,USD,WEB,1",
        ]
        rows = [
            ("a.csv", n, "loans", at(1), line) for n, line in enumerate(lines, start=1)
        ]
        for _ in range(2):
            assert validate_lines(
                warehouse, create_dataframe(spark, RAW_LINES_SCHEMA, rows), Run(at(1))
            ) == (2, 1)
        assert_same_rows(
            warehouse.validated(LOANS).read(),
            [("2024-01-01", "C1", 12, 5.5, "USD", "WEB", None, "a.csv", 2, day(1))],
        )
        assert_same_rows(
            warehouse.quarantine.read(),
            [("a.csv", 3, day(1), "loans", "bad_number", lines[2])],
        )


class TestMaster:
    @pytest.fixture
    def records(self, spark, warehouse):
        warehouse.master.append(history(spark, CUSTOMERS, {1: [("C1", "old")]}))
        set_mark(warehouse, CUSTOMERS.ingest_process, at(2))
        return history(spark, CUSTOMERS, {2: [("C1", "a"), ("C1", "b"), ("C2", "c")]})

    def test_keeps_last_line_of_file_even_if_duplicate(self, warehouse, landing):
        landing.deliver(CUSTOMERS, "a.csv", at(1), "C1,Ana", "C1,Zoe", "C1,Ana")
        ingest(warehouse, CUSTOMERS, landing.path, Run(at(1)))
        refresh_master(warehouse, Run(at(1)))
        assert_same_rows(warehouse.master.read().select("first_name"), [("Ana",)])

    def test_files_with_same_name_in_different_directories_are_distinct(
        self, warehouse, landing
    ):
        landing.deliver(CUSTOMERS, "day 1/c.csv", at(1), "C2,Bo", "C3,Cy", "C1,Old")
        landing.deliver(CUSTOMERS, "day 2/c.csv", at(2), "C1,New", "C2,Bo")
        assert ingest(warehouse, CUSTOMERS, landing.path, Run(at(2))) == (5, 5)
        refresh_master(warehouse, Run(at(2)))
        assert_same_rows(
            warehouse.master.read().select("first_name", "input_file"),
            [("New", "day 2/c.csv"), ("Bo", "day 2/c.csv"), ("Cy", "day 1/c.csv")],
        )
        set_mark(warehouse, CUSTOMERS.ingest_process, at(1))
        ingest(warehouse, CUSTOMERS, landing.path, Run(at(3)))
        assert_same_rows(
            warehouse.silver(CUSTOMERS)
            .read()
            .groupBy("input_file", "ingested_at")
            .count(),
            [("day 1/c.csv", at(2), 3), ("day 2/c.csv", at(3), 2)],
        )

    def test_merge_writes_only_upserted_rows(self, spark, warehouse, records):
        warehouse.master.append(
            history(spark, CUSTOMERS, {1: [(f"D{n}",) for n in range(500)]})
        )
        files_before = list_partition_files(warehouse.master)
        refresh_master(warehouse, Run(at(2)), records)
        assert files_before < list_partition_files(warehouse.master)
        assert (
            count_parquet_rows(list_partition_files(warehouse.master) - files_before)
            == 2
        )

    def test_periodic_compaction_drops_superseded_rows(
        self, warehouse, records, monkeypatch
    ):
        monkeypatch.setattr("lendmill.jobs.refresh.REVISIONS_PER_COMPACTION", 2)
        refresh_master(warehouse, Run(at(2)), records)
        assert (
            count_parquet_rows(list_partition_files(warehouse.master))
            == warehouse.master.read().count()
            == 2
        )

    def test_rejected_merge_leaves_files_and_watermarks_unchanged(
        self, warehouse, records
    ):
        files_before = list_partition_files(warehouse.master)
        watermarks_before = warehouse.marks.read()
        with pytest.raises(AmbiguousMerge):
            refresh_master(warehouse, Run(at(2)), records, strict=True)
        assert (list_partition_files(warehouse.master), warehouse.marks.read()) == (
            files_before,
            watermarks_before,
        )
        assert (
            warehouse.log.errors.read()
            .first()
            .error_message.startswith("Error:Merge refused")
        )

    def test_corrupt_master_raises_instead_of_being_treated_as_missing(
        self, warehouse, records
    ):
        (file,) = list_partition_files(warehouse.master)
        Path(file).write_bytes(b"not Parquet")
        with pytest.raises(Exception, match="(?i)parquet"):
            refresh_master(warehouse, Run(at(2)), records)
        assert list_partition_files(warehouse.master) == {file}
        assert warehouse.marks.read()[CUSTOMERS.transform_process] == START

    def test_existing_master_keeps_its_bucket_count(self, spark, warehouse, records):
        reopened_warehouse = Warehouse(spark, warehouse.root, customer_buckets=3)
        refresh_master(reopened_warehouse, Run(at(2)), records)
        assert_same_rows(warehouse.master.read().select("first_name"), [("b",), ("c",)])

    def test_rejects_master_with_incompatible_schema(self, spark, tmp_path, records):
        other_warehouse = Warehouse(spark, str(tmp_path / "foreign"))
        records.drop("email").write.parquet(other_warehouse.master.path)
        with pytest.raises(ValueError, match="bucket_of.*email"):
            refresh_master(other_warehouse, Run(at(2)), records)
        with pytest.raises(ValueError, match="bucket_of.*email"):
            insert_missing_customers(other_warehouse, records)

    def test_insert_only_load_preserves_existing_files(self, warehouse, records):
        files_before = list_partition_files(warehouse.master)
        insert_missing_customers(warehouse, records)
        assert files_before < list_partition_files(warehouse.master)
        assert_same_rows(
            read_master_with_inserted_flag(warehouse).select("first_name", "inserted"),
            [("old", False), ("c", True)],
        )


def test_loans_are_deferred_until_snapshot_watermark_catches_up(spark, warehouse):
    loans = history(spark, LOANS, {1: [("", "C1")], 2: [("", "C1")]})
    snapshots = history(spark, SNAPSHOTS, {1: [(day(1), "C1")], 2: [(day(2), "C1")]})
    counts = []
    for loans_until, snapshots_until in ((1, 1), (2, 1), (2, 2)):
        warehouse.marks.move(
            {
                LOANS.ingest_process: at(loans_until),
                SNAPSHOTS.ingest_process: at(snapshots_until),
            }
        )
        counts.append(refresh_features(warehouse, Run(at(3)), loans, snapshots))
    assert counts == [(1, 1), (0, 0), (1, 1)]


def test_loan_is_matched_to_first_same_day_snapshot(spark, warehouse):
    loans = parse_loan_dates(
        history(spark, LOANS, {2: [("01/01/2024", "C1"), ("bad", "C1")]})
    )
    late_loads = {
        3: [(day(1), "C1", 1, 1, 1.0, "LATE")],
        4: [(day(1), "C1", 1, 1, 1.0, "CORRECTED")],
    }
    snapshots = history(spark, SNAPSHOTS, late_loads)
    for run_id in (2, 3, 4):
        partitioned.match_loans(warehouse, Run(at(run_id), 0, run_id), loans, snapshots)
    set_mark(warehouse, MATCH_LOANS, START)
    partitioned.match_loans(warehouse, Run(at(5), 0, 5), loans, snapshots)
    matched_df = warehouse.matched_features.read().select(
        "category", "loaded_run", "matched_run"
    )
    assert_same_rows(matched_df, [("LATE", 2, 3)])
    assert_same_rows(
        warehouse.waiting_loans.read().select("date", "loaded_run"), [(None, 2)]
    )


class TestTablesByDay:
    @pytest.fixture
    def loans(self, spark):
        loads = {3: [("01/01/2024", "C1", 12, 10.0), ("02/01/2024", "C1", 12, 20.0)]}
        return parse_loan_dates(
            history(spark, LOANS, loads | {4: [("02/01/2024", "C1", 12, 20.0)]})
        )

    @pytest.fixture
    def snapshots(self, spark):
        initial_rows = [
            (day(1), "C1", 1, 1, 1.0, "A"),
            (day(2), "C1", 1, 1, 1.0, "A"),
            (day(2), "C2"),
        ]
        return history(
            spark, SNAPSHOTS, {3: initial_rows, 4: [(day(2), "C1"), (None, "C1")]}
        )

    @staticmethod
    def load(df, load_day):
        return df.filter(col("ingested_at") == at(load_day))

    @pytest.fixture
    def stored(self, warehouse, loans, snapshots):
        partitioned.load_days(warehouse, Run(at(4)), loans, snapshots)

    @pytest.fixture
    def first_day_unreadable(self, warehouse, stored):
        for table in (warehouse.daily_loans, warehouse.daily_snapshots):
            for file in list_partition_files(table, "date=2024-01-01"):
                file.write_bytes(b"must not be opened")

    def test_correction_rewrites_only_affected_partition(self, warehouse, snapshots):
        table = warehouse.daily_snapshots
        by_day.load_snapshots(warehouse, self.load(snapshots, 3))
        first_day_files = list_partition_files(table, "date=2024-01-01")
        for _ in range(2):
            by_day.load_snapshots(warehouse, self.load(snapshots, 4))
        assert list_partition_files(table, "date=2024-01-01") == first_day_files
        assert_same_rows(
            table.read().select("date", "customer_id", "category"),
            [(day(1), "C1", "A"), (day(2), "C1", "OTHERS"), (day(2), "C2", "OTHERS")],
        )
        assert warehouse.rejected_snapshots.read().count() == 1

    def test_overlapping_loan_loads_are_deduplicated_by_source_line(
        self, warehouse, loans
    ):
        by_day.load_loans(warehouse, self.load(loans, 3))
        first_day_files = list_partition_files(warehouse.daily_loans, "date=2024-01-01")
        by_day.load_loans(warehouse, loans)
        assert (
            list_partition_files(warehouse.daily_loans, "date=2024-01-01")
            == first_day_files
        )
        amounts = warehouse.daily_loans.read().select("loan_amount")
        assert_same_rows(amounts, [(10.0,), (20.0,), (20.0,)])

    def test_kpi_refresh_removes_group_emptied_by_correction(
        self, warehouse, loans, snapshots, first_day_unreadable
    ):
        by_day.build_daily_kpis(warehouse, self.load(loans, 3), self.load(snapshots, 3))
        first_day_files = list_partition_files(warehouse.daily_kpis, "date=2024-01-01")
        affected_days = by_day.get_affected_days(
            self.load(loans, 4), self.load(snapshots, 4)
        )
        by_day.refresh_daily_kpis(warehouse, affected_days)
        assert (
            list_partition_files(warehouse.daily_kpis, "date=2024-01-01")
            == first_day_files
        )
        assert_same_rows(
            warehouse.daily_kpis.read().select("date", "category", "refreshed"),
            [(day(1), "A", False), (day(2), "OTHERS", True)],
        )

    def test_backfill_reads_only_requested_range_and_clears_stale_partitions(
        self, warehouse, loans, snapshots, first_day_unreadable
    ):
        features = build_same_day_features(loans, snapshots)
        warehouse.features.append(
            features.union(features.withColumn("date", lit(day(5))))
        )
        for _ in range(2):
            assert repairs.rebuild_feature_days(
                warehouse, Run(at(9)), day(2), day(9)
            ) == (2, 2)
        daily_counts = warehouse.features.read().groupBy("date").count()
        assert_same_rows(daily_counts, [(day(1), 1), (day(2), 2)])

    def test_kpi_job_waits_for_both_loads_and_rerun_is_noop(
        self, warehouse, loans, snapshots
    ):
        run = Run(at(4))
        assert partitioned.load_loans(warehouse, run, loans) == (3, 3)
        assert partitioned.refresh_kpis(warehouse, run, loans, snapshots) == (0, 0)
        first_counts, rerun_counts = (
            partitioned.run_partitioned(warehouse, run, loans, snapshots) for _ in "12"
        )
        assert list(first_counts.values()) == [(5, 3), (0, 0), (3, 2)]
        assert set(rerun_counts.values()) == {(0, 0)}

    def test_rollback_is_idempotent_and_changes_only_affected_partition(
        self, warehouse, loans, snapshots
    ):
        partitioned.run_partitioned(warehouse, Run(at(4)), loans, snapshots)
        by_day.build_daily_features(warehouse, loans, snapshots)
        tables = warehouse.daily_loans, warehouse.daily_features, warehouse.daily_kpis
        first_day_files = [
            list_partition_files(table, "date=2024-01-01") for table in tables
        ]
        for expected_counts in ((2, 1), (0, 0)):
            assert (
                repairs.roll_back_deliveries(warehouse, Run(at(5)), self.load(loans, 4))
                == expected_counts
            )
        assert [
            list_partition_files(table, "date=2024-01-01") for table in tables
        ] == first_day_files
        assert [table.read().count() for table in tables] == [2, 2, 2]
        assert warehouse.withdrawn_features.read().count() == 1
        totals = warehouse.daily_kpis.read().select("total_loan_amount")
        assert_same_rows(totals, [(10.0,), (20.0,)])

    def test_compaction_rewrites_only_partitions_with_too_many_files(
        self, warehouse, loans
    ):
        table = warehouse.daily_loans
        for load_day in (3, 4):
            by_day.load_loans(warehouse, self.load(loans, load_day))
        first_day_files = list_partition_files(table, "date=2024-01-01")
        counts = [
            repairs.compact(warehouse, Run(at(5)), table, size) for size in (1, 2, 2)
        ]
        assert counts == [(0, 0), (2, 2), (0, 0)]
        assert (
            first_day_files < list_partition_files(table)
            and len(list_partition_files(table)) == 2
        )

    def test_failed_kpi_write_preserves_existing_table(
        self, warehouse, loans, snapshots
    ):
        features = build_same_day_features(loans, snapshots)
        refresh_kpis(warehouse, Run(at(5)), features)
        failing_df = features.withColumn("loan_amount", col("loan_amount") / 0)
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            refresh_kpis(warehouse, Run(at(6)), failing_df)
        assert warehouse.kpis.read().count() == 2
