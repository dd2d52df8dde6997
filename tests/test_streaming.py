"""Tests for data arrival edge cases in streaming tables. See ``test_queries`` for general cases."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lendmill.sources.feeds import CUSTOMERS, LOANS, SNAPSHOTS
from lendmill.sources.tables import schema_to_ddl
from lendmill.streaming import audit, customers, ingest, loans
from lendmill.streaming.inbox import LIVE_TABLES, stream_from_inbox
from lendmill.streaming.live import LiveTable
from lendmill.streaming.replay import replay
from tests.samples import at, day, create_dataframe, history, count_parquet_rows
from tests.support import assert_same_rows, count_shuffles


def build_batch_filters(*load_days: int):
    return [col("ingested_at") == at(load_day) for load_day in load_days]


@pytest.fixture
def second_batch_twice(monkeypatch):
    """Fail the stream between writing and committing its second micro-batch, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = LiveTable.catch_up
    batch_ids = []

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise RuntimeError("stopped for the test")

        return original_foreach_batch(writer, process_and_fail_once)

    def catch_up_with_retry(live_table):
        try:
            original_catch_up(live_table)
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)
            original_catch_up(live_table)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    monkeypatch.setattr(LiveTable, "catch_up", catch_up_with_retry)
    yield
    assert batch_ids[:3] == [0, 1, 1]


def test_backdated_file_is_ingested_and_restart_is_idempotent(warehouse, landing):
    landing.deliver(LOANS, "new.csv", at(31), "05/03/2024,C1")
    ingest.live_silver(warehouse, LOANS, landing.path).catch_up()
    landing.deliver(LOANS, "month old.csv", at(1), "5/3/2024,C2")
    for _ in range(2):
        live_table = ingest.live_silver(warehouse, LOANS, landing.path)
        live_table.catch_up()
    assert_same_rows(
        live_table.table.read().select("date", "input_file"),
        [("2024-03-05", "new.csv"), (None, "month old.csv")],
    )


def test_running_stream_picks_up_files_as_they_land(warehouse, landing):
    live_table = ingest.live_silver(warehouse, SNAPSHOTS, landing.path)
    query = live_table.start(every="100 milliseconds")
    try:
        landing.deliver(SNAPSHOTS, ".in-transit", at(1), "2024-01-01,C1,,99")
        feed_dir = Path(landing.path, SNAPSHOTS.name)
        (feed_dir / ".in-transit").rename(feed_dir / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    cleaned_df = live_table.table.read().select("monthly_salary", "risky_customer_flag")
    assert_same_rows(cleaned_df, [(1500, True)])


def test_small_file_compaction_preserves_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("lendmill.streaming.live.BATCHES_PER_COMPACTION", 3)
    monkeypatch.setattr("lendmill.sources.tables.MANY_FILES", 2)
    keys = {
        1: [(day(1), "C1"), (None, "C1")],
        2: [(day(1), "C2"), (None, "C2")],
        3: [(day(1), "C1"), (day(2), "C3")],
    }
    snapshots_df = history(spark, SNAPSHOTS, keys)
    result_df = replay(
        warehouse,
        ingest.live_distinct_snapshots,
        [snapshots_df],
        build_batch_filters(1, 2, 3),
    )
    assert_same_rows(
        result_df.select("date", "customer_id"), [*keys[1], *keys[2], (day(2), "C3")]
    )
    assert len(result_df.inputFiles()) == 3


@pytest.mark.parametrize("name", [name for name in LIVE_TABLES if name != "failures"])
def test_single_key_batch_has_bounded_write_amplification(
    spark, warehouse, tmp_path, name
):
    def process_load(load_day: int, customer_numbers: range, score: int) -> set[Path]:
        rows_by_feed = {
            CUSTOMERS: [(f"C{n}", str(score)) for n in customer_numbers],
            SNAPSHOTS: [
                (day(d), f"C{n}", 1, score)
                for n in customer_numbers
                for d in range(1, load_day + 1)
            ],
            LOANS: [("01/01/2024", f"C{n}", n, 1.0) for n in customer_numbers]
            * (3 - load_day),
        }
        for feed, rows in rows_by_feed.items():
            if feed.name in LIVE_TABLES[name]:
                batch_df = history(spark, feed, {load_day: rows})
                batch_df.write.parquet(str(tmp_path / feed.name), "append")
        stream_from_inbox(warehouse, name, str(tmp_path)).catch_up()
        return set(Path(warehouse.root).glob("live_*/**/*.parquet"))

    files_before = process_load(1, range(300), score=200)
    files_after = process_load(2, range(1), score=10)
    assert (
        files_before < files_after
        and count_parquet_rows(files_after - files_before) <= 6
    )


def test_writes_only_changed_features_without_shuffle(
    spark, warehouse, write_plans, monkeypatch
):
    # A one-word key filter matches nearly every stored loan, simulating a very large batch.
    monkeypatch.setattr("lendmill.operators.key_filter.WORDS", 1)
    loans_df = history(spark, LOANS, {1: [("01/01/2024", f"C{n}") for n in range(50)]})
    first_batch = [(day(1), f"C{n}", 1, 1, 1.0, "OLD") for n in range(40)]
    second_batch = [(day(1), f"C{n}", 1, 1, 1.0, "NEW") for n in (0, *range(100, 300))]
    snapshots_df = history(spark, SNAPSHOTS, {1: first_batch, 2: second_batch})

    features_df = replay(
        warehouse,
        loans.live_features,
        [loans_df, snapshots_df],
        build_batch_filters(1, 2),
    )

    assert_same_rows(
        features_df.groupBy("category").count(), [("NEW", 1), ("OLD", 39), (None, 10)]
    )
    assert count_shuffles(write_plans("live_features")) == [0, 0, 0]
    assert (
        count_parquet_rows(set(Path(warehouse.root).glob("live_features/**/*.parquet")))
        == 51
    )


@pytest.mark.usefixtures("second_batch_twice")
class TestLateRowsAndARepeatedBatch:
    def test_older_record_never_overwrites_a_newer_one(self, spark, warehouse):
        customers_df = history(
            spark, CUSTOMERS, {1: [("C1", "old"), (None, "x")], 2: [("C1", None)]}
        )
        master_df = replay(
            warehouse, customers.live_master, [customers_df], build_batch_filters(2, 1)
        )
        assert_same_rows(
            master_df.select("first_name", "ingested_at", "first_seen", "records"),
            [(None, at(2), at(1), 2)],
        )

    def test_drops_duplicate_and_keeps_correction(self, spark, warehouse):
        snapshots_df = history(
            spark,
            SNAPSHOTS,
            {1: [(None, None)], 30: [(None, None, 1500), (None, None, 1501)]},
        )
        result_df = replay(
            warehouse,
            ingest.live_distinct_snapshots,
            [snapshots_df],
            build_batch_filters(1, 30),
        )
        assert_same_rows(result_df.select("monthly_salary"), [(1500,), (1501,)])

    def test_counts_loans_arriving_after_far_future_event_date(self, spark, warehouse):
        loans_df = history(
            spark,
            LOANS,
            {1: [("01/01/2042",), ("01/01/2024",)], 2: [("01/01/2024",), ("bad",)]},
        )
        kpis_df = replay(
            warehouse, loans.live_loan_kpis, [loans_df], build_batch_filters(1, 2)
        )
        assert_same_rows(
            kpis_df.selectExpr("year(date)", "loans"), [(2042, 1), (2024, 2), (None, 1)]
        )

    @pytest.fixture
    def both_feeds(self, spark):
        loan_loads = {
            1: [("01/01/2024", "C1", 12, 10.0), ("01/01/2024", "C2", 12, 20.0)],
            2: [("02/01/2024", "C1", 12, 30.0), ("bad", "C1", 12, 40.0)],
            3: [("01/01/2024", "C1", 12, 50.0)],
        }
        snapshot_loads = {
            1: [(day(1), "C1", 1, 1, 1.0, "WRONG"), (day(2), "C1", 1, 1, 1.0, "EARLY")],
            2: [(day(1), "C1", 1, 1, 1.0, "RIGHT"), (day(1), "C2", 1, 1, 1.0, "LATE")],
        }
        return [
            history(spark, LOANS, loan_loads),
            history(spark, SNAPSHOTS, snapshot_loads),
        ]

    def test_late_snapshots_update_existing_loans(self, warehouse, both_feeds):
        features_df = replay(
            warehouse, loans.live_features, both_feeds, build_batch_filters(1, 2, 3)
        )
        assert_same_rows(
            features_df.select("loan_amount", "category"),
            [
                (10.0, "RIGHT"),
                (20.0, "LATE"),
                (30.0, "EARLY"),
                (40.0, None),
                (50.0, "RIGHT"),
            ],
        )

    def test_correction_moves_loans_to_another_category(self, warehouse, both_feeds):
        kpis_df = replay(
            warehouse,
            loans.live_category_kpis,
            both_feeds,
            build_batch_filters(1, 2, 3),
        )
        assert_same_rows(
            kpis_df.select("category", "total_loan_amount"),
            [("RIGHT", 60.0), ("LATE", 20.0), ("EARLY", 30.0)],
        )

    def test_only_newer_snapshot_dates_raise_alerts(self, spark, warehouse):
        scores = {
            5: [(day(2), "C1", 1, 150)],
            6: [(day(1), "C1", 1, 10), (day(2), "C1", 1, 10), (day(3), "C1", 1, 99)],
            7: [(day(3), "C1", 1, 200), (day(4), "C1", 1, None)],
        }
        snapshots_df = history(spark, SNAPSHOTS, scores)
        assert_same_rows(
            replay(
                warehouse,
                customers.live_risk_alerts,
                [snapshots_df],
                build_batch_filters(5, 6, 7),
            ),
            [
                ("C1", day(3), "became_risky", 99, day(2), 150),
                ("C1", day(4), "cleared", 100, day(3), 99),
            ],
        )

    def test_late_loan_merges_two_bursts(self, spark, warehouse):
        def make_loan(day_number, currency="USD"):
            return (f"{day_number:02}/01/2024", "C1", 12, 1.0, currency)

        # The second burst spans weeks, so it is stored under a date far from the late loan's date.
        first_batch = [
            *[make_loan(1)] * 3,
            *map(make_loan, range(3, 21)),
            make_loan(22),
            make_loan(23),
        ]
        loans_df = history(spark, LOANS, {24: first_batch, 25: [make_loan(2, "EUR")]})
        assert_same_rows(
            replay(
                warehouse,
                customers.live_borrowing_bursts,
                [loans_df],
                build_batch_filters(24, 25),
            ),
            [("C1", day(1), day(20), 22, 21.0, 1.0)],
        )

    def test_sliding_windows_span_midnight(self, spark, warehouse):
        before_midnight = ("j", "1", "Success", at(1, "23:50"))
        at_midnight = ("j", "2", "Failed", at(2, "00:00"))
        rows = [(*before_midnight, 1), (*at_midnight, 2), (*before_midnight, 2)]
        attempts_df = create_dataframe(
            spark, f"{schema_to_ddl(audit.ATTEMPT_SCHEMA)}, wave int", rows
        )
        batch_filters = [col("wave") == batch_number for batch_number in (1, 2)]
        windows_df = replay(
            warehouse, audit.live_failure_windows, [attempts_df], batch_filters
        )
        assert_same_rows(
            windows_df.select("window_start", "attempts", "failure_share"),
            [
                (at(1, "23:00"), 1, 0.0),
                *[
                    (at(1, start_time), 2, 0.5)
                    for start_time in ("23:15", "23:30", "23:45")
                ],
                (at(2, "00:00"), 1, 1.0),
            ],
        )
