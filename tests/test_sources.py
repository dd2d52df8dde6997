from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from lendmill.session import get_shared_dir
from lendmill.sources.extract import read_extract
from lendmill.sources.feeds import LOANS, SNAPSHOTS, read_feed
from lendmill.sources.landing import read_lines, restore_landing
from tests.samples import (
    RAW_LINES_SCHEMA,
    at,
    day,
    list_partition_files,
    create_dataframe,
    count_parquet_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


class TestFeeds:
    def test_parses_fields_by_position_and_nulls_invalid_values(self, spark, landing):
        # Synthetic, deliberately malformed lines.
        lines = ["11/01/2024,C1,1200.5", "  ", '2024-01-11," C2",1,"",3,x,extra']
        landing.deliver(SNAPSHOTS, "a b+c%20.csv", at(1), *lines)
        snapshots_df = SNAPSHOTS.typed(read_feed(spark, SNAPSHOTS, landing.path))
        assert_same_rows(
            snapshots_df.drop("line_no"),
            [
                (None, "C1", None, None, None, None, "a b+c%20.csv", at(1)),
                (day(11), " C2", 1, None, 3.0, "x", "a b+c%20.csv", at(1)),
            ],
        )

    def test_window_excludes_start_and_includes_end(self, spark, landing):
        landing_times = [at(1), at(1, "12:00:00.001"), at(2), at(2, "12:00:00.001")]
        for index, landed_at in enumerate(landing_times):
            landing.deliver(LOANS, f"{index}.csv", landed_at, "01/01/2024,C1")
        loans_df = read_feed(spark, LOANS, landing.path, after=at(1), until=at(2))
        assert_same_rows(loans_df.select("input_file"), [("1.csv",), ("2.csv",)])

    def test_preserves_line_order_across_input_splits(self, spark, landing, setting):
        setting("spark.sql.files.maxPartitionBytes", "200")
        landing.deliver(LOANS, "long.csv", at(1), *map(str, range(500)))
        loans_df = read_feed(spark, LOANS, landing.path).select("line_no", "date")
        assert [int(text) for _, text in collect_sorted_rows(loans_df)] == list(
            range(500)
        )


class TestRestoringALandingFolder:
    def test_restores_file_name_content_and_mtime(self, spark, tmp_path):
        texts = ["h", *(f"line {n}, é" for n in range(200)), "", " "]
        lines = [
            ("a b.csv", n, "loans", at(3), text)
            for n, text in enumerate(texts, start=1)
        ]
        restore_landing(
            create_dataframe(spark, RAW_LINES_SCHEMA, lines[::-1]), str(tmp_path)
        )
        file = tmp_path / "loans" / "a b.csv"
        assert file.read_text().splitlines() == texts
        assert file.stat().st_mtime == at(3).timestamp()

    def test_large_file_is_split_into_parts_and_read_as_one_file(self, spark, tmp_path):
        lines = [("day 3/long.csv", n, "loans", at(3), str(n)) for n in range(1, 126)]
        restore_landing(
            create_dataframe(spark, RAW_LINES_SCHEMA, lines),
            str(tmp_path),
            lines_per_part=10,
        )
        assert len(list(tmp_path.rglob("long.csv"))) == 13
        loans_df = read_feed(spark, LOANS, str(tmp_path)).select(
            "line_no", "input_file", "date"
        )
        sorted_rows = [row[1:] for row in collect_sorted_rows(loans_df)]
        assert sorted_rows == [("day 3/long.csv", str(n)) for n in range(2, 126)]

    def test_round_trip_preserves_lines(self, spark, rough_extract, tmp_path, setting):
        lines_df = read_extract(spark, rough_extract, "landing_lines").filter(
            "feed != 'cards'"
        )
        restore_landing(lines_df, str(tmp_path), lines_per_part=50)
        setting("spark.sql.files.maxPartitionBytes", "1000")
        # The only change in a round trip is that a blank first line becomes a placeholder header.
        header_expr = "IF(line_no = 1 AND line_text = '', 'header', line_text)"
        expected = collect_sorted_rows(
            lines_df.withColumn("line_text", expr(header_expr))
        )
        assert_same_rows(read_lines(spark, str(tmp_path)), expected)

    def test_rejects_path_traversal_in_file_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="cannot be the name"):
            restore_landing(
                create_dataframe(
                    spark, RAW_LINES_SCHEMA, [("../x", 1, "loans", at(3), "h")]
                ),
                str(tmp_path),
            )


class TestTables:
    @pytest.fixture
    def table(self, warehouse):
        return warehouse.by_day("days", {"date": "date", "value": "int"})

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_dataframe(
            spark, "date date, value int", list(values)
        )

    def test_missing_and_empty_tables_read_with_declared_schema(self, table):
        assert table.read().dtypes == [("date", "date"), ("value", "int")]
        table.append(table.empty())
        table.verify()
        assert table.read().dtypes == [("date", "date"), ("value", "int")]

    def test_overwrites_only_specified_partitions(self, table, rows):
        table.append(rows((day(1), 1), (day(2), 2), (day(3), 3), (None, 4)))
        untouched_files = list_partition_files(table, "date=2024-01-01")
        table.overwrite_partitions(rows((day(2), 20)), [day(2), day(3), day(4), None])
        assert_same_rows(table.read(), [(day(1), 1), (day(2), 20)])
        assert list_partition_files(table, "date=2024-01-01") == untouched_files

    def test_append_missing_preserves_existing_files(self, table, rows):
        table.append(rows((day(1), 1), (None, None)))
        existing_files = list_partition_files(table)
        table.append_missing(
            rows((day(1), 1), (day(1), 2), (None, None)), ["date", "value"]
        )
        assert_same_rows(table.read(), [(day(1), 1), (day(1), 2), (None, None)])
        assert existing_files < list_partition_files(table)

    def test_append_ignores_uncommitted_output_of_killed_job(self, table, rows):
        stale_task_dir = f"{table.path}/_temporary/0/task_202401010000_0001_m_000000"
        rows((day(1), 1)).write.partitionBy("date").parquet(stale_task_dir)
        table.append(rows((day(1), 1)))
        assert_same_rows(table.read(), [(day(1), 1)])

    def test_entries_can_be_appended_concurrently(self, spark, warehouse):
        log_table = warehouse.table("log", {"id": "bigint"})
        with ThreadPoolExecutor(6) as executor:
            list(
                executor.map(
                    lambda n: log_table.append_entry(spark.range(n, n + 1)), range(6)
                )
            )
        assert_same_rows(log_table.read(), [(n,) for n in range(6)])
        assert not any(path.is_dir() for path in Path(log_table.path).iterdir())

    def test_table_can_be_registered_in_a_database(self, spark, table, rows, tmp_path):
        table.append(rows((day(1), 1)))
        spark.sql(f"CREATE DATABASE reporting LOCATION '{tmp_path / 'reporting'}'")
        table.register("reporting")
        table.append(rows((day(2), 2)))
        assert_same_rows(spark.table("reporting.days"), [(day(1), 1), (day(2), 2)])

    def test_register_refreshes_empty_view_and_recreates_dropped_view(
        self, spark, table, rows
    ):
        table.register()
        assert spark.table("days").dtypes == table.read().dtypes
        table.append(rows((None, 1)))
        for _ in range(2):
            table.register()
            assert_same_rows(spark.table("days"), [(None, 1)])
            spark.catalog.dropTempView("days")


class TestKeyedTables:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_dataframe(
            spark, "date date, key string, value int", list(values)
        )

    @pytest.fixture
    def table(self, warehouse, rows):
        table = warehouse.by_day("keyed", dict(rows().dtypes), keys=("date", "key"))
        table.upsert(
            rows((day(1), "a", 1), (day(1), "a", 2), (day(1), "b", 3), (None, None, 4))
        )
        return table

    @pytest.mark.parametrize("large", [False, True], ids=["small", "large"])
    def test_read_and_sql_view_return_latest_rows_per_key(
        self, spark, table, rows, request, large
    ):
        if large:
            request.getfixturevalue("as_if_large")
        existing_files = list_partition_files(table)
        table.register()
        table.upsert(rows((day(1), "a", 5), (None, None, 6), (None, None, 7)))
        table.upsert(
            rows((day(1), "a", 8)), removed=rows((day(1), "a", 0), (day(1), "b", 0))
        )

        expected = [(day(1), "a", 8), (None, None, 6), (None, None, 7)]
        assert_same_rows(table.read(), expected)
        assert_same_rows(spark.table("keyed"), expected)
        assert_same_rows(table.matching(rows((None, None, 0)), ["key"]), expected[1:])
        assert existing_files < list_partition_files(table)

    def test_view_is_readable_after_first_partition_is_emptied(self, spark, table):
        table.register()
        table.overwrite_partitions(table.empty(), [day(1)])
        assert_same_rows(spark.table("keyed"), [(None, None, 4)])

    def test_compaction_drops_superseded_rows_and_skips_clean_partitions(
        self, warehouse, table, rows
    ):
        table.upsert(rows((day(1), "a", 5)))
        expected = collect_sorted_rows(table.read())
        null_partition_files = list_partition_files(table) - list_partition_files(
            table, "date=2024-01-01"
        )
        warehouse.staging.compact(table)
        assert_same_rows(table.read(), expected)
        assert count_parquet_rows(
            list_partition_files(table)
        ) == 3 and null_partition_files < list_partition_files(table)
        assert table.latest_version() == 0


class TestSharedFolder:
    @staticmethod
    def session(master: str, settings: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=settings)

    def test_uses_configured_checkpoint_dir(self):
        session = self.session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        assert get_shared_dir(session) == "hdfs:///shared"

    def test_raises_on_cluster_without_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(self.session("yarn", {}))
