"""Helpers for comparing results with DuckDB and with rows written out by hand."""

import io
import math
import os
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table of an extract."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return pa.table(connect_duckdb(data_dir).sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """The same columns, types and rows, in any order, with doubles equal to nine digits."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    if isinstance(actual, DataFrame):
        actual = collect_sorted_rows(actual)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """A result's rows in a fixed order, with instants in UTC."""
    return sorted(_to_tuples(result.toArrow()), key=_sort_key)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Order by the exact values first, so that noise in the doubles cannot reorder rows."""
    exact = [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]
    return exact, [v for v in row if isinstance(v, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def get_physical_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        result.explain("formatted")
    return printed.getvalue()


def count_shuffles(plans: list[str]) -> list[int]:
    return [len(re.findall(r"(?m)^\(\d+\) Exchange", plan)) for plan in plans]
