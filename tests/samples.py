"""Builders for small test inputs. All people, contact details and amounts are synthetic."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmill.functions.dates import utc
from lendmill.sources.feeds import CUSTOMERS, FEEDS, LOANS, SNAPSHOTS, Feed
from lendmill.sources.tables import Table, schema_to_ddl
from lendmill.warehouse.layout import DELIVERY_SCHEMA

RAW_LINES_SCHEMA = "file_name string, line_no bigint, feed string, file_time timestamp, line_text string"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def at(day_of_month: int, time_of_day: str = "12:00") -> datetime:
    return utc(f"{day(day_of_month)} {time_of_day}")


def create_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def history(
    spark: SparkSession, feed: Feed, records_by_day: dict[int, list[tuple]]
) -> DataFrame:
    """Build a feed's load history from each day's records, padding short records with nulls."""
    rows = [
        (
            *record,
            *[None] * (len(feed.fields) - len(record)),
            at(load_day),
            f"{load_day}.csv",
            line_no,
        )
        for load_day, records in records_by_day.items()
        for line_no, record in enumerate(records, start=2)
    ]
    return create_dataframe(spark, schema_to_ddl(feed.schema | DELIVERY_SCHEMA), rows)


def list_partition_files(table: Table, partition: str = "") -> set[Path]:
    return set(Path(table.path, partition).rglob("*.parquet"))


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


class LandingZone:
    """A landing zone on the local filesystem."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        for feed in FEEDS:
            (folder / feed.name).mkdir(parents=True)

    def deliver(
        self, feed: Feed, file_name: str, file_time: datetime, *lines: str
    ) -> None:
        header = ",".join(field.header for field in feed.fields)
        file_path = self.folder / feed.name / file_name
        file_path.parent.mkdir(exist_ok=True)
        file_path.write_text("\n".join([header, *lines, ""]))
        os.utime(file_path, ns=(0, round(file_time.timestamp() * 1000) * 1_000_000))

    def deliver_first_day(self) -> None:
        file_time = at(11, "06:00")
        ana_line = 'C1,Ana,Ruiz,555-0101,ana@example.com,F,"1 Oak St, Reno",true'
        bo_line = "C2,Bo,Li,555-0102,bo@example.com,M,2 Elm St,true"
        self.deliver(CUSTOMERS, "day1.csv", file_time, ana_line, ana_line, bo_line)
        self.deliver(
            SNAPSHOTS,
            "day1.csv",
            file_time,
            "2024-01-11,C1,4000,99,500.0,PREMIUM",
            "2024-01-11,C2,,,,",
        )
        self.deliver(
            LOANS,
            "day1.csv",
            file_time,
            "11/01/2024,C1,12,1000.0,USD,WEB,5.0",
            "11/01/2024,C1,12,3000.0,USD,WEB,7.0",
            "11/01/2024,C2,24,2000.0,EUR,BRANCH,4.5",
        )

    def deliver_second_day(self) -> None:
        file_time = at(12, "06:00")
        self.deliver(
            CUSTOMERS,
            "day2.csv",
            file_time,
            "C2,Bo,Li,,bo@example.org,M,9 Pine St,false",
            "C3,Cy,Okoro,555-0103,cy@example.com,,3 Ash St,true",
        )
        self.deliver(
            SNAPSHOTS,
            "day2.csv",
            file_time,
            "2024-01-12,C1,4000,39,700.0,PREMIUM",
            "2024-01-12,C3,2500,100,0.0,BASIC",
        )
        self.deliver(
            LOANS,
            "day2.csv",
            file_time,
            "12/01/2024,C1,12,500.0,USD,WEB,6.0",
            "12/01/2024,C9,12,900.0,USD,WEB,6.0",
            "31/02/2024,C3,36,800.0,USD,APP,8.0",
        )
