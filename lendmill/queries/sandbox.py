"""A scratch warehouse for running jobs against an extract without modifying it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from lendmill.functions.dates import from_epoch_micros
from lendmill.plans.cleaning import parse_loan_dates, flag_risky
from lendmill.session import new_scratch_path
from lendmill.sources.extract import read_extract
from lendmill.sources.feeds import Feed
from lendmill.sources.landing import restore_landing
from lendmill.warehouse import Warehouse
from lendmill.warehouse.marks import START


def read_dated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract's loan history and parse its dates."""
    return parse_loan_dates(read_extract(spark, data_dir, "bronze_loans"))


def split_by_load_time(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those ingested before ``cutoff`` and those ingested at or after it."""
    is_before_cutoff = col("ingested_at") < cutoff
    return history.filter(is_before_cutoff), history.filter(~is_before_cutoff)


def get_load_time_range(history: DataFrame) -> tuple[datetime, datetime]:
    """Return the earliest and latest ingestion times, or ``START`` for both if there are none."""
    micros = unix_micros("ingested_at")
    first, last = history.agg(F.min(micros), F.max(micros)).first()
    return (
        (START, START)
        if first is None
        else (from_epoch_micros(first), from_epoch_micros(last))
    )


class Sandbox(Warehouse):
    """An empty warehouse in the shared scratch directory that can be seeded from the extract."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, new_scratch_path(spark, "warehouse"))
        self.data_dir = data_dir
        self.landing = f"{self.root}/landing"

    def extract(self, table: str) -> DataFrame:
        return read_extract(self.spark, self.data_dir, table)

    def restore_files(self, *feeds: Feed) -> None:
        """Restore the archived files of the given feeds to the landing directory."""
        lines = self.extract("landing_lines").filter(
            col("feed").isin([f.name for f in feeds])
        )
        restore_landing(lines, self.landing)

    def adopt_marks(self) -> None:
        self.marks.table.append(
            self.extract("watermarks").withColumn("revision", lit(0))
        )

    def adopt_master(self) -> None:
        self.master.append(self.extract("stored_customers"))

    def adopt_features(self) -> None:
        self.features.append(flag_risky(self.extract("stored_features")))

    def adopt_audit_log(self) -> None:
        self.log.audit.append(
            self.extract("audit_log").withColumn("run_time", lit(None))
        )

    def adopt_error_log(self) -> None:
        self.log.errors.append(self.extract("error_log"))
