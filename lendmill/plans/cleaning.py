"""Transformations that clean raw records for the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from lendmill.functions.dates import day_first_date
from lendmill.sources.feeds import CUSTOMERS, SNAPSHOTS, Feed

# Default values for missing snapshot fields.
SNAPSHOT_DEFAULTS = {
    "monthly_salary": 1500,
    "health_score": 100,
    "current_debt": 0.0,
    "category": "OTHERS",
}

# Health scores below these thresholds are flagged as risky and high risk, respectively.
RISKY_THRESHOLD = 100
HIGH_RISK_THRESHOLD = 40

# Valid health scores range from 0 to this value. Others, such as -1 and 999, are sentinel values.
MAX_HEALTH_SCORE = 300


def column_or_default(column: str) -> Column:
    """Return a snapshot column with nulls replaced by its default."""
    return coalesce(column, lit(SNAPSHOT_DEFAULTS[column]))


def fill_defaults(snapshots: DataFrame) -> DataFrame:
    """Fill nulls with defaults in the snapshot value columns that are present."""
    present_cols = [name for name in SNAPSHOT_DEFAULTS if name in snapshots.columns]
    return snapshots.withColumns(
        {name: column_or_default(name) for name in present_cols}
    )


def is_risky(threshold: int = RISKY_THRESHOLD) -> Column:
    """Check whether the health score is below ``threshold``. Null scores use the default."""
    return column_or_default("health_score") < threshold


def flag_risky(df: DataFrame) -> DataFrame:
    return df.withColumn("risky_customer_flag", is_risky())


def flag_high_risk(df: DataFrame) -> DataFrame:
    return df.withColumn("is_risk_customer", is_risky(HIGH_RISK_THRESHOLD))


def parse_loan_dates(loans: DataFrame) -> DataFrame:
    """Parse loan dates from dd/MM/yyyy strings. Invalid dates become null."""
    # Use a generator so the string is parsed once, not again in every filter on the date.
    return loans.withColumn("date", explode(array(day_first_date(col("date")))))


def clean(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Cast each record to the feed's types. For snapshots, also fill defaults and flag risk."""
    typed_df = feed.typed(raw_df)
    return flag_risky(fill_defaults(typed_df)) if feed is SNAPSHOTS else typed_df


def deduplicate_within_files(customers: DataFrame) -> DataFrame:
    """Deduplicate customer records within each file, counting occurrences in ``copies``.

    Each row keeps its highest line number, so the latest record in a file is still the latest.
    """
    return customers.groupBy(*CUSTOMERS.columns, "input_file", "file_time").agg(
        F.max("line_no").alias("line_no"), count("*").alias("copies")
    )
