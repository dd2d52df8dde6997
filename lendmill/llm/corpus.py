"""Document identity keys and helpers for joining operator results back to a corpus.

A document's key is its id plus a hash of its text. Duplicate rows therefore count as one document
and share a result, while different texts with the same id or a null id remain distinct. Documents
are ordered by this composite key, with null ids last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64

IDENTITY_COLUMNS = ("doc_key", "text_key")
IDENTITY_SCHEMA = "doc_key long, text_key long"
_MAX_KEY = 2**63 - 1


def identity_columns() -> list[Column]:
    """Return the expressions for ``IDENTITY_COLUMNS``. Neither is ever null."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_KEY)).alias("doc_key"),
        xxhash64("text").alias("text_key"),
    ]


def text_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and replacing null with empty bytes."""
    return coalesce(col(column_name).cast("binary"), lit(b"")).alias(column_name)


def nest_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in ``row`` to avoid name collisions."""
    extra_columns = [
        f"`{name.replace('`', '``')}`" for name in docs_df.columns if name != "text"
    ]
    return docs_df.select("doc_id", "text", struct(*extra_columns).alias("row"))


def unnested_columns(docs_df: DataFrame) -> list[Column]:
    """Return expressions that restore the original columns after ``nest_extra_columns(docs_df)``."""
    row = col("row")
    return [
        col(name) if name == "text" else row[name].alias(name)
        for name in docs_df.columns
    ]


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, column_name: str
) -> DataFrame:
    """Left join the array column ``column_name`` from ``findings_df`` (unique per document).

    Unmatched documents get an empty array. An existing column of that name in ``docs_df`` is
    replaced, and all other columns are preserved regardless of their names.
    """
    docs_df = docs_df.drop(column_name)
    joined_df = (
        nest_extra_columns(docs_df)
        .select("*", *identity_columns())
        .join(findings_df, list(IDENTITY_COLUMNS), "left")
    )
    return joined_df.select(
        *unnested_columns(docs_df), coalesce(column_name, array()).alias(column_name)
    )
