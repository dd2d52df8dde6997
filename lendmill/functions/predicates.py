"""Predicates that support partition pruning."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

PartitionValue = date | datetime | int | None


def is_one_of(column: str, values: Collection[PartitionValue]) -> Column:
    """Build a null-safe ``isin`` predicate, where ``None`` in ``values`` matches nulls."""
    literals = ", ".join(
        _to_sql_literal(value) for value in values if value is not None
    )
    predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
    return predicate | col(column).isNull() if None in values else predicate


def _to_sql_literal(value: date | datetime | int) -> str:
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.astimezone().isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(int(value))
