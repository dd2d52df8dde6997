"""Normalization helpers for free-text fields in the feeds."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, translate, trim

# Lowercase active_status values that mean "active".
ACTIVE_FLAG_VALUES = ("true", "y", "1")


def folded(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def is_blank(text: Column | str) -> Column:
    return trim(text) == ""


def is_active(status: Column | str) -> Column:
    """Parse active_status as a boolean, treating null as inactive."""
    return coalesce(folded(status).isin(*ACTIVE_FLAG_VALUES), lit(False))
