"""NaN-safe helpers for doubles. Spark orders NaN above every number, so ``x > threshold`` alone does not exclude it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

RANKING_SCALE = 1e9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null, so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that treats scores differing only by floating-point error as ties."""
    return rint(as_column(value) * RANKING_SCALE)
