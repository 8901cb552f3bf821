"""Null-aware comparison and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.sqltext import column


def equals(a: Column | str, b: Column | str) -> Column:
    """Test null-safe equality: true if the values are equal or both null. Never returns null."""
    return column(a).eqNullSafe(column(b))


def bool_or(condition: Column | str) -> Column:
    """Return whether a condition is true for any row in a group, or null if it is always null."""
    return F.bool_or(column(condition))


def any_value(value: Column | str) -> Column:
    """Return an arbitrary non-null value from a group, or null if all values are null."""
    return F.any_value(column(value), True)
