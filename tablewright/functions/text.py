"""String functions. Positions are 1-based and count Unicode code points. Inputs are not trimmed.

The input string is a column or a column name. Search and replacement strings are columns or
literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.sqltext import column


def length(text: Column | str) -> Column:
    """Return the number of characters in a string."""
    return F.length(column(text))


def position(substring: Column | str, text: Column | str) -> Column:
    """Return the position of the first occurrence of ``substring``, or 0 if not found."""
    return F.position(F.lit(substring), column(text))


def right(text: Column | str, count: Column | int) -> Column:
    """Return the last ``count`` characters.

    A count of 0 returns an empty string, even for null input. A negative count returns the
    substring from position ``-count`` to the end.
    """
    count = F.lit(count)
    return F.when(count == 0, "").otherwise(F.substr(column(text), -count))


def split_part(
    text: Column | str, delimiter: Column | str, part_number: Column | int
) -> Column:
    """Split on ``delimiter`` and return the requested part, or an empty string if out of range.

    A negative ``part_number`` counts from the end.
    """
    return F.split_part(column(text), F.lit(delimiter), F.lit(part_number))


def concat(*parts: Column | str) -> Column:
    """Concatenate the parts as strings, returning null if any part is null."""
    return F.concat(*(column(part).cast("string") for part in parts))


def replace(text: Column | str, old: Column | str, new: Column | str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new`` in a single left-to-right pass."""
    return F.replace(column(text), F.lit(old), F.lit(new))


def string_literal(text: str) -> Column:
    """Build a string literal. Quotes and backslashes need no escaping."""
    return F.lit(text)


def bool_to_text(value: Column | str) -> Column:
    """Convert a boolean to the string ``true`` or ``false``, preserving nulls."""
    return column(value).cast("boolean").cast("string")


def digest(value: Column | str) -> Column:
    """Return the hex MD5 of a value cast to string, for surrogate keys stable across rebuilds."""
    return F.md5(column(value).cast("string"))
