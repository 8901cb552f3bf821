"""Array functions that preserve order, duplicates and null elements. A null array yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.schemas import resolve_type
from tablewright.sqltext import column


def array_construct(
    items: Sequence[Column | str], element_type: str = "integer"
) -> Column:
    """Build an array from ``items``. ``element_type`` is only used to type an empty array."""
    if items:
        return F.array(*map(column, items))
    return F.array().cast(ArrayType(resolve_type(element_type)))


def array_append(array: Column | str, element: Column | str) -> Column:
    """Append an element to an array."""
    return F.array_append(column(array), column(element))


def array_concat(first: Column | str, second: Column | str) -> Column:
    """Concatenate two arrays."""
    return F.concat(column(first), column(second))
