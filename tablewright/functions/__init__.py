"""Column functions for models. All are native Spark expressions, with no Python UDFs."""

from tablewright.functions.arrays import array_append, array_concat, array_construct
from tablewright.functions.casts import safe_cast, typed_cast
from tablewright.functions.dates import (
    current_timestamp,
    date_trunc,
    dateadd,
    datediff,
    last_day,
    string_as_date,
)
from tablewright.functions.logic import any_value, bool_or, equals
from tablewright.functions.text import (
    bool_to_text,
    concat,
    digest,
    length,
    position,
    replace,
    right,
    split_part,
    string_literal,
)

__all__ = [
    "any_value",
    "array_append",
    "array_concat",
    "array_construct",
    "bool_or",
    "bool_to_text",
    "concat",
    "current_timestamp",
    "date_trunc",
    "dateadd",
    "datediff",
    "digest",
    "equals",
    "last_day",
    "length",
    "position",
    "replace",
    "right",
    "safe_cast",
    "split_part",
    "string_as_date",
    "string_literal",
    "typed_cast",
]
