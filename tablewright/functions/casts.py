"""Casts to warehouse types, and strict string parsing shared by all file loaders.

Spark's casts are lenient: they trim whitespace, parse ``2024-2-9`` or ``2024`` as a date and ``y``
as true. Loaders must detect such values, so strings are validated against a regex before casting.
The rules are built as SQL strings because external tables are stored as views.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.schemas import resolve_type
from tablewright.sqltext import column, literal, quoted

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Patterns for columns that need stricter validation than their type's default.
DATE_PATTERN = _DATE
TIMESTAMP_SECONDS_PATTERN = f"{_DATE} {_TIME}"

# Default pattern that a string must match to be parsed as each type.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?\d++"),
    (DecimalType, _DECIMAL),
    (FractionalType, rf"{_DECIMAL}(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity"),
    (BooleanType, "(?i)true|false"),
    (DateType, _DATE),
    (TimestampNTZType, rf"{_DATE}(?:[ T]{_TIME}(?:\.\d++)?Z?)?"),
    (TimestampType, rf"{_DATE}(?:[ T]{_TIME}(?:\.\d++)?(?:Z|[+-]\d\d?(?::?\d\d)?)?)?"),
)


def matches_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` fully matches a regex."""
    return f"{expr} RLIKE {literal(rf'\A(?:{pattern})\z')}"


def parse_sql(
    expr: str,
    dtype: DataType,
    pattern: str | None = None,
    time_format: str | None = None,
) -> str:
    """Build SQL that parses the SQL expression ``expr`` as ``dtype``, yielding null if invalid.

    ``pattern`` overrides the type's default regex. ``time_format`` is a Spark datetime pattern.
    """
    if time_format:
        parsed = _formatted_time_sql(expr, dtype, time_format)
    elif isinstance(dtype, ArrayType | MapType | StructType):
        parsed = f"from_json({expr}, {literal(dtype.simpleString())})"
    else:
        parsed = f"try_cast({expr} AS {dtype.simpleString()})"
        pattern = pattern or next(
            (p for cls, p in _TYPE_PATTERNS if isinstance(dtype, cls)), None
        )
    return (
        f"CASE WHEN {matches_sql(expr, pattern)} THEN {parsed} END"
        if pattern
        else parsed
    )


def _formatted_time_sql(expr: str, dtype: DataType, time_format: str) -> str:
    if isinstance(dtype, TimestampType):
        return f"try_to_timestamp({expr}, {literal(time_format)})"
    # Only the zone-aware parser returns null on failure. Parse as UTC to ignore the session zone.
    utc_ts = f"try_to_timestamp({expr} || ' Z', {literal(time_format + ' X')})"
    ntz_ts = (
        f"timestampadd(MICROSECOND, unix_micros({utc_ts}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return f"CAST({ntz_ts} AS {dtype.simpleString()})"


def typed_cast(value: Column | str, type_name: str) -> Column:
    """Cast a column to a warehouse type such as ``numeric``, ``float`` or ``varchar(20)``."""
    return column(value).cast(resolve_type(type_name))


def safe_cast(name: str, type_name: str) -> Column:
    """Strictly parse a string column as the given type, returning null for malformed values.

    Leading and trailing spaces are ignored. A timestamp must be a date, optionally followed by a
    time in whole seconds.
    """
    dtype = resolve_type(type_name)
    expr = f"string({quoted(name)})"
    if isinstance(dtype, StringType):
        return F.expr(expr)
    pattern = f"{_DATE}(?: {_TIME})?" if isinstance(dtype, TimestampNTZType) else None
    return F.expr(parse_sql(f"trim({expr})", dtype, pattern))
