"""Type inference for string columns, based on a full scan of their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, TimestampNTZType

from tablewright.functions.casts import (
    DATE_PATTERN,
    TIMESTAMP_SECONDS_PATTERN,
    matches_sql,
    parse_sql,
)
from tablewright.schemas import resolve_type
from tablewright.sqltext import column, literal, quoted
from tablewright.warehouse.guards import load_error_expr

# Column types in order of preference, each mapped to the narrowest value types it can hold.
_COMPATIBLE_TYPES = {
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "bigint", "double"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp_ntz": {"timestamp_ntz"},
}
_TYPE_BITS = {
    name: 1 << index for index, name in enumerate([*_COMPATIBLE_TYPES, "string"])
}

_COMPACT_TIME_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d:\d\d:\d\d)Z\z"


def _iso_time_sql(expr: str) -> str:
    """Return SQL that normalizes ``20240131T08:00:00Z`` to ``2024-01-31 08:00:00``."""
    normalized = (
        f"regexp_replace({expr}, {literal(_COMPACT_TIME_PATTERN)}, '$1-$2-$3 $4')"
    )
    return f"if(endswith({expr}, 'Z'), {normalized}, {expr})"


def _cell_type_sql(expr: str, lossless: bool) -> str:
    """Return SQL for the bit flag of a value's narrowest type, or 0 if it is null or empty."""
    number_pattern = (r"-?(?:0|[1-9]\d*+)" if lossless else r"-?\d++") + r"(?:\.\d++)?"
    as_date = parse_sql(expr, DateType(), DATE_PATTERN)
    as_timestamp = parse_sql(
        _iso_time_sql(expr), TimestampNTZType(), TIMESTAMP_SECONDS_PATTERN
    )
    as_boolean = parse_sql(expr, BooleanType())
    # A cheap check guards each regex, so most values need only one regex match.
    return f"""CASE
        WHEN {expr} IS NULL OR {expr} = '' THEN 0
        WHEN contains({expr}, ':') AND {as_timestamp} IS NOT NULL THEN {_TYPE_BITS["timestamp_ntz"]}
        WHEN instr({expr}, '-') = 5 AND {as_date} IS NOT NULL THEN {_TYPE_BITS["date"]}
        WHEN {expr} >= 'A' AND {as_boolean} IS NOT NULL THEN {_TYPE_BITS["boolean"]}
        WHEN {expr} >= 'A' OR NOT {matches_sql(expr, number_pattern)} THEN {_TYPE_BITS["string"]}
        WHEN contains({expr}, '.') THEN {_TYPE_BITS["double"]}
        WHEN try_cast({expr} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_TYPE_BITS["int"]}
        WHEN try_cast({expr} AS bigint) IS NOT NULL THEN {_TYPE_BITS["bigint"]}
        ELSE {_TYPE_BITS["string" if lossless else "double"]} END"""


def infer_types(
    df: DataFrame, columns: Sequence[str], lossless: bool = False
) -> dict[str, str]:
    """Infer column types, trying int, bigint, double, boolean, date, timestamp_ntz, then string.

    Every value is checked in a single pass, so one outlier changes a column's type. Null and empty
    values are ignored, and a column with no other values is inferred as int. With ``lossless``, a
    column stays a string if a numeric cast would drop digits, such as leading zeros.
    """
    if not columns:
        return {}
    # Exploding to one row per cell keeps generated code small enough to compile for wide schemas.
    cells_df = df.select(
        F.posexplode(F.array(*map(column, columns))).alias("place", "cell")
    )
    type_masks_df = cells_df.groupBy("place").agg(
        F.bit_or(F.expr(_cell_type_sql("cell", lossless)))
    )
    type_masks = dict(type_masks_df.collect())
    types = {}
    for index, name in enumerate(columns):
        observed = {
            t for t, bit in _TYPE_BITS.items() if type_masks.get(index, 0) & bit
        }
        types[name] = next(
            (t for t, allowed in _COMPATIBLE_TYPES.items() if observed <= allowed),
            "string",
        )
    return types


def cast_to_inferred(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types from :func:`infer_types`, which are valid for all values."""
    casts = {}
    for name, type_name in types.items():
        expr = (
            _iso_time_sql(quoted(name))
            if type_name == "timestamp_ntz"
            else quoted(name)
        )
        if type_name != "string":
            casts[name] = F.expr(
                f"CASE WHEN {quoted(name)} != '' THEN CAST({expr} AS {type_name}) END"
            )
    return df.withColumns(casts)


def cast_to_declared(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types. An invalid value fails the write."""
    casts = {}
    for name, type_name in types.items():
        data_type = resolve_type(type_name)
        expr = quoted(name)
        normalized = (
            _iso_time_sql(expr) if isinstance(data_type, TimestampNTZType) else expr
        )
        cast_error = load_error_expr(
            F.concat(F.lit(f"{name} is not a valid {type_name}: "), column(name))
        )
        value = F.coalesce(F.expr(parse_sql(normalized, data_type)), cast_error)
        casts[name] = F.when(column(name) != "", value)
    return df.withColumns(casts)
