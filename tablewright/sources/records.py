"""Parsing of CSV and JSON lines into typed values, with a rejection reason for each invalid line.

Spark's built-in readers are permissive: they close unterminated quotes, coerce numbers to strings
and ignore trailing content after a JSON object. A load must reject such lines, so each line is
parsed independently with native expressions instead.

Parsing is expressed as steps, each a SQL select list over the previous one, so that it can be
applied to a DataFrame or stored in a view. The steps read ``_line``, and add the declared columns
and ``_reason``, which is null for a valid line.
"""

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.casts import matches_sql, parse_sql
from tablewright.sources.definitions import CsvDialect, SourceColumn
from tablewright.sqltext import literal, quoted

LINE = "_line"
FIELDS = "_fields"
REASON = "_reason"

# Reason that marks a line as skipped rather than rejected.
BLANK = "blank line"

Steps = list[list[str]]


def split_sql(line: str, dialect: CsvDialect) -> str:
    """Return SQL that splits a line into fields, keeping quotes; null if quoting is malformed."""
    delimiter = re.escape(dialect.delimiter)
    simple_split = f"split({line}, {literal(delimiter)}, -1)"
    if not dialect.quote:
        return simple_split

    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    quote = re.escape(dialect.quote)
    escape = re.escape(dialect.escape or dialect.quote)
    escape_sequence = quote + quote if escape == quote else escape + "."
    quoted_field = f"{quote}(?:[^{quote}{escape}]++|{escape_sequence})*+{quote}"
    field = f"(?s:{quoted_field}|(?:(?!{delimiter})[^{quote}])*+)"
    terminated_line = f"{line} || {literal(dialect.delimiter)}"
    return (
        f"CASE WHEN NOT contains({line}, {literal(dialect.quote)}) THEN {simple_split} "
        f"WHEN {matches_sql(line, f'{field}(?:{delimiter}{field})*+')} "
        f"THEN regexp_extract_all({terminated_line}, {literal(f'({field}){delimiter}')}, 1) END"
    )


def unquote_sql(field: str, dialect: CsvDialect) -> str:
    """Return SQL that unquotes and unescapes a field from :func:`split_sql`."""
    if not dialect.quote or dialect.multiline:
        return field
    unquoted = f"substr({field}, 2, length({field}) - 2)"
    if dialect.escape in (None, dialect.quote):
        unescaped = f"replace({unquoted}, {literal(dialect.quote * 2)}, {literal(dialect.quote)})"
    else:
        quote = re.escape(dialect.quote)
        escape = re.escape(dialect.escape)
        unescaped = f"regexp_replace({unquoted}, {literal(f'{escape}([{quote}{escape}])')}, '$1')"
    return f"if(startswith({field}, {literal(dialect.quote)}), {unescaped}, {field})"


def csv_steps(
    columns: Sequence[SourceColumn],
    dialect: CsvDialect,
    positions: Sequence[str | int],
    field_count_check: str,
) -> Steps:
    """Build the steps that parse each column from its 1-based position in ``_fields``.

    ``field_count_check`` is a SQL predicate that is true if a line has a valid number of fields.
    """
    text_exprs = []
    value_exprs = []
    presence_checks = []
    for index, (column, position) in enumerate(zip(columns, positions, strict=True)):
        data_type, text_col = column.data_type, f"_text_{index}"
        text_exprs.append(
            f"{unquote_sql(f'get({FIELDS}, {position} - 1)', dialect)} AS {text_col}"
        )

        null_markers = [] if dialect.null_string is None else [dialect.null_string]
        if dialect.empty_field_as_null or not isinstance(data_type, StringType):
            null_markers.append("")
        not_null_checks = [
            f"{text_col} != {literal(marker)}" for marker in null_markers
        ]
        is_present = " AND ".join(
            [f"{LINE} != ''", f"{text_col} IS NOT NULL", *not_null_checks]
        )
        value = parse_sql(
            text_col, data_type, column.pattern, _time_format(data_type, dialect)
        )
        value_exprs.append(f"CASE WHEN {is_present} THEN {value} END AS _value_{index}")
        presence_checks.append(is_present)

    line_checks = {
        f"{LINE} = ''": literal(BLANK) if dialect.skip_blank_lines else "NULL",
        f"{FIELDS} IS NULL": "'broken quoting'",
        f"NOT ({field_count_check})": "'wrong number of fields'",
    }
    split_steps = (
        [] if dialect.multiline else [["*", f"{split_sql(LINE, dialect)} AS {FIELDS}"]]
    )
    return [
        *split_steps,
        ["*", *text_exprs],
        ["*", *value_exprs],
        _validation_step(columns, line_checks, presence_checks),
    ]


def line_precheck_sql(
    line: str, columns: Sequence[SourceColumn], dialect: CsvDialect
) -> str:
    """Return a SQL predicate that accepts every valid line and rejects nearly every header."""
    for position, column in enumerate(columns):
        if not isinstance(data_type := column.data_type, StringType):
            text = unquote_sql(f"get({split_sql(line, dialect)}, {position})", dialect)
            value = parse_sql(
                text, data_type, column.pattern, _time_format(data_type, dialect)
            )
            return f"{value} IS NOT NULL OR {text} IN ('', {literal(dialect.null_string or '')})"
    return "true"


def json_steps(columns: Sequence[SourceColumn]) -> Steps:
    """Build the steps that parse each column by JSON key. Duplicate keys use the last value."""
    keys = [column.source or column.name for column in columns]
    fields_ddl = ", ".join(f"{quoted(key)}: variant" for key in dict.fromkeys(keys))
    schema = f"items array<struct<{fields_ddl}, _fence: variant>>, _corrupt string"
    options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
        "'columnNameOfCorruptRecord', '_corrupt')"
    )
    # Wrap the line between two sentinel objects containing its hash. Both end up at the expected
    # indexes only if the line is exactly one JSON value, with no leading or trailing content.
    sentinel = f"""'{{"_fence":' || xxhash64({LINE}) || '}}'"""
    document = f"""'{{"items":[' || {sentinel} || ',' || {LINE} || ',' || {sentinel} || ']}}'"""
    sentinels_match = " AND ".join(
        f"try_cast(get(_json.items, {position})._fence AS bigint) = xxhash64({LINE})"
        for position in (0, 2)
    )
    is_single_object = f"_json._corrupt IS NULL AND {sentinels_match} AND get(_json.items, 1) IS NOT NULL"

    schema_exprs = []
    value_exprs = []
    presence_checks = []
    for index, (column, key) in enumerate(zip(columns, keys, strict=True)):
        data_type = column.data_type
        field = f"get(_json.items, 1).{quoted(key)}"
        schema_exprs.append(f"schema_of_variant({field}) AS _shape_{index}")
        if _json_type_pattern(data_type) == "STRING":
            value = parse_sql(f"string({field})", data_type, column.pattern)
        else:
            value = f"try_cast({field} AS {data_type.simpleString()})"
        type_check = matches_sql(f"_shape_{index}", _json_type_pattern(data_type))
        if isinstance(data_type, ArrayType) and not isinstance(
            data_type.elementType, StringType
        ):
            # The cast would silently convert invalid elements to null.
            as_strings = f"try_cast({field} AS array<string>)"
            type_check += (
                f" AND size(array_compact({value})) = size(array_compact({as_strings}))"
            )
        value_exprs.append(f"CASE WHEN {type_check} THEN {value} END AS _value_{index}")
        presence_checks.append(f"_shape_{index} != 'VOID'")

    line_checks = {
        f"{LINE} IN ('', chr(13))": literal(BLANK),
        f"({is_single_object}) IS NOT TRUE": "'not exactly one JSON object'",
    }
    return [
        ["*", f"from_json({document}, {literal(schema)}, {options}) AS _json"],
        ["*", *schema_exprs],
        ["*", *value_exprs],
        _validation_step(columns, line_checks, presence_checks),
    ]


def with_default_sql(value: str, column: SourceColumn) -> str:
    """Return SQL that replaces a null value with the column's default, if it has one."""
    if column.default is None:
        return value
    default = (
        f"CAST({literal(str(column.default))} AS {column.data_type.simpleString()})"
    )
    return f"coalesce({value}, {default})"


def _validation_step(
    columns: Sequence[SourceColumn],
    line_checks: dict[str, str],
    presence_checks: Sequence[str],
) -> list[str]:
    """Build the final step, which flags malformed lines and non-null fields that fail to parse."""
    reasons, outputs = dict(line_checks), []
    for index, column in enumerate(columns):
        error_message = (
            f"{column.name} is not a valid {column.data_type.simpleString()}"
        )
        reasons[f"_value_{index} IS NULL AND {presence_checks[index]}"] = literal(
            error_message
        )
        outputs.append(
            f"{with_default_sql(f'_value_{index}', column)} AS {quoted(column.name)}"
        )
    cases = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, reason in reasons.items()
    )
    # The generator blocks predicate pushdown into the steps, which would parse the line again.
    return [
        "*",
        f"inline(array(struct({', '.join(outputs)}, CASE {cases} END AS {REASON})))",
    ]


def _time_format(data_type: DataType, dialect: CsvDialect) -> str | None:
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return dialect.timestamp_format
    return dialect.date_format if isinstance(data_type, DateType) else None


def _json_type_pattern(data_type: DataType) -> str:
    """Return a regex for the ``schema_of_variant`` output of JSON values valid for a type."""
    match data_type:
        case IntegralType():
            return "BIGINT"
        case NumericType():
            return r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
        case BooleanType():
            return "BOOLEAN"
        case ArrayType():
            return f"ARRAY<(?:VOID|{_json_type_pattern(data_type.elementType)})>"
        case MapType() | StructType():
            return "(?s)OBJECT<.*>"
    return "STRING"
