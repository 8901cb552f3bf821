"""External tables: typed rows read directly from files, which are never copied or modified.

Lines that do not match the declared schema are dropped. To keep or count them, load the files
with :class:`tablewright.sources.CopyInto`. In both cases, the header is a file's first line,
regardless of its content.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigError
from tablewright.sources.definitions import COLUMNAR_FORMATS, FileSource
from tablewright.sources.paths import (
    FILE,
    WANTED,
    batch_roots,
    file_columns_sql,
    hidden_file_search,
    listing_options,
    path_columns_sql,
    watched_root,
)
from tablewright.sources.records import (
    FIELDS,
    LINE,
    REASON,
    Steps,
    csv_steps,
    json_steps,
    line_precheck_sql,
    with_default_sql,
)
from tablewright.sqltext import literal, quoted
from tablewright.warehouse import Warehouse
from tablewright.warehouse.catalog import files_table_name


@dataclass(frozen=True)
class _Scan:
    """Reader settings for a source's files, and the SQL that parses them into typed rows.

    ``content`` is the projection over the files, which ``query`` references as ``_content``.
    """

    format: str
    schema: str
    options: dict[str, str]
    content: list[str]
    query: str


def _build_scan(spark: SparkSession, source: FileSource) -> _Scan:
    columns, dialect = source.columns, source.dialect
    if not columns:
        raise ConfigError("an external table needs declared columns")
    options = listing_options(source)
    content = ["*", *file_columns_sql(spark, source)]
    rows_sql = f"(SELECT * FROM _content WHERE {WANTED})"
    if source.format in COLUMNAR_FORMATS:
        query = f"SELECT {', '.join(columnar_outputs(source))} FROM {rows_sql}"
        return _Scan(source.format, columnar_schema(source), options, content, query)

    if source.format == "json":
        steps = json_steps(columns)
    elif dialect.multiline or any(column.source for column in columns):
        raise ConfigError(
            "an external table cannot read multi-line records or mapped columns"
        )
    else:
        num_fields = len(columns)
        steps = csv_steps(
            columns, dialect, range(1, num_fields + 1), f"size({FIELDS}) = {num_fields}"
        )
    if source.has_header:
        content.append("_metadata.file_block_start = 0 AS _in_first_block")
        rows_sql = _without_headers(rows_sql, source)
    outputs = [quoted(column.name) for column in columns] + path_columns_sql(source)
    query = f"SELECT {', '.join(outputs)} FROM {_apply_steps_sql(steps, rows_sql)} WHERE {REASON} IS NULL"
    return _Scan(
        "text", f"{LINE} string", options | source.line_options, content, query
    )


def _apply_steps_sql(steps: Steps, rows_sql: str) -> str:
    return reduce(
        lambda subquery, step: f"(SELECT {', '.join(step)} FROM {subquery})",
        steps,
        rows_sql,
    )


def _without_headers(lines_sql: str, source: FileSource) -> str:
    """Return SQL that drops each file's first line if it could be mistaken for data.

    A typical header fails type validation and is dropped like any other invalid line. A separate
    pass that parses only first lines finds the remaining headers, of which there are usually none.
    They are broadcast as one hash per file, which is smaller than Spark's own file listing. Only
    matching lines are shuffled, to drop one occurrence per file.
    """
    precheck = (
        f"{LINE} = '' OR {line_precheck_sql(LINE, source.columns, source.dialect)}"
    )
    header_hashes_sql = f"""
        SELECT {FILE} AS _first_file, first(xxhash64({LINE})) AS _first_hash
        FROM {lines_sql} WHERE _in_first_block GROUP BY {FILE} HAVING first({precheck})"""

    def join_headers_sql(how: str) -> str:
        return f"""
            SELECT /*+ BROADCAST(firsts) */ {FILE}, {LINE} FROM {lines_sql} {how} JOIN ({header_hashes_sql}) firsts
            ON {FILE} = _first_file AND xxhash64({LINE}) = _first_hash"""

    return f"""(
        {join_headers_sql("ANTI")}
        UNION ALL
        SELECT {FILE}, {LINE} FROM (
            SELECT *, row_number() OVER (PARTITION BY {FILE} ORDER BY {LINE}) AS _copy
            FROM ({join_headers_sql("SEMI")}))
        WHERE _copy > 1)"""


def columnar_schema(source: FileSource) -> str:
    """Return the DDL schema for reading the declared columns from Parquet or ORC files."""
    types = {c.source or c.name: c.data_type.simpleString() for c in source.columns}
    return ", ".join(f"{quoted(name)} {type_name}" for name, type_name in types.items())


def columnar_outputs(source: FileSource) -> list[str]:
    """Return SQL that maps columns read with :func:`columnar_schema` to the declared columns."""
    return [
        f"{with_default_sql(quoted(c.source or c.name), c)} AS {quoted(c.name)}"
        for c in source.columns
    ] + path_columns_sql(source)


def scan(spark: SparkSession, source: FileSource) -> DataFrame:
    """Read a source's files, returning its declared columns followed by its path columns."""
    plan = _build_scan(spark, source)
    files_df = spark.read.load(
        batch_roots(spark, source), plan.format, plan.schema, **plan.options
    )
    query = plan.query.replace("{", "{{").replace("}", "}}")
    content_df = files_df.selectExpr(*plan.content)
    return spark.sql(f"WITH _content AS (FROM {{content}}) {query}", content=content_df)


def stage_external(
    warehouse: Warehouse, name: str, source: FileSource, *, full_refresh: bool = False
) -> bool:
    """Register a source as an external table and return whether a definition was written.

    An existing definition is kept unless ``full_refresh`` is set. Either way, each
    :meth:`Warehouse.read` of the table sees the files present at read time.
    """
    plan = _build_scan(warehouse.spark, source)
    root = watched_root(warehouse.spark, source)
    if warehouse.kind(name) and not full_refresh:
        return False

    files_table = files_table_name(name)
    options = ", ".join(
        f"{literal(key)} = {literal(value)}" for key, value in plan.options.items()
    )
    definition = f"({plan.schema}) USING {plan.format} OPTIONS ({options}) LOCATION {literal(root)}"
    warehouse.define(files_table, "TABLE", definition)
    content_sql = (
        f"SELECT {', '.join(plan.content)} FROM {warehouse.qualified(files_table)}"
    )
    query = f"WITH _content AS ({content_sql}) {plan.query}"
    warehouse.replace_view(name, query, hidden_file_search=hidden_file_search(source))
    return True
