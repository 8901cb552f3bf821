"""File readers for loads, in which every line must be loaded, rejected or skipped."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructField, StructType

from tablewright.errors import BadDataError, ConfigError
from tablewright.operators.checks import find_null_cells
from tablewright.operators.skew import skew_aware_join
from tablewright.sources.definitions import COLUMNAR_FORMATS, FileSource, SourceColumn
from tablewright.sources.external import columnar_outputs, columnar_schema
from tablewright.sources.inference import cast_to_inferred, infer_types
from tablewright.sources.paths import (
    FILE,
    WANTED,
    batch_roots,
    file_columns_sql,
    listing_options,
    path_columns_sql,
    watched_root,
)
from tablewright.sources.records import (
    BLANK,
    FIELDS,
    LINE,
    REASON,
    Steps,
    csv_steps,
    json_steps,
    split_sql,
    unquote_sql,
)
from tablewright.sqltext import column, literal, quoted
from tablewright.storage import escape_glob, materialize

_MAX_COLUMNS = 10_000

# Placeholder values for types that the string "0" cannot be cast to.
_PLACEHOLDER_VALUES = {
    "date": "DATE '1970-01-01'",
    "timestamp": "TIMESTAMP_LTZ '1970-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1970-01-01'",
    "array": "array()",
    "map": "map()",
}


def list_files(spark: SparkSession, source: FileSource) -> DataFrame:
    """List source files by relative ``file_path`` and full ``path``, without reading them."""
    listing_df = spark.read.load(
        batch_roots(spark, source), "binaryFile", **listing_options(source)
    )
    paths_df = listing_df.selectExpr(*file_columns_sql(spark, source), "path")
    return paths_df.filter(WANTED).selectExpr(f"{FILE} AS file_path", "path")


def _read_merged_schema(
    spark: SparkSession, source: FileSource, files_df: DataFrame
) -> StructType:
    """Return the merged schema of the given Parquet, ORC or JSON files."""
    paths = [escape_glob(row.path) for row in files_df.collect()]
    reader = spark.read.options(mergeSchema=True, mode="DROPMALFORMED")
    return reader.load(paths, source.format).schema if paths else StructType()


def read_raw(
    spark: SparkSession,
    source: FileSource,
    reader: DataFrameReader | DataStreamReader,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Read the raw content of the source's files as a batch or a stream, without casting it.

    A batch can be limited to ``paths``, a subset of those returned by :func:`list_files`.
    """
    if isinstance(reader, DataStreamReader):
        roots = watched_root(spark, source)
    else:
        roots = [escape_glob(path) for path in paths] or batch_roots(spark, source)
    reader = reader.options(**listing_options(source), **source.line_options)
    content = ["*"]
    if source.format in COLUMNAR_FORMATS:
        schema = columnar_schema(source) or _read_merged_schema(
            spark, source, list_files(spark, source)
        )
        if not schema:
            raise ConfigError(f"no file in {source.location} tells the columns")
        reader = reader.format(source.format).schema(schema)
    elif source.is_multiline:
        fields = [f"_{position}" for position in range(_record_width(spark, source))]
        reader = reader.format("csv").options(**_multiline_options(source))
        reader = reader.schema(
            ", ".join(f"{name} string" for name in (*fields, "_corrupt"))
        )
        values_sql = ", ".join(f"coalesce({name}, '')" for name in fields)
        line_sql = f"concat_ws({literal(source.dialect.delimiter)}, {values_sql})"
        # Spark returns a record with a different field count as raw text, so split it like a line.
        line_dialect = replace(source.dialect, multiline=False)
        corrupt_fields = f"transform({split_sql('_corrupt', line_dialect)}, f -> {unquote_sql('f', line_dialect)})"
        content = [
            f"if(_corrupt IS NULL, array({values_sql}), {corrupt_fields}) AS {FIELDS}",
            f"coalesce(_corrupt, {line_sql}) AS {LINE}",
        ]
    else:
        reader = reader.format("text").schema(f"{LINE} string")
    if source.has_header:
        content.append("_metadata.file_block_start = 0 AS _in_first_block")
    raw_df = reader.load(roots).selectExpr(*content, *file_columns_sql(spark, source))
    return raw_df.filter(WANTED).drop(WANTED)


def _multiline_options(source: FileSource) -> dict[str, str]:
    dialect = source.dialect
    return {
        "multiLine": "true",
        "sep": dialect.delimiter,
        "quote": dialect.quote or "",
        "escape": dialect.escape or dialect.quote or "",
        "columnNameOfCorruptRecord": "_corrupt",
    }


def _record_width(spark: SparkSession, source: FileSource) -> int:
    """Return a multi-line record's expected field count, from the schema or the first file."""
    if source.columns and not any(col.source for col in source.columns):
        return len(source.columns)
    first_file = list_files(spark, source).orderBy("file_path").first()
    return (
        len(spark.read.csv(first_file.path, **_multiline_options(source)).columns)
        if first_file
        else 1
    )


def _placeholder_value_sql(data_type: DataType) -> str:
    """Return SQL for an arbitrary non-null value of the given type."""
    if isinstance(data_type, StructType):
        value = f"struct({', '.join(['NULL'] * len(data_type))})"
    else:
        value = _PLACEHOLDER_VALUES.get(data_type.typeName(), "'0'")
    return f"CAST({value} AS {data_type.simpleString()})"


class ColumnarBatch:
    """A batch of Parquet or ORC files. They are already typed, so no rows are rejected."""

    def __init__(self, source: FileSource, raw: DataFrame, allow_column_mismatch: bool):
        self._source = source
        self._raw = raw
        if source.columns and not allow_column_mismatch:
            self._require_columns()

    def _require_columns(self) -> None:
        """Raise if any file is missing a column. Runs on executors and skips files without nulls.

        Spark reads a missing column as null, or as its ``EXISTS_DEFAULT`` if the schema sets one.
        A column is therefore missing from a file if setting a default removes its nulls.
        """
        spark = self._raw.sparkSession
        source = self._source
        schema = StructType.fromDDL(columnar_schema(source))

        def find_null_columns(df: DataFrame) -> DataFrame:
            return (
                find_null_cells(df, schema.names).select(FILE, "column_name").distinct()
            )

        def with_default(field: StructField) -> StructField:
            metadata = {"EXISTS_DEFAULT": _placeholder_value_sql(field.dataType)}
            return StructField(field.name, field.dataType, metadata=metadata)

        reader = spark.read.schema(
            StructType([with_default(field) for field in schema])
        )
        filled_df = reader.load(
            batch_roots(spark, source), source.format, **listing_options(source)
        )
        filled_df = filled_df.selectExpr("*", *file_columns_sql(spark, source)).filter(
            WANTED
        )
        missing_df = find_null_columns(self._raw).subtract(find_null_columns(filled_df))
        if row := missing_df.orderBy(FILE, "column_name").first():
            raise BadDataError(f"{row[FILE]} has no column {row.column_name}")

    def rows(self) -> DataFrame:
        """Return the declared columns (all columns if none are declared), then the path columns."""
        undeclared = [] if self._source.columns else ["*"]
        return self._raw.selectExpr(*undeclared, *columnar_outputs(self._source)).drop(
            FILE
        )

    def rejects(self) -> DataFrame:
        """Return an empty DataFrame with the schema of :meth:`TextBatch.rejects`."""
        return self._raw.limit(0).selectExpr(
            f"{FILE} AS file_path", "'' line_text", "'' reason"
        )

    def report(self) -> DataFrame:
        """Return one row per non-empty file, with the schema of :meth:`TextBatch.report`."""
        counts_df = self._raw.groupBy(F.col(FILE).alias("file_path")).count()
        return counts_df.selectExpr(
            "file_path", "count AS good_lines", "0L AS bad_lines"
        )


class TextBatch:
    """A batch of CSV or JSON files, parsed once into a scratch folder that all outputs read from.

    If the source declares no columns, names come from the CSV headers or JSON keys. Types then
    come from ``column_types``, or are inferred from the data.
    """

    def __init__(
        self,
        source: FileSource,
        raw: DataFrame,
        scratch_dir: str,
        *,
        column_types: Mapping[str, str | DataType] | None = None,
        allow_column_mismatch: bool = False,
        lossless: bool = True,
    ):
        self._source = source
        self._raw = raw
        self._scratch = scratch_dir
        self._column_types = dict(column_types or {})
        self._allow_column_mismatch = allow_column_mismatch
        self._lossless = lossless

    def rows(self) -> DataFrame:
        """Return the valid lines as typed columns, followed by the path columns."""
        names = [col.name for col in self._columns]
        valid_df = self._data_lines().filter(f"{REASON} IS NULL")
        if not self._source.columns and self._source.format == "csv":
            untyped_columns = [name for name in names if name not in self._column_types]
            inferred_types = infer_types(valid_df, untyped_columns, self._lossless)
            valid_df = cast_to_inferred(valid_df, inferred_types)
        return valid_df.selectExpr(*map(quoted, names), *path_columns_sql(self._source))

    def rejects(self) -> DataFrame:
        """Return the rejected lines, unchanged: ``file_path``, ``line_text`` and ``reason``."""
        rejected_df = self._data_lines().filter(F.col(REASON) != BLANK)
        return rejected_df.select(FILE, LINE, REASON).toDF(
            "file_path", "line_text", "reason"
        )

    def report(self) -> DataFrame:
        """Return one row per non-empty file: ``file_path``, ``good_lines`` and ``bad_lines``."""
        return self._files.select(
            F.col(FILE).alias("file_path"), "good_lines", "bad_lines"
        )

    def _place(self) -> Column:
        """Return a row ID that increases through a file's first block, valid within one scan."""
        in_first_block = (
            F.col("_in_first_block") if self._source.has_header else F.lit(False)
        )
        return F.when(in_first_block, F.monotonically_increasing_id())

    @cached_property
    def _headers(self) -> DataFrame:
        """The column names parsed from each file's first line."""
        dialect = self._source.dialect
        first_block_df = self._raw.withColumn("_place", self._place()).filter(
            "_place IS NOT NULL"
        )
        first_line = F.min_by(FIELDS if dialect.multiline else LINE, "_place").alias(
            "_first"
        )
        fields = "_first" if dialect.multiline else split_sql("_first", dialect)
        names = f"transform({fields}, field -> {unquote_sql('field', dialect)})"
        headers_df = (
            first_block_df.groupBy(FILE)
            .agg(first_line)
            .selectExpr(FILE, f"{names} AS _names")
        )
        headers_df = materialize(headers_df, self._scratch)
        if (
            malformed_header := headers_df.filter("_names IS NULL")
            .orderBy(FILE)
            .first()
        ):
            raise BadDataError(
                f"the header of {malformed_header[FILE]} has broken quoting"
            )
        return headers_df

    @cached_property
    def _columns(self) -> Sequence[SourceColumn]:
        source = self._source
        if source.columns:
            return source.columns
        if source.format == "json":
            spark = self._raw.sparkSession
            schema = _read_merged_schema(spark, source, list_files(spark, source))
            detected_types = {field.name: field.dataType for field in schema}
        elif source.has_header:
            name_groups = (
                self._headers.select(F.posexplode("_names"))
                .filter("col != ''")
                .groupBy("col")
            )
            names_df = name_groups.agg(F.min("pos").alias("pos")).orderBy("pos", "col")
            detected_types = {
                row.col: "string" for row in names_df.take(_MAX_COLUMNS + 1)
            }
        else:
            detected_types = {}
        if not 0 < len(types := detected_types | self._column_types) <= _MAX_COLUMNS:
            raise ConfigError(f"no usable column names were found in {source.location}")
        map_by_name = source.has_header or source.format == "json"
        return [
            SourceColumn(n, t, source=n if map_by_name else None)
            for n, t in types.items()
        ]

    def _csv_lines_and_steps(self, lines_df: DataFrame) -> tuple[DataFrame, Steps]:
        columns = self._columns
        dialect = self._source.dialect
        has_mapping = any(col.source for col in columns)
        if has_mapping and dialect.header:
            positions = [f"_position_{index}" for index in range(len(columns))]
            lines_df = skew_aware_join(
                lines_df, self._positions_by_file(positions), [FILE], "inner"
            )
            return lines_df, csv_steps(
                columns, dialect, positions, f"size({FIELDS}) = _width"
            )

        positions = [col.source or ordinal for ordinal, col in enumerate(columns, 1)]
        if not all(isinstance(position, int) for position in positions):
            raise ConfigError(
                "columns can be mapped by name only in files with a header"
            )
        field_count_check = (
            f"size({FIELDS}) {'>=' if has_mapping else '='} {max(positions)}"
        )
        field_count_check = "true" if self._allow_column_mismatch else field_count_check
        return lines_df, csv_steps(columns, dialect, positions, field_count_check)

    def _positions_by_file(self, aliases: Sequence[str]) -> DataFrame:
        """Return each column's position in each file's header, or null if it is missing."""
        sources = [col.source or col.name for col in self._columns]
        position_exprs = (
            (
                f"if({source} <= size(_names), {source}, NULL)"
                if isinstance(source, int)
                else f"int(nullif(array_position(_names, {literal(source)}), 0))"
            )
            for source in sources
        )
        outputs = (
            f"{expr} AS {alias}"
            for expr, alias in zip(position_exprs, aliases, strict=True)
        )
        positions_df = self._headers.selectExpr(
            FILE, "size(_names) AS _width", *outputs
        )
        if not self._allow_column_mismatch:
            missing_df = positions_df.filter(
                " OR ".join(f"{alias} IS NULL" for alias in aliases)
            )
            if row := missing_df.orderBy(FILE).first():
                missing = [
                    s
                    for s, alias in zip(sources, aliases, strict=True)
                    if not row[alias]
                ]
                raise BadDataError(f"{row[FILE]} lacks the columns {missing}")
        return positions_df

    @cached_property
    def _records(self) -> DataFrame:
        lines_df = self._raw.withColumn("_place", self._place())
        if self._source.format == "json":
            steps = json_steps(self._columns)
        else:
            lines_df, steps = self._csv_lines_and_steps(lines_df)
        parsed_df = reduce(lambda df, step: df.selectExpr(*step), steps, lines_df)
        bad_line = F.when(F.col(REASON).isNotNull(), F.col(LINE)).alias(LINE)
        values = (column(col.name) for col in self._columns)
        return materialize(
            parsed_df.select(*values, FILE, "_place", REASON, bad_line), self._scratch
        )

    @cached_property
    def _files(self) -> DataFrame:
        """Each file's header row ID and its valid and rejected line counts, header excluded."""

        def count_data_lines(condition: Column) -> Column:
            indicator = condition.eqNullSafe(True).cast("int")
            return F.sum(indicator) - F.coalesce(
                F.min_by(indicator, "_place"), F.lit(0)
            )

        file_stats_df = self._records.groupBy(FILE).agg(
            F.min("_place").alias("_header_place"),
            count_data_lines(F.col(REASON).isNull()).alias("good_lines"),
            count_data_lines(F.col(REASON) != BLANK).alias("bad_lines"),
        )
        return materialize(file_stats_df, self._scratch)

    def _data_lines(self) -> DataFrame:
        if not self._source.has_header:
            return self._records
        # Row IDs are unique across files, so `_place` is the only join key needed.
        header_ids_df = self._files.select(F.col("_header_place").alias("_place"))
        return skew_aware_join(self._records, header_ids_df, ["_place"], "left_anti")
