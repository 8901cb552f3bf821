"""Mapping of a table's rows to partition directories and files.

A partition is identified by its path, such as ``_batch=<id>/visit_day=2024-02-01``. The batch is
the write that produced it, so a load adds and drops whole partitions and never modifies one. In a
sliced table the batch is ``<id>.<slice>``, and rows stay in their slice when it is rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewright.errors import ConfigError
from tablewright.sizing import is_small
from tablewright.sqltext import column, literal, named_expressions, quoted
from tablewright.warehouse.config import TableConfig

BATCH = "_batch"
PARTITION = "_partition"

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_PLAIN_FOLDER_TYPES = (IntegralType, DateType, BooleanType)

# Spark reads an empty partition value back as null, and file systems differ on case, spaces and
# accents. Values of these types are stored in the data files and hex-encoded in directory names.
_HEX_FOLDER_TYPES = (StringType, DecimalType, TimestampNTZType)

# Hex encoding doubles the length of a name. Longer values are percent-encoded if that is shorter,
# with a checksum to distinguish values that differ only by case.
_LONGEST_HEX_BYTES = 100


def write_of(partition: str) -> str:
    """Return the ID of the write that produced a partition."""
    return partition.partition("/")[0].removeprefix(f"{BATCH}=").partition(".")[0]


def values_of(partition: str) -> str:
    """Return the partition name without its batch prefix, for comparison across batches."""
    return partition.partition("/")[2]


def key_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Resolve each key as an exact column name, falling back to a SQL expression."""
    return [column(key) if key in df.columns else F.expr(key) for key in keys]


def derived_columns(config: TableConfig) -> dict[str, str]:
    """Return the SQL expression of each derived partition column, keyed by column name."""
    partition_exprs = named_expressions(config.partition_by)
    return {name: sql for name, sql in partition_exprs.items() if sql != quoted(name)}


def with_derived_columns(df: DataFrame, config: TableConfig) -> DataFrame:
    """Add any derived partition columns missing from the DataFrame."""
    derived = derived_columns(config)
    missing = {
        name: F.expr(sql) for name, sql in derived.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


class Layout:
    """Maps between a table's logical schema and its physical storage columns."""

    def __init__(self, schema: StructType, config: TableConfig):
        self.schema = schema
        self.config = config
        self.partition_fields = [
            self._field(n) for n in named_expressions(config.partition_by)
        ]
        for name in (
            *config.primary_index,
            *(n for c in config.constraints for n in c.columns),
        ):
            self._field(name)
        self.folder_fields = [
            self._folder_field(field) for field in self.partition_fields
        ]
        self.folder_names = [field.name for field in self.folder_fields]
        self._hex_names = {
            field.name: partition_col
            for field, partition_col in zip(
                self.partition_fields, self.folder_names, strict=True
            )
            if field.name != partition_col
        }
        if conflicts := {BATCH, PARTITION, *self._hex_names.values()} & set(
            schema.names
        ):
            raise ConfigError(f"reserved column names: {', '.join(sorted(conflicts))}")

    def _field(self, name: str) -> StructField:
        for field in self.schema:
            if field.name.lower() == name.lower():
                return field
        raise ConfigError(f"{name!r} is not one of the columns {self.schema.names}")

    @staticmethod
    def _folder_field(field: StructField) -> StructField:
        if isinstance(field.dataType, _PLAIN_FOLDER_TYPES):
            return field
        if isinstance(field.dataType, _HEX_FOLDER_TYPES):
            return StructField(f"_{field.name}_hex", StringType())
        raise ConfigError(
            f"cannot partition by {field.name}, a {field.dataType.simpleString()}"
        )

    def stored_schema(self, batched: bool) -> StructType:
        """Return the table's columns with their comments, then the internal partition columns."""
        comments = {
            name: {"comment": t} for name, t in self.config.column_descriptions.items()
        }
        fields = [
            StructField(f.name, f.dataType, True, comments.get(f.name))
            for f in self.schema
        ]
        internal = [BATCH] * batched + list(self._hex_names.values())
        return StructType(
            fields + [StructField(name, StringType()) for name in internal]
        )

    def select_list(self) -> list[str]:
        """Return SELECT expressions that read partition values from paths to allow pruning."""
        return [self._select(field) for field in self.schema]

    def _select(self, field: StructField) -> str:
        if field.name not in self._hex_names:
            return quoted(field.name)
        decoded_sql = _folder_text_sql(quoted(self._hex_names[field.name]))
        return f"CAST({decoded_sql} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"

    def with_folder_columns(self, df: DataFrame) -> DataFrame:
        """Add the hex-encoded partition columns."""
        encoded_cols = {
            encoded_name: F.expr(_folder_value_sql(f"string({quoted(name)})"))
            for name, encoded_name in self._hex_names.items()
        }
        return df.withColumns(encoded_cols) if encoded_cols else df

    def partition_name_sql(self, batch: str | None = None) -> str:
        """Build SQL for a row's partition name, using ``batch`` for the batch column if given."""
        parts = [f"'{BATCH}=' || {literal(batch) if batch else BATCH}"] + [
            f"{literal(name + '=')} || coalesce(string({quoted(name)}), '{_NULL_FOLDER}')"
            for name in self.folder_names
        ]
        return f"concat_ws('/', {', '.join(parts)})"

    @staticmethod
    def partition_clause(partition: str) -> str:
        """Build the ``PARTITION (...)`` clause that identifies a partition in DDL."""
        pairs = (part.split("=") for part in partition.split("/"))
        values = (
            f"{quoted(n)} = {'NULL' if v == _NULL_FOLDER else literal(v)}"
            for n, v in pairs
        )
        return f"PARTITION ({', '.join(values)})"

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition new rows for writing, by index or slice key range or by partition columns."""
        if self.config.primary_index or (self.config.slice_by and not is_small(df)):
            return self.in_ranges(df)
        if self.config.slice_by and not self.folder_names:
            # A small input fits in one partition, which avoids range partitioning's sampling pass.
            return df.repartition(1)
        return self.grouped_by_folder(df)

    def in_ranges(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Range-partition by the partition columns, then by the index or slice key."""
        # Break ties on the input partition ID, so a hot key is spread over several files.
        salted_df = df.withColumn("_input_task", F.spark_partition_id())
        keys = [*self._order(df), "_input_task"]
        return salted_df.repartitionByRange(*([tasks, *keys] if tasks else keys)).drop(
            "_input_task"
        )

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """If an index or slice key is set, sort each task by partition columns, then that key."""
        if not (self.config.primary_index or self.config.slice_by):
            return df
        return df.sortWithinPartitions(
            *[BATCH] * (BATCH in df.columns), *self._order(df)
        )

    def in_slices(self, df: DataFrame, write_id: str) -> DataFrame:
        """Add the batch column that splits each task's sorted rows into slices."""
        row_offset = "(monotonically_increasing_id() & (shiftleft(1L, 33) - 1))"
        slice_id = f"spark_partition_id() || '-' || ({row_offset} div {self.config.slice_rows})"
        batch = F.expr(f"'{write_id}.{write_id.rpartition('-')[2]}-' || {slice_id}")
        return self.in_file_order(df).withColumn(BATCH, batch)

    def _order(self, df: DataFrame) -> list[Column]:
        sort_keys = self.config.primary_index or self.config.slice_by
        return [*map(column, self.folder_names), *key_columns(df, sort_keys)]

    def grouped_by_folder(self, df: DataFrame) -> DataFrame:
        """Shuffle by partition columns, so that not every task writes to every directory."""
        if all(isinstance(field.dataType, BooleanType) for field in self.folder_fields):
            # Partition cardinality is too low to justify a shuffle.
            return df
        partition_cols = [column(name) for name in self.folder_names]
        if is_small(df):
            # Spark would coalesce a small input into one task, which writes the files sequentially.
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, *partition_cols
            )
        # Unlike repartition, a rebalance lets Spark split a skewed partition across tasks.
        return df.hint("rebalance", *partition_cols)


def _folder_value_sql(value_sql: str) -> str:
    escaped = f"replace(replace(url_encode({value_sql}), '*', '%2A'), '%', '~')"
    checksum = f"lpad(hex(crc32({value_sql})), 8, '0')"
    hex_fits = f"octet_length({value_sql}) <= {_LONGEST_HEX_BYTES}"
    hex_is_shortest = f"2 * octet_length({value_sql}) <= 8 + length({escaped})"
    return f"if({hex_fits} OR {hex_is_shortest}, 'x' || hex({value_sql}), 't' || {checksum} || {escaped})"


def _folder_text_sql(encoded_col: str) -> str:
    unescaped = f"url_decode(replace(substr({encoded_col}, 10), '~', '%'))"
    return f"if(startswith({encoded_col}, 't'), {unescaped}, string(unhex(substr({encoded_col}, 2))))"
