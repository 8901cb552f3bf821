"""Incremental tables that are built once and then updated in batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampType

from tablewright.errors import BadDataError, ConfigError, SchemaDriftError
from tablewright.operators.rollups import refresh_rollups
from tablewright.operators.skew import skew_aware_join
from tablewright.operators.strategies import Append, Strategy
from tablewright.operators.tables import compact
from tablewright.schemas import SchemaDifference, check_contract, compare_schemas
from tablewright.sqltext import column
from tablewright.storage import materialize, scratch_folder
from tablewright.warehouse import Mark, Table, TableConfig, Warehouse
from tablewright.warehouse.layout import derived_columns, with_derived_columns

# Schema changes require a full refresh, so schema drift fails the load under every setting.
SCHEMA_CHANGE_SETTINGS = ("ignore", "fail", "append_new_columns")

# Each batch is a separate commit. A column with more distinct values than this is not a batch ID.
_MAX_BATCHES = 100_000


@dataclass
class IncrementalTable:
    """A table loaded in batches using one incremental strategy. Each batch is applied atomically.

    New or changed settings in ``config`` are applied to the existing table, or rejected if they
    require a full refresh. Streaming targets should set ``compact_after``: small batches are then
    compacted whenever that many have accumulated in a partition.
    """

    warehouse: Warehouse
    name: str
    strategy: Strategy = field(default_factory=Append)
    config: TableConfig = field(default_factory=TableConfig)
    on_schema_change: str = "ignore"
    compact_after: int | None = None

    def __post_init__(self) -> None:
        if self.on_schema_change not in SCHEMA_CHANGE_SETTINGS:
            raise ConfigError(
                f"on_schema_change must be one of {SCHEMA_CHANGE_SETTINGS}, "
                f"not {self.on_schema_change!r}"
            )

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.warehouse.read(self.name)

    def run(
        self,
        model: Callable[[DataFrame | None], DataFrame],
        *,
        full_refresh: bool = False,
        mark: Mark | None = None,
    ) -> bool:
        """Run a model once and return whether the run was incremental.

        The table is built in full if it is missing, is a view, or ``full_refresh`` is set; the
        model is then called with None. Otherwise the model receives the existing rows, for example
        to compute a high-water mark, and returns the batch to load.
        """
        return self._run(
            lambda table: model(table and table.read()), mark, full_refresh
        )

    def load(
        self, batch: DataFrame, mark: Mark | None = None, full_refresh: bool = False
    ) -> None:
        """Load one batch, creating the table on the first load."""
        self._run(lambda table: batch, mark, full_refresh)

    def load_all(
        self, source_df: DataFrame, by: str, full_refresh: bool = False
    ) -> None:
        """Load the source in batches in ascending order of ``by``, skipping any already loaded."""
        for index, (mark, batch) in enumerate(batches(source_df, by)):
            self.load(batch, mark, full_refresh and index == 0)

    def drift(self, batch: DataFrame) -> SchemaDifference:
        """Return the schema differences between a batch and the existing table."""
        return _detect_schema_drift(self.warehouse.table(self.name), batch)

    def _run(
        self,
        get_batch: Callable[[Table | None], DataFrame],
        mark: Mark | None,
        full_refresh: bool,
    ) -> bool:
        table = None if full_refresh else self.warehouse.table_to_load(self.name)
        is_incremental = table is not None
        if table is None:
            table = self._create(get_batch(None), mark)
        else:
            table = table.reconfigured(self.config)
            if not table.has_loaded(mark):
                self._apply(table, get_batch(table), mark)
        if self.compact_after:
            compact(table, self.compact_after)
        refresh_rollups(table)
        return is_incremental

    def _create(self, rows: DataFrame, mark: Mark | None) -> Table:
        self.strategy.validate(with_derived_columns(rows, self.config), self.config)
        rows = self.strategy.initial_rows(rows)
        config = replace(
            self.config, slice_by=self.config.slice_by or self.strategy.slice_key()
        )
        return self.warehouse.replace_table(
            self.name, rows, config, batched=True, mark=mark
        )

    def _apply(self, table: Table, batch: DataFrame, mark: Mark | None) -> None:
        batch = batch.drop(*derived_columns(table.config))
        check_contract(self.name, batch.schema, self.config.contract)
        if schema_diff := _detect_schema_drift(table, batch):
            raise SchemaDriftError(
                f"the batch differs from {self.name} ({schema_diff}); "
                "only a full refresh can change a table's columns"
            )
        batch = with_derived_columns(batch, table.config)
        self.strategy.validate(batch, table.config)
        with table.load(mark) as load:
            self.strategy.apply(load, batch)


def _detect_schema_drift(table: Table, batch: DataFrame) -> SchemaDifference:
    derived_cols = derived_columns(table.config)
    actual, expected = (
        [field for field in schema if field.name not in derived_cols]
        for schema in (batch.schema, table.schema)
    )
    return compare_schemas(actual, expected)


def batches(source_df: DataFrame, by: str) -> Iterator[tuple[Mark | None, DataFrame]]:
    """Split the source by batch ID or extract time, yielding the batches in ascending order.

    An empty source yields one empty batch with no ``Mark``, so the target table is still created.
    """
    data_type = source_df.select(column(by)).schema[0].dataType
    if isinstance(data_type, FractionalType):
        raise ConfigError(f"batches need whole numbers, times or text in {by}")
    batch_ids_df = source_df.select(column(by)).distinct().orderBy(column(by))
    positions = batch_ids_df.select(_as_position(column(by), data_type)).take(
        _MAX_BATCHES + 1
    )
    if len(positions) > _MAX_BATCHES:
        raise ConfigError(
            f"{by} has more than {_MAX_BATCHES} values; load by a coarser column"
        )
    if not positions:
        yield None, source_df
    for (position,) in positions:
        if position is None:
            raise BadDataError(f"rows with a null {by} belong to no batch")
        yield Mark(by, position), source_df.filter(
            column(by) == _from_position(position, data_type)
        )


def newer_than_stored(
    source: DataFrame, stored: DataFrame | None, by: str
) -> DataFrame:
    """Return the source rows above the target's high-water mark, or all rows on a full load.

    The high-water mark is collected first and used as a literal, so the scan can skip older files.
    """
    if stored is None:
        return source
    data_type = stored.select(column(by)).schema[0].dataType
    (high_water_mark,) = stored.agg(_as_position(F.max(column(by)), data_type)).first()
    return source.filter(column(by) > _from_position(high_water_mark, data_type))


def batch_days_predicate(batch: DataFrame, time_col: str) -> Column:
    """Build a predicate matching rows whose ``time_col`` falls on a day present in the batch.

    Null counts as its own day. The raw column is compared against ranges of consecutive days, so
    scans can skip files outside those ranges.
    """
    data_type = batch.select(column(time_col)).schema[0].dataType
    epoch_days_df = batch.select(F.unix_date(F.to_date(column(time_col)))).distinct()
    days = {day for (day,) in epoch_days_df.collect()}
    non_null_days = days - {None}
    starts = sorted(day for day in non_null_days if day - 1 not in non_null_days)
    ends = sorted(day + 1 for day in non_null_days if day + 1 not in non_null_days)

    def to_midnight(day: int) -> Column:
        return F.date_from_unix_date(F.lit(day)).cast(data_type)

    predicate = column(time_col).isNull() if None in days else F.lit(False)
    for start, end in zip(starts, ends, strict=True):
        predicate |= (column(time_col) >= to_midnight(start)) & (
            column(time_col) < to_midnight(end)
        )
    return predicate


def _as_position(value: Column, data_type: DataType) -> Column:
    """Encode a value as an integer or string to avoid time zone conversion in Python."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    return value if isinstance(data_type, IntegralType) else value.cast("string")


def _from_position(position: int | str | None, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(F.lit(position).cast("bigint"))
    return F.lit(position).cast(data_type)


@contextmanager
def last_deliveries(rows: DataFrame, key: str, delivery: str) -> Iterator[DataFrame]:
    """Combine several deliveries into one upsert batch, to be loaded inside the ``with`` block.

    For each key, keep all rows from its latest ``delivery``. Rows with a null key are always kept.
    The result is equivalent to upserting the deliveries in order.
    """
    with scratch_folder(rows.sparkSession) as scratch_dir:
        rows = materialize(rows, scratch_dir)
        # Only duplicate keys need checking, and there are usually few enough to broadcast.
        key_stats_df = rows.groupBy(column(key)).agg(
            F.count("*").alias("_rows"), F.max(column(delivery)).alias("_last")
        )
        duplicate_keys_df = materialize(
            key_stats_df.filter("_rows > 1").drop("_rows"), scratch_dir
        )
        joined_df = skew_aware_join(rows, duplicate_keys_df, [key], "left")
        latest = F.col("_last")
        yield joined_df.filter(latest.isNull() | (column(delivery) == latest)).drop(
            "_last"
        )
