"""Incremental strategies for applying a batch to an existing table.

A strategy writes the batch first and uses those files to determine which rows to replace. The batch
is therefore evaluated only once, even if it is expensive, non-deterministic or reads its target.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from tablewright.errors import ConfigError
from tablewright.operators.skew import skew_aware_join
from tablewright.sizing import is_small
from tablewright.sqltext import Names, column, name_list, quoted
from tablewright.storage import materialize, scratch_folder
from tablewright.warehouse import Load, Table, TableConfig
from tablewright.warehouse.layout import PARTITION, key_columns, values_of


class Strategy(ABC):
    """Base class for strategies that determine which existing rows a batch replaces."""

    def validate(self, batch_df: DataFrame, config: TableConfig) -> None:
        """Validate the settings before anything is written."""

    def slice_key(self) -> Names:
        """Return the key to slice the table by, to limit how much data each load rewrites."""
        return ()

    def initial_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write on the initial load, when the batch creates the table."""
        return batch_df

    @abstractmethod
    def apply(self, load: Load, batch_df: DataFrame) -> None:
        """Stage the batch's inserts and deletes in ``load``."""


@dataclass
class Append(Strategy):
    """Append all rows without deleting any."""

    def apply(self, load: Load, batch_df: DataFrame) -> None:
        load.add(batch_df)


@dataclass
class InsertOverwrite(Strategy):
    """Drop whole partitions, then insert all rows.

    By default the partitions present in the batch are dropped (dynamic partition overwrite). If
    ``partitions`` lists values, or tuples of values for multiple partition columns, exactly those
    are dropped, and the batch's rows for other partitions are appended.
    """

    partitions: Sequence = ()

    def __post_init__(self) -> None:
        partitions = (
            [self.partitions] if isinstance(self.partitions, str) else self.partitions
        )
        self.partitions = [
            p if isinstance(p, tuple | list) else (p,) for p in partitions
        ]

    def validate(self, batch_df: DataFrame, config: TableConfig) -> None:
        if not config.partition_by:
            raise ConfigError("insert_overwrite needs partition_by")
        if any(len(values) != len(config.partition_by) for values in self.partitions):
            raise ConfigError(
                f"each listed partition needs a value for {config.partition_by}"
            )

    def apply(self, load: Load, batch_df: DataFrame) -> None:
        static_values = {
            self._partition_values(load.table, values) for values in self.partitions
        }
        write_result = load.add(batch_df)
        overwrite_values = static_values or set(map(values_of, write_result.partitions))
        load.drop(
            p for p in load.table.partitions() if values_of(p) in overwrite_values
        )

    @staticmethod
    def _partition_values(table: Table, values: Sequence) -> str:
        """Format the values with Spark so they match its partition directory names exactly."""
        layout = table.layout
        typed_literals = [
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(layout.partition_fields, values, strict=True)
        ]
        values_df = layout.with_folder_columns(
            table.warehouse.spark.sql("VALUES (0)").select(*typed_literals)
        )
        return values_of(
            values_df.selectExpr(layout.partition_name_sql(batch="any")).collect()[0][0]
        )


@dataclass
class DeleteInsert(Strategy):
    """Delete existing rows whose key appears in the batch, then insert all rows.

    Attributes:
        unique_key: columns or SQL expressions. A key with a null component never matches, and
            duplicate keys within the batch are all kept. Without a key this is an append.
        predicates: SQL conditions that an existing row must all satisfy to be deleted.
            They also filter the scan, so one on a partition column enables partition pruning.
        staging: ``view`` assumes the batch is deterministic, such as a filter over files, and
            writes it in the same job as the retained rows.
            ``table`` writes the batch first.
    """

    unique_key: Names | None = ()
    predicates: Names = ()
    staging: str = "table"

    def __post_init__(self) -> None:
        self.unique_key = name_list(self.unique_key)
        self.predicates = name_list(self.predicates)
        if self.staging not in ("table", "view"):
            raise ConfigError(
                f"a batch is staged as a table or a view, not {self.staging!r}"
            )
        self._key_names = [
            f"_key_{position}" for position in range(len(self.unique_key))
        ]

    def validate(self, batch_df: DataFrame, config: TableConfig) -> None:
        _require_columns(
            batch_df, self._keys(batch_df), f"unique_key {self.unique_key}"
        )
        _require_columns(batch_df, [self._deletable()], f"predicates {self.predicates}")

    def slice_key(self) -> Names:
        return self.unique_key

    def apply(self, load: Load, batch_df: DataFrame) -> None:
        if not self.unique_key:
            load.add(batch_df)
            return
        table = load.table
        pending_df = batch_df if self.staging == "view" else None
        incoming_df = self._complete_keys(
            load.add(batch_df).rows if pending_df is None else batch_df
        )
        existing_df = self._complete_keys(
            table.read_partitions().filter(self._deletable()), PARTITION
        )
        with scratch_folder(table.warehouse.spark) as scratch_dir:
            # Most batch keys are new, so the matches are usually small enough to broadcast.
            # In that case at most the key columns are shuffled, never the table's wide rows.
            matched_df = materialize(
                _stored_matches(existing_df, incoming_df, self._key_names), scratch_dir
            )
            affected_partitions = partitions_of(matched_df)
            retained_df = self._survivors(
                table.read_partitions(affected_partitions), matched_df.drop(PARTITION)
            )
            load.rewrite(
                affected_partitions,
                retained_df,
                pending_df,
                shuffled=not is_small(matched_df),
            )

    def _keys(self, df: DataFrame) -> list[Column]:
        return key_columns(df, self.unique_key)

    def _deletable(self) -> Column:
        return F.expr(" AND ".join(f"({sql})" for sql in self.predicates) or "true")

    def _complete_keys(self, df: DataFrame, *other_columns: str) -> DataFrame:
        keys_df = df.select(*self._keys(df), *other_columns).toDF(
            *self._key_names, *other_columns
        )
        return keys_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in self._key_names)
        )

    def _survivors(
        self, existing_df: DataFrame, delete_keys_df: DataFrame
    ) -> DataFrame:
        # Rows that fail the predicates get a null join key, so the anti join retains them.
        join_keys = (F.when(self._deletable(), key) for key in self._keys(existing_df))
        keyed_df = existing_df.withColumns(
            dict(zip(self._key_names, join_keys, strict=True))
        )
        return skew_aware_join(
            keyed_df, delete_keys_df, self._key_names, "left_anti"
        ).drop(*self._key_names)


@dataclass
class KeepNewest(Strategy):
    """Upsert the latest row per key, ordered by ``order_by`` with nulls treated as oldest.

    Rows with a null key are dropped. Duplicate and out-of-order versions are allowed.
    """

    unique_key: Names
    order_by: Names

    def __post_init__(self) -> None:
        self.unique_key = name_list(self.unique_key)
        self.order_by = name_list(self.order_by)
        if not (self.unique_key and self.order_by):
            raise ConfigError("keep_newest needs unique_key and order_by")

    def validate(self, batch_df: DataFrame, config: TableConfig) -> None:
        required_cols = (*self.unique_key, *self.order_by)
        _require_columns(
            batch_df, list(map(column, required_cols)), f"one of {required_cols}"
        )

    def _version(self) -> Column:
        return F.struct(*map(column, self.order_by))

    def initial_rows(self, batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.filter(
            " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.unique_key)
        )
        latest_row = F.max_by(
            F.struct(*map(column, batch_df.columns)), self._version()
        ).alias("_newest")
        return (
            valid_df.groupBy(*map(column, self.unique_key))
            .agg(latest_row)
            .select("_newest.*")
        )

    def slice_key(self) -> Names:
        return self.unique_key

    def apply(self, load: Load, batch_df: DataFrame) -> None:
        table, keys = load.table, self.unique_key
        existing_df = table.read_partitions()
        existing_df = existing_df.select(
            *map(column, keys), self._version().alias("_old"), PARTITION
        )
        with scratch_folder(batch_df.sparkSession) as scratch_dir:
            latest_df = materialize(self.initial_rows(batch_df), scratch_dir)
            incoming_df = latest_df.select(
                *map(column, keys), self._version().alias("_new")
            )
            matched_df = materialize(
                _stored_matches(existing_df, incoming_df, keys), scratch_dir
            )
            superseded_df = matched_df.filter("_new > _old")
            stale_updates_df = matched_df.filter("_new <= _old")
            affected_partitions = partitions_of(superseded_df)
            retained_df = skew_aware_join(
                table.read_partitions(affected_partitions),
                superseded_df,
                keys,
                "left_anti",
            )
            upserts_df = skew_aware_join(latest_df, stale_updates_df, keys, "left_anti")
            load.rewrite(
                affected_partitions,
                retained_df,
                upserts_df,
                shuffled=not is_small(matched_df),
            )


def _stored_matches(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct existing rows that match an incoming key, plus extra incoming columns.

    ``incoming_df`` must start with the key columns, and may have others only if its keys are
    unique. This is the only scan of the existing keys. It is filtered to the incoming key range,
    so Parquet min/max statistics can skip the slices outside that range.
    """
    if isinstance(incoming_df.schema[0].dataType, IntegralType | StringType | DateType):
        first_key = column(keys[0])
        min_key, max_key = (
            incoming_df.select(agg_fn(first_key)).scalar() for agg_fn in (F.min, F.max)
        )
        existing_df = existing_df.filter(first_key.between(min_key, max_key))
    if is_small(incoming_df):
        join_type = "inner" if len(incoming_df.columns) > len(keys) else "left_semi"
        return existing_df.join(
            F.broadcast(incoming_df), list(keys), join_type
        ).distinct()
    # Deduplicate before the shuffle, so a hot key has one row per partition in the join.
    return existing_df.distinct().join(incoming_df.distinct(), list(keys))


def create_strategy(
    name: str = "append",
    *,
    unique_key: Names | None = (),
    predicates: Names = (),
    partitions: Sequence = (),
    order_by: Names = (),
    staging: str = "table",
) -> Strategy:
    """Create the named strategy from a model's settings, ignoring those that do not apply."""
    match name:
        case "append":
            return Append()
        case "insert_overwrite":
            return InsertOverwrite(partitions)
        case "delete+insert":
            return DeleteInsert(unique_key, predicates, staging)
        case "keep_newest":
            return KeepNewest(unique_key, order_by)
    raise ConfigError(
        f"unknown incremental strategy {name!r}: "
        "use append, insert_overwrite, delete+insert or keep_newest"
    )


def partitions_of(df: DataFrame) -> list[str]:
    """Return the distinct partition names of rows read with :meth:`Table.read_partitions`."""
    names_df = df.select(PARTITION)
    return [
        row[0]
        for row in (names_df.coalesce(1) if is_small(df) else names_df)
        .distinct()
        .collect()
    ]


def _require_columns(df: DataFrame, expressions: Sequence[Column], label: str) -> None:
    try:
        df.select(*expressions)
    except AnalysisException as error:
        raise ConfigError(f"{label} does not fit the columns {df.columns}") from error
