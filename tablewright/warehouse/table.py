"""Stored tables and the atomic loads that modify them.

A table is an external Parquet table in Spark's catalog. A load writes new files to a dedicated
directory and then points the catalog at them, so it never moves or overwrites an existing file.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from itertools import groupby
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import ConcurrentWriteError, ConfigError, ConstraintError
from tablewright.schemas import check_contract
from tablewright.sqltext import column, literal, in_list_sql, quoted
from tablewright.warehouse.config import TableConfig
from tablewright.warehouse.layout import (
    BATCH,
    PARTITION,
    Layout,
    derived_columns,
    values_of,
    with_derived_columns,
    write_of,
)

if TYPE_CHECKING:
    from tablewright.warehouse.catalog import Warehouse

STATE_PROPERTY = "tablewright.state"
TYPE_PROPERTY = "tablewright.table_type"


def _new_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Mark:
    """A load's high-water mark in an ordered feed, such as a load number or streaming batch ID.

    The mark is committed together with the load's rows. A load at or below the committed mark is
    skipped, which makes restarts idempotent. ``continues`` means that earlier loads were committed
    and will not be replayed, so the load is rejected if their table no longer exists.
    """

    feed: str
    position: int | str
    continues: bool = False


@dataclass(frozen=True)
class TableState:
    """Table metadata stored in the catalog's table properties.

    Attributes:
        only_batch: set while the table is the output of one write and has no batch column.
        marks: the high-water mark of each feed.
        notes: metadata owned by the operator that maintains the table.
        hidden: partitions that the catalog may list although they are not part of the table,
            because their load is not committed yet or a committed load has dropped them.
        version: changes with every build and load.
        fallback: for a table with dependent views, the state to use until they read this version.
    """

    schema: StructType
    config: TableConfig
    only_batch: str | None = None
    marks: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    hidden: Sequence[str] = ()
    version: str = field(default_factory=_new_id)
    fallback: str | None = None

    def to_property(self) -> str:
        return f"'{STATE_PROPERTY}' = '{self.to_text()}'"

    def to_text(self) -> str:
        # Spark redacts property values that contain words like "url", so the JSON is hex-encoded.
        values = {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "config": asdict(self.config),
        }
        return json.dumps(values).encode().hex()

    @classmethod
    def from_text(cls, text: str) -> TableState:
        values = json.loads(bytes.fromhex(text))
        values["schema"] = StructType.fromJson(values["schema"])
        values["config"] = TableConfig.from_dict(values["config"])
        return cls(**values)


class Table:
    """A handle to a stored table. It tracks its own loads; reopen it to see other writers'."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        state: TableState,
        resolved_name: str = "",
    ):
        self.warehouse = warehouse
        self.name = name
        self.state = state
        self.schema = state.schema
        self.config = state.config
        self.layout = Layout(state.schema, state.config)
        self._spark = warehouse.spark
        self._qualified = warehouse.qualified(resolved_name or name)
        self._may_be_cached = bool(resolved_name)

    def partitions(self) -> list[str]:
        """Return the names of the table's visible partitions."""
        batch_id = self.state.only_batch
        hidden = set(self.state.hidden)
        if batch_id and not self.layout.folder_names:
            return [f"{BATCH}={batch_id}"]
        names = (
            row[0]
            for row in self._spark.sql(f"SHOW PARTITIONS {self._qualified}").collect()
        )
        return [
            f"{BATCH}={batch_id}/{name}" if batch_id else name
            for name in names
            if name not in hidden
        ]

    def folder(self, write_id: str) -> str:
        """Return the directory that contains the partitions of one write."""
        return f"{self.warehouse.location}/{self.name.lower()}/{write_id}"

    def location(self, partition: str) -> str:
        """Return the directory that contains the files of one partition."""
        return f"{self.folder(write_of(partition))}/{partition}"

    def has_loaded(self, mark: Mark | None) -> bool:
        """Return whether this mark is at or below its feed's committed high-water mark."""
        marks = self.state.marks
        return (
            mark is not None
            and mark.feed in marks
            and mark.position <= marks[mark.feed]
        )

    def view_sql(self) -> str:
        """Build a query for the committed rows and logical columns of this table version."""
        source_sql = self._stored_sql(
            self.warehouse.qualified(self.name), self.state.hidden
        )
        columns = ", ".join(self.layout.select_list())
        return f"SELECT /* {self.state.version} */ {columns} FROM {source_sql}"

    def read(self, *extra_exprs: str) -> DataFrame:
        """Read the table, with any extra SQL expressions such as ``_metadata.file_path``."""
        if self._may_be_cached:
            # Another session may have rebuilt the table since this one last resolved its name.
            self._spark.catalog.refreshTable(self._qualified)
            self._may_be_cached = False
        source_sql = self._stored_sql(self._qualified, self.state.hidden)
        columns = ", ".join([*self.layout.select_list(), *extra_exprs])
        return self._spark.sql(f"SELECT {columns} FROM {source_sql}")

    def read_partitions(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read some or all partitions, adding each row's partition name as ``_partition``."""
        df = self.read(
            f"{self.layout.partition_name_sql(self.state.only_batch)} AS {PARTITION}"
        )
        return (
            df if partitions is None else df.filter(in_list_sql(PARTITION, partitions))
        )

    def _stored_sql(self, qualified_name: str, hidden: Sequence[str]) -> str:
        partition_cols = self._partition_columns()
        if not partition_cols:
            return qualified_name
        if hidden:
            return f"{qualified_name} WHERE NOT {in_list_sql(self.layout.partition_name_sql(), hidden)}"
        # Spark computes a partitioned table's size only during partition pruning, and otherwise
        # assumes it is huge. A filter matching every partition gives join planning the real size.
        first_col = quoted(partition_cols[0])
        return (
            f"{qualified_name} WHERE {first_col} IS NULL OR string({first_col}) != ''"
        )

    def _partition_columns(self) -> list[str]:
        return ([] if self.state.only_batch else [BATCH]) + self.layout.folder_names

    def create(self, df: DataFrame, batched: bool) -> None:
        """Write the initial data and publish the table, replacing any relation of the same name."""
        with _discard_on_failure(Load(self)) as load:
            staged_write = load.add(df)
        if not (batched or self.config.slice_by):
            self.state = replace(self.state, only_batch=staged_write.write_id)
        self.publish(load.added)

    def publish(self, partitions: Sequence[str]) -> None:
        """Register the table with these partitions, replacing any relation of the same name."""
        entry = self._entry(self.state, partitions)
        self.warehouse.swap_in(
            self.name,
            lambda staging_name: self.register(staging_name, partitions),
            entry,
        )

    def reconfigured(self, declared_config: TableConfig) -> Table:
        """Apply a model's declared settings and return the table. Other settings are unchanged.

        Existing rows must satisfy new constraints. Changes that require a rewrite are rejected.
        """
        config = replace(self.config, **declared_config.declared())
        if config == self.config:
            return self
        for setting in ("partition_by", "primary_index"):
            if getattr(config, setting) != getattr(self.config, setting):
                raise ConfigError(
                    f"{self.name} needs a full refresh to change its {setting}"
                )
        if config.contract != self.config.contract:
            derived = derived_columns(config)
            base_schema = StructType(
                [field for field in self.schema if field.name not in derived]
            )
            check_contract(self.name, base_schema, config.contract)
        state = replace(self.state, config=config, version=_new_id(), fallback=None)
        table = Table(self.warehouse, self.name, state)
        if config.constraints != self.config.constraints:
            table.check_constraints(self.read())
        table.publish(self.partitions())
        self.warehouse.drop_rollups(self, keep=config)
        return table

    def check_constraints(self, df: DataFrame) -> None:
        """Raise ``ConstraintError`` if a NOT NULL column contains a null."""
        # Parquet footers store null counts, so files without nulls pass without a row scan.
        if required := self.config.required_columns:
            violations_df = df.filter(
                " OR ".join(f"{quoted(n)} IS NULL" for n in required)
            )
            if row := violations_df.select(*map(column, required)).first():
                null_cols = ", ".join(
                    n for n, v in zip(required, row, strict=True) if v is None
                )
                raise ConstraintError(
                    f"{self.name}: null in not-null column {null_cols}"
                )

    @contextmanager
    def load(
        self, mark: Mark | None = None, notes: dict | None = None
    ) -> Iterator[Load]:
        """Stage changes and commit them atomically when the block exits without an error."""
        with _discard_on_failure(Load(self)) as load:
            yield load
            current = self.warehouse.table_to_load(self.name)
            if current is None or current.state.version != self.state.version:
                raise ConcurrentWriteError(f"{self.name} was changed by another writer")
        self._qualified = self.warehouse.qualified(self.name)
        old_state = replace(current.state, fallback=None)
        new_state = replace(
            old_state,
            only_batch=None,
            marks=old_state.marks | ({mark.feed: mark.position} if mark else {}),
            notes=old_state.notes | (notes or {}),
            version=_new_id(),
        )
        partitions = sorted(set(self.partitions()) - set(load.dropped)) + load.added
        if old_state.only_batch:
            # The first load after a full build re-registers the table with a batch column.
            self.state = new_state
            self.publish(partitions)
        else:
            self.warehouse.registry.save(self.name, self._entry(new_state, partitions))
            self._commit(
                replace(old_state, hidden=load.added),
                replace(new_state, hidden=load.dropped),
            )
        self.release(load.dropped)

    def _commit(self, pending: TableState, committed: TableState) -> None:
        """Register new partitions as hidden, then atomically expose them and hide dropped ones.

        With dependent views, the commit point is the statement that switches their source relation.
        """
        self._record(pending)
        has_views = self.warehouse.show_to_views(self.name, self)
        self._add_partitions(self._qualified, pending.hidden)
        self._record(
            replace(committed, fallback=pending.to_text() if has_views else None)
        )
        if has_views:
            self.warehouse.show_to_views(self.name, self)
        self.drop_hidden()

    @staticmethod
    def _entry(state: TableState, partitions: Sequence[str]) -> dict:
        return {"state": state.to_text(), "partitions": list(partitions)}

    def drop_hidden(self) -> None:
        """Unregister hidden partitions to finalize a commit or roll back an interrupted one."""
        if clauses := ", ".join(map(Layout.partition_clause, self.state.hidden)):
            self._spark.sql(f"ALTER TABLE {self._qualified} DROP IF EXISTS {clauses}")
            self._record(replace(self.state, hidden=(), fallback=None))

    def release(self, partitions: Sequence[str]) -> None:
        """Clean up the files of unregistered partitions, but only those written by this run."""
        fs = self.warehouse.files
        for write_id, released in groupby(sorted(partitions), write_of):
            write_dir = self.folder(write_id)
            released = set(released)
            if released >= set(self.written_partitions(write_id)):
                fs.release(write_dir)
            else:
                fs.release_parts(write_dir, released)

    def written_partitions(self, write_id: str) -> list[str]:
        """List the partitions in a write's directory, whether or not they are registered."""
        partition_glob = "/".join(["*=*"] * (1 + len(self.layout.folder_names)))
        return self.warehouse.files.find(self.folder(write_id), partition_glob)

    def _record(self, state: TableState) -> None:
        self._spark.sql(
            f"ALTER TABLE {self._qualified} SET TBLPROPERTIES ({state.to_property()})"
        )
        self.state = state

    def register(self, qualified_name: str, partitions: Sequence[str]) -> None:
        """Register the table and its partitions in the catalog. The name must not be in use."""
        schema = self.layout.stored_schema(batched=not self.state.only_batch)
        if partition_cols := ", ".join(map(quoted, self._partition_columns())):
            storage_sql = (
                f"PARTITIONED BY ({partition_cols}) LOCATION {literal(self.folder(''))}"
            )
        else:
            storage_sql = f"LOCATION {literal(self.location(partitions[0]))}"
        self._spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {storage_sql} "
            f"COMMENT {literal(self.config.description)} TBLPROPERTIES ("
            f"{self.state.to_property()}, '{TYPE_PROPERTY}' = '{self.config.table_type}')"
        )
        if partition_cols:
            self._add_partitions(qualified_name, partitions)

    def _add_partitions(self, qualified_name: str, partitions: Sequence[str]) -> None:
        clauses = [
            f"{Layout.partition_clause(values_of(p) if self.state.only_batch else p)} "
            f"LOCATION {literal(self.location(p))}"
            for p in partitions
        ]
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


class StagedWrite:
    """The files of one write, which can be read before they are published."""

    def __init__(self, table: Table, write_id: str):
        self._table = table
        self.write_id = write_id
        self.partitions = table.written_partitions(write_id)

    @cached_property
    def rows(self) -> DataFrame:
        table = self._table
        reader = table.warehouse.spark.read.schema(
            table.layout.stored_schema(batched=True)
        )
        return reader.parquet(table.folder(self.write_id)).selectExpr(
            *table.layout.select_list()
        )


class Load:
    """Tracks the partitions that one load adds to and drops from a table."""

    def __init__(self, table: Table):
        self.table = table
        self.added: list[str] = []
        self.dropped: list[str] = []
        self._folders: list[str] = []

    def add(
        self, df: DataFrame, deal: Callable[[DataFrame], DataFrame] | None = None
    ) -> StagedWrite:
        """Write new rows, matching columns by name. ``deal`` overrides the repartitioning."""
        return self._write(new=df, deal=deal)

    def drop(self, partitions: Iterable[str]) -> None:
        """Mark whole partitions to be dropped on commit."""
        self.dropped.extend(partitions)

    def rewrite(
        self,
        partitions: Sequence[str],
        retained_df: DataFrame,
        new: DataFrame | None = None,
        *,
        shuffled: bool = False,
    ) -> None:
        """Replace partitions with ``retained_df``, and append ``new`` rows in the same job.

        Retained rows come from :meth:`Table.read_partitions`. They are still grouped by partition,
        so they are written without a shuffle, unless the caller has ``shuffled`` them.
        """
        if partitions or new is not None:
            self._write(new, retained_df if partitions else None, shuffled)
        self.drop(partitions)

    def discard(self) -> None:
        """Delete the files staged by this load."""
        for write_dir in self._folders:
            self.table.warehouse.files.release(write_dir)

    def _write(
        self,
        new: DataFrame | None,
        retained_df: DataFrame | None = None,
        shuffled: bool = False,
        deal: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StagedWrite:
        table = self.table
        layout = self.table.layout
        config = self.table.config
        write_id = _new_id()
        write_dir = table.warehouse.files.create(table.folder(write_id))
        self._folders.append(write_dir)

        # Rows stay grouped by slice, or by original load if there are no slices or partition
        # columns. The unit of rewriting thus never grows, and unmodified units are never rewritten.
        by_origin = bool(config.slice_by) or (
            retained_df is not None and not layout.folder_names
        )
        partition_cols = [BATCH] * by_origin + layout.folder_names

        def select_storage_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
            exprs = [*map(quoted, table.schema.names), *extra_exprs]
            return layout.with_folder_columns(
                with_derived_columns(df, config).selectExpr(*exprs)
            )

        dfs = []
        if new is not None:
            new = (deal or layout.dealt)(select_storage_columns(new))
            if config.slice_by:
                new = layout.in_slices(new, write_id)
            elif by_origin:
                new = new.withColumn(BATCH, F.lit(write_id))
            dfs.append(new)
        if retained_df is not None:
            batch = f"substr(substring_index({PARTITION}, '/', 1), {len(BATCH) + 2})"
            origin = f"substring_index({batch}, '.', -1)"
            retained_df = select_storage_columns(
                retained_df, *[f"'{write_id}.' || {origin} AS {BATCH}"] * by_origin
            )
            dfs.append(
                retained_df.hint("rebalance", *map(column, partition_cols))
                if shuffled
                else retained_df
            )
        output_df = layout.in_file_order(reduce(DataFrame.unionByName, dfs))
        output_path = write_dir if by_origin else f"{write_dir}/{BATCH}={write_id}"
        output_df.write.mode("append").partitionBy(*partition_cols).parquet(output_path)

        staged_write = StagedWrite(table, write_id)
        if config.required_columns:
            table.check_constraints(staged_write.rows)
        self.added.extend(staged_write.partitions)
        return staged_write


@contextmanager
def _discard_on_failure(load: Load) -> Iterator[Load]:
    try:
        yield load
    except BaseException:
        load.discard()
        raise
