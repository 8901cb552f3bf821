"""Table and view management for a single database in Spark's catalog."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from threading import Lock
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigError, MissingRelationError
from tablewright.schemas import check_contract
from tablewright.sqltext import column, literal, quoted
from tablewright.storage import FileSystem, shared_folder
from tablewright.warehouse.config import TableConfig
from tablewright.warehouse.layout import derived_columns, with_derived_columns, write_of
from tablewright.warehouse.registry import Registry
from tablewright.warehouse.table import STATE_PROPERTY, Mark, Table, TableState

log = logging.getLogger(__name__)

_AUXILIARY_MARKER = "__tw_"

# View property for external sources: where to check for matching files that Spark skips as hidden.
_SEARCH_PROPERTY = "tablewright.hidden_file_search"


def auxiliary_relation_name(name: str, suffix: str) -> str:
    """Return the name of an internal helper relation, which is excluded from listings."""
    return f"{name}{_AUXILIARY_MARKER}{suffix}"


def rollup_table_name(name: str, rollup_name: str) -> str:
    """Return the name of the table that stores a rollup."""
    return auxiliary_relation_name(name, f"rollup_{rollup_name}")


def files_table_name(name: str) -> str:
    """Return the name of the table over an external source's raw files."""
    return auxiliary_relation_name(name, "files")


class Warehouse:
    """Resolves, replaces and reads the relations in one database.

    Each table supports one writer at a time, and reads have no side effects. A ``Warehouse``
    instance represents one run: it only deletes obsolete files that it wrote itself. Files from
    earlier runs are retained, as readers may still use them (see :meth:`unreferenced_folders`).

    If the database is missing from the catalog, as in a new process without a metastore, the
    relations that earlier runs stored at its location are re-registered.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.files = FileSystem(spark)
        self._referring = Lock()
        is_new = not spark.catalog.databaseExists(quoted(database))
        if is_new:
            location_clause = f" LOCATION {literal(location)}" if location else ""
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}"
            )
        self.location = unquote(
            spark.catalog.getDatabase(quoted(database)).locationUri
        ).rstrip("/")
        self.registry = Registry(self.files, self.location)
        if is_new:
            self._register_again()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "run") -> "Warehouse":
        """Create an empty, uniquely named warehouse in the cluster's shared directory."""
        location = shared_folder(spark, prefix)
        return cls(spark, location.rpartition("/")[2], location)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the warehouse at ``location`` under a new, unique database name."""
        return cls(spark, f"warehouse_{uuid.uuid4().hex[:12]}", location)

    def detach(self) -> None:
        """Unregister all non-managed relations, as a process exit would. No files are deleted."""
        for name in self._registered():
            if self._describe(name)["type"] != "MANAGED":
                self._unregister(name)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a relation."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def relations(self) -> list[str]:
        """List table and view names, excluding auxiliary relations such as rollup tables."""
        return sorted(
            name for name in self._registered() if _AUXILIARY_MARKER not in name
        )

    def kind(self, name: str) -> str | None:
        """Return ``TABLE``, ``VIEW``, or None if the relation does not exist."""
        if metadata := self._describe(name):
            return "VIEW" if metadata["type"] == "VIEW" else "TABLE"
        return None

    def properties(self, name: str) -> dict[str, str]:
        """Return a relation's catalog properties, or an empty dict if it does not exist."""
        return self._describe(name).get("table_properties", {})

    def description(self, name: str) -> str | None:
        """Return the catalog comment of a table or view, if it has one."""
        return self._describe(name).get("comment") or None

    def find_table(self, name: str) -> Table | None:
        """Return the named table, or None if it is missing, a view or another tool's table."""
        return self._open(name, self._describe(name))

    def table_to_load(self, name: str) -> Table | None:
        """Open a table for writing, recovering from any interrupted run.

        Returns None if the relation is missing or is a view.
        """
        if (registered_name := self._found_as(name)) is None:
            return None
        if registered_name != name:
            self._rename(registered_name, name)
        if table := self.find_table(name):
            table.drop_hidden()
            if not self._is_shown(name, table.state):
                self.show_to_views(name, table)
        elif self.kind(name) == "TABLE":
            raise ConfigError(
                f"{name} is another tool's table; only a full build may replace it"
            )
        return table

    def table_to_change(self, name: str) -> Table:
        """Like :meth:`table_to_load`, but raise if the table does not exist."""
        return self.table_to_load(name) or self.table(name)

    def table(self, name: str) -> Table:
        """Return the named table, or raise ``MissingRelationError``."""
        if table := self.find_table(name):
            return table
        raise MissingRelationError(f"{self.database} has no table {name}")

    def ref(self, name: str) -> str:
        """Return a ``FROM`` clause reference to a relation that is safe to use in view definitions.

        It points to an auxiliary view that exposes only committed rows and omits internal columns.
        Every later load or rebuild updates that view, even if the relation changes layout or type.
        """
        if self._found_as(name) is None:
            return self.qualified(name)
        view_name = auxiliary_relation_name(name, "rows")
        with self._referring:
            if not self._exists(view_name):
                self.spark.sql(
                    f"CREATE VIEW {self.qualified(view_name)} AS {self._rows_sql(name)}"
                )
        return self.qualified(view_name)

    def show_to_views(self, name: str, table: Table | None = None) -> bool:
        """Point the :meth:`ref` view at the current state. Return False if no such view exists."""
        view_name = auxiliary_relation_name(name, "rows")
        if view_exists := self._exists(view_name):
            self.spark.sql(
                f"ALTER VIEW {self.qualified(view_name)} AS {self._rows_sql(name, table)}"
            )
        return view_exists

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        if table := self.find_table(name):
            return table.read()
        if (registered_name := self._found_as(name)) is None:
            raise MissingRelationError(f"{self.database} has no table or view {name}")
        if encoded_search := self.properties(name).get(_SEARCH_PROPERTY):
            self.files.refuse_hidden(*json.loads(bytes.fromhex(encoded_search)))
        # New source files may have arrived since Spark cached the view's file listing.
        self.spark.catalog.refreshTable(self.qualified(registered_name))
        return self.spark.table(self.qualified(registered_name))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        config: TableConfig | None = None,
        *,
        batched: bool = False,
        mark: Mark | None = None,
        notes: dict | None = None,
    ) -> Table:
        """Create or replace a table. Any existing relation stays readable until the write finishes.

        ``batched`` adds the batch column up front, for tables that will be loaded incrementally.
        """
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ConfigError(
                f"table name {name!r} must be letters, digits and underscores"
            )
        if mark and mark.continues:
            raise MissingRelationError(
                f"{name} is gone, and with it earlier loads of {mark.feed}"
            )
        config = config or TableConfig()
        check_contract(name, df.schema, config.contract)
        if config.contract:
            df = df.select(
                *(column(col_name).alias(col_name) for col_name in config.contract)
            )
        if conflicts := derived_columns(config).keys() & set(df.columns):
            raise ConfigError(
                f"partition expressions need new names, not {sorted(conflicts)}"
            )
        df = with_derived_columns(df, config)
        marks = {mark.feed: mark.position} if mark else {}
        state = TableState(
            df.schema.toNullable(), config, marks=marks, notes=notes or {}
        )
        table = Table(self, name, state)
        self._supersede(name, lambda: table.create(df, batched))
        return table

    def replace_view(
        self,
        name: str,
        query: str,
        description: str = "",
        hidden_file_search: Sequence[str] = (),
    ) -> None:
        """Create a view from a query, replacing any table or view with the same name.

        If set, ``hidden_file_search`` is passed to :meth:`FileSystem.refuse_hidden` before each
        read.
        """
        clauses = [f"COMMENT {literal(description)}"] if description else []
        if hidden_file_search:
            encoded_search = json.dumps(hidden_file_search).encode().hex()
            clauses.append(f"TBLPROPERTIES ('{_SEARCH_PROPERTY}' = '{encoded_search}')")
        self._supersede(
            name, lambda: self.define(name, "VIEW", " ".join([*clauses, "AS", query]))
        )

    def define(self, name: str, kind: str, definition: str) -> None:
        """Create and swap in a ``VIEW`` or ``TABLE``. ``definition`` is the DDL after its name."""
        entry = {"kind": kind, "definition": definition, "in": self.database}
        self.swap_in(
            name,
            lambda target: self.spark.sql(f"CREATE {kind} {target} {definition}"),
            entry,
        )

    def drop(self, name: str) -> None:
        """Unregister a table or view and its auxiliary relations, if they exist."""

        def drop_relations() -> None:
            for relation in filter(self._found_as, (name, files_table_name(name))):
                self.registry.save(relation, None)
                self._unregister(relation)
                self._unregister(auxiliary_relation_name(relation, "previous"))

        self._supersede(name, drop_relations)

    def drop_rollups(self, table: Table, keep: TableConfig) -> None:
        """Drop the stored rollups of a table, except those that ``keep`` still declares."""
        for name in {r.name for r in table.config.rollups} - {
            r.name for r in keep.rollups
        }:
            self.drop(rollup_table_name(table.name, name))

    def swap_in(
        self, name: str, register: Callable[[str], object], entry: dict
    ) -> None:
        """Call ``register`` to create a relation under a staging name, then rename it to ``name``.

        The relations are external, so renames are metadata-only. Readers fall back to the previous
        relation between the two renames, including after a run is interrupted at that point.
        """
        staging_name = auxiliary_relation_name(name, "next")
        backup_name = auxiliary_relation_name(name, "previous")
        self._unregister(staging_name)
        register(self.qualified(staging_name))
        self.registry.save(name, entry)
        if self._exists(name):
            self._unregister(backup_name)
            self._rename(name, backup_name)
        self._rename(staging_name, name)
        self.show_to_views(name)
        self._unregister(backup_name)

    def unreferenced_folders(self, name: str) -> list[str]:
        """List the data directories that a table no longer references, for a retention job.

        Call this only while no load is running, as uncommitted files also appear unreferenced.
        """
        root = f"{self.location}/{name.lower()}"
        table = self.find_table(name)
        referenced = set(table.partitions()) if table else set()
        active_write_ids = set(map(write_of, referenced))
        unreferenced = set(self.files.find(root, "*T*-*")) - active_write_ids
        for write_id in active_write_ids:
            unreferenced |= {
                f"{write_id}/{p}"
                for p in set(table.written_partitions(write_id)) - referenced
            }
        return sorted(f"{root}/{path}" for path in unreferenced)

    def _supersede(self, name: str, operation: Callable[[], None]) -> None:
        """Run a replace or drop operation, then clean up the old table's files and rollups."""
        metadata = self._describe(name)
        if metadata.get("type") == "MANAGED":
            raise ConfigError(
                f"{name} is a managed table; replacing it would delete its files"
            )
        old_table = self._open(name, metadata)
        partitions = old_table.partitions() if old_table else []
        operation()
        if old_table:
            old_table.release(partitions)
            self.drop_rollups(old_table, keep=TableConfig())

    def _open(self, name: str, metadata: dict) -> Table | None:
        serialized_state = metadata.get("table_properties", {}).get(STATE_PROPERTY)
        if serialized_state is None:
            return None
        state = TableState.from_text(serialized_state)
        if state.fallback and not self._is_shown(name, state):
            state = TableState.from_text(state.fallback)
        return Table(self, name, state, metadata["table_name"])

    def _is_shown(self, name: str, state: TableState) -> bool:
        """Return True if the table's :meth:`ref` view reads this version or does not exist."""
        view_metadata = self._describe(auxiliary_relation_name(name, "rows"))
        return not view_metadata or state.version in view_metadata["view_text"]

    def _rows_sql(self, name: str, table: Table | None = None) -> str:
        table = table or self.find_table(name)
        return table.view_sql() if table else f"SELECT * FROM {self.qualified(name)}"

    def _register_again(self) -> None:
        """Restore the registry's relations to the catalog in dependency order."""
        pending = self.registry.entries()
        definitions = " ".join(
            entry.get("definition", "") for entry in pending.values()
        ).lower()
        while pending:
            failures = {}
            for name, entry in pending.items():
                try:
                    self._register_entry(name, entry)
                except AnalysisException as error:
                    if "state" in entry:
                        raise
                    failures[name] = error
                else:
                    if (
                        quoted(auxiliary_relation_name(name, "rows")).lower()
                        in definitions
                    ):
                        self.ref(name)
            if len(failures) == len(pending):
                for name, error in failures.items():
                    log.warning(
                        "view %s has lost its input and must be rebuilt: %s",
                        name,
                        error,
                    )
                return
            pending = {name: pending[name] for name in failures}

    def _register_entry(self, name: str, entry: dict) -> None:
        if "state" in entry:
            table = Table(self, name, TableState.from_text(entry["state"]))
            table.register(self.qualified(name), entry["partitions"])
        else:
            old, new = (
                f"{quoted(database)}." for database in (entry["in"], self.database)
            )
            definition = entry["definition"].replace(old, new)
            self.spark.sql(
                f"CREATE {entry['kind']} {self.qualified(name)} {definition}"
            )

    def _registered(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _found_as(self, name: str) -> str | None:
        """Return a relation's registered name, falling back to its backup name during a swap."""
        return next(
            filter(self._exists, (name, auxiliary_relation_name(name, "previous"))),
            None,
        )

    def _describe(self, name: str) -> dict:
        if registered_name := self._found_as(name):
            metadata_df = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(registered_name)} AS JSON"
            )
            return json.loads(metadata_df.collect()[0][0])
        return {}

    def _keyword(self, name: str) -> str:
        catalog_table = self.spark.catalog.getTable(self.qualified(name))
        return "VIEW" if catalog_table.tableType == "VIEW" else "TABLE"

    def _rename(self, name: str, new_name: str) -> None:
        relation = f"{self._keyword(name)} {self.qualified(name)}"
        self.spark.sql(f"ALTER {relation} RENAME TO {self.qualified(new_name)}")

    def _unregister(self, name: str) -> None:
        if self._exists(name):
            self.spark.sql(f"DROP {self._keyword(name)} {self.qualified(name)}")
