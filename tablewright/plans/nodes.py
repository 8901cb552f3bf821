"""Node types of a project's DAG: sources, seeds, models, snapshots and tests.

A node's query is either SQL in which ``{{ name }}`` references another node or an input, or a
function whose parameters are named after those dependencies and receive them as DataFrames.
"""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tablewright.errors import ConfigError
from tablewright.operators import checks
from tablewright.operators.checks import Thresholds, store_check_failures
from tablewright.operators.freshness import freshness
from tablewright.operators.hooks import THIS, Hooks, Run
from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.snapshots import Snapshot
from tablewright.operators.strategies import Append, Strategy
from tablewright.operators.tables import build_table, build_view
from tablewright.sources import CopyInto, FileSource, load_seed, stage_external
from tablewright.sqltext import PLACEHOLDER, Names, name_list
from tablewright.warehouse import TableConfig, Warehouse

Query = str | Callable[..., DataFrame]


def _query_dependencies(query: Query) -> tuple[str, ...]:
    if isinstance(query, str):
        return name_list(PLACEHOLDER.findall(query))
    return tuple(inspect.signature(query).parameters)


@dataclass(frozen=True)
class Outcome:
    """The result of building a node.

    ``status`` is ``success``, ``error`` or ``skipped``, or ``pass``, ``warn`` or ``fail`` for a
    test. ``row_count`` is a relation's row count or a test's failure count.
    """

    status: str
    row_count: int | None = None
    error: Exception | None = None

    @property
    def blocks_dependents(self) -> bool:
        return self.status in ("error", "skipped", "fail")


@dataclass(frozen=True)
class Context:
    """The execution context of one project build, used to resolve references in queries."""

    run: Run
    nodes: Mapping[str, Node]
    inputs: Mapping[str, str]
    full_refresh: bool = False
    empty: bool = False

    @property
    def warehouse(self) -> Warehouse:
        return self.run.warehouse

    def rows(self, name: str) -> DataFrame:
        """Resolve a node or input name to a DataFrame, inlining ephemeral models."""
        node = self.nodes.get(name)
        if isinstance(node, Ephemeral):
            return node.rows(self)
        warehouse = self.warehouse
        df = (
            warehouse.read(name)
            if node
            else warehouse.spark.sql(f"FROM {self.inputs[name]}")
        )
        return df.limit(0) if self.empty else df

    def relation(self, name: str) -> str:
        """Resolve a name to SQL for a ``FROM`` clause, suitable for a view definition."""
        node = self.nodes.get(name)
        if isinstance(node, Ephemeral):
            return f"({node.sql(self)}\n)"
        relation = self.inputs[name] if node is None else self.warehouse.ref(name)
        return f"(SELECT * FROM {relation} LIMIT 0)" if self.empty else relation

    def run_of(self, name: str | None = None) -> Run:
        """Return the run passed to a node's hooks, or to project hooks if ``name`` is None."""
        return replace(self.run, this=name, relation=self.relation)


@dataclass
class Node(ABC):
    """A named step of a project."""

    name: str
    _: KW_ONLY
    hooks: Hooks = Hooks()

    def parents(self) -> tuple[str, ...]:
        """Return the names of the nodes and inputs that this node depends on directly."""
        return ()

    @abstractmethod
    def build(self, context: Context) -> Outcome | None:
        """Build the node. Only tests return an outcome."""


@dataclass
class QueryNode(Node):
    """A node defined by a query. ``reads`` overrides a function's parameter names."""

    query: Query
    _: KW_ONLY
    reads: Sequence[str] = ()

    def parents(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in self.reads or _query_dependencies(self.query)
            if name != THIS
        )

    def rows(self, context: Context, this: DataFrame | None = None) -> DataFrame:
        """Return the query result as a DataFrame."""
        return self._evaluate(self.query, context, this)

    def sql(self, context: Context) -> str:
        """Compile the query to SQL that depends only on the catalog."""
        if not isinstance(self.query, str):
            raise ConfigError(f"{self.name} must be SQL text to be part of a view")
        return PLACEHOLDER.sub(lambda match: context.relation(match[1]), self.query)

    def _evaluate(
        self, query: Query, context: Context, this: DataFrame | None
    ) -> DataFrame:
        names = self.reads or _query_dependencies(query)
        input_dfs = [this if name == THIS else context.rows(name) for name in names]
        if not isinstance(query, str):
            return query(*input_dfs)
        if THIS in names and this is None:
            raise ConfigError(
                f"{self.name} may read {THIS} only in an incremental_query"
            )
        if not names:
            return context.warehouse.spark.sql(query)
        parts = PLACEHOLDER.split(query)
        parts[::2] = (text.replace("{", "{{").replace("}", "}}") for text in parts[::2])
        parts[1::2] = (f"{{from_{name}}}" for name in parts[1::2])
        sql_kwargs = {
            f"from_{name}": df for name, df in zip(names, input_dfs, strict=True)
        }
        return context.warehouse.spark.sql("".join(parts), **sql_kwargs)


@dataclass
class ExternalSource(Node):
    """An external table over files. Only a full refresh changes an existing definition."""

    source: FileSource

    def build(self, context: Context) -> None:
        stage_external(
            context.warehouse, self.name, self.source, full_refresh=context.full_refresh
        )


@dataclass
class CopiedSource(Node):
    """A table loaded from files when it does not exist, and reloaded on a full refresh.

    With ``new_files``, each build appends the files that have not been loaded yet. ``options``
    are passed to :class:`tablewright.sources.CopyInto`.
    """

    source: FileSource
    options: Mapping = field(default_factory=dict)
    new_files: bool = False

    def build(self, context: Context) -> None:
        loader = CopyInto(context.warehouse, self.name, self.source, **self.options)
        if context.empty:
            loader.create_empty()
        elif self.new_files:
            loader.run_new(full_refresh=context.full_refresh)
        elif context.full_refresh or context.warehouse.find_table(self.name) is None:
            loader.run(full_refresh=context.full_refresh)


@dataclass
class Seed(Node):
    """Curated CSV reference data, reloaded on every build."""

    source: FileSource
    column_types: Mapping[str, str] | None = None
    config: TableConfig | None = None

    def build(self, context: Context) -> None:
        load_seed(
            context.warehouse,
            self.name,
            self.source,
            self.column_types,
            self.config,
            full_refresh=context.full_refresh,
            empty=context.empty,
        )


@dataclass
class Ephemeral(QueryNode):
    """A model that is inlined into each query that references it and never materialized."""

    def build(self, context: Context) -> None:
        """Do nothing, since ephemeral models are not materialized."""


@dataclass
class ViewModel(QueryNode):
    """A model materialized as a view."""

    contract: Mapping[str, str] | None = None
    description: str = ""

    def build(self, context: Context) -> None:
        build_view(
            context.warehouse,
            self.name,
            self.sql(context),
            self.contract,
            self.description,
        )


@dataclass
class TableModel(QueryNode):
    """A model materialized as a table and replaced on every build."""

    config: TableConfig = field(default_factory=TableConfig)

    def build(self, context: Context) -> None:
        df = self.rows(context)
        build_table(context.warehouse, self.name, df, self.config, empty=context.empty)


@dataclass
class IncrementalModel(QueryNode):
    """A model that is built in full once, then loads an incremental batch on each build.

    A function query distinguishes the two by its ``this`` parameter, which is None in a full build.
    For SQL, ``incremental_query`` selects the batch and may reference ``{{ this }}``.

    With ``batch_by``, the query returns the entire feed instead. Each value of that column
    identifies a batch, and a build applies the batches that have not been loaded yet.
    """

    strategy: Strategy = field(default_factory=Append)
    config: TableConfig = field(default_factory=TableConfig)
    on_schema_change: str = "ignore"
    incremental_query: str | None = None
    batch_by: str | None = None

    def parents(self) -> tuple[str, ...]:
        incremental_deps = (
            n for n in _query_dependencies(self.incremental_query or "") if n != THIS
        )
        return name_list([*super().parents(), *incremental_deps])

    def rows(self, context: Context, this: DataFrame | None = None) -> DataFrame:
        query = self.query if this is None else self.incremental_query or self.query
        return self._evaluate(query, context, this)

    def build(self, context: Context) -> None:
        table = IncrementalTable(
            context.warehouse,
            self.name,
            self.strategy,
            self.config,
            self.on_schema_change,
        )
        if self.batch_by:
            table.load_all(self.rows(context), self.batch_by, context.full_refresh)
        else:
            table.run(
                lambda this: self.rows(context, this), full_refresh=context.full_refresh
            )


@dataclass
class SnapshotModel(QueryNode):
    """The change history of a query's rows; see :class:`Snapshot`. A full refresh never resets it.

    Each build takes a snapshot at the current time or, with ``extracted_at``, one per value of
    that column.
    """

    unique_key: Names = ()
    updated_at: str | None = None
    check_cols: Names | None = None
    invalidate_hard_deletes: bool = False
    extracted_at: str | None = None
    config: TableConfig = field(default_factory=TableConfig)

    def build(self, context: Context) -> None:
        snapshot = Snapshot(
            context.warehouse,
            self.name,
            self.unique_key,
            self.updated_at,
            self.check_cols,
            self.invalidate_hard_deletes,
            self.config,
        )
        df = self.rows(context)
        if not self.extracted_at:
            snapshot.take(df)
        elif self.updated_at or self.invalidate_hard_deletes:
            snapshot.take_all(df, self.extracted_at)
        else:
            snapshot.observe_new(df, self.extracted_at)


@dataclass
class DataTest(QueryNode):
    """A data quality test whose query returns the failing rows.

    A test runs before the nodes downstream of the relations that it reads, and a failure skips
    those nodes. With ``severity="warn"``, it warns instead of failing.
    """

    severity: str = "error"
    thresholds: Thresholds = Thresholds()
    store_failures_as: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in ("warn", "error"):
            raise ConfigError(f"the severity of {self.name} is warn or error")

    def build(self, context: Context) -> Outcome:
        store_as = self.store_failures_as
        failures = self.sql(context) if store_as == "view" else self.rows(context)
        check = store_check_failures(
            context.warehouse, self.name, failures, store_as, self.thresholds
        )
        return Outcome(*check.evaluate(can_fail=self.severity == "error"))

    @classmethod
    def not_null(cls, model: str, column: str, **options) -> DataTest:
        """Create a test that a column contains no nulls."""
        query = partial(checks.not_null, name=column)
        return cls._generic(query, [model], column, options)

    @classmethod
    def unique(cls, model: str, key: Names, **options) -> DataTest:
        """Create a test that a model has no duplicate keys."""
        return cls._generic(partial(checks.unique, key=key), [model], key, options)

    @classmethod
    def accepted_values(
        cls, model: str, column: str, values: Iterable, **options
    ) -> DataTest:
        """Create a test that a column contains only the listed values or null."""
        query = partial(checks.accepted_values, name=column, values=list(values))
        return cls._generic(query, [model], column, options)

    @classmethod
    def relationships(
        cls, model: str, column: str, to: str, field: str, **options
    ) -> DataTest:
        """Create a test that every non-null value of a column exists in ``field`` of ``to``."""
        query = partial(checks.relationships, name=column, field=field)
        return cls._generic(query, [model, to], column, options)

    @classmethod
    def fresh(
        cls,
        model: str,
        loaded_at: str,
        warn_after_hours: float | None = None,
        error_after_hours: float | None = None,
        **options,
    ) -> DataTest:
        """Create a test that a relation's latest row is not stale; see :func:`freshness`."""
        warn_after, error_after = (
            None if hours is None else timedelta(hours=hours)
            for hours in (warn_after_hours, error_after_hours)
        )
        query = partial(
            freshness,
            loaded_at=loaded_at,
            warn_after=warn_after,
            error_after=error_after,
        )
        severity_expr = "max(CASE status WHEN 'warn' THEN 1 WHEN 'error' THEN 2 END)"
        options["thresholds"] = Thresholds(
            severity_expr, warn_if=">= 1", error_if=">= 2"
        )
        return cls._generic(query, [model], loaded_at, options)

    @classmethod
    def _generic(
        cls, query: partial, reads: list[str], columns: Names, options: dict
    ) -> DataTest:
        name = "_".join([query.func.__name__, reads[0], *name_list(columns)])
        return cls(**{"name": name, **options}, query=query, reads=reads)
