"""Pre-build and post-build hooks.

In hook SQL, ``{{ this }}`` refers to the relation being built and ``{{ name }}`` to any other
relation. Spark SQL does not support UPDATE or DELETE on Parquet tables, so those operations have
dedicated hook classes.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import RLock

from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.tables import delete_rows, update_rows
from tablewright.session import report_frame
from tablewright.sqltext import PLACEHOLDER
from tablewright.warehouse import Warehouse

# Placeholder that a model and its hooks use to reference the model's own relation.
THIS = "this"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Context for one build invocation: its target warehouse, run id and naive UTC start time.

    ``this`` is the relation being built, and ``relation`` maps a name to its SQL reference.
    """

    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=_utc_now)
    hook_lock: RLock = field(default_factory=RLock, repr=False, compare=False)
    this: str | None = None
    relation: Callable[[str], str] | None = field(
        default=None, repr=False, compare=False
    )

    def name_of(self, name: str) -> str:
        """Resolve ``this`` to the current relation name and return other names unchanged."""
        if name == THIS and not self.this:
            raise ConfigError(f"only the hooks of a model can refer to {THIS}")
        return self.this if name == THIS else name

    def resolve(self, sql: str) -> str:
        """Replace the placeholders in ``sql`` with relation references."""
        resolve_relation = self.relation or self.warehouse.ref
        return PLACEHOLDER.sub(
            lambda match: resolve_relation(self.name_of(match[1])), sql
        )


# A SQL statement, or a callable that takes the run context.
Hook = str | Callable[[Run], None]


@dataclass(frozen=True)
class Hooks:
    """Hooks to run in order before and after a build."""

    before: Sequence[Hook] = ()
    after: Sequence[Hook] = ()

    @contextmanager
    def around(self, run: Run) -> Iterator[None]:
        """Run the hooks before and after a build. Any failure skips the remaining steps."""
        _run_steps(self.before, run)
        yield
        _run_steps(self.after, run)


def _run_steps(hooks: Sequence[Hook], run: Run) -> None:
    for hook in hooks:
        # Models built concurrently often share an audit table, which allows one writer at a time.
        with run.hook_lock:
            if isinstance(hook, str):
                run.warehouse.spark.sql(run.resolve(hook))
            else:
                hook(run)


@dataclass(frozen=True)
class Update:
    """A hook that sets columns to SQL expressions in rows matching a SQL predicate."""

    set: Mapping[str, str]
    where: str = "true"
    table: str = THIS

    def __call__(self, run: Run) -> None:
        table = run.warehouse.table_to_change(run.name_of(self.table))
        assignments = {name: F.expr(run.resolve(sql)) for name, sql in self.set.items()}
        update_rows(table, assignments, F.expr(run.resolve(self.where)))


@dataclass(frozen=True)
class Delete:
    """A hook that deletes rows matching a SQL predicate."""

    where: str
    table: str = THIS

    def __call__(self, run: Run) -> None:
        table = run.warehouse.table_to_change(run.name_of(self.table))
        delete_rows(table, F.expr(run.resolve(self.where)))


@dataclass(frozen=True)
class Insert:
    """A hook that appends query results to a table, creating it if it does not exist."""

    query: str
    table: str = THIS

    def __call__(self, run: Run) -> None:
        df = run.warehouse.spark.sql(run.resolve(self.query))
        IncrementalTable(run.warehouse, run.name_of(self.table)).load(df)


def audit_row(table_name: str, state: str) -> Hook:
    """Return a hook that appends ``state``, the run id and the run start time to an audit table."""

    def append_audit_row(run: Run) -> None:
        audit_df = report_frame(
            run.warehouse.spark,
            [(state, run.run_id, run.started_at)],
            "state string, run_id string, run_started_at timestamp_ntz",
        )
        IncrementalTable(run.warehouse, table_name).load(audit_df)

    return append_audit_row
