"""Table configuration: layout, table type, schema contract, constraints and rollups."""

import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tablewright.errors import ConfigError, UnsupportedConstraintWarning
from tablewright.sqltext import Names, name_list

TABLE_TYPES = ("fact", "dimension")

# Support level for each constraint type.
CONSTRAINT_SUPPORT = {
    "not_null": "enforced",
    "unique": "recorded",
    "check": "unsupported",
    "primary_key": "unsupported",
    "foreign_key": "unsupported",
}

# Aggregate functions supported in rollups.
ROLLUP_FUNCTIONS = (
    "count",
    "count_if",
    "sum",
    "min",
    "max",
    "avg",
    "bool_or",
    "bool_and",
    "approx_count_distinct",
    "count_distinct",
    "sum_distinct",
)

_FUNCTION_CALL_PATTERN = re.compile(
    r"(?is)(?P<function>\w+)\s*\(\s*(?P<distinct>distinct\b)?(?P<argument>.+)\)"
)


@dataclass
class Constraint:
    """A constraint on one or more columns. ``kind`` must be a key of ``CONSTRAINT_SUPPORT``."""

    kind: str
    columns: Names = ()

    def __post_init__(self) -> None:
        self.columns = name_list(self.columns)
        if self.kind not in CONSTRAINT_SUPPORT:
            raise ConfigError(f"unknown constraint {self.kind!r}")

    @property
    def support(self) -> str:
        return CONSTRAINT_SUPPORT[self.kind]


@dataclass
class Rollup:
    """A materialized aggregation of a table, grouped by ``keys`` and kept up to date across loads.

    ``aggregates`` maps output names to SQL such as ``sum(price * amount)`` or
    ``count(DISTINCT member_id)``: one of ``ROLLUP_FUNCTIONS``, applied to any expression.
    A key is a column or ``expression AS name``; without keys the rollup is a global aggregate.
    """

    name: str
    aggregates: Mapping[str, str]
    keys: Names = ()

    def __post_init__(self) -> None:
        self.keys = name_list(self.keys)
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ConfigError(
                f"rollup name {self.name!r} must be letters, digits and underscores"
            )
        if not self.calls():
            raise ConfigError(f"rollup {self.name} needs at least one aggregate")

    def calls(self) -> dict[str, tuple[str, str]]:
        """Parse the aggregates into ``(function, argument)`` pairs, keyed by output name."""
        calls = {}
        for name, expr in self.aggregates.items():
            call = _FUNCTION_CALL_PATTERN.fullmatch(expr.strip())
            function = call and call["function"].lower() + (
                "_distinct" if call["distinct"] else ""
            )
            if function not in ROLLUP_FUNCTIONS:
                raise ConfigError(f"rollup {self.name} cannot store {expr!r}")
            calls[name] = (function, call["argument"].strip())
        return calls


@dataclass
class TableConfig:
    """Storage settings for a table, persisted with the table and applied to later loads.

    Attributes:
        partition_by: columns, or ``expression AS name`` to add a column and partition by it.
        primary_index: columns to cluster files by, enabling data skipping for range filters.
        table_type: ``fact`` or ``dimension``. Small enough dimensions are broadcast in joins.
        contract: the exact column names and types, in storage order.
        constraints: ``not_null`` is enforced on every load; ``unique`` is informational only.
        rollups: aggregates to maintain with the table.
        description, column_descriptions: comments for the catalog.
        slice_by, slice_rows: each write is range-partitioned on the ``slice_by`` columns or
            expressions into directories (slices) of at most ``slice_rows`` rows, so updating a row
            rewrites only one slice. Tables that receive upserts are sliced by their key by default.
    """

    partition_by: Names = ()
    primary_index: Names = ()
    table_type: str = "fact"
    contract: Mapping[str, str] | None = None
    constraints: Sequence[Constraint] = ()
    rollups: Sequence[Rollup] = ()
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)
    slice_by: Names = ()
    slice_rows: int = 2_000_000

    def __post_init__(self) -> None:
        self.slice_by = name_list(self.slice_by)
        self.partition_by = name_list(self.partition_by)
        self.primary_index = name_list(self.primary_index)
        self.table_type = self.table_type.lower()
        self.rollups = tuple(self.rollups)
        if self.table_type not in TABLE_TYPES:
            raise ConfigError(
                f"table_type must be one of {TABLE_TYPES}, not {self.table_type!r}"
            )
        if self.slice_rows < 1:
            raise ConfigError("a slice holds at least one row")
        if len({rollup.name.lower() for rollup in self.rollups}) < len(self.rollups):
            raise ConfigError("the rollups of a table need distinct names")
        for constraint in self.constraints:
            if constraint.support == "unsupported":
                message = (
                    f"{constraint.kind} constraints are unsupported and have no effect"
                )
                warnings.warn(message, UnsupportedConstraintWarning, stacklevel=3)
        self.constraints = tuple(
            c for c in self.constraints if c.support != "unsupported"
        )

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The columns with a ``not_null`` constraint."""
        return name_list(
            [n for c in self.constraints if c.kind == "not_null" for n in c.columns]
        )

    def declared(self) -> dict[str, object]:
        """Return the settings that differ from the defaults."""
        defaults = vars(TableConfig())
        return {
            name: value for name, value in vars(self).items() if value != defaults[name]
        }

    @classmethod
    def from_dict(cls, values: Mapping) -> "TableConfig":
        """Build a config from a plain mapping, such as parsed JSON or TOML."""
        nested = {
            "constraints": [
                Constraint(**entry) for entry in values.get("constraints", ())
            ],
            "rollups": [Rollup(**entry) for entry in values.get("rollups", ())],
        }
        return cls(**{**values, **nested})
