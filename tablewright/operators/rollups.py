"""Materialized aggregates that serve queries without scanning the base table.

A rollup stores mergeable partial aggregates for each partition of its base table. Partitions are
immutable: they are only added and dropped. A refresh therefore aggregates new partitions and
removes the states of dropped ones, regardless of load strategy. Min, max and distinct counts need
no retraction, and unchanged partitions are never rescanned.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.operators.strategies import partitions_of
from tablewright.sqltext import Names, column, name_list, named_expressions, in_list_sql
from tablewright.warehouse import Rollup, Table, TableConfig, Warehouse
from tablewright.warehouse.catalog import rollup_table_name
from tablewright.warehouse.layout import PARTITION, write_of

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14

# Column identifying the base table partition that a stored state was computed from.
_SOURCE = "_source"


@dataclass(frozen=True)
class _PartialAggregate:
    """The functions that build an aggregate's partial state from values and merge such states."""

    build: Callable[[Column], Column]
    merge: Callable[[Column], Column]


def _hll_sketch(value: Column) -> Column:
    # Hash first so the sketch accepts values of any type, including empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_PRECISION
    )


def _total_count(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


_PARTIAL_AGGREGATES = {
    "count": _PartialAggregate(F.count, _total_count),
    "count_if": _PartialAggregate(F.count_if, _total_count),
    "sum": _PartialAggregate(F.sum, F.sum),
    "min": _PartialAggregate(F.min, F.min),
    "max": _PartialAggregate(F.max, F.max),
    "bool_or": _PartialAggregate(F.bool_or, F.bool_or),
    "bool_and": _PartialAggregate(F.bool_and, F.bool_and),
    "approx_count_distinct": _PartialAggregate(_hll_sketch, F.hll_union_agg),
}

# These cannot be merged from partial results. Their argument becomes an extra grouping key of the
# stored rollup, so each distinct value is one row and no row holds an unbounded set.
_DISTINCT_AGGREGATES = {
    "count_distinct": F.count_distinct,
    "sum_distinct": F.sum_distinct,
}


def _state_columns(rollup: Rollup) -> dict[str, tuple[_PartialAggregate, str]]:
    """Map each state column to its partial aggregate and input expression."""
    state_types = {"avg": ("sum", "count"), **dict.fromkeys(_DISTINCT_AGGREGATES, ())}
    return {
        f"{name}__{agg_type}": (
            _PARTIAL_AGGREGATES[agg_type],
            "1" if argument == "*" else argument,
        )
        for name, (function, argument) in rollup.calls().items()
        for agg_type in state_types.get(function, (function,))
    }


def _distinct_columns(rollup: Rollup) -> dict[str, str]:
    """Map the extra grouping key of each distinct aggregate to its expression."""
    return {
        f"{name}__{function}": argument
        for name, (function, argument) in rollup.calls().items()
        if function in _DISTINCT_AGGREGATES
    }


def partial_states(
    df: DataFrame, rollup: Rollup, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows into the rollup's mergeable states."""
    keys = {**named_expressions(rollup.keys), **_distinct_columns(rollup)}
    state_cols = _state_columns(rollup)
    grouped = df.groupBy(
        *extra_keys, *(F.expr(sql).alias(name) for name, sql in keys.items())
    )
    return grouped.agg(
        F.count("*").alias("_rows"),
        *(
            agg.build(F.expr(sql)).alias(name)
            for name, (agg, sql) in state_cols.items()
        ),
    )


def _merge_expressions(states_df: DataFrame, rollup: Rollup) -> dict[str, Column]:
    """Build the aggregate expressions that merge each state column, preserving its data type."""
    return {
        name: agg.merge(column(name)).cast(states_df.schema[name].dataType)
        for name, (agg, _) in _state_columns(rollup).items()
    }


def merge_states(states_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Merge partial states into one row per grouping key."""
    keys = [*named_expressions(rollup.keys), *_distinct_columns(rollup)]
    merged = (
        expr.alias(name) for name, expr in _merge_expressions(states_df, rollup).items()
    )
    return states_df.groupBy(*map(column, keys)).agg(
        F.sum("_rows").alias("_rows"), *merged
    )


def finalize_states(
    states_df: DataFrame, rollup: Rollup, by: Names | None = None
) -> DataFrame:
    """Compute the final aggregates, grouped by all rollup keys or by the subset ``by``."""
    keys = tuple(named_expressions(rollup.keys))
    by = keys if by is None else name_list(by)
    if unknown_keys := set(by) - set(keys):
        raise ConfigError(
            f"rollup {rollup.name} is not kept by {', '.join(sorted(unknown_keys))}"
        )

    merged = _merge_expressions(states_df, rollup)
    agg_exprs = []
    for name, (function, _) in rollup.calls().items():
        state_col = f"{name}__{function}"
        if function in _DISTINCT_AGGREGATES:
            expr = _DISTINCT_AGGREGATES[function](column(state_col))
        elif function == "avg":
            expr = F.try_divide(
                merged[f"{name}__sum"].cast("double"), merged[f"{name}__count"]
            )
        elif function == "approx_count_distinct":
            expr = F.hll_sketch_estimate(merged[state_col])
        else:
            expr = merged[state_col]
        agg_exprs.append(expr.alias(name))
    return states_df.groupBy(*map(column, by)).agg(*agg_exprs)


class _StoredRollup:
    """A rollup's state table, reconciled against the base table's current partitions."""

    def __init__(
        self, table: Table, rollup: Rollup, open_table: Callable[[str], Table | None]
    ):
        self._table = table
        self._rollup = rollup
        self._name = rollup_table_name(table.name, rollup.name)
        self._partitions = table.partitions()
        state_table = open_table(self._name)
        is_reusable = state_table and state_table.state.notes["definition"] == repr(
            rollup
        )
        self._stored = state_table if is_reusable else None
        # A write can only lose partitions, so per-write partition counts reveal any change.
        self._covered = Counter(
            state_table.state.notes["covers"] if is_reusable else ()
        )
        self._current = Counter(map(write_of, self._partitions))

    def states(self) -> DataFrame:
        """Return the states of the current partitions, computing only those not yet stored."""
        if self._stored is None:
            return self._missing_states()
        states_df = self._stored.read()
        if self._covered - self._current:
            states_df = states_df.filter(in_list_sql(_SOURCE, self._partitions))
        if self._current - self._covered:
            states_df = states_df.unionByName(self._missing_states())
        return states_df

    def refresh(self) -> None:
        """Write the current states to the state table."""
        metadata = {"definition": repr(self._rollup), "covers": dict(self._current)}
        if self._stored is None:
            warehouse = self._table.warehouse
            config = TableConfig(slice_by=_SOURCE)
            warehouse.replace_table(
                self._name, self.states(), config, batched=True, notes=metadata
            )
        elif self._covered != self._current:
            new_states_df = (
                self._missing_states() if self._current - self._covered else None
            )
            with self._stored.load(notes=metadata) as load:
                if self._covered - self._current:
                    # Rewrite only the slices that contain states of dropped partitions.
                    is_current = F.expr(in_list_sql(_SOURCE, self._partitions))
                    stale_slices = partitions_of(
                        self._stored.read_partitions().filter(~is_current)
                    )
                    retained_df = self._stored.read_partitions(stale_slices).filter(
                        is_current
                    )
                    load.rewrite(stale_slices, retained_df, new_states_df)
                else:
                    load.add(new_states_df)

    def _missing_states(self) -> DataFrame:
        missing = [
            name for name in self._partitions if write_of(name) not in self._covered
        ]
        states_df = partial_states(
            self._table.read_partitions(missing), self._rollup, [PARTITION]
        )
        return states_df.withColumnRenamed(PARTITION, _SOURCE)


def refresh_rollups(table: Table) -> None:
    """Refresh a table's rollups. Idempotent, and safe to call after an interrupted load."""
    for rollup in table.config.rollups:
        _StoredRollup(table, rollup, table.warehouse.table_to_load).refresh()


def query_rollup(
    warehouse: Warehouse,
    table_name: str,
    rollup_name: str,
    by: Names | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Query a stored rollup at its own grain or at the coarser grain ``by``.

    ``where`` filters on the rollup's keys. If a running or interrupted load has left the rollup
    behind its base table, the missing partitions are also read, so results are never stale.
    """
    table = warehouse.table(table_name)
    rollup = next((r for r in table.config.rollups if r.name == rollup_name), None)
    if rollup is None:
        raise ConfigError(f"{table_name} has no rollup {rollup_name}")
    states_df = _StoredRollup(table, rollup, warehouse.find_table).states()
    return finalize_states(
        states_df if where is None else states_df.filter(where), rollup, by
    )
