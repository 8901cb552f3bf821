"""Tablewright builds, loads, snapshots and tests analytics tables on Spark."""

from tablewright.operators.checks import Check, Thresholds, run_checks
from tablewright.operators.hooks import Hooks
from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.lookups import lookup
from tablewright.operators.rollups import query_rollup
from tablewright.operators.snapshots import Snapshot
from tablewright.operators.strategies import (
    Append,
    DeleteInsert,
    InsertOverwrite,
    KeepNewest,
)
from tablewright.operators.tables import build_table, build_view
from tablewright.warehouse import Constraint, Mark, Rollup, TableConfig, Warehouse

__all__ = [
    "Append",
    "Check",
    "Constraint",
    "DeleteInsert",
    "Hooks",
    "IncrementalTable",
    "InsertOverwrite",
    "KeepNewest",
    "Mark",
    "Rollup",
    "Snapshot",
    "TableConfig",
    "Thresholds",
    "Warehouse",
    "build_table",
    "build_view",
    "lookup",
    "query_rollup",
    "run_checks",
]
