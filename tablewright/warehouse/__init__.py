"""Tables and views in Spark's catalog, and the loads that change them."""

from tablewright.warehouse.catalog import Warehouse
from tablewright.warehouse.config import Constraint, Rollup, TableConfig
from tablewright.warehouse.table import Load, Mark, Table

__all__ = ["Constraint", "Load", "Mark", "Rollup", "Table", "TableConfig", "Warehouse"]
