"""Dimension lookups for enriching fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewright.errors import ConfigError
from tablewright.operators.skew import skew_aware_join
from tablewright.sqltext import Names, column, name_list
from tablewright.warehouse import Table

# A table marked as a dimension is broadcast up to this multiple of the session's threshold.
_DIMENSION_BROADCAST_FACTOR = 3


def lookup(
    fact_df: DataFrame,
    dimension: DataFrame | Table,
    join_columns: Names | Mapping[str, str],
    dimension_columns: Names,
    how: str = "left",
) -> DataFrame:
    """Enrich fact rows with selected columns from a dimension that has one row per key.

    ``join_columns`` lists join keys shared by both sides, or maps fact columns to dimension
    columns. Only the required dimension columns are read. They are broadcast if small enough;
    otherwise hot fact keys are salted to spread them across tasks.
    """
    lookup_cols = name_list(dimension_columns)
    if not isinstance(join_columns, Mapping):
        join_columns = {name: name for name in name_list(join_columns)}
    if not (join_columns and lookup_cols):
        raise ConfigError("a lookup needs both join columns and dimension columns")

    factor = 1
    if isinstance(dimension, Table):
        factor = (
            _DIMENSION_BROADCAST_FACTOR
            if dimension.config.table_type == "dimension"
            else 1
        )
        dimension = dimension.read()
    join_keys = (
        column(dim_col).alias(fact_col) for fact_col, dim_col in join_columns.items()
    )
    lookup_df = dimension.select(*join_keys, *map(column, lookup_cols))
    return skew_aware_join(
        fact_df, lookup_df, list(join_columns), how, broadcast_allowance=factor
    )
