"""Seeds: curated reference data that fully overwrites its table on every load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.errors import BadDataError, ConfigError
from tablewright.operators.tables import build_table
from tablewright.sources.copy import enforce_error_budget
from tablewright.sources.definitions import FileSource
from tablewright.sources.inference import (
    cast_to_declared,
    cast_to_inferred,
    infer_types,
)
from tablewright.sources.reading import TextBatch, read_raw
from tablewright.sqltext import column
from tablewright.storage import scratch_folder
from tablewright.warehouse import Table, TableConfig, Warehouse
from tablewright.warehouse.guards import refusals_as


def load_seed(
    warehouse: Warehouse,
    name: str,
    source: FileSource,
    column_types: Mapping[str, str] | None = None,
    config: TableConfig | None = None,
    *,
    full_refresh: bool = False,
    empty: bool = False,
) -> Table:
    """Overwrite a table with rows from CSV files. Any invalid line fails the load.

    If the source declares no columns, names come from the headers and ``column_types`` overrides
    inferred types. A reload without a ``config`` keeps the existing table's layout, constraints and
    rollups, unless ``full_refresh`` is set. With ``empty``, the table has its schema but no rows.
    """
    if source.format != "csv":
        raise ConfigError(f"seed {name} must be CSV")
    if source.columns and column_types:
        raise ConfigError(f"seed {name} takes either declared columns or column_types")
    if (
        config is None
        and not full_refresh
        and (existing_table := warehouse.find_table(name))
    ):
        config = existing_table.config

    spark = warehouse.spark
    with scratch_folder(spark) as scratch_dir:
        raw_df = read_raw(spark, source, spark.read)
        raw_df = raw_df.limit(0) if empty and source.columns else raw_df
        batch = TextBatch(
            source, raw_df, scratch_dir, column_types=column_types, lossless=False
        )
        enforce_error_budget(batch, 0)
        return build_table(warehouse, name, batch.rows(), config, empty=empty)


def load_sheet(
    warehouse: Warehouse,
    name: str,
    sheet_df: DataFrame,
    column_types: Mapping[str, str] | None = None,
    config: TableConfig | None = None,
) -> dict[str, str]:
    """Overwrite a table with a sheet of untyped strings and return the inferred column types.

    ``column_types`` overrides the inferred types. Null and empty cells are stored as null.
    """
    declared_types = column_types or {}
    string_cols = [
        field.name
        for field in sheet_df.schema
        if isinstance(field.dataType, StringType)
    ]
    if unknown_cols := set(declared_types) - set(string_cols):
        raise ConfigError(
            f"the sheet has no text column {', '.join(sorted(unknown_cols))}"
        )
    inferred_types = infer_types(sheet_df, string_cols)
    cleaned_df = sheet_df.withColumns(
        {name: F.when(column(name) != "", column(name)) for name in string_cols}
    )
    undeclared_types = {
        name: t for name, t in inferred_types.items() if name not in declared_types
    }
    typed_df = cast_to_declared(
        cast_to_inferred(cleaned_df, undeclared_types), declared_types
    )
    with refusals_as(BadDataError):
        build_table(warehouse, name, typed_df, config)
    return inferred_types
