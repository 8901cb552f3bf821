"""Load batches and build models with schema validation, reporting which ones are accepted."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewright.errors import ContractError, SchemaDriftError
from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.tables import build_table, build_view
from tablewright.session import report_frame
from tablewright.warehouse import TableConfig, Warehouse

log = logging.getLogger(__name__)

MATERIALIZATIONS = ("table", "view", "incremental")


def load_unless_drifted(
    table: IncrementalTable, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Load named batches in order, skipping those rejected for schema drift.

    Returns one row per ``attempt`` with comma-separated lists of added, removed, retyped and common
    columns, an ``accepted`` flag, and the resulting row count in ``table_rows``.
    """
    attempts = []
    for name, batch in batches.items():
        drift = table.drift(batch)
        try:
            table.load(batch)
            accepted = True
        except SchemaDriftError as exc:
            log.warning("batch %s was refused: %s", name, exc)
            accepted = False
        column_lists = map(
            ",".join, (drift.added, drift.removed, drift.retyped, drift.common)
        )
        attempts.append((name, *column_lists, accepted, table.read().count()))
    schema = (
        "attempt string, added_columns string, removed_columns string, retyped_columns string, "
        "common_columns string, accepted boolean, table_rows bigint"
    )
    return report_frame(table.warehouse.spark, attempts, schema)


def build_with_contract(
    warehouse: Warehouse, models: Mapping[str, str], contract: Mapping[str, str]
) -> DataFrame:
    """Build named SQL models in every materialization, as ``<model>_<materialization>``.

    Returns one row per attempt, with ``accepted`` indicating whether it satisfied the contract.
    Accepted attempts include the relation's ``row_count`` and comma-separated ``column_names``.
    """
    config = TableConfig(contract=contract)

    def try_build(name: str, query: str, materialization: str) -> tuple:
        try:
            if materialization == "view":
                build_view(warehouse, name, query, contract)
            elif materialization == "table":
                build_table(warehouse, name, warehouse.spark.sql(query), config)
            else:
                IncrementalTable(warehouse, name, config=config).load(
                    warehouse.spark.sql(query)
                )
        except ContractError as exc:
            log.warning("%s", exc)
            return False, None, None
        result_df = warehouse.read(name)
        return True, result_df.count(), ",".join(result_df.columns)

    attempts = [
        (
            model,
            materialization,
            *try_build(f"{model}_{materialization}", query, materialization),
        )
        for model, query in models.items()
        for materialization in MATERIALIZATIONS
    ]
    schema = (
        "model string, materialization string, accepted boolean, row_count bigint, "
        "column_names string"
    )
    return report_frame(warehouse.spark, attempts, schema)
