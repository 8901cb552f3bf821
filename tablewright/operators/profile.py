"""Column-level profiling of warehouse relations."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.session import report_frame
from tablewright.sqltext import Names, literal, name_list, quoted
from tablewright.warehouse import Warehouse

_CATALOG_SCHEMA = (
    "table_database string, table_schema string, table_name string, table_type string, "
    "relation_type string, column_name string, column_index int, column_type string, "
    "row_count bigint, null_count bigint"
)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count and null count as a row, in one scan."""
    structs = (
        f"named_struct('column_name', {literal(field.name.lower())}, 'column_index', {position}, "
        f"'column_type', {literal(field.dataType.simpleString())}, 'row_count', count(*), "
        f"'null_count', count(*) - count({quoted(field.name)}))"
        for position, field in enumerate(df.schema, 1)
    )
    return df.agg(F.expr(f"array({', '.join(structs)}) AS entries")).select(
        F.inline("entries")
    )


def column_catalog(
    spark: SparkSession,
    schemas: Names = (),
    relations: Iterable[tuple[str | None, str | None]] = (),
) -> DataFrame:
    """Profile every column in the given ``schemas`` and individual ``(schema, name)`` relations.

    Both filters are case-insensitive, and names that do not exist are ignored.
    """
    filters = [(schema, None) for schema in name_list(schemas)] + list(relations)
    if not all(schema for schema, _ in filters):
        raise ConfigError("every relation in a catalog filter needs a schema")
    filters = {(schema.lower(), name and name.lower()) for schema, name in filters}

    profile_dfs = [report_frame(spark, [], _CATALOG_SCHEMA)]
    for schema in sorted({schema for schema, _ in filters}):
        if spark.catalog.databaseExists(quoted(schema)):
            warehouse = Warehouse(spark, schema)
            names = (
                n
                for n in warehouse.relations()
                if filters & {(schema, None), (schema, n)}
            )
            profile_dfs.extend(_describe_relation(warehouse, name) for name in names)
    return reduce(DataFrame.unionByName, profile_dfs)


def _describe_relation(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.find_table(name)
    relation_type = "TABLE" if table else warehouse.kind(name)
    metadata = {
        "table_database": warehouse.spark.catalog.currentCatalog(),
        "table_schema": warehouse.database,
        "table_name": name,
        "table_type": table.config.table_type.upper() if table else relation_type,
        "relation_type": relation_type,
    }
    profile_df = describe_columns(table.read() if table else warehouse.read(name))
    return profile_df.withColumns(
        {key: F.lit(value) for key, value in metadata.items()}
    )
