"""Filters, previews, unions and list aggregation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError, SchemaMismatchError
from tablewright.schemas import compare_schemas
from tablewright.sqltext import Names, column, name_list


def filter_by_regex_prefix(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Return the rows where column ``name``, cast to string, starts with a Java regex match."""
    return df.filter(column(name).cast("string").rlike(rf"\A(?:{pattern})"))


def preview(
    df: DataFrame, limit: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to ``limit`` rows: with ``order_by``, the top-k, numbered in ``row_rank``."""
    if not order_by:
        return df.limit(limit)
    # Each task keeps only its local top-k, so the ranking window sees at most ``limit`` rows.
    top_k_df = df.orderBy(*order_by).limit(limit)
    return top_k_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_rank"), "*"
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names and types, keeping duplicates."""
    if not dfs:
        raise ConfigError("there are no tables to stack")
    for position, df in enumerate(dfs[1:], 2):
        if schema_diff := compare_schemas(df.schema, dfs[0].schema):
            raise SchemaMismatchError(
                f"table {position} differs from the first ({schema_diff})"
            )
    return reduce(DataFrame.unionByName, dfs)


def listagg(
    df: DataFrame,
    keys: Names,
    measure: Column | str,
    delimiter: str,
    limits: dict[str, int | None],
) -> DataFrame:
    """Concatenate each group's non-null values, in ascending order, into a delimited string.

    ``limits`` maps each output column to its maximum number of values, or None for no limit.
    Duplicates are pre-aggregated into counts before the shuffle. If every output has a limit,
    tasks also discard values beyond the largest one, which avoids collecting entire groups.
    """
    key_cols = [column(key) for key in name_list(keys)]
    counts_df = df.groupBy(*key_cols, column(measure).alias("_value")).agg(
        F.count("*").alias("_n")
    )
    if None not in limits.values():
        rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.asc_nulls_last("_value"))
        )
        max_rank = max(1, *limits.values())
        counts_df = counts_df.withColumn("_rank", rank).filter(
            F.col("_rank") <= max_rank
        )
    entry = F.when(F.col("_value").isNotNull(), F.struct("_value", "_n"))
    agg_df = counts_df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries")
    )

    def concat(limit: int | None) -> Column:
        def repeat_value(entry: Column) -> Column:
            count = entry["_n"] if limit is None else F.least(entry["_n"], F.lit(limit))
            return F.array_repeat(entry["_value"].cast("string"), count.cast("int"))

        def apply_limit(values: Column) -> Column:
            return values if limit is None else F.slice(values, 1, limit)

        values = F.flatten(F.transform(apply_limit(F.col("_entries")), repeat_value))
        return F.array_join(apply_limit(values), delimiter)

    return agg_df.select(
        *key_cols, *(concat(limit).alias(name) for name, limit in limits.items())
    )
