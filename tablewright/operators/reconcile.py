"""Null-safe reconciliation of two relations. A row matches if the other side has any equal row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import equals
from tablewright.operators.skew import skew_aware_join, repeat_rows
from tablewright.sqltext import Names, column, name_list


def _row_counts_by_side(a: DataFrame, b: DataFrame, columns: Names | None) -> DataFrame:
    """Count the occurrences of each distinct row on each side.

    One aggregation replaces two anti joins: each side is read once, and duplicates are
    pre-aggregated before the shuffle.
    """
    cols = [column(name) for name in name_list(columns) or a.columns]
    union_df = a.select(*cols, F.lit(True).alias("_is_a")).union(
        b.select(*cols, F.lit(False))
    )
    is_a = F.col("_is_a")
    return union_df.groupBy(*cols).agg(
        F.count_if(is_a).alias("_in_a"), F.count_if(~is_a).alias("_in_b")
    )


def diff_summary(a: DataFrame, b: DataFrame, columns: Names | None = None) -> DataFrame:
    """Return a single row with ``row_count_difference`` (a minus b) and ``num_mismatched``.

    A row on either side is mismatched if the other side has no equal row, compared on
    ``columns`` or, by default, on all columns of ``a``.
    """
    return _row_counts_by_side(a, b, columns).selectExpr(
        "coalesce(sum(_in_a - _in_b), 0) AS row_count_difference",
        "coalesce(sum(if(_in_a = 0 OR _in_b = 0, _in_a + _in_b, 0)), 0) AS num_mismatched",
    )


def diff_rows(
    a: DataFrame,
    b: DataFrame,
    columns: Names | None = None,
    labels: Sequence[str] = ("a", "b"),
) -> DataFrame:
    """Return the mismatched rows, including duplicates, with their side's label in ``only_in``."""
    unmatched_df = _row_counts_by_side(a, b, columns).filter("_in_a = 0 OR _in_b = 0")
    side = F.when(F.col("_in_b") == 0, labels[0]).otherwise(labels[1])
    diff_df = unmatched_df.select(
        side.alias("only_in"), "*", F.expr("_in_a + _in_b AS _copies")
    )
    return repeat_rows(diff_df.drop("_in_a", "_in_b"), "_copies")


def compare_columns(
    a: DataFrame, b: DataFrame, keys: Names, columns: Names
) -> DataFrame:
    """Inner join ``a`` to ``b`` and return the keys with a non-null ``same_<column>`` per column.

    ``b`` must have one row per key.
    """
    keys, columns = name_list(keys), name_list(columns)
    left = a.select(*map(column, keys + columns))
    right = b.select(
        *map(column, keys), F.struct(*map(column, columns)).alias("_other")
    )
    match_flags = (
        equals(name, F.col("_other")[name]).alias(f"same_{name}") for name in columns
    )
    return skew_aware_join(left, right, keys, "inner").select(
        *map(column, keys), *match_flags
    )
