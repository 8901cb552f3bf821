"""Joins and window functions that handle data skew.

Hot keys are detected by sampling. The sample only affects how work is distributed across tasks;
results are exact regardless of which keys are detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.sizing import is_small
from tablewright.sqltext import column
from tablewright.storage import materialize

# Approximate row count at which a key is considered hot. Set it lower for very wide rows.
HOT_KEY_SETTING = "spark.tablewright.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows and gets no
# skew handling.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_MIN_SALTS = 64

_SALT = "_salt"
_FILTER_JOINS = ("left_semi", "left_anti")


def hot_key_predicate(df: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or None if there are none."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    digest = F.xxhash64(*map(column, keys))
    counts_df = (
        df.select(digest.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
    )
    hot_keys_df = counts_df.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_digests = [row.digest for row in hot_keys_df.take(_MAX_HOT_KEYS)]
    return digest.isin(hot_digests) if hot_digests else None


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
    *,
    broadcast_allowance: int = 1,
) -> DataFrame:
    """Join a large, possibly skewed ``left`` to ``right`` on join keys with the same names.

    ``right`` is broadcast if it is small enough. Otherwise the hot keys of ``left`` are salted to
    spread them across tasks, and the matching ``right`` rows are replicated for each salt. The
    result has the columns of ``left``, followed by the non-key columns of ``right``.
    """
    if how not in ("inner", "left", *_FILTER_JOINS):
        raise ConfigError(f"a balanced join cannot be a {how} join")
    keys, left_cols = list(keys), left.columns
    if how in _FILTER_JOINS and condition is None:
        right = right.select(*map(column, keys))
        right = right if is_small(right) else right.distinct()

    if is_small(right, broadcast_allowance):
        right = F.broadcast(right)
    elif (
        is_hot := hot_key_predicate(left, _cast_keys_to_common_types(left, right, keys))
    ) is not None:
        n_salts = max(
            _MIN_SALTS, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        # Salt by input partition ID: it is stable across task retries and spreads duplicate rows.
        left = left.withColumn(
            _SALT, F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
        )
        salt_values = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
        right = right.withColumn(_SALT, F.explode(salt_values))
        keys.append(_SALT)

    key_aliases = {key: f"_partner_{index}" for index, key in enumerate(keys)}
    predicates = [column(key) == F.col(alias) for key, alias in key_aliases.items()]
    right = right.withColumnsRenamed(key_aliases)
    joined_df = left.join(
        right, predicates if condition is None else [*predicates, condition], how
    )
    right_cols = (
        [] if how in _FILTER_JOINS else right.drop(*key_aliases.values()).columns
    )
    return joined_df.select(*map(column, left_cols + right_cols))


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast join keys to common types, since equal values of different types hash differently."""
    df = left.select(*map(column, keys)).union(right.select(*map(column, keys)))
    return [
        column(key).cast(field.dataType)
        for key, field in zip(keys, df.schema, strict=True)
    ]


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with ``value`` from the key's next row, in ascending ``order_by`` order.

    Equivalent to the ``lead`` window function, but avoids sorting a hot key in a single task.
    """
    key_cols = [column(key) for key in keys]
    lead_value = F.lead(value).over(Window.partitionBy(*key_cols).orderBy(*order_by))
    is_hot = None if is_small(df) else hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumn(name, lead_value)

    # Range-partition the hot keys. The boundaries are sampled, so materialize to keep them stable.
    hot_df = df.filter(is_hot).withColumn("_range", F.spark_partition_id())
    ranges_df = hot_df.repartitionByRange(*key_cols, *order_by, "_range")
    ranges_df = materialize(ranges_df.withColumn("_range", F.spark_partition_id()))

    # Append the next range's first value to each range, so that lead works across boundaries.
    ranges_df = ranges_df.withColumns({"_order": F.struct(*order_by), "_value": value})
    first_value = F.min_by("_value", "_order").alias("_value")
    first_values_df = ranges_df.groupBy(*key_cols, "_range").agg(first_value)
    previous_range = F.lag("_range").over(
        Window.partitionBy(*key_cols).orderBy("_range")
    )
    boundary_df = first_values_df.withColumn("_range", previous_range)
    range_window = Window.partitionBy(*key_cols, "_range").orderBy(
        F.asc_nulls_last("_order")
    )
    hot_result_df = (
        ranges_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(name, F.lead("_value").over(range_window))
        .filter(F.col("_order").isNotNull())
        .drop("_range", "_order", "_value")
    )
    return df.filter(~is_hot).withColumn(name, lead_value).unionByName(hot_result_df)


def repeat_rows(df: DataFrame, count_col: str, block: int = 10_000) -> DataFrame:
    """Replicate each row by the count in ``count_col``, which must be at least one.

    Large counts are split into blocks and shuffled first, so no single task explodes a huge count.
    """
    offsets = F.sequence(
        F.lit(0).cast("long"), column(count_col) - 1, F.lit(block).cast("long")
    )
    blocks_df = df.withColumn("_start", F.explode(offsets))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_copies = F.least(column(count_col) - F.col("_start"), F.lit(block)).cast("int")
    return (
        blocks_df.repartition(n_partitions, *map(column, blocks_df.columns))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), n_copies)))
        .drop("_start", "_copy", count_col)
    )
