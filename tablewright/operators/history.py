"""Query and validate SCD Type 2 history. Each version is valid over ``[valid_from, valid_to)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import timestamp_ntz_literal, as_timestamp_ntz
from tablewright.operators.skew import skew_aware_join, with_lead
from tablewright.sqltext import Names, column, name_list
from tablewright.storage import materialize

# Approximate number of versions each fact row is compared with in the range join.
_VERSIONS_PER_SLICE = 32

# Each pass splits a slice into many, so a few passes suffice even for bursts of versions.
_MAX_CUTS = 3
_SPAN_COLUMNS = ("_last_slice", "_origin", "_span")


def _is_valid_at(timestamp: Column) -> Column:
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= timestamp) & (
        valid_to.isNull() | (valid_to > timestamp)
    )


def as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the versions valid at ``timestamp``. A date is treated as midnight on that day."""
    return history.filter(
        _is_valid_at(timestamp.cast(history.schema["valid_from"].dataType))
    )


def point_in_time_join(
    facts: DataFrame, history: DataFrame, keys: Names, at: str
) -> DataFrame:
    """Left join each fact to the history version valid at its ``at`` timestamp.

    Keys with many versions are split into time slices that become part of the join key, and skewed
    slices are split again. This avoids comparing each fact with every version of its key. If
    versions overlap, a fact appears once per matching version.
    """
    original_keys = keys = name_list(keys)
    history = history.withColumn("_starts_here", F.lit(True))
    for depth in range(_MAX_CUTS):
        spans = materialize(_find_skewed_spans(history, keys))
        if spans.isEmpty():
            break
        slice_key = f"_slice_{depth}"
        first = _slice_index("valid_from")
        last = _slice_index("valid_to")
        facts = skew_aware_join(facts, spans, keys, "left").withColumn(
            slice_key, _slice_index(at)
        )
        history = (
            skew_aware_join(history, spans, keys, "left")
            .withColumn(
                slice_key, F.explode(F.sequence(first, F.greatest(first, last)))
            )
            .withColumn(
                "_starts_here", F.col("_starts_here") & (F.col(slice_key) == first)
            )
        )
        facts = facts.drop(*_SPAN_COLUMNS)
        history = history.drop(*_SPAN_COLUMNS)
        keys = (*keys, slice_key)
    joined = skew_aware_join(facts, history, keys, "left", _is_valid_at(column(at)))
    return joined.drop("_starts_here", *keys[len(original_keys) :])


def _find_skewed_spans(history: DataFrame, keys: Names) -> DataFrame:
    """Find keys or slices where too many versions start, and the range of those start times."""
    start = _epoch_microseconds("valid_from")
    last_slice = F.floor(F.count("*") / _VERSIONS_PER_SLICE)
    aggregates = zip(
        (last_slice, F.min(start), F.max(start) - F.min(start)),
        _SPAN_COLUMNS,
        strict=True,
    )
    starts_by_key = history.filter("_starts_here").groupBy(*map(column, keys))
    spans = starts_by_key.agg(*(expr.alias(name) for expr, name in aggregates))
    return spans.filter("_last_slice > 1 AND _span > 0")


def _slice_index(time_column: str) -> Column:
    """Return the time slice index: 0 for unskewed keys, and the last slice for null timestamps."""
    last_slice = F.coalesce("_last_slice", F.lit(0))
    position = (
        (_epoch_microseconds(time_column) - F.col("_origin"))
        / F.col("_span")
        * last_slice
    )
    return F.floor(F.greatest(F.least(position, last_slice), F.lit(0)))


def _epoch_microseconds(time_column: str) -> Column:
    return F.timestamp_diff(
        "MICROSECOND",
        timestamp_ntz_literal("1970-01-01"),
        as_timestamp_ntz(column(time_column)),
    )


def join_latest_version(
    facts: DataFrame, history: DataFrame, keys: Names, at: str, tiebreakers: Names = ()
) -> DataFrame:
    """Like :func:`point_in_time_join`, but return exactly one row per fact despite overlaps.

    Selects the valid version with the latest start, then the greatest ``tiebreakers``, with nulls
    ranked lowest. An older version therefore applies again once a newer one ends. Overlaps are
    resolved within the history first, so facts are joined only to disjoint intervals.
    """
    keys, start, end = name_list(keys), F.col("valid_from"), F.col("valid_to")
    key_columns = [column(key) for key in keys]
    non_key_names = [name for name in history.columns if name not in keys]
    version = F.struct(
        *map(column, name_list(["valid_from", *name_list(tiebreakers), *non_key_names]))
    )
    valid_history = history.filter(end.isNull() | (end > start))
    versions = valid_history.select(
        *key_columns, start, end, version.alias("_version")
    ).distinct()
    versions = materialize(versions)

    # An open-ended version is permanently superseded once a later open-ended version starts.
    open_versions = with_lead(
        versions.filter(end.isNull()), keys, [F.col("_version")], start, "_next"
    )
    capped = open_versions.withColumn("valid_to", F.col("_next")).drop("_next")
    versions = versions.filter(end.isNotNull()).unionByName(capped)

    # At a start time, a version starting then takes precedence. Only other end times need a lookup.
    starts = versions.select(*key_columns, start.alias("_at"), "_version")
    ends = versions.select(*key_columns, end.alias("_at")).subtract(
        starts.drop("_version")
    )
    resumed = point_in_time_join(ends.filter("_at IS NOT NULL"), versions, keys, "_at")
    changes = materialize(
        starts.unionByName(resumed.select(*map(column, starts.columns)))
        .groupBy(*key_columns, F.col("_at").alias("valid_from"))
        .agg(F.max("_version").alias("_version"))
    )
    timeline = with_lead(changes, keys, [start], start, "valid_to").filter(
        "_version IS NOT NULL"
    )
    joined = point_in_time_join(facts, materialize(timeline), keys, at)
    version_columns = (F.col("_version")[name].alias(name) for name in non_key_names)
    return joined.select(*map(column, facts.columns), *version_columns)


def find_interval_violations(history: DataFrame, keys: Names) -> DataFrame:
    """Return versions that are ``inverted``, ``overlap`` the next one or leave a ``gap`` before it.

    Versions of each key are ordered by ``valid_from``, ``valid_to`` (nulls last), then ``scd_id``.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("_next_start")
    order_by = [start, end.isNull(), end, F.col("scd_id")]
    violation = (
        F.when(end <= start, "inverted")
        .when(next_start.isNotNull() & (end.isNull() | (end > next_start)), "overlap")
        .when(end < next_start, "gap")
    )
    versions = with_lead(history, name_list(keys), order_by, start, "_next_start")
    return (
        versions.withColumn("problem", violation)
        .filter("problem IS NOT NULL")
        .drop("_next_start")
    )
