"""Source freshness checks based on the latest load timestamp."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.functions.dates import (
    timestamp_ntz_literal,
    as_timestamp_ntz,
    current_timestamp,
)
from tablewright.sqltext import Names, column, name_list


def freshness(
    rows: DataFrame,
    loaded_at: str | None,
    *,
    warn_after: timedelta | None = None,
    error_after: timedelta | None = None,
    checked_at: datetime | str | None = None,
) -> DataFrame:
    """Return one row with the source's ``max_loaded_at``, ``age_seconds`` and ``status``.

    The status is ``error`` or ``warn`` if the age strictly exceeds that threshold, else ``pass``.
    An empty source is an ``error``. ``checked_at`` is a naive UTC timestamp and defaults to now.
    """
    warn_seconds, error_seconds = (
        F.lit(None if threshold is None else threshold.total_seconds())
        for threshold in (warn_after, error_after)
    )
    latest_df = rows.agg(_newest(rows, loaded_at))
    return latest_df.select(
        *_freshness_columns(checked_at, warn_seconds, error_seconds)
    )


def freshness_by_source(
    rows: DataFrame,
    loaded_at: str | None,
    sources: DataFrame,
    keys: Names,
    *,
    warn_after_hours: Column | str,
    error_after_hours: Column | str,
    checked_at: datetime | str | None = None,
) -> DataFrame:
    """Compute :func:`freshness` for each row of ``sources``, using per-source thresholds."""
    keys = name_list(keys)
    latest_df = rows.groupBy(*map(column, keys)).agg(_newest(rows, loaded_at))
    warn_seconds, error_seconds = (
        column(hours).cast("decimal(20,6)") * 3600
        for hours in (warn_after_hours, error_after_hours)
    )
    result_columns = _freshness_columns(checked_at, warn_seconds, error_seconds)
    return sources.join(latest_df, list(keys), "left").select(
        *map(column, keys), *result_columns
    )


def _newest(rows: DataFrame, loaded_at: str | None) -> Column:
    # File modification times are not used: they reflect the last write, not when data arrived.
    if loaded_at not in rows.columns:
        raise ConfigError(f"freshness needs a load-time column, one of {rows.columns}")
    return as_timestamp_ntz(F.max(column(loaded_at))).alias("max_loaded_at")


def _freshness_columns(
    checked_at: datetime | str | None, warn_seconds: Column, error_seconds: Column
) -> list[Column]:
    now = timestamp_ntz_literal(checked_at) if checked_at else current_timestamp("utc")
    max_loaded_at = F.col("max_loaded_at")
    age = (now - max_loaded_at).cast("decimal(20,6)")
    status = (
        F.when(max_loaded_at.isNull() | (age > error_seconds), "error")
        .when(age > warn_seconds, "warn")
        .otherwise("pass")
    )
    return [
        max_loaded_at,
        F.floor(age).cast("bigint").alias("age_seconds"),
        status.alias("status"),
    ]
