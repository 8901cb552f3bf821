"""Date arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's built-in truncation and difference functions use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use dates and time fields instead,
so they are independent of the time zone. Weeks start on Monday and days have 24 hours.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.sqltext import column

_SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86_400,
    "week": 604_800,
}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
DATE_PARTS = (*_SECONDS_PER_UNIT, *_MONTHS_PER_UNIT)

# Days from 0001-01-01 (a Monday) to the Unix epoch and to the end of year 9999.
_DAYS_TO_EPOCH = date(1970, 1, 1).toordinal() - 1
_MAX_DATE_ORDINAL = date.max.toordinal()


def _known(part: str) -> str:
    if part.lower() not in DATE_PARTS:
        raise ConfigError(f"unknown date part {part!r}; use one of {DATE_PARTS}")
    return part.lower()


def _second_of_day(time: Column) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def _second_ordinal(time: Column) -> Column:
    """Return the number of whole seconds since 0001-01-01."""
    days = F.unix_date(time.cast("date")).cast("bigint") + _DAYS_TO_EPOCH
    return days * _SECONDS_PER_UNIT["day"] + _second_of_day(time)


def _month_ordinal(time: Column) -> Column:
    """Return the number of whole months since 0001-01-01."""
    return (F.year(time).cast("bigint") - 1) * 12 + F.month(time) - 1


def as_timestamp_ntz(value: Column | str) -> Column:
    """Cast a date, timestamp or string column to ``timestamp_ntz``."""
    return column(value).cast("timestamp_ntz")


def format_utc_timestamp(value: date | str) -> str:
    """Format a date or datetime as a UTC timestamp string that sorts chronologically."""
    value = datetime.fromisoformat(str(value))
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value.isoformat(" ", "microseconds")


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal.

    Plain ``lit`` would interpret a naive datetime in the system time zone.
    """
    return as_timestamp_ntz(F.lit(format_utc_timestamp(value)))


def dateadd(part: Column | str, amount: Column | int, start: Column | str) -> Column:
    """Add ``amount`` units of ``part`` to ``start``. The unit and the amount may vary per row.

    The day is clamped to the last day of the target month. Returns null if a unit column contains
    an unknown unit or the result is outside the years 1 to 9999.
    """
    unit = F.lit(_known(part)) if isinstance(part, str) else part
    unit = F.when(F.octet_length(unit) == F.length(unit), F.lower(unit))
    start = as_timestamp_ntz(start)

    def scale_amount(unit_sizes: dict[str, int]) -> Column:
        size_map = F.create_map(
            *(F.lit(item) for pair in unit_sizes.items() for item in pair)
        )
        return F.try_multiply(
            F.lit(amount).cast("bigint"), F.try_element_at(size_map, unit)
        )

    def is_in_range(ordinal: Column, offset: Column, upper_bound: int) -> Column:
        return offset.between(-ordinal, upper_bound - 1 - ordinal)

    seconds = scale_amount(_SECONDS_PER_UNIT)
    months = scale_amount(_MONTHS_PER_UNIT)
    return F.when(
        is_in_range(
            _second_ordinal(start),
            seconds,
            _MAX_DATE_ORDINAL * _SECONDS_PER_UNIT["day"],
        ),
        F.timestamp_add("second", seconds, start),
    ).when(
        is_in_range(_month_ordinal(start), months, date.max.year * 12),
        F.timestamp_add("month", months, start),
    )


def datediff(first: Column | str, second: Column | str, part: str) -> Column:
    """Count the ``part`` boundaries crossed from ``first`` to ``second``.

    For example, one microsecond across a year boundary counts as one year. Swapping the timestamps
    changes only the sign.
    """
    part = _known(part)
    to_ordinal = _month_ordinal if part in _MONTHS_PER_UNIT else _second_ordinal
    unit_size = F.lit({**_SECONDS_PER_UNIT, **_MONTHS_PER_UNIT}[part])
    start, end = (
        F.call_function("div", to_ordinal(as_timestamp_ntz(t)), unit_size)
        for t in (first, second)
    )
    return end - start


def date_trunc(part: str, value: Column | str) -> Column:
    """Truncate a timestamp to the start of the given date part."""
    part, ts = _known(part), as_timestamp_ntz(value)
    day = ts.cast("date")
    if part == "week" or part in _MONTHS_PER_UNIT:
        return as_timestamp_ntz(F.trunc(day, part))
    if part == "day":
        return as_timestamp_ntz(day)
    seconds = _second_of_day(ts)
    return F.timestamp_add(
        "second", seconds - seconds % _SECONDS_PER_UNIT[part], as_timestamp_ntz(day)
    )


def last_day(value: Column | str, part: str) -> Column:
    """Return the last date of the week, month, quarter or year containing ``value``."""
    part = _known(part)
    period_start = F.trunc(column(value).cast("date"), part)
    if part == "week":
        return F.date_add(period_start, 6)
    if part not in _MONTHS_PER_UNIT:
        raise ConfigError(f"a {part} has no last day")
    return F.date_sub(F.add_months(period_start, _MONTHS_PER_UNIT[part]), 1)


def current_timestamp(kind: str = "aware") -> Column:
    """Return the query start time, either time-zone ``aware`` or as naive ``utc`` or ``local``."""
    now = F.current_timestamp()
    match kind:
        case "aware":
            return now
        case "local":
            return as_timestamp_ntz(now)
        case "utc":
            return F.timestamp_add(
                "microsecond", F.unix_micros(now), timestamp_ntz_literal("1970-01-01")
            )
    raise ConfigError(f"the current time is aware, local or utc, not {kind!r}")


def string_as_date(text: str) -> Column:
    """Convert a timestamp string to a date literal, dropping the time of day."""
    return F.lit(text).cast("date")
