"""Generate date spines and integer series to fill gaps in reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import timestamp_ntz_literal, dateadd, datediff

# Maximum number of periods per array when exploding a date spine for each input row.
_PERIODS_PER_BLOCK = 1000


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return the integers from 1 to ``upper_bound`` inclusive as ``generated_number``."""
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def intervals_between(
    spark: SparkSession, start: date | str, end: date | str, part: str
) -> int:
    """Count the period boundaries between two dates or timestamps."""
    num_periods = datediff(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end), part
    )
    return spark.sql("VALUES (0)").select(num_periods).collect()[0][0]


def date_spine(
    spark: SparkSession, part: str, start: date | str, end: date | str
) -> DataFrame:
    """Return one row per period from ``start`` to ``end`` (exclusive) as ``date_<part>``.

    Values are dates for periods of a day or longer, and ``timestamp_ntz`` for shorter ones.
    """
    num_periods = intervals_between(spark, start, end, part)
    return spark.range(max(num_periods, 0)).select(_period(part, start, F.col("id")))


def with_date_spine(
    df: DataFrame, part: str, start: date | str, end: date | str
) -> DataFrame:
    """Explode each row into one row per :func:`date_spine` period, avoiding a join."""
    num_periods = intervals_between(df.sparkSession, start, end, part)
    max_offset = max(num_periods - 1, 0)
    block_sql = (
        f"sequence(_first, least(_first + {_PERIODS_PER_BLOCK - 1}, {max_offset}))"
    )
    return (
        df.filter(F.lit(num_periods > 0))
        .selectExpr(
            "*", f"explode(sequence(0L, {max_offset}, {_PERIODS_PER_BLOCK})) AS _first"
        )
        .selectExpr("*", f"explode({block_sql}) AS _offset")
        .select("*", _period(part, start, F.col("_offset")))
        .drop("_first", "_offset")
    )


def _period(part: str, start: date | str, offset: Column) -> Column:
    part = part.lower()
    timestamp = dateadd(part, offset, timestamp_ntz_literal(start))
    is_intraday = part in ("second", "minute", "hour")
    return (timestamp if is_intraday else timestamp.cast("date")).alias(f"date_{part}")
