"""Size estimates for choosing a query plan. They use file sizes and trigger no Spark job."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of a DataFrame's size in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether a DataFrame is within ``multiplier`` times the session's broadcast threshold.

    Such a DataFrame can be broadcast or processed by a single task.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= multiplier * sql_conf.autoBroadcastJoinThreshold()
