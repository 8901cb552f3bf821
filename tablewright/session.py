"""Helpers for Spark sessions, small report DataFrames and concurrent Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def session_settings(local_cores: int | None = None) -> dict[str, str | int]:
    """Return the Spark configuration for a cluster, or for local mode if ``local_cores`` is set."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Loads repeat the same query plans. Generated code is reused only if it all fits in the
        # codegen cache and the cloned sessions of streaming queries share one class loader.
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.artifact.isolation.enabled": "false",
        # Avoid making several JVM calls per column expression just to record its call site.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    local_settings = {
        "spark.master": f"local[{local_cores}]",
        "spark.sql.shuffle.partitions": local_cores,
        # Avoid launching one task per directory when listing a partitioned table.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
        # At the default sizes a local batch fits in one or two partitions, leaving cores idle.
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return settings | local_settings if local_cores else settings


def get_session(local_cores: int | None = None) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one with ``local_cores``."""
    builder = SparkSession.builder.appName("tablewright")
    return builder.config(map=session_settings(local_cores)).getOrCreate()


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of status rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run an action for each item concurrently, so that their Spark jobs share the cluster.

    The threads inherit the caller's job group, so cancelling it also cancels their jobs.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
