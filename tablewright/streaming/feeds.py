"""Streaming loads with exactly-once semantics.

Spark may replay the last micro-batch after a restart. Each batch therefore carries a ``Mark``,
which the target table commits together with the batch's rows and uses to detect replays.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tablewright.errors import ConfigError
from tablewright.sources import FileSource
from tablewright.sources.reading import read_raw
from tablewright.warehouse import Mark

# An idempotent callable that applies a batch once per mark, such as ``IncrementalTable.load``.
Sink = Callable[[DataFrame, Mark], None]


def _reader(spark: SparkSession, max_files_per_batch: int | None) -> DataStreamReader:
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return spark.readStream.options(**options)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest files first."""
    reader = _reader(spark, max_files_per_batch).option("recursiveFileLookup", True)
    return reader.schema(schema).parquet(path)


def raw_file_stream(
    spark: SparkSession, source: FileSource, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw content of a source's files, for use with the ``CopyInto.load`` sink."""
    if not source.columns:
        raise ConfigError("a streamed source needs declared columns")
    return read_raw(spark, source, _reader(spark, max_files_per_batch))


def start(
    stream_df: DataFrame, sink: Sink, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start writing a stream to a sink, resuming from a checkpoint on the shared file system.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    If omitted, the query processes all available data and then terminates.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs and generates a new query ID. Keying the mark by query
        # ID prevents a new stream's batches from being mistaken for replays of an old stream's.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        sink(batch, Mark(query_id, batch_id, continues=batch_id > 0))

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def drain(stream_df: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Write all data available since the checkpoint to a sink, blocking until it is committed."""
    query = start(stream_df, sink, checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
