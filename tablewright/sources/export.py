"""Export tables to files and restore archived text files."""

import hashlib
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import BadDataError
from tablewright.session import run_concurrently
from tablewright.sources.definitions import CsvDialect
from tablewright.storage import FileSystem

# The dialect for reading files written by ``export_csv``.
EXPORT_DIALECT = CsvDialect(newline="\n", multiline=True)

_LINES_PER_BLOCK = 1024


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame to a new directory as UTF-8 CSV files with headers and RFC 4180 quoting.

    Nulls and empty strings both become empty fields. All other text is preserved exactly; records
    end in LF because with CRLF Spark's writer would also change the line breaks inside fields.
    """
    # Multiline CSV files are not splittable, so rebalance to get even, moderately sized files.
    df.hint("rebalance").write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(
        output_dir,
        header=True,
        escape='"',
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    )


def restore_files(lines_df: DataFrame, output_dir: str, newline: str = "\n") -> None:
    """Restore files from an archive of ``file_path``, ``line_no`` and ``line_text`` rows.

    Lines are written in order, each terminated by ``newline``, and ``.gz`` files are compressed.
    Executors write to a staging directory and each file is then renamed atomically, so a stream
    can safely watch the output directory. Existing files are never overwritten.
    """
    spark = lines_df.sparkSession
    paths = [row.file_path for row in lines_df.select("file_path").distinct().collect()]
    for path in map(PurePosixPath, paths):
        if path.is_absolute() or ".." in path.parts:
            raise BadDataError(f"{path} would lie outside {output_dir}")

    fs = FileSystem(spark)
    staging = fs.create_hidden(output_dir)

    def stage_files(compressed: bool) -> None:
        matching_df = lines_df.filter(F.col("file_path").endswith(".gz") == compressed)
        writer = _blocks_by_file(matching_df, newline, len(paths)).write.partitionBy(
            "file"
        )
        codec = "gzip" if compressed else "none"
        writer.option("maxRecordsPerFile", 0).text(f"{staging}/{codec}", codec, newline)

    try:
        run_concurrently(spark, stage_files, {path.endswith(".gz") for path in paths})
        targets = {
            f"file={hashlib.sha1(path.encode()).hexdigest()}": path for path in paths
        }
        parts = fs.find(staging, "*/file=*/part-*")
        fs.move_all(
            {
                f"{staging}/{p}": f"{output_dir}/{targets[p.split('/')[1]]}"
                for p in parts
            }
        )
    finally:
        fs.release(staging)


def _blocks_by_file(lines_df: DataFrame, newline: str, file_count: int) -> DataFrame:
    """Return each file's text as ordered blocks, partitioned by the SHA-1 hash of its path.

    Lines are aggregated into blocks in parallel, so the single task that writes a large file
    only has to stream the prebuilt blocks.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    block = F.expr(f"line_no DIV {_LINES_PER_BLOCK}").alias("block")
    text = F.array_join(sorted_lines["line_text"], newline).alias("text")
    blocks = (
        lines_df.groupBy("file_path", block)
        .agg(text)
        .withColumn("file", F.sha1("file_path"))
    )
    num_partitions = min(
        file_count, lines_df.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = blocks.repartition(num_partitions, "file").sortWithinPartitions(
        "file", "block"
    )
    return sorted_df.select("file", "text")
