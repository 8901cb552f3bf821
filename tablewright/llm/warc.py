"""Write web pages to dictionary-compressed WARC archives and read them back.

All I/O uses Spark's built-in writer and reader, so any file system Spark supports will work, and
its commit protocol excludes the output of failed or duplicate task attempts.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.frames import draw, unwrap_rows
from tablewright.llm.warc_format import (
    EMPTY_FRAME,
    dictionary_frame,
    format_record,
    parse_record,
    read_frames,
)
from tablewright.operators.skew import skew_aware_join
from tablewright.storage import FileSystem, checkpointed, materialize, scratch_folder

SUFFIX = ".warc.zst"

# Train on small records, which benefit most from a dictionary. This also bounds the sample size.
_MAX_SAMPLED_PAYLOAD_BYTES = 64 << 10
_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 110 << 10,
    max_sample: int = 1000,
    level: int = 3,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response record, and the others become
    revisit records that reference it and have no payload. The dictionary is trained on at most
    ``max_sample`` records and is omitted if there are too few to train on. Archives roll over once
    they reach ``archive_bytes``.

    Null HTML becomes an empty payload, long HTML is not truncated, and a null URL becomes
    ``about:blank``. Null ids sort last. Every row produces a record; rows tied for the smallest id
    are all responses. Other columns are ignored. Empty input produces no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    fs = FileSystem(spark)
    fs.create(folder)
    try:
        dictionary = _train_dictionary(df, date, dictionary_bytes, max_sample)
        compress = partial(_build_archives, date, dictionary, level, archive_bytes)
        with scratch_folder(spark) as scratch_dir:
            records = _with_revisit_targets(df, min_revisit_bytes, scratch_dir)
            _write_archives(records.mapInArrow(compress, "archive binary"), fs, folder)
    except BaseException:
        fs.release(folder)
        raise


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all WARC records in a folder, including header fields and the stored ``payload``.

    ``file``, ``offset`` and ``length`` locate the record's frame. One task reads a whole archive.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return archives.select("path", "content").mapInArrow(
        _records, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_records(records: DataFrame) -> DataFrame:
    """Index the output of :func:`read_warc`, dropping payloads and resolving revisit records.

    Adds ``payload_bytes`` and ``payload_digest`` (hex SHA-256), computed from the stored payload.
    Revisits take both from the referenced response, whose page id is added as ``refers_to``.
    """
    payload_metadata = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    metadata_df = checkpointed(
        records.select(
            F.struct(*records.drop("payload").columns).alias("row"),
            payload_metadata.alias("own"),
        )
    )
    is_revisit = F.col("row.record_type").eqNullSafe("revisit")
    non_revisits = metadata_df.where(~is_revisit)
    originals = non_revisits.groupBy(F.col("row.record_id").alias("id")).agg(
        F.min("own").alias("facts")
    )
    revisits = metadata_df.where(is_revisit).select(
        "row", F.col("row.refers_to_record").alias("id")
    )
    resolved = skew_aware_join(revisits, originals, ["id"], "left").select(
        "row", "facts.*"
    )
    index = non_revisits.select(
        "row", "own.payload_bytes", "own.payload_digest"
    ).unionByName(
        resolved.withColumnRenamed("page_id", "refers_to"), allowMissingColumns=True
    )
    return unwrap_rows(index, "payload_bytes", "payload_digest", "refers_to")


def _with_revisit_targets(df: DataFrame, min_bytes: int, scratch_dir: str) -> DataFrame:
    """Add ``original``: the id and URL of a revisit's target page, or null for other rows."""
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("last"), "page_id", "url")
    ).alias("first")
    by_digest = df.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(first_page, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    joined = skew_aware_join(
        df, materialize(duplicates, scratch_dir), ["digest"], "left"
    )
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")
    )
    return joined.withColumn("original", original).drop("first")


def _train_dictionary(
    df: DataFrame, date: str, dictionary_bytes: int, max_sample: int
) -> bytes:
    sample_score = draw("page_id", "url")
    candidates = df.where(sample_score * df.count() < max_sample)
    small_pages = candidates.where(F.col("payload_bytes") <= _MAX_SAMPLED_PAYLOAD_BYTES)
    sample = (
        small_pages.orderBy(sample_score, "digest")
        .limit(max_sample)
        .toArrow()
        .to_pylist()
    )
    records = [format_record(page | {"original": None}, date) for page in sample]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_archives(
    date: str,
    dictionary: bytes,
    level: int,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    header = dictionary_frame(dictionary)
    archive = bytearray(header)
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            for page in batch.slice(offset, _BATCH_ROWS).to_pylist():
                archive += compressor.compress(format_record(page, date))
                if len(archive) >= limit:
                    yield pa.record_batch({"archive": [archive]})
                    archive = bytearray(header)
    if len(archive) > len(header):
        yield pa.record_batch({"archive": [archive]})


def _write_archives(archives: DataFrame, fs: FileSystem, folder: str) -> None:
    """Write each row to a separate archive file.

    Spark's text writer outputs a string's raw bytes followed by a line separator. Using an empty
    skippable frame as the separator keeps the file a valid archive.
    """
    staging_dir = fs.create_hidden(folder)
    writer = archives.select(F.col("archive").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", 1).text(
        staging_dir, "none", EMPTY_FRAME.decode("ascii")
    )
    part_files = fs.find(staging_dir, "part-*")
    fs.move_all(
        {
            f"{staging_dir}/{name}": f"{folder}/{name.removesuffix('.txt')}{SUFFIX}"
            for name in part_files
        }
    )
    fs.release(staging_dir)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, length, record in read_frames(memoryview(content.as_buffer())):
                fields, payload = parse_record(record)
                page_id = fields.get("warc-page-id", "")
                rows.append(
                    {
                        "file": path,
                        "offset": offset,
                        "length": length,
                        "record_type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"),
                        "refers_to_record": fields.get("warc-refers-to"),
                        "date": fields.get("warc-date"),
                        "url": fields.get("warc-target-uri"),
                        "page_id": (
                            int(page_id)
                            if page_id.removeprefix("-").isdecimal()
                            else None
                        ),
                        "payload": payload,
                    }
                )
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
