"""Jobs that update tables incrementally from streams.

Input arrives in three batches. The stream stops after each batch and restarts from its checkpoint
for the next, simulating a scheduled streaming job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import IncrementalTable, KeepNewest, Mark, Rollup, Snapshot, Warehouse
from tablewright.functions import date_trunc
from tablewright.jobs.bulk_loads import copy_with_error_table
from tablewright.jobs.histories import MEMBER_VERSION_COLUMNS, changed_versions_sql
from tablewright.jobs.inputs import amount_total, consecutive_ranges, read_input
from tablewright.jobs.landing import (
    PAYMENT_LINES_SQL,
    SOURCE_FILE,
    read_archived_lines,
    payment_files,
)
from tablewright.jobs.quality import VISIT_STATUSES
from tablewright.jobs.upserts import BY_VISIT_DAY
from tablewright.sources import restore_files
from tablewright.storage import shared_folder
from tablewright.streaming import (
    MissingParent,
    Sink,
    StreamMonitor,
    StreamRollup,
    drain,
    parquet_stream,
    raw_file_stream,
)


def _stream_in_batches(df: DataFrame, batch_by: str, sink: Sink) -> None:
    """Write ``df`` as Parquet in ascending ``batch_by`` ranges, streaming each into the sink."""
    spark = df.sparkSession
    folder = shared_folder(spark, "landing")
    checkpoint = shared_folder(spark, "checkpoint")
    for batch_filter in consecutive_ranges(df, batch_by):
        df.filter(batch_filter).write.parquet(folder, mode="append")
        drain(parquet_stream(spark, folder, df.schema), sink, checkpoint)


def stream_copy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each payment file once on arrival and report its loaded and rejected row counts."""
    lines = read_archived_lines(spark, data_dir, "payments")
    folder = shared_folder(spark, "landing")
    checkpoint = shared_folder(spark, "checkpoint")
    warehouse = Warehouse.fresh(spark)
    source = payment_files(folder, SOURCE_FILE)
    loader = copy_with_error_table(warehouse, "payments", source)
    for batch_filter in consecutive_ranges(lines, "file_path"):
        restore_files(lines.filter(batch_filter), folder)
        drain(raw_file_stream(spark, source), loader.load, checkpoint)
    if warehouse.kind("payments") is None:
        # No files arrived, so run an empty load to create the target and error tables.
        loader.run()

    loaded = warehouse.read("payments").select(
        SOURCE_FILE.name, F.lit(1), F.lit(0), "amount"
    )
    rejected = warehouse.read("errors").select(
        "file_path", F.lit(0), F.lit(1), F.lit(None)
    )
    count_columns = ("loaded_rows", "rejected_rows")
    by_file = (
        loaded.union(rejected)
        .toDF("file_path", *count_columns, "amount")
        .groupBy("file_path")
    )
    return by_file.agg(
        *(F.sum(name).alias(name) for name in count_columns), amount_total()
    )


STREAM_COPY_FILES_SQL = f"""
SELECT file_path, count(*) FILTER (good) AS loaded_rows,
       count(*) FILTER (NOT good) AS rejected_rows,
       (sum(amount) FILTER (good))::DECIMAL(22,2) AS amount_total
FROM ({PAYMENT_LINES_SQL}) GROUP BY ALL
"""


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of visits to daily partitions with exactly-once semantics."""
    warehouse = Warehouse.fresh(spark)
    visit_log = IncrementalTable(
        warehouse, "visit_log", config=BY_VISIT_DAY, compact_after=32
    )
    _stream_in_batches(read_input(spark, data_dir, "visits"), "load_no", visit_log.load)
    return visit_log.read().select(
        "record_id", "visit_id", "visit_day", "status", "amount"
    )


STREAM_APPEND_SQL = """
SELECT record_id, visit_id, visited_at::DATE AS visit_day, status, amount FROM visits
"""


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of visits, keeping the most recently loaded record for each visit."""
    strategy = KeepNewest("visit_id", order_by=["loaded_at", "record_id"])
    fact = IncrementalTable(
        Warehouse.fresh(spark), "visit_fact", strategy, compact_after=32
    )
    _stream_in_batches(read_input(spark, data_dir, "visits"), "load_no", fact.load)
    return fact.read().select("visit_id", "record_id", "loaded_at", "status", "amount")


STREAM_UPSERT_SQL = """
SELECT visit_id, record_id, loaded_at, status, amount FROM visits WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY loaded_at DESC, record_id DESC) = 1
"""


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 history of member email, IP address and tier from streamed extracts."""
    history = Snapshot(
        Warehouse.fresh(spark), "member_history", "member_id", check_cols="all"
    )

    def update_snapshot(batch: DataFrame, mark: Mark) -> None:
        history.observe(batch.drop("updated_at"), "extracted_at", mark)

    _stream_in_batches(
        read_input(spark, data_dir, "member_extracts"), "extracted_at", update_snapshot
    )
    return history.read().select(*MEMBER_VERSION_COLUMNS)


STREAM_SNAPSHOT_SQL = changed_versions_sql("email", "ip_address", "tier")


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals by channel from a stream, bucketing late visits by event time."""
    aggregates = {
        "row_count": "count(*)",
        "amount_total": "sum(amount)",
        "amount_max": "max(amount)",
    }
    rollup = Rollup("hourly_totals", aggregates, ["visit_hour", "channel"])
    hourly_totals = StreamRollup(Warehouse.fresh(spark), rollup)

    def update_rollup(batch: DataFrame, mark: Mark) -> None:
        hourly_totals.load(
            batch.withColumn("visit_hour", date_trunc("hour", "visited_at")), mark
        )

    _stream_in_batches(read_input(spark, data_dir, "visits"), "load_no", update_rollup)
    return hourly_totals.read()


STREAM_ROLLUP_SQL = """
SELECT date_trunc('hour', visited_at) AS visit_hour, channel, count(*) AS row_count,
       sum(amount)::DECIMAL(22,2) AS amount_total, max(amount) AS amount_max
FROM visits GROUP BY ALL
"""


def stream_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate visits as they arrive, store failing rows and track failure counts per site."""
    members = read_input(spark, data_dir, "members")
    failure_conditions = {
        "null_keys": F.col("visit_id").isNull(),
        "bad_statuses": ~F.col("status").isin(*VISIT_STATUSES),
        "unknown_members": MissingParent("member_id", members, "member_id"),
    }
    monitor = StreamMonitor(
        Warehouse.fresh(spark),
        "visit_tests",
        failure_conditions,
        "site_id",
        "loaded_at",
    )
    _stream_in_batches(read_input(spark, data_dir, "visits"), "load_no", monitor.load)
    return monitor.totals()


STREAM_CHECKS_SQL = f"""
SELECT site_id, count(*) AS row_count, count(*) - count(visit_id) AS null_keys,
       count(*) FILTER (status NOT IN {VISIT_STATUSES}) AS bad_statuses,
       count(visits.member_id) - count(members.member_id) AS unknown_members,
       max(loaded_at) AS max_loaded_at
FROM visits LEFT JOIN members ON members.member_id = visits.member_id GROUP BY site_id
"""
