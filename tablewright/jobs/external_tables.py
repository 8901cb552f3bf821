"""Jobs that query landing files in place as external tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import DeleteInsert, IncrementalTable, Warehouse, build_table, lookup
from tablewright.jobs.inputs import (
    amount_total,
    consecutive_ranges,
    read_input,
    row_count,
)
from tablewright.jobs.landing import (
    GOOD_PAYMENTS_SQL,
    PLAIN_PAYMENTS,
    SOURCE_FILE,
    read_archived_lines,
    restore_landing_files,
    payment_files,
    review_files,
)
from tablewright.operators.incremental import last_deliveries
from tablewright.operators.relational import union_tables
from tablewright.session import report_frame
from tablewright.sources import (
    FileSource,
    PathColumn,
    list_files,
    restore_files,
    scan,
    stage_external,
)
from tablewright.storage import shared_folder


def external_scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uncompressed and gzip payment files as one typed table, dropping malformed lines."""
    return scan(
        spark, payment_files(restore_landing_files(spark, data_dir, "payments"))
    )


EXTERNAL_SCAN_CSV_SQL = f"""
SELECT payment_id, site_code, paid_at, amount, memo FROM ({GOOD_PAYMENTS_SQL})
"""


def external_scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON reviews as a typed table, tolerating missing, extra and reordered keys."""
    return scan(spark, review_files(restore_landing_files(spark, data_dir, "reviews")))


EXTERNAL_SCAN_JSON_SQL = """
WITH objects AS (
    SELECT if(json_valid(line_text), line_text, 'null')::JSON AS j
    FROM landed_lines WHERE file_path LIKE 'reviews/%.json')
SELECT try_cast(j->>'review_id' AS BIGINT) AS review_id, j->>'site_code' AS site_code,
       try_cast(j->>'stars' AS INT) AS stars, try_cast(j->'tags' AS VARCHAR[]) AS tags,
       j->>'remark' AS remark
FROM objects
WHERE json_type(j) = 'OBJECT'
  AND ((j->>'review_id') IS NULL
       OR (json_type(j, 'review_id') LIKE '%BIGINT' AND review_id NOTNULL))
  AND ((j->>'stars') IS NULL OR (json_type(j, 'stars') LIKE '%BIGINT' AND stars NOTNULL))
  AND ((j->>'site_code') IS NULL OR json_type(j, 'site_code') = 'VARCHAR')
  AND ((j->>'remark') IS NULL OR json_type(j, 'remark') = 'VARCHAR')
  AND ((j->>'tags') IS NULL OR (json_type(j, 'tags') = 'ARRAY'
       AND list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.tags[*]'))))
"""


def external_scan_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits to one directory as Parquet and ORC, then read selected columns from each."""
    visits = read_input(spark, data_dir, "visits")
    export_dir = shared_folder(spark, "export")
    columns = {
        "record_id": "bigint",
        "visited_at": "timestamp",
        "status": "text",
        "amount": "decimal(12,2)",
        "is_mobile": "boolean",
        "tags": "array(text)",
    }
    formats = ("parquet", "orc")
    for file_format in formats:
        visits.write.partitionBy("load_no").save(export_dir, file_format, mode="append")

    def read_export(file_format: str) -> DataFrame:
        source = FileSource(
            export_dir, file_format, columns, patterns=f"*.{file_format}"
        )
        return scan(spark, source).select(F.lit(file_format).alias("file_format"), "*")

    return union_tables([read_export(file_format) for file_format in formats])


EXTERNAL_SCAN_COLUMNAR_SQL = """
SELECT unnest(['parquet', 'orc']) AS file_format,
       record_id, visited_at, status, amount, is_mobile, tags
FROM visits
"""


def external_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments with day and zone partition columns parsed from file paths, where present."""
    source = payment_files(
        restore_landing_files(spark, data_dir, "payments"),
        PathColumn("file_day", "date", r"\A[^/]*/([^/]*)/"),
        PathColumn("zone", "text", r"\A[^/]*/[^/]*/([^/]*)/[^/]*\z"),
    )
    return scan(spark, source).select("payment_id", "amount", "file_day", "zone")


EXTERNAL_PATH_PARTITIONS_SQL = f"""
SELECT payment_id, amount,
       if(try_cast(part[2] AS DATE)::VARCHAR = part[2], try_cast(part[2] AS DATE), NULL)
           AS file_day,
       if(len(part) = 4, part[3], NULL) AS zone
FROM (SELECT *, string_split(file_path, '/') AS part FROM ({GOOD_PAYMENTS_SQL}))
"""


def external_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the payments external table three times and report its totals after each phase.

    The table is registered when only February's files exist. Restaging keeps that definition,
    though new files are visible immediately. Gzip files are included only after a full refresh.
    """
    lines = read_archived_lines(spark, data_dir, "payments")
    is_february = F.col("file_path").startswith("payments/2024-02")
    warehouse = Warehouse.fresh(spark)
    landing_dir = shared_folder(spark, "landing")

    def stage_and_aggregate(source: FileSource, full_refresh: bool = False) -> tuple:
        stage_external(warehouse, "payments", source, full_refresh=full_refresh)
        return warehouse.read("payments").agg(row_count(), amount_total()).first()

    restore_files(lines.filter(is_february), landing_dir)
    phases = [
        (1, *stage_and_aggregate(payment_files(landing_dir, patterns=PLAIN_PAYMENTS)))
    ]
    restore_files(lines.filter(~is_february), landing_dir)
    phases.append((2, *stage_and_aggregate(payment_files(landing_dir))))
    phases.append(
        (3, *stage_and_aggregate(payment_files(landing_dir), full_refresh=True))
    )
    return report_frame(
        spark, phases, "phase int, row_count bigint, amount_total decimal(22,2)"
    )


EXTERNAL_STAGE_SQL = f"""
SELECT phase, count(file_path) AS row_count, sum(amount)::DECIMAL(22,2) AS amount_total
FROM (VALUES (1, 'payments/2024-02%.csv'), (2, '%.csv'), (3, '%')) AS phases(phase, seen)
LEFT JOIN ({GOOD_PAYMENTS_SQL}) ON file_path LIKE seen GROUP BY ALL
"""


def external_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of payment totals by day and site category from landing files.

    Later files can redeliver payments, so files are upserted in path order over three runs.
    Each run scans only its own files.
    """
    warehouse = Warehouse.fresh(spark)
    source = payment_files(
        restore_landing_files(spark, data_dir, "payments"), SOURCE_FILE
    )
    stage_external(warehouse, "payments", source)
    payments = warehouse.read("payments")

    fact = IncrementalTable(warehouse, "payment_fact", DeleteInsert("payment_id"))
    files = list_files(spark, source).withColumnRenamed("file_path", SOURCE_FILE.name)
    for file_filter in consecutive_ranges(files, SOURCE_FILE.name):
        with last_deliveries(
            payments.filter(file_filter), "payment_id", SOURCE_FILE.name
        ) as batch:
            fact.load(batch)

    by_day_and_site = fact.read().groupBy(
        F.to_date("paid_at").alias("paid_day"), "site_code"
    )
    sites = read_input(spark, data_dir, "sites")
    mart = (
        lookup(
            by_day_and_site.agg(row_count(), amount_total()),
            sites,
            "site_code",
            "category",
        )
        .groupBy("paid_day", "category")
        .agg(
            F.sum("row_count").alias("payment_count"),
            F.sum("amount_total").cast("decimal(22,2)").alias("amount_total"),
        )
    )
    return build_table(warehouse, "payment_mart", mart).read()


EXTERNAL_TO_FACT_SQL = f"""
WITH fact AS (
    SELECT * FROM ({GOOD_PAYMENTS_SQL})
    QUALIFY payment_id IS NULL OR file_path = max(file_path) OVER (PARTITION BY payment_id))
SELECT paid_at::DATE AS paid_day, category, count(*) AS payment_count,
       sum(amount)::DECIMAL(22,2) AS amount_total
FROM fact LEFT JOIN sites USING (site_code) GROUP BY ALL
"""
