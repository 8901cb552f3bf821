"""Jobs that bulk load landing files and seed data into warehouse tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import Mark, Warehouse, build_table
from tablewright.functions.casts import TIMESTAMP_SECONDS_PATTERN
from tablewright.jobs.external_tables import EXTERNAL_SCAN_JSON_SQL
from tablewright.jobs.inputs import amount_total, read_input
from tablewright.jobs.landing import (
    COMPRESSED_PAYMENTS,
    GOOD_PAYMENTS_SQL,
    ID_PATTERN,
    PAYMENT_LINES_SQL,
    PLAIN_PAYMENTS,
    SOURCE_FILE,
    read_archived_lines,
    csv_fields_sql,
    restore_landing_files,
    payment_files,
    strict_timestamp_sql,
    review_files,
)
from tablewright.operators.profile import describe_columns
from tablewright.operators.relational import union_tables
from tablewright.session import run_concurrently
from tablewright.sources import (
    EXPORT_DIALECT,
    CopyInto,
    CsvDialect,
    ErrorBudgetExceeded,
    FileSource,
    SourceColumn,
    export_csv,
    load_seed,
    load_sheet,
    restore_files,
    scan,
)
from tablewright.storage import shared_folder

log = logging.getLogger(__name__)

_REGISTER_DIALECT = CsvDialect(delimiter="|", newline="\n")


def copy_with_error_table(
    warehouse: Warehouse, name: str, source: FileSource
) -> CopyInto:
    """Build a ``CopyInto`` that writes invalid lines to ``errors``, with no error limit."""
    return CopyInto(
        warehouse, name, source, max_errors_per_file=None, error_table="errors"
    )


def copy_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the payments table from the uncompressed batches, then append the gzip batches.

    Each row records its source file. Invalid lines go to an error table, with no error limit.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = restore_landing_files(spark, data_dir, "payments")
    for batch_no, pattern in enumerate([PLAIN_PAYMENTS, COMPRESSED_PAYMENTS], 1):
        source = payment_files(landing_dir, SOURCE_FILE, patterns=pattern)
        copy_with_error_table(warehouse, "payments", source).run(
            Mark("payment_batches", batch_no)
        )
    return warehouse.read("payments")


COPY_INTO_SQL = f"""
SELECT payment_id, site_code, paid_at, amount, memo, file_path AS source_file
FROM ({GOOD_PAYMENTS_SQL})
"""


def copy_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new payment files incrementally over three runs and return per-file load statistics.

    Files under ``north/`` arrive before run 1 and the rest before run 2. Run 3 finds no new files.
    """
    lines = read_archived_lines(spark, data_dir, "payments")
    north_filter = "contains(file_path, '/north/')"
    warehouse = Warehouse.fresh(spark)
    landing_dir = shared_folder(spark, "landing")
    loader = copy_with_error_table(
        warehouse, "payments", payment_files(landing_dir, SOURCE_FILE)
    )
    runs_with_new_files = []
    for run_no, file_filter in enumerate(
        [north_filter, f"NOT {north_filter}", "false"], 1
    ):
        restore_files(lines.filter(file_filter), landing_dir)
        if loader.run_new():
            runs_with_new_files.append(run_no)

    loaded = warehouse.read("payments").groupBy(
        F.col(SOURCE_FILE.name).alias("file_path")
    )
    rejected = warehouse.read("errors").groupBy("file_path")
    loaded_by_run = F.lit(runs_with_new_files).cast("array<int>")[F.col("load_no") - 1]
    return (
        loader.loaded_files()
        .withColumn("loaded_by_run", loaded_by_run)
        .join(
            loaded.agg(F.count("*").alias("loaded_rows"), amount_total()),
            "file_path",
            "left",
        )
        .join(rejected.agg(F.count("*").alias("rejected_rows")), "file_path", "left")
        .select(
            "file_path", "loaded_by_run", "loaded_rows", "rejected_rows", "amount_total"
        )
        .fillna(0, ["loaded_rows", "rejected_rows"])
    )


COPY_NEW_FILES_SQL = rf"""
WITH files AS (
    SELECT DISTINCT file_path FROM landed_lines
    WHERE regexp_full_match(file_path, 'payments/.*\.csv(\.gz)?'))
SELECT file_path, if(contains(file_path, '/north/'), 1, 2) AS loaded_by_run,
       count(*) FILTER (good) AS loaded_rows, count(*) FILTER (NOT good) AS rejected_rows,
       (sum(amount) FILTER (good))::DECIMAL(22,2) AS amount_total
FROM files LEFT JOIN ({PAYMENT_LINES_SQL}) USING (file_path) GROUP BY ALL
"""


def copy_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only payments with a positive amount made on or after 2024-03-01."""
    warehouse = Warehouse.fresh(spark)
    source = payment_files(restore_landing_files(spark, data_dir, "payments"))
    predicate = "amount > 0 AND paid_at >= TIMESTAMP_NTZ '2024-03-01 00:00:00'"
    CopyInto(
        warehouse, "payments", source, where=predicate, max_errors_per_file=None
    ).run()
    return warehouse.read("payments")


COPY_WHERE_SQL = f"""
SELECT payment_id, site_code, paid_at, amount, memo FROM ({GOOD_PAYMENTS_SQL})
WHERE amount > 0 AND paid_at >= TIMESTAMP '2024-03-01'
"""


def copy_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payment lines and return the rejected lines quarantined for repair."""
    warehouse = Warehouse.fresh(spark)
    source = payment_files(restore_landing_files(spark, data_dir, "payments"))
    copy_with_error_table(warehouse, "payments", source).run()
    return warehouse.read("errors").select("file_path", "line_text", "reason")


def copy_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments, allowing up to two invalid lines per file, and return per-file statistics.

    Any file over the error budget fails the whole load, so a corrupt batch is never partly loaded.
    """
    max_errors = 2
    warehouse = Warehouse.fresh(spark)
    source = payment_files(
        restore_landing_files(spark, data_dir, "payments"), SOURCE_FILE
    )
    build_table(warehouse, "payments", scan(spark, source), empty=True)
    loader = CopyInto(
        warehouse,
        "payments",
        source,
        auto_create=False,
        max_errors_per_file=max_errors,
        error_table="errors",
        report_table="files",
    )
    try:
        loader.run()
    except ErrorBudgetExceeded as exc:
        log.warning("payments were not loaded: %s", exc)

    loaded_counts = (
        warehouse.read("payments")
        .groupBy(F.col(SOURCE_FILE.name).alias("file_path"))
        .count()
    )
    return (
        warehouse.read("files")
        .join(loaded_counts, "file_path", "left")
        .select(
            "file_path",
            "good_lines",
            "bad_lines",
            (F.col("bad_lines") > max_errors).alias("over_budget"),
            F.coalesce("count", F.lit(0)).alias("loaded_rows"),
        )
    )


COPY_ERROR_BUDGET_SQL = rf"""
WITH files AS (
    SELECT DISTINCT file_path FROM landed_lines
    WHERE regexp_full_match(file_path, 'payments/.*\.csv(\.gz)?')),
counted AS (
    SELECT file_path, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines
    FROM files LEFT JOIN ({PAYMENT_LINES_SQL}) USING (file_path) GROUP BY ALL)
SELECT *, bad_lines > 2 AS over_budget, if(max(bad_lines) OVER () > 2, 0, good_lines) AS loaded_rows
FROM counted
"""


def copy_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load voucher files whose columns and column order vary, mapping them by header name."""
    columns = [
        SourceColumn("voucher_code", "text", source="code"),
        SourceColumn("site_code", "text", source="site"),
        SourceColumn("face_value", "int", r"\d{1,9}", source="worth"),
        SourceColumn("currency", "text", source="currency", default="XTS"),
    ]
    source = FileSource(
        restore_landing_files(spark, data_dir, "vouchers"),
        columns=columns,
        patterns="vouchers/*.csv",
        exclude="vouchers/*/*",
        dialect=CsvDialect(newline="\n", quote=None),
    )
    warehouse = Warehouse.fresh(spark)
    CopyInto(
        warehouse,
        "vouchers",
        source,
        allow_column_mismatch=True,
        max_errors_per_file=None,
    ).run()
    return warehouse.read("vouchers")


COPY_COLUMN_MAPPING_SQL = r"""
WITH split AS (
    SELECT string_split(line_text, ',') AS f,
           string_split(first_value(line_text) OVER file, ',') AS header
    FROM landed_lines WHERE regexp_full_match(file_path, 'vouchers/[^/]*\.csv')
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY row_number() OVER file > 1 AND line_text <> '')
SELECT nullif(f[list_position(header, 'code')], '') AS voucher_code,
       nullif(f[list_position(header, 'site')], '') AS site_code,
       try_cast(f[list_position(header, 'worth')] AS INT) AS face_value,
       coalesce(nullif(f[list_position(header, 'currency')], ''), 'XTS') AS currency
FROM split
WHERE len(f) = len(header)
  AND regexp_full_match(coalesce(f[list_position(header, 'worth')], ''), '[0-9]{0,9}')
"""


def copy_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a legacy ledger twice with a custom CSV dialect and union the results.

    One load skips blank lines and reads empty fields as null; the other preserves both.
    """
    date_pattern = r"\d\d/\d\d/(?!0000)\d{4}"
    source = FileSource(
        restore_landing_files(spark, data_dir, "legacy", newline="\r\n"),
        columns=[
            SourceColumn("entry_id", "bigint", ID_PATTERN),
            SourceColumn("booked_on", "date", date_pattern),
            SourceColumn("entered_at", "timestamp", rf"{date_pattern} \d\d:\d\d:\d\d"),
            SourceColumn("memo", "text"),
        ],
        patterns="legacy/*.txt",
        exclude="legacy/*/*",
    )
    warehouse = Warehouse.fresh(spark)

    def load_ledger(keep_empty: bool) -> DataFrame:
        dialect = CsvDialect(
            header=False,
            delimiter="|",
            newline="\r\n",
            quote="'",
            escape="\\",
            null_string="NULL",
            empty_field_as_null=not keep_empty,
            skip_blank_lines=not keep_empty,
            date_format="dd/MM/yyyy",
            timestamp_format="dd/MM/yyyy HH:mm:ss",
        )
        name = "ledger_verbatim" if keep_empty else "ledger"
        CopyInto(
            warehouse, name, replace(source, dialect=dialect), max_errors_per_file=None
        ).run()
        return warehouse.read(name).select(F.lit(keep_empty).alias("keep_empty"), "*")

    return union_tables(run_concurrently(spark, load_ledger, [False, True]))


_LEDGER_FIELD = r"(''(?:[^''\\]|\\.)*''|[^|'']*)\|"

COPY_CSV_DIALECT_SQL = rf"""
WITH split AS (
    SELECT line_text, unnest([false, true]) AS keep_empty,
           list_transform(
               regexp_extract_all(line_text || '|', '{_LEDGER_FIELD}', 1),
               lambda f: nullif(
                   if(starts_with(f, ''''), regexp_replace(f[2:-2], '\\([''\\])', '\1', 'g'), f),
                   'NULL')) AS f
    FROM landed_lines WHERE regexp_full_match(file_path, 'legacy/[^/]*\.txt'))
SELECT keep_empty, try_cast(f[1] AS BIGINT) AS entry_id,
       {strict_timestamp_sql("f[2]", "%d/%m/%Y")}::DATE AS booked_on,
       {strict_timestamp_sql("f[3]", "%d/%m/%Y %H:%M:%S")} AS entered_at,
       if(keep_empty, f[4], nullif(f[4], '')) AS memo
FROM split
WHERE (line_text = '' AND keep_empty)
   OR (regexp_full_match(line_text || '|', '(?:{_LEDGER_FIELD}){{4}}')
       AND regexp_full_match(coalesce(f[1], ''), '[0-9]{{0,18}}')
       AND (coalesce(f[2], '') = '' OR booked_on IS NOT NULL)
       AND (coalesce(f[3], '') = '' OR entered_at IS NOT NULL))
"""


def copy_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through CSV, preserving embedded newlines and quotes."""
    columns = {"doc_id": "bigint", "lang": "text", "text": "text"}
    export_dir = shared_folder(spark, "export")
    export_csv(read_input(spark, data_dir, "documents").select(*columns), export_dir)
    warehouse = Warehouse.fresh(spark)
    source = FileSource(export_dir, "csv", columns, "*.csv", dialect=EXPORT_DIALECT)
    CopyInto(warehouse, "documents", source).run()
    return warehouse.read("documents")


COPY_CSV_MULTILINE_SQL = """
SELECT doc_id, nullif(lang, '') AS lang, nullif(text, '') AS text FROM documents
"""


def copy_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON reviews, sending truncated lines and type mismatches to an error table."""
    warehouse = Warehouse.fresh(spark)
    source = review_files(restore_landing_files(spark, data_dir, "reviews"))
    copy_with_error_table(warehouse, "reviews", source).run()
    return warehouse.read("reviews")


COPY_JSON_SQL = EXTERNAL_SCAN_JSON_SQL


def copy_parquet_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an external Parquet export of members, mapping its columns to the warehouse schema.

    A missing tier defaults to "free" and newsletter to false. Rows with a null ID are dropped.
    """
    columns = [
        SourceColumn("contact_id", "bigint", source="member_id"),
        SourceColumn("address", "text", source="email"),
        SourceColumn("tier", "text", default="free"),
        SourceColumn("newsletter", "boolean", default=False),
    ]
    warehouse = Warehouse.fresh(spark)
    source = FileSource(data_dir, "parquet", columns, "member_mirror.parquet*")
    predicate = "contact_id IS NOT NULL"
    CopyInto(
        warehouse, "contacts", source, where=predicate, allow_column_mismatch=True
    ).run()
    return warehouse.read("contacts")


COPY_PARQUET_MAPPING_SQL = """
SELECT member_id AS contact_id, email AS address, coalesce(tier, 'free') AS tier,
       false AS newsletter
FROM member_mirror WHERE member_id IS NOT NULL
"""


def _register_files(landing_dir: str, *columns: SourceColumn) -> FileSource:
    return FileSource(
        landing_dir, "csv", columns, "people/*.csv", "people/*/*", _REGISTER_DIALECT
    )


def copy_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people CSV files, inferring column names from headers and types from all values.

    Schema inference is lossless, so postal codes with leading zeros remain strings.
    """
    warehouse = Warehouse.fresh(spark)
    source = _register_files(restore_landing_files(spark, data_dir, "people"))
    copy_with_error_table(warehouse, "people", source).run()
    return warehouse.read("people")


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people CSV files as a seed, then reload without and with a full refresh."""
    source = _register_files(
        restore_landing_files(spark, data_dir, "people"),
        SourceColumn("person_id", "bigint", ID_PATTERN),
        SourceColumn("first_name", "text"),
        SourceColumn("email", "text"),
        SourceColumn("ip_address", "text"),
        SourceColumn("birthday", "timestamp", TIMESTAMP_SECONDS_PATTERN),
        SourceColumn("postal_code", "text"),
    )
    warehouse = Warehouse.fresh(spark)
    load_seed(warehouse, "people", source)
    load_seed(warehouse, "people", source)
    return load_seed(warehouse, "people", source, full_refresh=True).read()


SEED_LOAD_SQL = rf"""
WITH split AS (
    SELECT {csv_fields_sql("|", 6)} AS f
    FROM landed_lines WHERE regexp_full_match(file_path, 'people/[^/]*\.csv')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path) AND line_text <> '')
SELECT f[1]::BIGINT AS person_id, f[2] AS first_name, f[3] AS email, f[4] AS ip_address,
       f[5]::TIMESTAMP AS birthday, f[6] AS postal_code
FROM split
"""


def seed_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster sheet and report each column's inferred and stored types.

    Postal codes look like numbers, so they are declared as text to keep their leading zeros.
    """
    warehouse = Warehouse.fresh(spark)
    sheet = read_input(spark, data_dir, "roster_sheet")
    inferred_types = load_sheet(
        warehouse, "roster", sheet, column_types={"postal_code": "text"}
    )
    type_map = F.create_map(
        *(F.lit(item) for pair in inferred_types.items() for item in pair)
    )
    return describe_columns(warehouse.read("roster").select(*inferred_types)).select(
        "column_name",
        type_map[F.col("column_name")].alias("inferred_type"),
        F.col("column_type").alias("stored_type"),
        (F.col("row_count") - F.col("null_count")).alias("present_cells"),
    )


SEED_INFER_TYPES_SQL = rf"""
WITH cells AS (
    SELECT column_name, nullif(cell, '') AS cell
    FROM roster_sheet
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))),
fitting AS (
    SELECT column_name, count(cell) AS present,
           count(try_cast(cell AS INT)) FILTER (cell SIMILAR TO '-?[0-9]+') AS ints,
           count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO '-?[0-9]+') AS bigints,
           count(*) FILTER (cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS doubles,
           count(*) FILTER (lower(cell) IN ('true', 'false')) AS booleans,
           count({strict_timestamp_sql("cell", "%Y-%m-%d")}) AS dates,
           count(coalesce({strict_timestamp_sql("cell")},
                          {strict_timestamp_sql("cell", "%Y%m%dT%H:%M:%SZ")})) AS times
    FROM cells GROUP BY ALL)
SELECT column_name,
       CASE present WHEN ints THEN 'int' WHEN bigints THEN 'bigint' WHEN doubles THEN 'double'
                    WHEN booleans THEN 'boolean' WHEN dates THEN 'date'
                    WHEN times THEN 'timestamp_ntz' ELSE 'string' END AS inferred_type,
       if(column_name = 'postal_code', 'string', inferred_type) AS stored_type,
       present AS present_cells
FROM fitting
"""
