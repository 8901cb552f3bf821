"""File source definitions for the landing folder, and helpers to restore it from its archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casts import TIMESTAMP_SECONDS_PATTERN
from tablewright.jobs.inputs import read_input
from tablewright.sources import (
    CsvDialect,
    FileSource,
    PathColumn,
    SourceColumn,
    restore_files,
)
from tablewright.sqltext import Names
from tablewright.storage import shared_folder

ID_PATTERN = r"\d{1,18}"

PLAIN_PAYMENTS = "payments/*.csv"
COMPRESSED_PAYMENTS = "payments/*.csv.gz"
SOURCE_FILE = PathColumn("source_file", "text", "(?s)(.*)")

_PAYMENT_COLUMNS = (
    SourceColumn("payment_id", "bigint", ID_PATTERN),
    SourceColumn("site_code", "text"),
    SourceColumn("paid_at", "timestamp", TIMESTAMP_SECONDS_PATTERN),
    SourceColumn("amount", "decimal(12,2)", r"-?\d{1,10}\.\d\d"),
    SourceColumn("memo", "text"),
)


def read_archived_lines(
    spark: SparkSession, data_dir: str, subfolder: str
) -> DataFrame:
    """Read the archived lines of all files under a top-level landing subfolder."""
    lines = read_input(spark, data_dir, "landed_lines")
    return lines.filter(F.col("file_path").startswith(f"{subfolder}/"))


def restore_landing_files(
    spark: SparkSession, data_dir: str, subfolder: str, newline: str = "\n"
) -> str:
    """Restore a top-level subfolder into a new landing folder and return the landing path."""
    folder = shared_folder(spark, "landing")
    restore_files(read_archived_lines(spark, data_dir, subfolder), folder, newline)
    return folder


def payment_files(
    folder: str,
    *path_columns: PathColumn,
    patterns: Names = (PLAIN_PAYMENTS, COMPRESSED_PAYMENTS),
) -> FileSource:
    """Return the file source for the payment CSV files in a landing folder."""
    dialect = CsvDialect(newline="\n")
    return FileSource(
        folder, "csv", _PAYMENT_COLUMNS, patterns, (), dialect, path_columns
    )


def review_files(folder: str) -> FileSource:
    """Return the file source for the customer review JSON files in a landing folder."""
    columns = {
        "review_id": "bigint",
        "site_code": "text",
        "stars": "int",
        "tags": "array(text)",
        "remark": "text",
    }
    return FileSource(folder, "json", columns, "reviews/*.json")


def csv_fields_sql(delimiter: str, num_fields: int) -> str:
    """Build DuckDB SQL that splits ``line_text`` into ``num_fields`` RFC 4180 fields, else null."""
    field_pattern = f'("(?:[^"]|"")*"|[^{delimiter}"]*)[{delimiter}]'
    return f"""
    CASE WHEN regexp_full_match(line_text || '{delimiter}', '(?:{field_pattern}){{{num_fields}}}')
    THEN list_transform(
        regexp_extract_all(line_text || '{delimiter}', '{field_pattern}', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) END"""


def strict_timestamp_sql(expr: str, time_format: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build DuckDB SQL that parses a timestamp, giving null unless the format matches exactly."""
    parsed = f"try_strptime({expr}, '{time_format}')"
    exact_match = f"year({parsed}) > 0 AND strftime({parsed}, '{time_format}') = {expr}"
    return f"if({exact_match}, {parsed}, NULL)"


# Every data line in the payment files, with its typed fields and a validity flag (``good``).
PAYMENT_LINES_SQL = rf"""
WITH split AS (
    SELECT file_path, line_text, {csv_fields_sql(",", 5)} AS f
    FROM landed_lines WHERE regexp_full_match(file_path, 'payments/.*\.csv(\.gz)?')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path) AND line_text <> '')
SELECT file_path, line_text,
       try_cast(f[1] AS BIGINT) AS payment_id, f[2] AS site_code,
       {strict_timestamp_sql("f[3]")} AS paid_at, try_cast(f[4] AS DECIMAL(12,2)) AS amount, f[5] AS memo,
       f IS NOT NULL AND (f[3] IS NULL OR paid_at IS NOT NULL)
           AND regexp_full_match(coalesce(f[1], '0'), '[0-9]{{1,18}}')
           AND regexp_full_match(coalesce(f[4], '0.00'), '-?[0-9]{{1,10}}\.[0-9]{{2}}') AS good
FROM split
"""

GOOD_PAYMENTS_SQL = f"SELECT * FROM ({PAYMENT_LINES_SQL}) WHERE good"
