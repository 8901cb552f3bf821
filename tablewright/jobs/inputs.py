"""Schemas, readers and shared helpers for the jobs' raw input tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sqltext import column, quoted
from tablewright.warehouse import Mark

# Explicit schemas avoid the extra Spark job needed for schema inference.
SCHEMAS = {
    "visits": (
        "record_id bigint, visit_id bigint, load_no int, loaded_at timestamp_ntz, "
        "updated_at timestamp_ntz, visited_at timestamp_ntz, member_id bigint, site_id bigint, "
        "channel string, status string, amount decimal(12,2), duration_s int, is_mobile boolean, "
        "url string, tags array<string>"
    ),
    "sites": (
        "site_id bigint, site_code string, site_name string, state string, category string, "
        "warn_after_hours int, error_after_hours int"
    ),
    "members": (
        "member_id bigint, first_name string, email string, ip_address string, "
        "birthday timestamp_ntz, tier string, joined_at timestamp_ntz, last_seen_at timestamp_ntz, "
        "term_length int, term_unit string, newsletter boolean, interests array<string>"
    ),
    "member_mirror": (
        "member_id bigint, first_name string, email string, ip_address string, "
        "birthday timestamp_ntz, tier string"
    ),
    "member_extracts": (
        "member_id bigint, extracted_at timestamp_ntz, email string, ip_address string, "
        "tier string, updated_at timestamp_ntz"
    ),
    "town_visits": (
        "state string, county string, city string, last_visit_date timestamp_ntz, "
        "visit_count int, load_no int"
    ),
    "tariff_history": (
        "scd_id string, tariff_id bigint, price decimal(12,2), valid_from timestamp_ntz, "
        "valid_to timestamp_ntz"
    ),
    "tariff_changes": (
        "scd_id string, change_type string, tariff_id bigint, price decimal(12,2), "
        "valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "landed_lines": "file_path string, line_no bigint, line_text string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table, using its declared schema if there is one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def input_relation(data_dir: str, name: str) -> str:
    """Return the SQL reference to a raw table for use in a ``FROM`` clause."""
    return "parquet." + quoted(f"{data_dir}/{name}.parquet")


def split_first_load(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first load (lowest ``load_no``) and all later loads."""
    (min_load_no,) = df.agg(F.min("load_no")).first()
    return df.filter(F.col("load_no") == min_load_no), df.filter(
        F.col("load_no") > min_load_no
    )


def split_last_load(df: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into all earlier loads and the last load, by load number or extract time."""
    (max_value,) = df.agg(F.max(column(by)).cast("string")).first()
    last_load = F.lit(max_value).cast(df.schema[by].dataType)
    return df.filter(column(by) < last_load), df.filter(column(by) == last_load)


def load_no_of(mark: Mark | None) -> Column:
    """Return the mark's load number as a literal, or null for an empty feed's single batch."""
    return F.lit(mark.position if mark else None).cast("int")


def consecutive_ranges(
    values: DataFrame, name: str, num_ranges: int = 3
) -> Iterator[Column]:
    """Yield predicates that split load numbers, extract times or file paths into ascending ranges.

    Yields ``num_ranges`` ranges if the column has enough distinct values. Together they cover
    every row. Boundaries come from a bounded, hash-based sample of the distinct values.
    """
    range_col = column(name)
    data_type = values.schema[name].dataType
    sample_df = (
        values.select(range_col)
        .distinct()
        .orderBy(F.xxhash64(range_col))
        .limit(100 * num_ranges)
    )
    sorted_sample = (
        sample_df.orderBy(range_col).select(range_col.cast("string")).collect()
    )
    split_indices = sorted(
        {len(sorted_sample) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    remaining = F.lit(True)
    for index in split_indices:
        boundary = F.lit(sorted_sample[index][0]).cast(data_type)
        yield remaining & (range_col < boundary)
        remaining = range_col >= boundary
    yield remaining


def row_count() -> Column:
    """Return ``count(*)`` aliased as ``row_count``."""
    return F.count("*").alias("row_count")


def amount_total() -> Column:
    """Return ``sum(amount)`` aliased as ``amount_total``."""
    return F.sum("amount").alias("amount_total")
