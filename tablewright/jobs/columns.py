"""Jobs that derive columns with the library's date, text, cast and array functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import functions as fn
from tablewright.functions.dates import DATE_PARTS
from tablewright.jobs.inputs import read_input
from tablewright.jobs.landing import strict_timestamp_sql

_PERIOD_STARTS = ("hour", "day", "week", "month", "quarter", "year")
_PERIOD_ENDS = ("month", "quarter", "year")


def fn_dateadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's term end from their join time, term length and term unit."""
    ends_at = fn.dateadd(F.col("term_unit"), F.col("term_length"), "joined_at")
    return read_input(spark, data_dir, "members").select(
        "member_id", ends_at.alias("term_ends_at")
    )


FN_DATEADD_SQL = """
WITH moved AS (
    SELECT member_id, try(joined_at + term_length * CASE lower(term_unit)
        WHEN 'second' THEN INTERVAL 1 SECOND WHEN 'minute' THEN INTERVAL 1 MINUTE
        WHEN 'hour' THEN INTERVAL 1 HOUR WHEN 'day' THEN INTERVAL 1 DAY
        WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH
        WHEN 'quarter' THEN INTERVAL 3 MONTH WHEN 'year' THEN INTERVAL 12 MONTH END) AS ends_at
    FROM members)
SELECT member_id, if(year(ends_at) BETWEEN 1 AND 9999, ends_at, NULL) AS term_ends_at FROM moved
"""


def fn_datediff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boundaries crossed from ``joined_at`` to ``last_seen_at`` for each date part."""
    diff_cols = (
        fn.datediff("joined_at", "last_seen_at", p).alias(f"n_{p}s") for p in DATE_PARTS
    )
    return read_input(spark, data_dir, "members").select("member_id", *diff_cols)


def _datediff_sql(part: str) -> str:
    truncated_args = (
        f"date_trunc('{part}', joined_at), date_trunc('{part}', last_seen_at)"
    )
    return f"date_sub('{part}', {truncated_args}) AS n_{part}s"


FN_DATEDIFF_SQL = (
    f"SELECT member_id, {', '.join(map(_datediff_sql, DATE_PARTS))} FROM members"
)


def fn_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the calendar periods containing ``joined_at``, for cohort reports."""
    starts = (
        fn.date_trunc(part, "joined_at").alias(f"{part}_start")
        for part in _PERIOD_STARTS
    )
    ends = (
        fn.last_day("joined_at", part).alias(f"{part}_end") for part in _PERIOD_ENDS
    )
    return read_input(spark, data_dir, "members").select("member_id", *starts, *ends)


FN_PERIOD_BOUNDS_SQL = f"""
SELECT member_id,
    {", ".join(f"date_trunc('{p}', joined_at)::TIMESTAMP AS {p}_start" for p in _PERIOD_STARTS)},
    {", ".join(f"({p}_start + INTERVAL 1 {p})::DATE - 1 AS {p}_end" for p in _PERIOD_ENDS)}
FROM members
"""


def fn_current_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the build time to each visit as timezone-aware, UTC and local timestamps."""
    return read_input(spark, data_dir, "visits").select(
        "record_id",
        "loaded_at",
        fn.current_timestamp("aware").alias("built_at"),
        fn.current_timestamp("utc").alias("built_at_utc"),
        fn.current_timestamp("local").alias("built_at_local"),
    )


def fn_text_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the length, referral parameter position, host and suffixes of each visit URL."""
    return read_input(spark, data_dir, "visits").select(
        "record_id",
        fn.length("url").alias("url_length"),
        fn.position("?ref=", "url").alias("ref_position"),
        fn.split_part("url", "/", 3).alias("host"),
        fn.right("url", 4).alias("right_four"),
        fn.right("url", -9).alias("right_minus_nine"),
        fn.right("url", 0).alias("right_zero"),
    )


FN_TEXT_PIECES_SQL = """
SELECT record_id, length(url)::INT AS url_length, strpos(url, '?ref=')::INT AS ref_position,
       if(url IS NULL, NULL, split_part(url, '/', 3)) AS host, right(url, 4) AS right_four,
       substr(url, 9) AS right_minus_nine, '' AS right_zero
FROM visits
"""


def fn_text_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mailing labels and other display strings for each member."""
    label = fn.concat(
        "first_name", fn.string_literal(" <"), "email", fn.string_literal(">")
    )
    return read_input(spark, data_dir, "members").select(
        "member_id",
        label.alias("label"),
        fn.replace("ip_address", ".", "-").alias("dashed_address"),
        fn.replace("email", ".example", "").alias("bare_email"),
        fn.bool_to_text("newsletter").alias("newsletter_text"),
        fn.string_literal("member's file").alias("origin"),
    )


FN_TEXT_COMPOSE_SQL = """
SELECT member_id, first_name || ' <' || email || '>' AS label,
       replace(ip_address, '.', '-') AS dashed_address,
       replace(email, '.example', '') AS bare_email,
       newsletter::VARCHAR AS newsletter_text, 'member''s file' AS origin
FROM members
"""


def fn_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash visit IDs and URLs into surrogate keys that are stable across builds."""
    return read_input(spark, data_dir, "visits").select(
        "record_id",
        fn.digest("visit_id").alias("visit_key"),
        fn.digest("url").alias("url_key"),
    )


FN_HASH_SQL = """
SELECT record_id, md5(visit_id::VARCHAR) AS visit_key, md5(url) AS url_key FROM visits
"""


def fn_safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the roster's free-text answers to five types, returning null for invalid values."""
    return read_input(spark, data_dir, "roster_sheet").select(
        "row_no",
        fn.safe_cast("answer", "int").alias("as_int"),
        fn.safe_cast("answer", "decimal(12,2)").alias("as_decimal"),
        fn.safe_cast("answer", "boolean").alias("as_boolean"),
        fn.safe_cast("answer", "date").alias("as_date"),
        fn.safe_cast("answer", "timestamp").alias("as_timestamp"),
    )


FN_SAFE_CAST_SQL = rf"""
SELECT row_no,
       if(text SIMILAR TO '[+-]?[0-9]+', try_cast(text AS INT), NULL) AS as_int,
       if(text SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)', try_cast(text AS DECIMAL(12,2)), NULL)
           AS as_decimal,
       CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
       {strict_timestamp_sql("text", "%Y-%m-%d")}::DATE AS as_date,
       coalesce({strict_timestamp_sql("text")}, as_date) AS as_timestamp
FROM (SELECT row_no, trim(answer, ' ') AS text FROM roster_sheet)
"""


def fn_typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast visit columns to each of the warehouse's standard types."""
    return read_input(spark, data_dir, "visits").select(
        "record_id",
        fn.typed_cast("duration_s", "bigint").alias("duration_bigint"),
        fn.typed_cast("is_mobile", "int").alias("mobile_int"),
        fn.typed_cast("amount", "float").alias("amount_float"),
        fn.typed_cast("amount", "numeric").alias("amount_numeric"),
        fn.typed_cast("amount", "text").alias("amount_text"),
        fn.typed_cast("url", "varchar(20)").alias("url_text"),
        fn.typed_cast(F.to_date("visited_at"), "timestamp").alias("day_timestamp"),
        fn.typed_cast("duration_s", "boolean").alias("duration_boolean"),
    )


FN_TYPED_CAST_SQL = """
SELECT record_id, duration_s::BIGINT AS duration_bigint, is_mobile::INT AS mobile_int,
       amount::DOUBLE AS amount_float, amount::DECIMAL(38,9) AS amount_numeric,
       amount::VARCHAR AS amount_text, url AS url_text,
       visited_at::DATE::TIMESTAMP AS day_timestamp, duration_s <> 0 AS duration_boolean
FROM visits
"""


def fn_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Construct, append to and concatenate arrays using each visit's tags, channel and status."""
    channel_status = fn.array_construct(["channel", "status"])
    return read_input(spark, data_dir, "visits").select(
        "record_id",
        channel_status.alias("constructed"),
        fn.array_construct([], "text").alias("no_elements"),
        fn.array_append("tags", "status").alias("appended"),
        fn.array_concat("tags", channel_status).alias("concatenated"),
    )


FN_ARRAYS_SQL = """
SELECT record_id, [channel, status] AS constructed, []::VARCHAR[] AS no_elements,
       if(tags IS NULL, NULL, list_append(tags, status)) AS appended,
       if(tags IS NULL, NULL, list_concat(tags, [channel, status])) AS concatenated
FROM visits
"""
