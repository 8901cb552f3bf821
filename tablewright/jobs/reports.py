"""Jobs that report on the raw tables without persisting a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import lookup
from tablewright.functions import any_value, bool_or
from tablewright.jobs.inputs import amount_total, read_input, row_count
from tablewright.operators import generators
from tablewright.operators.relational import (
    listagg,
    filter_by_regex_prefix,
    preview,
    union_tables,
)
from tablewright.storage import materialize

_SHOP_PAGE_PATTERN = r"https://s00[1-5]\.shop\.example/(offer|cart)/|about:"


def agg_bool_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each site has any mobile visits and whether it has any refunds."""
    by_site = read_input(spark, data_dir, "visits").groupBy("site_id")
    return by_site.agg(
        bool_or("is_mobile").alias("any_mobile"),
        bool_or(F.col("status") == "refunded").alias("any_refund"),
    )


AGG_BOOL_OR_SQL = """
SELECT site_id, max(is_mobile) AS any_mobile, max(status = 'refunded') AS any_refund
FROM visits GROUP BY ALL
"""


def agg_listagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each county's sorted city names, both in full and limited to the first five."""
    towns = read_input(spark, data_dir, "town_visits")
    return listagg(
        towns, ["state", "county"], "city", ";", {"all_cities": None, "first_cities": 5}
    )


AGG_LISTAGG_SQL = """
SELECT state, county, coalesce(string_agg(city, ';' ORDER BY city), '') AS all_cities,
       coalesce(array_to_string(min(city, 5), ';'), '') AS first_cities
FROM town_visits GROUP BY state, county
"""


def agg_any_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's row count and the channel from an arbitrary one of its rows."""
    by_visit = read_input(spark, data_dir, "visits").groupBy("visit_id")
    return by_visit.agg(row_count(), any_value("channel").alias("any_channel"))


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich visits with site and member details. One guest account skews the member join key."""
    visits = read_input(spark, data_dir, "visits").select(
        "record_id", "site_id", "member_id"
    )
    site_columns = ["site_name", "category"]
    member_columns = ["first_name", "tier"]
    # Join members first so the shuffled rows are still narrow if it is too large to broadcast.
    enriched = lookup(
        visits, read_input(spark, data_dir, "members"), "member_id", member_columns
    )
    enriched = lookup(
        enriched, read_input(spark, data_dir, "sites"), "site_id", site_columns
    )
    return enriched.select(*visits.columns, *site_columns, *member_columns)


LOOKUP_JOIN_SQL = """
SELECT record_id, site_id, member_id, site_name, category, first_name, tier
FROM visits LEFT JOIN sites USING (site_id) LEFT JOIN members USING (member_id)
"""


def regex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to visits whose URL is an offer or cart page on sites s001-s005, or a blank page."""
    visits = read_input(spark, data_dir, "visits").select("record_id", "url")
    return filter_by_regex_prefix(visits, "url", _SHOP_PAGE_PATTERN)


REGEX_FILTER_SQL = f"""
SELECT record_id, url FROM visits WHERE regexp_matches(url, '^({_SHOP_PAGE_PATTERN})')
"""


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top 100 visits by amount."""
    visits = read_input(spark, data_dir, "visits").select(
        "record_id", "status", "amount"
    )
    return preview(visits, 100, order_by=[F.desc_nulls_last("amount"), "record_id"])


PREVIEW_LIMIT_SQL = """
SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, record_id))::INT AS row_rank,
       record_id, status, amount
FROM visits QUALIFY row_rank <= 100
"""


def stack_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the contact details from all three member tables, keeping duplicates."""
    tables = ("members", "member_mirror", "member_extracts")
    contact_columns = ("member_id", "email", "ip_address", "tier")
    return union_tables(
        [read_input(spark, data_dir, name).select(*contact_columns) for name in tables]
    )


STACK_TABLES_SQL = """
SELECT member_id, email, ip_address, tier FROM members
UNION ALL SELECT member_id, email, ip_address, tier FROM member_mirror
UNION ALL SELECT member_id, email, ip_address, tier FROM member_extracts
"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per site over an eight-week date spine, filling gaps with zeros."""
    sites = read_input(spark, data_dir, "sites").select("site_id")
    start, end = "2024-01-15", "2024-03-11"
    site_days = generators.with_date_spine(sites, "day", start, end)
    visited_at = F.col("visited_at")
    visits = read_input(spark, data_dir, "visits").filter(
        (visited_at >= start) & (visited_at < end)
    )
    visits = visits.withColumn("date_day", F.to_date(visited_at))
    daily_totals = visits.groupBy(*site_days.columns).agg(row_count(), amount_total())
    return site_days.join(daily_totals, site_days.columns, "left").fillna(
        0, ["row_count", "amount_total"]
    )


DATE_SPINE_SQL = """
WITH site_days AS (
    SELECT site_id,
           unnest(range(DATE '2024-01-15', DATE '2024-03-11', INTERVAL 1 DAY))::DATE AS date_day
    FROM sites)
SELECT site_days.site_id, date_day, count(record_id) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount_total
FROM site_days
LEFT JOIN visits ON visits.site_id = site_days.site_id AND visited_at::DATE = date_day
GROUP BY ALL
"""


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of visit rows per member from 1 to the maximum, including empty bins."""
    visits = read_input(spark, data_dir, "visits").filter("member_id IS NOT NULL")
    visit_counts = visits.groupBy("member_id").agg(
        F.count("*").alias("generated_number")
    )
    frequencies = visit_counts.groupBy("generated_number").agg(
        F.count("*").alias("member_count")
    )
    frequencies = materialize(frequencies)
    (max_visits,) = frequencies.agg(F.max("generated_number")).first()
    series = generators.generate_series(spark, max_visits or 0)
    return series.join(frequencies, "generated_number", "left").fillna(
        0, "member_count"
    )


GENERATE_SERIES_SQL = """
WITH per_member AS (
    SELECT count(*) AS n FROM visits WHERE member_id IS NOT NULL GROUP BY member_id),
series AS (SELECT unnest(generate_series(1, max(n))) AS generated_number FROM per_member)
SELECT generated_number, count(n) AS member_count
FROM series LEFT JOIN per_member ON n = generated_number GROUP BY ALL
"""
