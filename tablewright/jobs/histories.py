"""Jobs that build, query and validate SCD Type 2 history tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright import Snapshot, Warehouse, build_table
from tablewright.functions import string_as_date
from tablewright.jobs.inputs import read_input
from tablewright.operators.history import (
    as_of,
    find_interval_violations,
    join_latest_version,
    point_in_time_join,
)
from tablewright.operators.snapshots import CURRENT, history_config, merge_changes

MEMBER_VERSION_COLUMNS = (
    "member_id",
    "email",
    "ip_address",
    "tier",
    "valid_from",
    "valid_to",
)


def changed_versions_sql(*check_cols: str) -> str:
    """Build DuckDB SQL for a member history that adds a version when any check column changes."""
    check_values = f"[{', '.join(check_cols)}]"
    return f"""
    WITH changes AS (
        SELECT * FROM (SELECT DISTINCT * FROM member_extracts)
        QUALIFY {check_values} IS DISTINCT FROM
                lag({check_values}) OVER (PARTITION BY member_id ORDER BY extracted_at))
    SELECT member_id, email, ip_address, tier, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY member_id ORDER BY extracted_at) AS valid_to
    FROM changes"""


def _build_member_history(
    spark: SparkSession, data_dir: str, **snapshot_options
) -> DataFrame:
    """Run one snapshot per member extract and return the resulting history."""
    snapshot = Snapshot(
        Warehouse.fresh(spark), "member_history", "member_id", **snapshot_options
    )
    snapshot.take_all(read_input(spark, data_dir, "member_extracts"), by="extracted_at")
    return snapshot.read()


def snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot members, detecting changes from the source's ``updated_at`` timestamp."""
    history = _build_member_history(spark, data_dir, updated_at="updated_at")
    return history.select("scd_id", *MEMBER_VERSION_COLUMNS)


SNAPSHOT_TIMESTAMP_SQL = """
WITH newer AS (
    SELECT * FROM (SELECT DISTINCT * FROM member_extracts WHERE updated_at IS NOT NULL)
    QUALIFY (updated_at <= max(updated_at) OVER (
        PARTITION BY member_id ORDER BY extracted_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)
SELECT md5(to_json([member_id::VARCHAR, updated_at::VARCHAR])) AS scd_id,
       member_id, email, ip_address, tier, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY member_id ORDER BY updated_at) AS valid_to
FROM newer
"""


def snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot members by comparing email and tier, since ``updated_at`` misses some changes."""
    return _build_member_history(spark, data_dir, check_cols=["email", "tier"]).select(
        *MEMBER_VERSION_COLUMNS
    )


SNAPSHOT_CHECK_SQL = changed_versions_sql("email", "tier")


def snapshot_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot members, closing a version on hard delete and opening a new one on reinsertion."""
    return _build_member_history(
        spark, data_dir, updated_at="updated_at", invalidate_hard_deletes=True
    ).select(*MEMBER_VERSION_COLUMNS)


SNAPSHOT_HARD_DELETE_SQL = """
WITH RECURSIVE extracts AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY extracted_at) AS run FROM member_extracts),
runs AS (SELECT DISTINCT run, extracted_at FROM extracts),
states(member_id, run, known, open_since, opens_at, closes_at) AS (
    SELECT DISTINCT member_id, 0::BIGINT, false, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::TIMESTAMP
    FROM extracts
    UNION ALL
    SELECT member_id, run, known OR opens_at IS NOT NULL,
           if(present, coalesce(opens_at, open_since), NULL), opens_at,
           if(present, opens_at, extracted_at)
    FROM (
        SELECT states.member_id, runs.run, runs.extracted_at, known, open_since,
               seen.member_id IS NOT NULL AS present,
               CASE WHEN updated_at IS NULL THEN NULL
                    WHEN NOT known OR updated_at > open_since THEN updated_at
                    WHEN open_since IS NULL THEN runs.extracted_at END AS opens_at
        FROM states JOIN runs ON runs.run = states.run + 1
        LEFT JOIN extracts AS seen ON seen.member_id = states.member_id AND seen.run = runs.run)),
events AS (
    SELECT *, lead(closes_at) OVER (PARTITION BY member_id ORDER BY run) AS valid_to
    FROM states WHERE closes_at IS NOT NULL)
SELECT member_id, email, ip_address, tier, opens_at AS valid_from, valid_to
FROM events JOIN extracts USING (member_id, run) WHERE opens_at IS NOT NULL
"""


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing tariff history into a table and merge in the staged changes."""
    existing = read_input(spark, data_dir, "tariff_history")
    history = build_table(
        Warehouse.fresh(spark), "tariff_history", existing, history_config()
    )
    merge_changes(history, read_input(spark, data_dir, "tariff_changes"))
    return history.read().drop(CURRENT)


SNAPSHOT_MERGE_SQL = """
SELECT scd_id, tariff_id, price, valid_from,
       coalesce(valid_to, (
           SELECT min(change.valid_to) FROM tariff_changes AS change
           WHERE change.scd_id = history.scd_id AND change_type IN ('update', 'delete')
       )) AS valid_to
FROM tariff_history AS history
UNION ALL
SELECT scd_id, tariff_id, price, valid_from, valid_to FROM tariff_changes
WHERE change_type = 'insert' AND scd_id NOT IN (SELECT scd_id FROM tariff_history)
"""


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariff versions valid as of the start of 2023-06-30."""
    as_of_day = string_as_date("2023-06-30 17:45:00")
    versions = as_of(read_input(spark, data_dir, "tariff_history"), as_of_day)
    return versions.select(
        as_of_day.alias("as_of_day"), "tariff_id", "scd_id", "price", "valid_from"
    )


SNAPSHOT_AS_OF_SQL = """
SELECT DATE '2023-06-30' AS as_of_day, tariff_id, scd_id, price, valid_from FROM tariff_history
WHERE valid_from <= DATE '2023-06-30' AND (valid_to IS NULL OR valid_to > DATE '2023-06-30')
"""


def snapshot_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each visit with the member's tier at visit time using a point-in-time join."""
    snapshot = Snapshot(
        Warehouse.fresh(spark), "tier_history", "member_id", check_cols="tier"
    )
    extracts = read_input(spark, data_dir, "member_extracts")
    snapshot.observe(
        extracts.select("member_id", "tier", "extracted_at"), by="extracted_at"
    )
    visits = read_input(spark, data_dir, "visits").select(
        "record_id", "member_id", "visited_at"
    )
    versions = snapshot.read().select("member_id", "tier", "valid_from", "valid_to")
    return point_in_time_join(visits, versions, "member_id", at="visited_at").drop(
        "valid_to"
    )


SNAPSHOT_FACT_JOIN_SQL = f"""
SELECT record_id, visits.member_id, visited_at, tier, valid_from
FROM visits LEFT JOIN ({changed_versions_sql("tier")}) AS versions
  ON versions.member_id = visits.member_id
 AND valid_from <= visited_at AND visited_at < coalesce(valid_to, 'infinity')
"""


def snapshot_fact_join_long_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each charge to the tariff version valid at ``charged_at``.

    The history is skewed: one tariff has a very large number of versions. If versions overlap,
    the one with the latest ``valid_from`` is used.
    """
    charges = read_input(spark, data_dir, "tariff_charges")
    spot_prices = read_input(spark, data_dir, "tariff_spot_history")
    history = read_input(spark, data_dir, "tariff_history").unionByName(spot_prices)
    priced_charges = join_latest_version(
        charges, history, "tariff_id", "charged_at", ["scd_id", "price"]
    )
    return priced_charges.select(
        "charge_id",
        "tariff_id",
        "charged_at",
        "quantity",
        "scd_id",
        "valid_from",
        "price",
    )


SNAPSHOT_FACT_JOIN_LONG_HISTORY_SQL = """
SELECT charge_id, charges.tariff_id, charged_at, quantity, scd_id, valid_from, price
FROM (SELECT *, row_number() OVER () AS delivery FROM tariff_charges) AS charges
LEFT JOIN (FROM tariff_history UNION ALL BY NAME FROM tariff_spot_history) AS versions
  ON versions.tariff_id = charges.tariff_id
 AND valid_from <= charged_at AND charged_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY delivery ORDER BY valid_from DESC, scd_id DESC, price DESC NULLS LAST) = 1
"""


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverted intervals, overlaps and gaps in the existing tariff history."""
    history = read_input(spark, data_dir, "tariff_history")
    versions = history.select("tariff_id", "scd_id", "valid_from", "valid_to")
    return find_interval_violations(versions, "tariff_id")


SNAPSHOT_INTEGRITY_SQL = """
WITH ordered AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY tariff_id ORDER BY valid_from, valid_to NULLS LAST, scd_id) AS next_from
    FROM tariff_history)
SELECT tariff_id, scd_id, valid_from, valid_to,
       CASE WHEN valid_to <= valid_from THEN 'inverted'
            WHEN coalesce(valid_to, 'infinity') > next_from THEN 'overlap'
            WHEN valid_to < next_from THEN 'gap' END AS problem
FROM ordered WHERE problem IS NOT NULL
"""
