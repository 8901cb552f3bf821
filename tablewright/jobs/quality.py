"""Jobs for data quality checks, source freshness and table reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import (
    Check,
    IncrementalTable,
    Thresholds,
    Warehouse,
    lookup,
    run_checks,
)
from tablewright.jobs.inputs import split_first_load, read_input
from tablewright.operators import checks
from tablewright.operators.freshness import freshness_by_source
from tablewright.operators.reconcile import compare_columns, diff_rows, diff_summary
from tablewright.operators.relational import union_tables

log = logging.getLogger(__name__)

VISIT_STATUSES = ("open", "paid", "refunded", "cancelled")

_MIRRORED_COLUMNS = ("first_name", "email", "ip_address", "birthday", "tier")


def _log_check_result(check: Check) -> None:
    log.info("test %s: %s with %d failures", check.name, *check.evaluate())


def _format_check_results(suite: list[Check]) -> DataFrame:
    """Return check results with ``failures`` cast to int for reporting. Overflow is an error."""
    failures_int = F.col("failures").try_cast("int")
    overflow = F.raise_error(
        F.concat("test_name", F.lit(" has too many failures: "), "failures")
    )
    return run_checks(suite).withColumn("failures", F.coalesce(failures_int, overflow))


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard visit and member checks: warn on any failure, error on more than 10."""
    visits = read_input(spark, data_dir, "visits")
    members = read_input(spark, data_dir, "members")
    failures = {
        "not_null_visit_id": checks.not_null(visits, "visit_id"),
        "unique_visit_id": checks.unique(visits, "visit_id"),
        "accepted_status": checks.accepted_values(visits, "status", VISIT_STATUSES),
        "known_member": checks.relationships(visits, members, "member_id", "member_id"),
        "unique_member_id": checks.unique(members, "member_id"),
        "unique_email": checks.unique(members, "email"),
    }
    thresholds = Thresholds(warn_if="> 0", error_if="> 10")
    return _format_check_results(
        [Check(name, df, thresholds) for name, df in failures.items()]
    )


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"(SELECT count(*) AS n FROM {table} WHERE {key} NOTNULL GROUP BY {key} HAVING n > 1)"


CHECK_SUITE_SQL = f"""
SELECT test_name, n::INT AS failures,
       (n > 0)::VARCHAR AS should_warn, (n > 10)::VARCHAR AS should_error
FROM (VALUES
    ('not_null_visit_id', (SELECT count(*) FROM visits WHERE visit_id IS NULL)),
    ('unique_visit_id', (SELECT count(*) FROM {_duplicate_keys_sql("visits", "visit_id")})),
    ('accepted_status',
        (SELECT count(DISTINCT status) FROM visits WHERE status NOT IN {VISIT_STATUSES})),
    ('known_member', (SELECT count(member_id) FROM visits ANTI JOIN members USING (member_id))),
    ('unique_member_id', (SELECT count(*) FROM {_duplicate_keys_sql("members", "member_id")})),
    ('unique_email', (SELECT count(*) FROM {_duplicate_keys_sql("members", "email")}))
) AS tests(test_name, n)
"""


def check_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate duplicate keys against thresholds on key count, row count and capped key count."""
    duplicate_visits = checks.unique(read_input(spark, data_dir, "visits"), "visit_id")
    duplicate_members = checks.unique(
        read_input(spark, data_dir, "members"), "member_id"
    )
    return _format_check_results(
        [
            Check("counted", duplicate_visits, Thresholds("count(*)", "> 0", "> 1000")),
            Check(
                "summed",
                duplicate_visits,
                Thresholds("sum(n_records)", "> 0", "> 1000"),
            ),
            Check(
                "limited",
                duplicate_visits,
                Thresholds("count(*)", "> 0", "> 3", limit=3),
            ),
            Check(
                "empty", duplicate_members, Thresholds("sum(n_records)", "= 0", "= 0")
            ),
        ]
    )


CHECK_VERDICT_SQL = f"""
WITH repeated AS {_duplicate_keys_sql("visits", "visit_id")},
graded(test_name, measure, warns, errs) AS (
    SELECT 'counted', count(*), count(*) > 0, count(*) > 1000 FROM repeated
    UNION ALL SELECT 'summed', sum(n), sum(n) > 0, sum(n) > 1000 FROM repeated
    UNION ALL SELECT 'limited', count(*), count(*) > 0, count(*) > 3 FROM (FROM repeated LIMIT 3)
    UNION ALL SELECT 'empty', sum(n), sum(n) = 0, sum(n) = 0
              FROM {_duplicate_keys_sql("members", "member_id")})
SELECT test_name, coalesce(measure, 0)::INT AS failures,
       (warns IS TRUE)::VARCHAR AS should_warn, (errs IS TRUE)::VARCHAR AS should_error
FROM graded
"""


def check_singular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits dated before their member joined or after they were loaded."""
    visits = read_input(spark, data_dir, "visits")
    enriched = lookup(
        visits, read_input(spark, data_dir, "members"), "member_id", "joined_at"
    )
    visited_at = F.col("visited_at")
    reason = F.when(visited_at < F.col("joined_at"), "before_joining")
    reason = reason.when(visited_at > F.col("loaded_at"), "after_loading")
    flagged = enriched.select(
        "record_id", "member_id", visited_at, reason.alias("problem")
    )
    check = Check("possible_visit_times", flagged.filter("problem IS NOT NULL"))
    _log_check_result(check)
    return check.failing


CHECK_SINGULAR_SQL = """
SELECT record_id, visits.member_id, visited_at,
       if(visited_at < joined_at, 'before_joining', 'after_loading') AS problem
FROM visits LEFT JOIN members ON members.member_id = visits.member_id
WHERE visited_at < joined_at OR visited_at > loaded_at
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in the required visit columns."""
    required_columns = ["visit_id", "visited_at", "status", "tags"]
    failures = checks.find_null_cells(
        read_input(spark, data_dir, "visits"), required_columns
    )
    return failures.select("column_name", "record_id", "load_no")


CHECK_NOT_NULL_SQL = """
SELECT 'visit_id' AS column_name, record_id, load_no FROM visits WHERE visit_id IS NULL
UNION ALL SELECT 'visited_at', record_id, load_no FROM visits WHERE visited_at IS NULL
UNION ALL SELECT 'status', record_id, load_no FROM visits WHERE status IS NULL
UNION ALL SELECT 'tags', record_id, load_no FROM visits WHERE tags IS NULL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate towns within each load of ``town_visits``."""
    towns = read_input(spark, data_dir, "town_visits")
    return checks.unique(towns, ["load_no", "state", "county", "city"])


CHECK_UNIQUE_SQL = """
SELECT load_no, state, county, city, count(*) AS n_records FROM town_visits
WHERE state IS NOT NULL AND county IS NOT NULL AND city IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visit rows for each status that is not in ``VISIT_STATUSES``."""
    return checks.accepted_values(
        read_input(spark, data_dir, "visits"), "status", VISIT_STATUSES
    )


CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT status, count(*) AS n_records FROM visits WHERE status NOT IN {VISIT_STATUSES} GROUP BY ALL
"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by listing visits that reference a missing member or site."""
    visits = read_input(spark, data_dir, "visits")

    def find_orphans(key: str, parent_table: str) -> DataFrame:
        failures = checks.relationships(
            visits, read_input(spark, data_dir, parent_table), key, key
        )
        return failures.selectExpr(
            f"'{key}' AS column_name", "record_id", f"{key} AS missing_id"
        )

    return union_tables(
        [find_orphans("member_id", "members"), find_orphans("site_id", "sites")]
    )


CHECK_RELATIONSHIPS_SQL = """
SELECT 'member_id' AS column_name, record_id, member_id AS missing_id
FROM visits ANTI JOIN members USING (member_id) WHERE member_id IS NOT NULL
UNION ALL
SELECT 'site_id', record_id, site_id
FROM visits ANTI JOIN sites USING (site_id) WHERE site_id IS NOT NULL
"""


def check_store_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store non-refund visits with negative amounts in an audit table and an audit view.

    After later loads, the table still holds the original failures; the view reflects current data.
    """
    first_load, later_loads = split_first_load(read_input(spark, data_dir, "visits"))
    warehouse = Warehouse.fresh(spark)
    fact = IncrementalTable(warehouse, "visit_fact")
    fact.load(first_load)
    failures_sql = f"""
        SELECT * FROM {warehouse.ref(fact.name)}
        WHERE amount < 0 AND status IS DISTINCT FROM 'refunded'"""
    audit_names = {
        store_as: f"negative_amounts_{store_as}" for store_as in ("table", "view")
    }
    for store_as, name in audit_names.items():
        _log_check_result(
            checks.store_check_failures(warehouse, name, failures_sql, store_as)
        )
    fact.load(later_loads)
    output_columns = ("record_id", "load_no", "status", "amount")
    return union_tables(
        [
            warehouse.read(name).select(
                F.lit(store_as).alias("stored_as"), *output_columns
            )
            for store_as, name in audit_names.items()
        ]
    )


CHECK_STORE_FAILURES_SQL = """
WITH failing AS (
    SELECT record_id, load_no, status, amount FROM visits
    WHERE amount < 0 AND status IS DISTINCT FROM 'refunded')
SELECT 'table' AS stored_as, * FROM failing WHERE load_no = (SELECT min(load_no) FROM visits)
UNION ALL SELECT 'view', * FROM failing
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each site's freshness from the age of its latest load as of 2024-03-11 06:00."""
    return freshness_by_source(
        read_input(spark, data_dir, "visits"),
        "loaded_at",
        read_input(spark, data_dir, "sites"),
        "site_id",
        warn_after_hours="warn_after_hours",
        error_after_hours="error_after_hours",
        checked_at="2024-03-11 06:00:00",
    )


SOURCE_FRESHNESS_SQL = """
WITH aged AS (
    SELECT sites.*, max(loaded_at) AS max_loaded_at,
           epoch_us(TIMESTAMP '2024-03-11 06:00:00') - epoch_us(max(loaded_at)) AS age_us
    FROM sites LEFT JOIN visits ON visits.site_id = sites.site_id GROUP BY ALL)
SELECT site_id, max_loaded_at, floor(age_us / 1e6)::BIGINT AS age_seconds,
       CASE WHEN age_us IS NULL OR age_us > error_after_hours * 3600000000 THEN 'error'
            WHEN age_us > warn_after_hours * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM aged
"""


def relation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the member mirror with members, on all mirror columns and on ID and tier only."""
    mirror = read_input(spark, data_dir, "member_mirror")
    members = read_input(spark, data_dir, "members")
    return union_tables(
        [
            diff_summary(mirror, members, columns).select(
                F.lit(label).alias("comparison"), "*"
            )
            for label, columns in [("default", None), ("chosen", ["member_id", "tier"])]
        ]
    )


def _unmatched_sql(*columns: str) -> str:
    return f"""
    WITH a AS (SELECT {", ".join(columns)} FROM member_mirror),
         b AS (SELECT {", ".join(columns)} FROM members)
    SELECT 'member_mirror' AS only_in, * FROM a ANTI JOIN b ON a IS NOT DISTINCT FROM b
    UNION ALL SELECT 'members', * FROM b ANTI JOIN a ON a IS NOT DISTINCT FROM b"""


RELATION_DIFF_SQL = f"""
SELECT comparison,
       (SELECT count(*) FROM member_mirror) - (SELECT count(*) FROM members)
           AS row_count_difference,
       num_mismatched
FROM (VALUES ('default', (SELECT count(*) FROM ({_unmatched_sql("member_id", *_MIRRORED_COLUMNS)}))),
             ('chosen', (SELECT count(*) FROM ({_unmatched_sql("member_id", "tier")})))
) AS compared(comparison, num_mismatched)
"""


def relation_diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that differ between the member mirror and members so they can be repaired."""
    tables = ("member_mirror", "members")
    return diff_rows(
        *(read_input(spark, data_dir, name) for name in tables), labels=tables
    )


RELATION_DIFF_ROWS_SQL = _unmatched_sql("member_id", *_MIRRORED_COLUMNS)


def null_safe_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mirrored member to its source, column by column, using null-safe equality."""
    mirror = read_input(spark, data_dir, "member_mirror")
    return compare_columns(
        mirror, read_input(spark, data_dir, "members"), "member_id", _MIRRORED_COLUMNS
    )


NULL_SAFE_EQUALS_SQL = f"""
SELECT member_id, {", ".join(f"a.{c} IS NOT DISTINCT FROM b.{c} AS same_{c}" for c in _MIRRORED_COLUMNS)}
FROM member_mirror AS a JOIN members AS b USING (member_id)
"""
