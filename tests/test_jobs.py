"""Test each job against its equivalent SQL, or with property checks if it has none.

Each job runs on the smallest raw tables, and on an edge-case copy of them using large-data plans
and a time zone that observes DST. A job that persists visits must keep all of their columns.
"""

import threading
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tablewright import Warehouse
from tablewright.jobs import all_jobs, equivalent_sql
from tablewright.jobs.bulk_loads import SEED_LOAD_SQL
from tablewright.jobs.inputs import SCHEMAS
from tablewright.jobs.landing import PAYMENT_LINES_SQL
from tablewright.jobs.upserts import LAST_LOAD_OF_EACH_VISIT_SQL
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    row_multiset,
    physical_plan,
    run_duckdb,
    settings,
)

JOBS = all_jobs()
VISIT_COLUMNS = [entry.split()[0] for entry in SCHEMAS["visits"].split(", ")]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["plain", "awkward"])
def tables(request, spark, data_dir, tmp_path_factory) -> Iterator[str]:
    if request.param == "plain":
        yield data_dir
        return
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "America/New_York"}
    ):
        yield write_edge_case_tables(data_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def started(request, spark, tables) -> Iterator[dict[str, Future]]:
    """Run the selected jobs in a thread pool, since no single job uses all cores on small tables."""
    selected_tests = (
        item for item in request.session.items if item.function is test_job
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    # Submit table_compaction first: it runs one load per day, making it by far the slowest job.
    job_names = sorted(job_names, key=lambda name: name != "table_compaction")
    pool = ThreadPoolExecutor(5)
    thread_state = threading.local()
    original_fresh = Warehouse.fresh

    def create_tracked_warehouse(*args) -> Warehouse:
        thread_state.warehouses.append(original_fresh(*args))
        return thread_state.warehouses[-1]

    def run_job(name: str) -> tuple[DataFrame, list[Warehouse]]:
        thread_state.warehouses = []
        return JOBS[name](spark, tables), thread_state.warehouses

    thread_state.warehouses = []
    with patch.object(Warehouse, "fresh", create_tracked_warehouse):
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job(started, tables, name):
    result, warehouses = started[name].result()
    output_tables = (
        warehouse.find_table(n)
        for warehouse in warehouses
        for n in warehouse.relations()
    )
    for columns in (set(table.schema.names) for table in output_tables if table):
        assert "visit_id" not in columns or columns >= set(VISIT_COLUMNS)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result)
    ]
    if sql := equivalent_sql(JOBS[name]):
        assert_matches_sql(result, sql, tables)
    else:
        PROPERTY_CHECKS[name](result, lambda sql: run_duckdb(sql, tables)[1])


@pytest.mark.parametrize("name", ["revenue_after_corrections", "project_build"])
def test_job_writes_full_fact_rows_and_preserves_spark_conf(
    spark, warehouse, data_dir, name
):
    conf_before = spark.conf.getAll
    JOBS[name](spark, data_dir, warehouse=warehouse)
    fact_df = warehouse.read("visit_fact").drop("visit_week")
    assert_matches_sql(fact_df, LAST_LOAD_OF_EACH_VISIT_SQL, data_dir)
    assert spark.conf.getAll == conf_before


def any_value_comes_from_its_group(result, query):
    groups = query("SELECT visit_id, count(*), list(channel) FROM visits GROUP BY ALL")
    assert row_multiset(result.drop("any_channel")) == row_multiset(
        group[:2] for group in groups
    )
    channels = {visit_id: values for visit_id, _, values in groups}
    assert all(row.any_channel in channels[row.visit_id] for row in result.collect())


def catalog_counts_every_column(result, query):
    expected = []
    for name, relation_type, source in [
        ("visit_fact", "TABLE", "visits"),
        ("site_dim", "TABLE", "sites"),
        ("member_view", "VIEW", "members"),
    ]:
        for position, (column, *_) in enumerate(query(f"DESCRIBE {source}"), 1):
            (counts,) = query(
                f"SELECT count(*), count(*) - count({column}) FROM {source}"
            )
            expected.append((name, relation_type, column, position, *counts))
    counts_df = result.drop(
        "table_database", "table_schema", "table_type", "column_type"
    )
    assert row_multiset(counts_df) == row_multiset(expected)
    types = dict(result.select("column_name", "column_type").collect())
    assert (types["amount"], types["tags"]) == ("decimal(12,2)", "array<string>")


def inferred_columns_equal_the_declared_ones(result, query):
    non_string_types = {
        name: dtype for name, dtype in result.dtypes if dtype != "string"
    }
    assert non_string_types == {"person_id": "bigint", "birthday": "timestamp_ntz"}
    assert row_multiset(result) == row_multiset(query(SEED_LOAD_SQL))


def every_bad_line_is_kept_with_a_reason(result, query):
    rejected_lines = query(
        f"SELECT file_path, line_text FROM ({PAYMENT_LINES_SQL}) WHERE NOT good"
    )
    assert row_multiset(result.drop("reason")) == row_multiset(rejected_lines)
    assert all(row.reason for row in result.collect())


def every_row_has_the_same_instant(result, query):
    rows = result.collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        query("SELECT record_id, loaded_at FROM visits")
    )
    ((instant, utc_ts, _),) = {row[2:] for row in rows}
    assert instant.astimezone(UTC) == utc_ts.replace(tzinfo=UTC)


def estimates_are_within_five_percent(result, query):
    exact = query(
        "SELECT site_id, count(*), count(DISTINCT member_id) FROM visits GROUP BY ALL"
    )
    assert row_multiset(result.drop("member_estimate")) == row_multiset(
        row[:2] for row in exact
    )
    estimates = {row.site_id: row.member_estimate for row in result.collect()}
    assert all(
        abs(estimates[site] - n) <= (max(2, n / 20) if n else 0) for site, _, n in exact
    )


def files_follow_the_index(result, query):
    expected = query("SELECT record_id, member_id, visited_at, amount FROM visits")
    assert row_multiset(result.drop("file_no")) == row_multiset(expected)
    keys_by_file = defaultdict(list)
    for row in result.collect():
        keys_by_file[row.file_no].append(
            [(v is not None, v) for v in (row.member_id, row.visited_at)]
        )
    assert sorted(keys_by_file) == list(range(1, len(keys_by_file) + 1))
    assert all(
        max(keys_by_file[a]) <= min(keys_by_file[b])
        for a, b in pairwise(sorted(keys_by_file))
    )


def compaction_leaves_one_file_and_every_row(result, query):
    daily_stats = query("""
        SELECT visited_at::DATE, count(DISTINCT loaded_at::DATE), 1, count(*),
               count(DISTINCT record_id), sum(amount), count(*), sum(amount)
        FROM visits GROUP BY 1""")
    load_counts = {day: count for day, count, *_ in daily_stats}
    rows = result.collect()
    assert row_multiset((row[0], *row[2:]) for row in rows) == row_multiset(
        (day[0], *day[2:]) for day in daily_stats
    )
    assert all(row.files_before >= load_counts[row.visit_day] for row in rows)


PROPERTY_CHECKS = {
    "agg_any_value": any_value_comes_from_its_group,
    "column_catalog": catalog_counts_every_column,
    "copy_inferred_schema": inferred_columns_equal_the_declared_ones,
    "copy_rejects": every_bad_line_is_kept_with_a_reason,
    "fn_current_timestamp": every_row_has_the_same_instant,
    "rollup_distinct_approx": estimates_are_within_five_percent,
    "table_compaction": compaction_leaves_one_file_and_every_row,
    "table_sorted": files_follow_the_index,
}
