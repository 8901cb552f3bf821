"""Tests for data quality checks, source freshness, reconciliation and the column catalog."""

from datetime import datetime, timedelta

import pytest

from tablewright import (
    Check,
    IncrementalTable,
    TableConfig,
    Thresholds,
    build_table,
    build_view,
    run_checks,
)
from tablewright.errors import ConfigError
from tablewright.operators import checks
from tablewright.operators.freshness import freshness, freshness_by_source
from tablewright.operators.profile import column_catalog
from tablewright.operators.reconcile import compare_columns, diff_rows, diff_summary
from tests.support import row_multiset

NOW = datetime(2024, 3, 11, 6)


def test_generic_checks_other_than_not_null_ignore_nulls(frame, both_plans):
    df = frame("v string", "a", "a", "A", "", *[None] * 3, *["hot"] * 4)
    assert checks.not_null(df, "v").count() == 3
    assert row_multiset(checks.unique(df, "v")) == row_multiset([("a", 2), ("hot", 4)])
    assert row_multiset(
        checks.accepted_values(df, "v", ["a", "hot", None])
    ) == row_multiset([("A", 1), ("", 1)])
    assert checks.accepted_values(df, "v", []).count() == 4
    parent_df = frame("id string", "a", "a", "", None)
    assert row_multiset(checks.relationships(df, parent_df, "v", "id")) == row_multiset(
        [("A",), *[("hot",)] * 4]
    )


def test_find_null_cells_returns_one_row_per_null_cell(frame):
    df = frame("a int, b array<int>", (None, None), (1, [None]), (None, []))
    failures = checks.find_null_cells(df, ["a", "b"]).collect()
    assert sorted(row.column_name for row in failures) == ["a", "a", "b"]


def test_checks_apply_limit_before_comparing_raw_metric_to_thresholds(frame):
    failures_df = frame("n int", *range(5))
    suite = [
        Check(
            "limited", failures_df, Thresholds(warn_if="> 0", error_if="> 3", limit=3)
        ),
        Check("null", failures_df.limit(0), Thresholds("sum(n)", "= 0", "= 0")),
        Check(
            "huge",
            failures_df,
            Thresholds("sum(n) * 1000000000", "> 0", "> 5000000000"),
        ),
        Check("clean", failures_df.limit(0)),
    ]
    assert row_multiset(run_checks(suite)) == row_multiset(
        [
            ("limited", 3, "true", "false"),
            ("null", 0, "false", "false"),
            ("huge", 10_000_000_000, "true", "true"),
            ("clean", 0, "false", "false"),
        ]
    )
    assert [check.evaluate()[0] for check in suite] == ["warn", "pass", "fail", "pass"]


@pytest.mark.parametrize(
    ("store_as", "kept"), [("table", 1), ("view", 2), (None, None)]
)
def test_store_as_controls_failure_materialization(warehouse, frame, store_as, kept):
    table = IncrementalTable(warehouse, "t")
    table.load(frame("n int", -1, 1))
    failures_sql = f"SELECT * FROM {warehouse.ref('t')} WHERE n < 0"
    assert checks.store_check_failures(
        warehouse, "audit", failures_sql, store_as
    ).evaluate() == ("fail", 1)
    table.load(frame("n int", -2))
    assert (warehouse.kind("audit") and warehouse.read("audit").count()) == kept
    assert checks.store_check_failures(
        warehouse, "audit", failures_sql, store_as
    ).evaluate() == ("fail", 2)


def test_freshness_status_uses_unrounded_age(frame):
    hour = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    ages = {1: hour, 2: hour + epsilon, 3: 2 * hour + epsilon, 4: -epsilon, 5: 9 * hour}
    df = frame(
        "site int, at timestamp_ntz", *((site, NOW - age) for site, age in ages.items())
    )
    thresholds = [(site, 1, 2) for site in (1, 2, 3, 4)] + [
        (5, None, None),
        (6, None, None),
    ]
    sites_df = frame("site int, w int, e int", *thresholds)
    freshness_df = freshness_by_source(
        df,
        "at",
        sites_df,
        "site",
        warn_after_hours="w",
        error_after_hours="e",
        checked_at=NOW,
    )
    assert freshness_df.orderBy("site").select("age_seconds", "status").collect() == [
        (3600, "pass"),
        (3600, "warn"),
        (7200, "error"),
        (-1, "pass"),
        (32_400, "pass"),
        (None, "error"),
    ]


def test_source_freshness_defaults_to_current_time(frame):
    df = frame("at timestamp_ntz", NOW, None)
    assert freshness(df, "at", warn_after=timedelta(days=1)).first().status == "warn"
    assert freshness(df.limit(0), "at").first().status == "error"
    with pytest.raises(ConfigError, match="load-time column"):
        freshness(df, None)


@pytest.mark.parametrize(
    ("a", "b", "summary"),
    [
        ([1, 1, 2], [1, 2, 2], (0, 0)),
        ([1, 1, 2, None], [2, None, 3], (1, 3)),
        ([], [], (0, 0)),
    ],
)
def test_diff_ignores_duplicate_counts_of_matched_rows(frame, a, b, summary):
    assert diff_summary(frame("n int", *a), frame("n int", *b)).collect() == [summary]


def test_mismatched_rows_and_columns_are_listed(frame, both_plans):
    a_df = frame("k int, v string", (1, None), *[(2, "")] * 3, (None, "x"))
    b_df = frame("extra int, v string, k int", (0, None, 1), (0, None, 2))
    assert row_multiset(diff_rows(a_df, b_df)) == row_multiset(
        [*[("a", 2, "")] * 3, ("a", None, "x"), ("b", 2, None)]
    )
    assert row_multiset(compare_columns(a_df, b_df, "k", "v")) == row_multiset(
        [(1, True), *[(2, False)] * 3]
    )


def test_column_catalog_profiles_user_columns_of_selected_relations(
    spark, warehouse, frame
):
    df = frame("P string, tags array<int>", ("", []), (None, [None]), (None, None))
    IncrementalTable(warehouse, "Fact", config=TableConfig(partition_by="P")).load(df)
    build_table(warehouse, "dim", frame("n int"), TableConfig(table_type="dimension"))
    build_view(warehouse, "v", "SELECT 1 AS one")
    schema = warehouse.database.upper()
    catalog_df = column_catalog(spark, [schema, "nowhere"])
    assert row_multiset(
        catalog_df.drop("table_database", "table_schema")
    ) == row_multiset(
        [
            ("fact", "FACT", "TABLE", "p", 1, "string", 3, 2),
            ("fact", "FACT", "TABLE", "tags", 2, "array<int>", 3, 1),
            ("dim", "DIMENSION", "TABLE", "n", 1, "int", 0, 0),
            ("v", "VIEW", "VIEW", "one", 1, "int", 1, 0),
        ]
    )
    assert column_catalog(spark, relations=[(schema, "DIM")]).count() == 1
    with pytest.raises(ConfigError, match="schema"):
        column_catalog(spark, relations=[(None, "dim")])


def test_check_metric_above_32_bits_does_not_overflow(frame):
    check = Check("huge", frame("n bigint", 5_000_000_000), Thresholds("sum(n)"))
    assert check.evaluate() == ("fail", 5_000_000_000)
