"""Tests for filters, previews, unions, list aggregation, lookup joins and generators."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablewright import TableConfig, build_table, lookup
from tablewright.errors import ConfigError, SchemaMismatchError
from tablewright.operators import generators
from tablewright.operators.relational import (
    listagg,
    filter_by_regex_prefix,
    preview,
    union_tables,
)
from tablewright.sizing import estimated_bytes
from tests.support import row_multiset, physical_plan, settings

MONTH_ENDS = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]


def test_regex_prefix_filter_anchors_every_alternative(frame):
    df = frame(
        "s string", "view", "views", "preview", "a table", "x\nview", "table", None
    )
    matched_df = filter_by_regex_prefix(df, "s", "view|table")
    assert [row.s for row in matched_df.collect()] == ["view", "views", "table"]


def test_preview_uses_top_k_without_full_sort(spark):
    preview_df = preview(
        spark.range(1000).selectExpr("id % 500 AS n"), 3, [F.desc("n")]
    )
    assert preview_df.collect() == [(1, 499), (2, 499), (3, 498)]
    assert "TakeOrderedAndProject" in physical_plan(preview_df)
    assert preview(spark.range(9), 2).count() == 2


def test_union_matches_columns_by_name_and_rejects_type_mismatch(frame):
    union_df = union_tables(
        [frame("a int, b int", (1, 2)), frame("b int, a int", (2, 1))]
    )
    assert union_df.collect() == [(1, 2)] * 2
    assert union_tables([frame("a int"), frame("a int")]).dtypes == [("a", "int")]
    with pytest.raises(SchemaMismatchError, match="retyped: a"):
        union_tables([frame("a int", 1), frame("a bigint")])


@pytest.mark.parametrize("limits", [{"three": 3}, {"three": 3, "every": None}])
def test_listagg_sorts_keeps_duplicates_and_applies_limits(frame, limits):
    group_rows = [(1, value) for value in ["b", "é", "", "b", "b", None, "Z"]]
    aggregated_df = listagg(
        frame("g int, v string", *group_rows, (None, None)), "g", "v", ";", limits
    )
    expected = [(1, ";Z;b", ";Z;b;b;b;é"), (None, "", "")]
    assert row_multiset(aggregated_df) == row_multiset(
        row[: 1 + len(limits)] for row in expected
    )


def test_dimension_broadcast_threshold_is_higher_but_bounded(spark, warehouse):
    df = spark.range(1000).selectExpr("id AS k", "id * 2 AS v")
    dimension = build_table(warehouse, "d", df, TableConfig(table_type="dimension"))
    fact = build_table(warehouse, "f", df)

    def is_broadcast(table, threshold):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            return "Broadcast" in physical_plan(
                lookup(spark.range(10**6), table, {"id": "k"}, "v")
            )

    size_bytes = estimated_bytes(dimension.read())
    assert is_broadcast(dimension, size_bytes // 2)
    assert not is_broadcast(fact, size_bytes // 2) and not is_broadcast(
        dimension, size_bytes // 10
    )


@pytest.mark.parametrize(("join_columns", "dimension_columns"), [([], "v"), ("k", [])])
def test_lookup_requires_join_and_dimension_columns(
    frame, join_columns, dimension_columns
):
    with pytest.raises(ConfigError):
        lookup(frame("k int"), frame("k int, v int"), join_columns, dimension_columns)


@pytest.mark.parametrize(
    ("part", "start", "end", "expected"),
    [
        ("day", "2023-09-01", "2023-09-10", [date(2023, 9, n) for n in range(1, 10)]),
        ("month", MONTH_ENDS[0], "2024-04-30", MONTH_ENDS),
        (
            "hour",
            "2024-03-10",
            "2024-03-10 03:00",
            [datetime(2024, 3, 10, n) for n in range(3)],
        ),
        (
            "year",
            "1000-01-01",
            "3500-01-01",
            [date(n, 1, 1) for n in range(1000, 3500)],
        ),
        ("day", "2024-01-02", "2024-01-01", []),
    ],
)
def test_date_spine_end_is_exclusive(spark, part, start, end, expected):
    spine_df = generators.date_spine(spark, part, start, end)
    assert [row[f"date_{part}"] for row in spine_df.collect()] == expected
    expanded_df = generators.with_date_spine(spark.range(2), part, start, end)
    assert row_multiset(expanded_df) == row_multiset(
        (n, period) for n in range(2) for period in expected
    )


def test_series_and_interval_counts(spark):
    assert generators.generate_series(spark, 3).collect() == [(1,), (2,), (3,)]
    assert generators.generate_series(spark, 0).isEmpty()
    assert generators.intervals_between(spark, "2023-09-01", "2023-09-12", "day") == 11
