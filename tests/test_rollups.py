"""Tests that rollups match the same aggregates computed directly from the base table."""

import pytest
from pyspark.sql import functions as F

from tablewright import (
    Append,
    DeleteInsert,
    IncrementalTable,
    InsertOverwrite,
    Mark,
    Rollup,
    TableConfig,
    Warehouse,
    build_table,
    query_rollup,
)
from tablewright.errors import ConfigError
from tablewright.operators.tables import compact, delete_rows
from tests.support import row_multiset, crash_at, data_files, read_only

SCHEMA = "k int, p string, g string, n int"
AGGREGATES = {
    "rows": "count(*)",
    "filled": "COUNT(n)",
    "total": "sum(n * 2)",
    "least": "min(n)",
    "most": "max(n)",
    "mean": "avg(n)",
    "keys": "count(DISTINCT k)",
    "numbers": "count(distinct n)",
    "once_each": "sum(DISTINCT n)",
    "big": "count_if(n > 5)",
    "any_big": "bool_or(n > 5)",
    "all_big": "bool_and(n > 5)",
}
LOADS = [
    [
        (1, "a", "x", 9),
        (2, "a", "x", 1),
        (2, "b", "x", 1),
        (3, "b", None, None),
        (4, "c", "", 4),
    ],
    [(1, "a", None, 2), (None, "a", "x", 2)],
    [(4, "c", "x", 7), (4, "c", "x", 7)],
]


def config(*keys, **table_options):
    return TableConfig(rollups=[Rollup("r", AGGREGATES, keys)], **table_options)


def recompute_aggregates(df, *keys):
    return row_multiset(df.groupBy(*keys).agg(*map(F.expr, AGGREGATES.values())))


def corrupt_files(files):
    for path in files:
        path.write_bytes(b"made up for the test: not Parquet")


@pytest.mark.parametrize(
    "strategy", [Append(), DeleteInsert("k"), InsertOverwrite()], ids=repr
)
def test_rollup_matches_table_for_each_incremental_strategy(warehouse, frame, strategy):
    table = IncrementalTable(warehouse, "t", strategy, config("g", partition_by="p"))
    for batch in LOADS:
        table.load(frame(SCHEMA, *batch))
        assert row_multiset(query_rollup(warehouse, "t", "r")) == recompute_aggregates(
            table.read(), "g"
        )


def test_rollup_matches_table_after_delete_and_compaction(warehouse, frame):
    table = IncrementalTable(warehouse, "t", config=config())
    for batch in LOADS[:2]:
        table.load(frame(SCHEMA, *batch))
    delete_rows(warehouse.table("t"), F.col("n") == 9)
    compact(warehouse.table("t"))
    assert row_multiset(query_rollup(warehouse, "t", "r")) == recompute_aggregates(
        table.read()
    )


def test_coarser_grain_queries_do_not_read_base_table(warehouse, frame):
    df = frame(SCHEMA, *sum(LOADS, []))
    table = build_table(warehouse, "t", df, config("g", "upper(p) AS big_p"))
    corrupt_files(data_files(table.folder("")))
    assert row_multiset(
        query_rollup(warehouse, "t", "r", by="g")
    ) == recompute_aggregates(df, "g")
    filtered_df = query_rollup(warehouse, "t", "r", by=[], where="big_p = 'A'")
    assert row_multiset(filtered_df) == recompute_aggregates(df.filter("p = 'a'"))
    assert warehouse.relations() == ["t"]


def test_append_does_not_read_earlier_batches(warehouse, frame):
    table = IncrementalTable(warehouse, "t", config=config("g"))
    table.load(frame(SCHEMA, *LOADS[0]))
    corrupt_files(data_files(warehouse.table("t").folder("")))
    table.load(frame(SCHEMA, *LOADS[1]))
    combined_df = frame(SCHEMA, *LOADS[0], *LOADS[1])
    assert row_multiset(query_rollup(warehouse, "t", "r")) == recompute_aggregates(
        combined_df, "g"
    )


def test_global_rollup_of_empty_table_returns_one_row(warehouse, frame):
    aggregates = {
        "rows": "count(*)",
        "mean": "avg(n)",
        "keys": "approx_count_distinct(k)",
    }
    build_table(
        warehouse, "t", frame(SCHEMA), TableConfig(rollups=[Rollup("r", aggregates)])
    )
    assert query_rollup(warehouse, "t", "r").collect() == [(0, None, 0)]


def test_rollup_recovers_after_crash(spark, warehouse, frame):
    table = IncrementalTable(warehouse, "t", DeleteInsert("k"), config("g"))
    table.load(frame(SCHEMA, *LOADS[0]))
    with crash_at(spark, "rollup_r` SET TBLPROPERTIES"):
        table.load(frame(SCHEMA, *LOADS[1]), Mark("feed", 2))
    restarted = Warehouse(spark, warehouse.database)
    expected = recompute_aggregates(restarted.read("t"), "g")
    assert restarted.table("t").has_loaded(Mark("feed", 2))
    with read_only(spark):
        assert row_multiset(query_rollup(restarted, "t", "r")) == expected
    IncrementalTable(restarted, "t").load(frame(SCHEMA, *LOADS[1]), Mark("feed", 2))
    corrupt_files(data_files(restarted.table("t").folder("")))
    assert row_multiset(query_rollup(restarted, "t", "r")) == expected


def test_rebuild_replaces_rollups(spark, warehouse, frame):
    build_table(warehouse, "t", frame(SCHEMA, *LOADS[0]), config("g"))
    build_table(warehouse, "t", frame(SCHEMA, *LOADS[1]), config("p"))
    assert row_multiset(query_rollup(warehouse, "t", "r")) == recompute_aggregates(
        warehouse.read("t"), "p"
    )
    build_table(warehouse, "t", frame(SCHEMA))
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "t"
    ]


def test_sketches_have_bounded_size_and_deduplicate_across_batches(spark, warehouse):
    rollup = Rollup("r", {"members": "approx_count_distinct(id)"}, "id % 3 AS part")
    table = IncrementalTable(warehouse, "t", config=TableConfig(rollups=[rollup]))
    table.load(spark.range(0, 300_000))
    table.load(spark.range(200_000, 500_000))
    assert query_rollup(warehouse, "t", "r", by=[]).first()[0] == pytest.approx(
        500_000, rel=0.03
    )
    sketches_df = warehouse.read("t__tw_rollup_r")
    assert (
        sketches_df.agg(F.max(F.length("members__approx_count_distinct"))).first()[0]
        < 17_000
    )


@pytest.mark.parametrize(
    "aggregates", [{}, {"m": "median(n)"}, {"s": "avg(DISTINCT n)"}]
)
def test_rejects_empty_or_non_mergeable_aggregates(aggregates):
    with pytest.raises(ConfigError):
        Rollup("r", aggregates, "g")


def test_rejects_query_at_finer_grain_than_rollup(warehouse, frame):
    build_table(warehouse, "t", frame(SCHEMA), config("g"))
    with pytest.raises(ConfigError, match="not kept by p"):
        query_rollup(warehouse, "t", "r", by="p")
