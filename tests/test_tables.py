"""Tests for building tables and views: replacement, layout, contracts and bulk changes."""

from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright import (
    Constraint,
    Hooks,
    IncrementalTable,
    TableConfig,
    Warehouse,
    build_table,
    build_view,
)
from tablewright.errors import (
    ConfigError,
    ConstraintError,
    ContractError,
    MissingRelationError,
    UnsupportedConstraintWarning,
)
from tablewright.operators.gates import build_with_contract
from tablewright.operators.hooks import Run, audit_row
from tablewright.operators.tables import compact, delete_rows, update_rows
from tests.support import (
    row_multiset,
    crash_at,
    data_files,
    failing,
    physical_plan,
    read_only,
    settings,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "a/b",
    "a=b",
    "50%",
    "%20",
    "é",
    "é",
]
EDGE_CASE_STRINGS += [
    "it's",
    "a,b",
    "..",
    "\n",
    "__HIVE_DEFAULT_PARTITION__",
    "${x}",
    "NULL",
    "🌿",
]
EDGE_CASE_STRINGS += ["a" * 200, "A" * 200, "é" * 55, "*~%+ /=." + "long" * 40 + "."]


def test_rebuilding_replaces_rows_and_schema(warehouse, frame):
    build_table(warehouse, "t", frame("a int", 1, 1, None))
    build_table(warehouse, "t", frame("b string", "x"))
    assert row_multiset(warehouse.read("t")) == row_multiset([("x",)])
    assert [t.name for t in warehouse.spark.catalog.listTables(warehouse.database)] == [
        "t"
    ]


def test_table_can_be_rebuilt_from_itself(warehouse, frame):
    build_table(warehouse, "t", frame("a int", 1, 2))
    build_table(warehouse, "t", warehouse.read("t").selectExpr("a * 10 AS a"))
    assert row_multiset(warehouse.read("t")) == row_multiset([(10,), (20,)])


def test_build_registers_table_and_metadata_in_spark_catalog(spark, warehouse, frame):
    config = TableConfig(
        table_type="Dimension",
        description="it's all",
        column_descriptions={"url": "entry page"},
    )
    build_table(warehouse, "t", frame("url string, `a b.c` int", ("x", 1)), config)
    name = warehouse.qualified("t")
    assert spark.table(name).collect() == [("x", 1)]
    assert spark.catalog.getTable(name).description == "it's all"
    assert spark.catalog.listColumns(name)[0].description == "entry page"
    assert warehouse.properties("t")["tablewright.table_type"] == "dimension"
    assert Warehouse(spark, warehouse.database).table("t").config == config


def test_failed_build_preserves_table_and_leaves_no_orphan_files(warehouse, frame):
    build_table(warehouse, "t", frame("a int", 1))
    original_files = data_files(warehouse.location)
    with pytest.raises(Exception, match="lost task"):
        build_table(warehouse, "t", failing(frame("a int", 2)))
    assert warehouse.read("t").collect() == [(1,)]
    assert data_files(warehouse.location) == original_files


@pytest.mark.parametrize(
    ("statement", "occurrence", "survivor"),
    [("CREATE TABLE", 1, 1), ("RENAME", 1, 1), ("RENAME", 2, 1), ("DROP TABLE", 1, 2)],
)
def test_crash_during_swap_leaves_one_consistent_table(
    spark, warehouse, frame, statement, occurrence, survivor
):
    build_table(warehouse, "t", frame("a int", 1))
    with crash_at(spark, statement, occurrence):
        build_table(warehouse, "t", frame("a int", 2))
    restarted_warehouse = Warehouse(spark, warehouse.database)
    with read_only(spark):
        assert restarted_warehouse.read("t").collect() == [(survivor,)]
    IncrementalTable(restarted_warehouse, "t").load(frame("a int", 9))
    assert row_multiset(restarted_warehouse.read("t")) == row_multiset(
        [(survivor,), (9,)]
    )
    build_table(restarted_warehouse, "t", frame("a int", 3))
    assert [t.name for t in spark.catalog.listTables(warehouse.database)] == ["t"]


def test_views_and_tables_replace_each_other(warehouse, frame):
    build_view(warehouse, "r", "SELECT 1 AS a")
    assert warehouse.kind("r") == "VIEW"
    build_table(warehouse, "r", frame("a int", 2))
    assert (warehouse.kind("r"), warehouse.read("r").collect()) == ("TABLE", [(2,)])
    build_view(warehouse, "r", "SELECT 3 AS a")
    assert (warehouse.kind("r"), warehouse.read("r").collect()) == ("VIEW", [(3,)])
    assert not data_files(warehouse.location)
    warehouse.drop("r")
    with pytest.raises(MissingRelationError):
        warehouse.read("r")


def test_view_reflects_source_table_rebuilds_and_loads(warehouse, frame):
    build_table(warehouse, "t", frame("a int", 1))
    build_view(warehouse, "v", f"SELECT * FROM {warehouse.ref('t')}")
    build_table(warehouse, "t", frame("a int", 2))
    IncrementalTable(warehouse, "t").load(frame("a int", 3))
    assert row_multiset(warehouse.read("v")) == row_multiset([(2,), (3,)])


def test_orphan_files_from_previous_run_are_reported_but_not_deleted(
    spark, warehouse, frame
):
    build_table(warehouse, "t", frame("a int", 1))
    original_files = data_files(warehouse.location)
    restarted_warehouse = Warehouse(spark, warehouse.database)
    assert restarted_warehouse.unreferenced_folders("t") == []
    build_table(restarted_warehouse, "t", frame("a int", 2))
    (orphan_dir,) = restarted_warehouse.unreferenced_folders("t")
    assert data_files(orphan_dir) == original_files


def test_rebuild_by_another_session_is_visible(spark, warehouse, frame):
    build_table(warehouse, "t", frame("id bigint", 7))
    assert warehouse.read("t").collect() == [(7,)]
    other_session = spark.newSession()
    build_table(
        Warehouse(other_session, warehouse.database), "t", other_session.range(1)
    )
    assert warehouse.read("t").collect() == [(0,)]


def test_rejects_path_traversal_in_table_name(warehouse, frame):
    with pytest.raises(ConfigError, match="letters"):
        build_table(warehouse, "../t", frame("a int", 1))


def test_does_not_replace_managed_table_created_by_another_tool(
    spark, warehouse, frame
):
    frame("a int", 1).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ConfigError, match="managed"):
        build_table(warehouse, "theirs", frame("a int", 2))
    assert warehouse.read("theirs").collect() == [(1,)]


def test_warehouse_path_supports_special_characters(spark, frame, tmp_path):
    warehouse = Warehouse(spark, "awkward_folder", str(tmp_path / "my tables 100%"))
    table = IncrementalTable(warehouse, "t", config=TableConfig(partition_by="p"))
    table.load(frame("p int, a int", (1, 1)))
    table.load(frame("p int, a int", (2, 2)))
    assert row_multiset(table.read()) == row_multiset([(1, 1), (2, 2)])
    assert [path.name for path in tmp_path.iterdir()] == ["my tables 100%"]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", EDGE_CASE_STRINGS),
        ("date", [None, date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]),
        ("bigint", [None, -1, 0, 2**62]),
        ("boolean", [None, True, False]),
        ("decimal(5,2)", [None, Decimal("-1.50"), Decimal("0.00")]),
        ("timestamp_ntz", [None, datetime(2024, 3, 10, 2, 30, 0, 1)]),
    ],
)
def test_partition_values_round_trip(warehouse, frame, kind, values):
    rows = [(value, index) for index, value in enumerate(values)]
    table = build_table(
        warehouse, "t", frame(f"p {kind}, n int", *rows), TableConfig("p")
    )
    assert row_multiset(table.read()) == row_multiset(rows)
    row_partitions = {
        row[0] for row in table.read_partitions().select("_partition").collect()
    }
    assert row_partitions == set(table.partitions()) and len(row_partitions) == len(
        values
    )


def test_partition_filter_prunes_files(warehouse, frame):
    rows = [
        (date(2024, month, 9), channel, month)
        for month in (1, 2)
        for channel in ("", "web")
    ]
    df = frame("day date, channel string, n int", *rows)
    config = TableConfig(partition_by=["trunc(day, 'month') AS month", "channel"])
    table = build_table(warehouse, "t", df, config)
    for path in data_files(warehouse.location):
        if path.parts[-3:-1] != ("month=2024-02-01", "_channel_hex=x"):
            path.write_bytes(b"made up for the test: not Parquet")
    result_df = (
        table.read().filter("month = DATE '2024-02-01' AND channel = ''").select("n")
    )
    assert result_df.collect() == [(2,)]


def test_primary_index_sorts_files_and_splits_skewed_key(spark, warehouse):
    df = spark.range(0, 3000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 101, 5)) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        build_table(warehouse, "t", df, TableConfig(primary_index="k"))
    paths = sorted(data_files(warehouse.location))
    keys_per_file = [
        pq.ParquetFile(path).read()["k"].fill_null(-1).to_pylist() for path in paths
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert sum(map(len, keys_per_file)) == 3000 and max(map(len, keys_per_file)) < 1000


def test_skewed_partition_is_split_across_bounded_number_of_tasks(
    spark, warehouse, large_plans
):
    df = spark.range(0, 64_000, 1, 64).selectExpr("int(id < 100) AS p", "id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        build_table(warehouse, "t", df, TableConfig(partition_by="p"))
    partition_dirs = [path.parent.name for path in data_files(warehouse.location)]
    assert 3 <= partition_dirs.count("p=0") <= 8 and partition_dirs.count("p=1") == 1


@pytest.mark.parametrize(
    "config",
    [
        {"partition_by": "nope"},
        {"partition_by": "x"},
        {"partition_by": "a + 1 AS a"},
        {"primary_index": "nope"},
        {"table_type": "bridge"},
        {"constraints": [Constraint("not_null", "nope")]},
    ],
)
def test_rejects_invalid_table_config(warehouse, frame, config):
    with pytest.raises(ConfigError):
        build_table(warehouse, "t", frame("a int, x double"), TableConfig(**config))


def test_dry_run_creates_schema_without_reading_rows(warehouse, frame):
    model_df = failing(frame("a int, tags array<string>", (1, ["x"])).repartition(2))
    table = build_table(
        warehouse, "t", model_df, TableConfig(partition_by="a"), empty=True
    )
    assert (table.read().dtypes, table.read().count()) == (model_df.dtypes, 0)


def test_contract_orders_columns_and_reports_schema_differences(warehouse, frame):
    contract = {"id": "INTEGER", "tags": "ARRAY(TEXT NULL)", "day": "varchar(3)"}
    config = TableConfig(contract=contract)
    table = build_table(
        warehouse, "t", frame("DAY string, tags array<string>, id int"), config
    )
    assert table.read().columns == ["id", "tags", "day"]
    with pytest.raises(ContractError, match="added: other; removed: day; retyped: id"):
        build_table(
            warehouse, "t", frame("id bigint, tags array<string>, other int"), config
        )


def test_builds_only_models_that_satisfy_contract(warehouse):
    models = {"good": "SELECT 'x' AS b, 1 AS a", "bad": "SELECT 1 AS a"}
    report_df = build_with_contract(warehouse, models, {"a": "int", "b": "text"})
    accepted_df = report_df.filter("accepted").select(
        "materialization", "row_count", "column_names"
    )
    assert row_multiset(accepted_df) == row_multiset(
        [("table", 1, "a,b"), ("view", 1, "b,a"), ("incremental", 1, "a,b")]
    )
    assert warehouse.relations() == ["good_incremental", "good_table", "good_view"]


def test_not_null_is_enforced_and_unique_is_informational(warehouse, frame):
    constraints = (Constraint("not_null", "b"), Constraint("unique", "a"))
    build_table(
        warehouse,
        "t",
        frame("a int, b int", (1, 1)),
        TableConfig(constraints=constraints),
    )
    incremental_table = IncrementalTable(warehouse, "t")
    with pytest.raises(ConstraintError, match="column b"):
        incremental_table.load(frame("a int, b int", (2, 2), (3, None)))
    with pytest.raises(ConstraintError):
        update_rows(warehouse.table("t"), {"b": F.lit(None)}, F.lit(True))
    incremental_table.load(frame("a int, b int", (1, 1)))
    assert incremental_table.read().collect() == [(1, 1), (1, 1)]
    assert warehouse.table("t").config.constraints == constraints


@pytest.mark.parametrize("kind", ["check", "primary_key", "foreign_key"])
def test_unsupported_constraints_are_dropped_with_warning(kind):
    with pytest.warns(UnsupportedConstraintWarning, match=kind):
        assert TableConfig(constraints=[Constraint(kind, "a")]).constraints == ()


def test_updates_and_deletes_rewrite_only_affected_partitions(warehouse, frame):
    df = frame("n int, flag boolean", (1, True), (2, None), (11, False), (25, False))
    table = build_table(
        warehouse, "t", df, TableConfig(partition_by="int(n / 10) AS tens")
    )
    unaffected_files = {
        path for path in data_files(warehouse.location) if "tens=2" in path.parts
    }
    update_rows(table, {"n": F.col("n") + 30}, F.col("flag"))
    delete_rows(table, ~F.col("flag") & (F.col("n") < 20))
    assert row_multiset(table.read()) == row_multiset(
        [(31, True, 3), (2, None, 0), (25, False, 2)]
    )
    assert len(table.partitions()) == 3 and unaffected_files <= data_files(
        warehouse.location
    )


def test_compaction_merges_batches_and_preserves_rows(warehouse, frame):
    incremental_table = IncrementalTable(
        warehouse, "t", config=TableConfig(partition_by="p")
    )
    rows = [("a", 1), (None, 2), ("a", 1), ("b", 3), (None, 4)]
    for row in rows:
        incremental_table.load(frame("p string, n int", row))
    compact(warehouse.table("t"))
    assert row_multiset(incremental_table.read()) == row_multiset(rows)
    assert len(data_files(warehouse.location)) == 3


def test_compaction_respects_batch_size_and_count_thresholds(spark, warehouse):
    IncrementalTable(warehouse, "t").load(spark.range(100_000))
    (large_partition,) = warehouse.table("t").partitions()
    incremental_table = IncrementalTable(warehouse, "t", compact_after=4)
    for _ in range(2):
        incremental_table.load(spark.range(1))
    compact(warehouse.table("t"), file_bytes=20_000)
    assert (
        large_partition in (partitions := warehouse.table("t").partitions())
        and len(partitions) == 2
    )
    for _ in range(2):
        incremental_table.load(spark.range(1))
    assert (
        len(warehouse.table("t").partitions()) == 1
        and incremental_table.read().count() == 100_004
    )


def test_small_incremental_table_is_broadcast_in_joins(spark, warehouse, frame):
    IncrementalTable(warehouse, "t").load(frame("id bigint", 1))
    assert "BroadcastHashJoin" in physical_plan(
        spark.range(10**9).join(warehouse.read("t"), "id")
    )


def test_hooks_run_in_order_and_stop_on_failure(warehouse):
    statement = f"CREATE VIEW {warehouse.qualified('done')} AS SELECT 1 AS a"
    hooks = Hooks([audit_row("audit", "start")], [statement, audit_row("audit", "end")])
    failed_run = Run(warehouse)
    successful_run = Run(warehouse)
    with pytest.raises(ZeroDivisionError), hooks.around(failed_run):
        raise ZeroDivisionError
    with hooks.around(successful_run):
        assert warehouse.relations() == ["audit"]
    steps = [("start", failed_run), ("start", successful_run), ("end", successful_run)]
    assert row_multiset(warehouse.read("audit")) == row_multiset(
        (step, run.run_id, run.started_at) for step, run in steps
    )
    assert warehouse.kind("done") == "VIEW"


def test_view_remains_valid_when_source_materialization_changes(warehouse, frame):
    IncrementalTable(warehouse, "t").load(frame("a string", "1"))
    build_view(
        warehouse, "v", f"SELECT * FROM {warehouse.ref('t')}", description="it's all"
    )
    changes = {
        "2": lambda df: build_table(warehouse, "t", df),
        "3": lambda df: build_table(warehouse, "t", df, TableConfig(partition_by="a")),
        "4": lambda df: build_view(warehouse, "t", "SELECT '4' AS a"),
        "5": lambda df: IncrementalTable(warehouse, "t").load(df),
    }
    for value, apply_change in changes.items():
        apply_change(frame("a string", value))
        assert warehouse.read("v").collect() == [(value,)]
    assert (warehouse.description("v"), warehouse.description("t")) == (
        "it's all",
        None,
    )


def test_compaction_writes_sorted_files_of_target_size_and_is_idempotent(
    spark, warehouse
):
    config = TableConfig(partition_by="p", primary_index="k")
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "int(id < 50) AS p", "xxhash64(id) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for _ in range(3):
            IncrementalTable(warehouse, "t", config=config).load(df)
    compact(warehouse.table("t"), file_bytes=150_000)
    compacted_files = data_files(warehouse.location)
    compact(warehouse.table("t"), file_bytes=150_000)
    keys_per_file = [
        pq.ParquetFile(path).read()["k"].to_pylist() for path in compacted_files
    ]
    assert (
        data_files(warehouse.location) == compacted_files
        and 4 <= len(compacted_files) <= 6
    )
    assert [path.parent.name for path in compacted_files].count("p=1") == 1
    assert (
        all(keys == sorted(keys) for keys in keys_per_file)
        and sum(map(len, keys_per_file)) == 60_000
    )
