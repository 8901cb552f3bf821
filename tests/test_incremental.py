"""Tests for incremental load strategies, schema validation, and crash recovery."""

from datetime import date
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import (
    Append,
    Constraint,
    DeleteInsert,
    IncrementalTable,
    InsertOverwrite,
    KeepNewest,
    Mark,
    Rollup,
    TableConfig,
    Warehouse,
    build_view,
    query_rollup,
)
from tablewright.errors import (
    BadDataError,
    ConcurrentWriteError,
    ConfigError,
    ConstraintError,
    SchemaDriftError,
)
from tablewright.operators.gates import load_unless_drifted
from tablewright.operators.incremental import last_deliveries, newer_than_stored
from tablewright.operators.strategies import create_strategy
from tests.support import (
    row_multiset,
    crash_at,
    data_files,
    failing,
    read_only,
    settings,
)

SCHEMA = "k int, p string, v string"
PARTITIONED_CONFIG = TableConfig(partition_by="p")


@pytest.fixture
def load(warehouse, frame):
    """Provide a function that loads batches into table ``t`` and returns the table's rows."""

    def load_batches(strategy, *batches, config=None):
        table = IncrementalTable(warehouse, "t", strategy, config or TableConfig())
        for batch in batches:
            table.load(frame(SCHEMA, *batch))
        return row_multiset(table.read())

    return load_batches


def test_append_preserves_existing_rows_and_files(load, warehouse):
    load(Append(), [(1, "p", "a")])
    files_before = data_files(warehouse.location)
    rows = load(create_strategy("append", unique_key="k"), [(1, "p", "b")])
    assert rows == row_multiset([(1, "p", "a"), (1, "p", "b")])
    assert files_before < data_files(warehouse.location)


def test_dynamic_overwrite_replaces_partitions_in_batch(load):
    existing = [(1, "p1", "a"), (2, "p2", "b"), (3, None, "c"), (4, "", "d")]
    batch = [(5, "p2", "e"), (6, "p3", "f"), (7, None, "g")]
    rows = load(
        InsertOverwrite(), existing, batch, batch, [], config=PARTITIONED_CONFIG
    )
    assert rows == row_multiset([(1, "p1", "a"), (4, "", "d"), *batch])


def test_static_overwrite_drops_only_listed_partitions(load):
    existing = [(1, "p, 1", "a"), (2, "p2", "b"), (3, None, "c")]
    batch = [(4, "p2", "d")]
    rows = load(
        InsertOverwrite(["p, 1", None]), existing, batch, config=PARTITIONED_CONFIG
    )
    assert rows == row_multiset([(2, "p2", "b"), (4, "p2", "d")])


def test_static_partition_values_are_cast_to_column_types(warehouse, frame):
    strategy = InsertOverwrite([("2024-01-01", 1), (date(2024, 1, 2), "2")])
    table = IncrementalTable(
        warehouse, "t", strategy, TableConfig(partition_by=["day", "n"])
    )
    rows = [(date(2024, 1, day), n, 0) for day in (1, 2) for n in (1, 2)]
    df = frame("day date, n int, v int", *rows)
    table.load(df)
    table.load(df.limit(0))
    assert row_multiset(table.read().select(F.day("day"), "n")) == row_multiset(
        [(1, 2), (2, 1)]
    )


@pytest.mark.parametrize("staging", ["table", "view"])
def test_upsert_preserves_null_keys_and_batch_duplicates(load, both_plans, staging):
    existing = [(1, "", "a"), (2, "", "b"), (None, "", "c")]
    batch = [(2, "", "x"), (2, "", "y"), (None, "", "z")]
    rows = load(DeleteInsert("k", staging=staging), existing, batch)
    assert rows == row_multiset([(1, "", "a"), (None, "", "c"), *batch])


def test_composite_key_containing_null_never_matches(load, both_plans):
    existing = [(1, None, "a"), (1, "", "b")]
    batch = [(1, None, "c"), (1, "", "d")]
    assert load(DeleteInsert(["p", "k", "p"]), existing, batch) == row_multiset(
        [(1, None, "a"), *batch]
    )


def test_upsert_supports_expression_keys(load):
    assert load(
        DeleteInsert("lower(p)"), [(1, "É", "a")], [(2, "é", "b")]
    ) == row_multiset([(2, "é", "b")])


def test_predicates_restrict_deletes_but_do_not_filter_batch(load, both_plans):
    existing = [(1, "", "a"), (2, "", "b"), (3, "", None), (1, "", "keep")]
    batch = [(1, "", "x"), (2, "", "y"), (3, "", "z")]
    rows = load(DeleteInsert("k", ["k != 2", "v != 'keep'"]), existing, batch)
    assert rows == row_multiset([*existing[1:], *batch])


@pytest.mark.parametrize("key", [None, "", []])
def test_upsert_without_key_appends(load, key):
    assert load(DeleteInsert(key), [(1, "", "a")], [(1, "", "a")]) == row_multiset(
        [(1, "", "a")] * 2
    )


def test_upsert_rewrites_only_partitions_with_deleted_rows(load, warehouse, both_plans):
    load(
        DeleteInsert("k"),
        [(1, "a", ""), (2, "b", ""), (3, "c", "")],
        config=PARTITIONED_CONFIG,
    )
    files_before = data_files(warehouse.location)
    rows = load(DeleteInsert("k"), [(1, "b", "moved")])
    assert rows == row_multiset([(1, "b", "moved"), (2, "b", ""), (3, "c", "")])
    assert [
        path.parent.name for path in files_before - data_files(warehouse.location)
    ] == ["_p_hex=x61"]
    assert not any(name.endswith("x61") for name in warehouse.table("t").partitions())


def test_unpartitioned_upsert_rewrites_only_affected_loads(
    load, warehouse, large_plans
):
    load(
        DeleteInsert("k"),
        [(1, "", ""), (2, "", "")],
        [(3, "", ""), (4, "", ""), (5, "", "")],
    )
    load(DeleteInsert("k"), [(1, "", "new"), (3, "", "new")])
    partitions_before = set(warehouse.table("t").partitions())
    rows = load(DeleteInsert("k"), [(4, "", "new")])
    assert (
        len(partitions_before) == 3
        and len(partitions_before - set(warehouse.table("t").partitions())) == 1
    )
    assert rows == row_multiset((k, "", "new" * (k in (1, 3, 4))) for k in range(1, 6))


def test_nondeterministic_batch_is_evaluated_once(spark, warehouse):
    table = IncrementalTable(warehouse, "t", DeleteInsert("id"))
    table.load(spark.range(200))
    table.load(
        spark.range(200).filter("double(reflect('java.lang.Math', 'random')) < 0.5")
    )
    assert row_multiset(table.read()) == row_multiset(spark.range(200))


def test_keeps_latest_version_regardless_of_load_order(load, both_plans):
    first_batch = [
        (1, "2", "new"),
        (1, "2", "new"),
        (2, None, "old"),
        (None, "9", "keyless"),
    ]
    second_batch = [(1, "1", "old"), (2, "", "new"), (3, None, None)]
    rows = load(KeepNewest("k", "p"), first_batch, second_batch, first_batch)
    assert rows == row_multiset([(1, "2", "new"), (2, "", "new"), (3, None, None)])


def test_last_deliveries_keeps_latest_batch_per_key(frame, both_plans):
    expected = [
        (1, "b", "x"),
        (1, "b", "x"),
        (2, "a", "y"),
        (None, "a", ""),
        (None, "b", ""),
    ]
    with last_deliveries(
        frame(SCHEMA, (1, "a", "old"), *expected), "k", "p"
    ) as batch_df:
        assert row_multiset(batch_df) == row_multiset(expected)


ROWS = st.tuples(
    st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, "", "a"]), st.just("v")
)


@given(st.lists(st.lists(ROWS, max_size=8), min_size=3, max_size=3), st.booleans())
def test_upsert_matches_in_memory_reference(
    spark, frame, large_plans, batches, partitioned
):
    config = PARTITIONED_CONFIG if partitioned else TableConfig(primary_index="k")
    table = IncrementalTable(Warehouse.fresh(spark), "t", DeleteInsert("k"), config)
    expected = []
    for batch in batches:
        table.load(frame(SCHEMA, *batch))
        keys = {row[0] for row in batch} - {None}
        expected = [row for row in expected if row[0] not in keys] + batch
    assert row_multiset(table.read()) == row_multiset(expected)


@pytest.mark.parametrize(
    "strategy", [Append(), InsertOverwrite(), DeleteInsert("k")], ids=repr
)
def test_failed_load_leaves_table_unchanged(warehouse, frame, strategy):
    table = IncrementalTable(warehouse, "t", strategy, PARTITIONED_CONFIG)
    table.load(frame(SCHEMA, (1, "p", "a")))
    files_before = data_files(warehouse.location)
    with pytest.raises(Exception, match="lost task"):
        table.load(
            failing(frame(SCHEMA, (1, "p", "b")).repartition(2)), Mark("feed", 1)
        )
    assert table.read().collect() == [(1, "p", "a")]
    assert data_files(warehouse.location) == files_before
    assert not warehouse.table("t").has_loaded(Mark("feed", 1))


@pytest.mark.parametrize(
    ("statement", "occurrence", "committed"),
    [
        ("SET TBLPROPERTIES", 1, False),
        ("ADD IF NOT EXISTS", 1, False),
        ("SET TBLPROPERTIES", 2, False),
        ("DROP IF EXISTS", 1, True),
        ("SET TBLPROPERTIES", 3, True),
    ],
)
def test_crash_during_commit_does_not_lose_or_duplicate_rows(
    spark, warehouse, frame, statement, occurrence, committed
):
    existing = [(1, "a", "old"), (2, "a", "old")]
    batch = [(1, "b", "new"), (None, "b", "new")]
    table = IncrementalTable(warehouse, "t", DeleteInsert("k"), PARTITIONED_CONFIG)
    table.load(frame(SCHEMA, *existing), Mark("feed", 1))
    with crash_at(spark, statement, occurrence):
        table.load(frame(SCHEMA, *batch), Mark("feed", 2))

    reopened_table = IncrementalTable(
        Warehouse(spark, warehouse.database), "t", DeleteInsert("k")
    )
    with read_only(spark):
        assert row_multiset(reopened_table.read()) == row_multiset(
            [existing[1], *batch] if committed else existing
        )
    reopened_table.load(frame(SCHEMA, *batch), Mark("feed", 2))
    assert row_multiset(reopened_table.read()) == row_multiset([existing[1], *batch])
    assert spark.table(warehouse.qualified("t")).count() == 3


def test_load_rolls_back_on_concurrent_write(warehouse, frame):
    table = IncrementalTable(warehouse, "t")
    table.load(frame("n int", 1))
    with pytest.raises(ConcurrentWriteError), warehouse.table(
        "t"
    ).load() as pending_load:
        pending_load.add(frame("n int", 2))
        table.load(frame("n int", 3))
    assert row_multiset(table.read()) == row_multiset([(1,), (3,)])
    assert warehouse.unreferenced_folders("t") == []


def test_load_all_resumes_after_last_committed_batch(warehouse, frame):
    source_df = frame(SCHEMA, (9, "", "a"), (10, "", "b"), (10, "", "b"), (11, "", "c"))
    table = IncrementalTable(warehouse, "t")
    table.load_all(source_df.filter("k < 11"), "k")
    table.load_all(source_df, "k")
    assert row_multiset(table.read()) == row_multiset(source_df)
    with pytest.raises(BadDataError, match="null k"):
        table.load_all(frame(SCHEMA, (None, "", ""), (12, "", "")), "k")


def test_distinguishes_timestamps_in_dst_overlap(spark, warehouse):
    overlap_df = spark.sql(
        "SELECT timestamp('2024-11-03 0' || id || ':30:00Z') AS at FROM range(5, 7)"
    )
    table = IncrementalTable(warehouse, "t")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        table.load_all(overlap_df, "at")
        table.run(partial(newer_than_stored, overlap_df, by="at"))
    assert table.read().count() == table.read().distinct().count() == 2


def test_replacing_table_from_another_tool_requires_full_refresh(
    warehouse, frame, tmp_path
):
    frame("n int", 1).write.saveAsTable(
        warehouse.qualified("t"), path=str(tmp_path / "theirs")
    )
    with pytest.raises(ConfigError, match="another tool"):
        IncrementalTable(warehouse, "t").load(frame("n int", 2))
    IncrementalTable(warehouse, "t").load(frame("n int", 2), full_refresh=True)
    assert data_files(str(tmp_path))


def test_model_distinguishes_incremental_and_full_runs(warehouse, frame):
    table = IncrementalTable(warehouse, "t")

    def run_model(*values, **options):
        model = partial(newer_than_stored, frame("n int", *values), by="n")
        return table.run(model, **options), sorted(
            row.n for row in table.read().collect()
        )

    assert run_model(2) == (False, [2])
    assert run_model(1, 2, 3, None) == (True, [2, 3])
    assert run_model(1, 3, full_refresh=True) == (False, [1, 3])
    build_view(warehouse, "t", "SELECT 9 AS n")
    assert run_model(4) == (False, [4])


@pytest.mark.parametrize("setting", ["ignore", "fail", "append_new_columns"])
def test_schema_drift_fails_load_regardless_of_on_schema_change(
    warehouse, frame, setting
):
    table = IncrementalTable(warehouse, "t", on_schema_change=setting)
    table.load(frame("a int, b int", (1, 1)))
    with pytest.raises(SchemaDriftError, match="added: c; removed: b; retyped: a"):
        table.load(frame("a bigint, c int", (2, 2)))
    assert table.read().collect() == [(1, 1)]


def test_drift_check_ignores_column_order_case_and_nullability(spark, warehouse, frame):
    table = IncrementalTable(warehouse, "t")
    table.load(spark.sql("SELECT 1 AS a, array(array('x')) AS tags"))
    reordered_df = frame("TAGS array<array<string>>, a int", ([[None]], None))
    assert load_unless_drifted(
        table, {"short": frame("a int", 2), "turned": reordered_df}
    ).collect() == [
        ("short", "", "tags", "", "a", False, 1),
        ("turned", "", "", "", "a,tags", True, 2),
    ]
    assert row_multiset(table.read()) == row_multiset([(1, [["x"]]), (None, [[None]])])


@pytest.mark.parametrize(
    ("strategy", "config"),
    [
        (InsertOverwrite(), TableConfig()),
        (InsertOverwrite([("a", "b")]), PARTITIONED_CONFIG),
        (DeleteInsert("nope"), TableConfig()),
        (DeleteInsert(["k", "nope"]), TableConfig()),
        (DeleteInsert("k", "nope > 1"), TableConfig()),
        (KeepNewest("k", "nope"), TableConfig()),
    ],
)
def test_rejects_invalid_config_before_creating_table(
    load, warehouse, strategy, config
):
    with pytest.raises(ConfigError):
        load(strategy, [(1, "", "")], config=config)
    assert warehouse.relations() == []


def test_rejects_unsupported_settings(load, warehouse):
    with pytest.raises(ConfigError, match="merge"):
        create_strategy("merge")
    with pytest.raises(ConfigError, match="sync_all_columns"):
        IncrementalTable(warehouse, "t", on_schema_change="sync_all_columns")
    load(Append(), [(1, "", "")])
    with pytest.raises(ConfigError, match="full refresh"):
        load(InsertOverwrite(), [(2, "", "")], config=PARTITIONED_CONFIG)


@pytest.mark.parametrize(
    ("statement", "occurrence", "committed"),
    [
        ("SET TBLPROPERTIES", 1, False),
        ("ALTER VIEW", 1, False),
        ("ADD IF NOT EXISTS", 1, False),
        ("SET TBLPROPERTIES", 2, False),
        ("ALTER VIEW", 2, False),
        ("DROP IF EXISTS", 1, True),
        ("SET TBLPROPERTIES", 3, True),
    ],
)
def test_view_matches_table_after_crash_during_commit(
    spark, warehouse, frame, statement, occurrence, committed
):
    existing = [(1, "a", "old"), (2, "a", "old")]
    batch = [(2, "b", "new"), (None, "b", "new")]
    table = IncrementalTable(warehouse, "t", DeleteInsert("k"))
    table.load(frame(SCHEMA, *existing))
    build_view(warehouse, "v", f"SELECT * FROM {warehouse.ref('t')}")
    with crash_at(spark, statement, occurrence):
        table.load(frame(SCHEMA, *batch), Mark("feed", 2))
    expected = row_multiset([existing[0], *batch] if committed else existing)
    assert (
        row_multiset(spark.table(warehouse.qualified("v")))
        == row_multiset(table.read())
        == expected
    )
    table.load(frame(SCHEMA, *batch), Mark("feed", 2))
    assert (
        row_multiset(warehouse.read("v"))
        == row_multiset(table.read())
        == row_multiset([existing[0], *batch])
    )


def test_table_config_changes_are_applied_or_rejected(load, warehouse):
    def make_not_null_config(column):
        return TableConfig(constraints=[Constraint("not_null", column)])

    load(Append(), [(1, None, "a")])
    with pytest.raises(ConstraintError, match="column p"):
        load(Append(), [(2, "", "b")], config=make_not_null_config("p"))
    with pytest.raises(ConstraintError, match="column v"):
        load(Append(), [(2, "", None)], config=make_not_null_config("v"))
    with pytest.raises(ConfigError, match="full refresh to change its primary_index"):
        load(Append(), [(2, "", "b")], config=TableConfig(primary_index="k"))
    load(
        Append(),
        [(2, "", "b")],
        config=TableConfig(rollups=[Rollup("r", {"total": "sum(k)"})]),
    )
    assert query_rollup(warehouse, "t", "r").collect() == [(3,)]
