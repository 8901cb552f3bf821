"""Tests for project build order, data test gating, node selection, project loading and the CLI."""

from pathlib import Path
from threading import Event

import pytest

from tablewright import (
    DeleteInsert,
    Hooks,
    IncrementalTable,
    TableConfig,
    Thresholds,
    Warehouse,
    build_table,
)
from tablewright.cli import main
from tablewright.errors import ConfigError, ContractError
from tablewright.jobs import equivalent_sql
from tablewright.jobs.builds import BUILD_HOOKS_SQL
from tablewright.jobs.project import project_build
from tablewright.jobs.upserts import revenue_after_corrections
from tablewright.operators.hooks import audit_row
from tablewright.operators.incremental import newer_than_stored
from tablewright.plans import (
    CopiedSource,
    DataTest,
    Ephemeral,
    ExternalSource,
    IncrementalModel,
    Project,
    Seed,
    SnapshotModel,
    TableModel,
    ViewModel,
    load_project,
)
from tablewright.sources import FileSource
from tests.support import assert_matches_sql, row_multiset, crash_at, data_files

EXAMPLE_PROJECT_DIR = str(Path(__file__).parents[1] / "examples" / "shop")
SELECT_ALL_SQL = "SELECT * FROM {{ raw }}"


@pytest.fixture
def inputs(warehouse, frame):
    build_table(warehouse, "raw", frame("k int, v string", (1, "a"), (2, None)))
    return {"raw": warehouse.qualified("raw")}


def get_statuses(report):
    return {name: outcome.status for name, outcome in report.outcomes.items()}


def test_failures_skip_only_downstream_nodes(warehouse, inputs):
    nodes = [
        TableModel("far", "SELECT * FROM {{ gated }}"),
        TableModel("gated", "SELECT * FROM {{ tested }}"),
        DataTest.not_null("tested", "v", name="filled", store_failures_as="table"),
        DataTest.unique("tested", "k"),
        ViewModel("tested", SELECT_ALL_SQL),
        TableModel("warned", lambda raw: raw),
        DataTest.accepted_values("warned", "v", ["b"], name="known", severity="warn"),
        DataTest(
            "few", "SELECT * FROM {{ warned }}", thresholds=Thresholds(error_if="> 5")
        ),
        ViewModel("after_warning", "SELECT * FROM {{ warned }}"),
        TableModel("broken", SELECT_ALL_SQL, TableConfig(contract={"k": "int"})),
        TableModel("after_error", "SELECT * FROM {{ broken }}"),
    ]
    report = Project(nodes, inputs).build(warehouse)
    assert get_statuses(report) == {
        **dict.fromkeys(["tested", "warned", "after_warning"], "success"),
        **dict.fromkeys(["gated", "far", "after_error"], "skipped"),
        **{"filled": "fail", "unique_tested_k": "pass", "known": "warn", "few": "warn"},
        "broken": "error",
    }
    assert warehouse.relations() == [
        "after_warning",
        "filled",
        "raw",
        "tested",
        "warned",
    ]
    with pytest.raises(ContractError):
        report.raise_errors()


@pytest.mark.parametrize(
    ("limits", "expected"),
    [
        ((3, 4), ["pass", "success"]),
        ((1, 3), ["warn", "success"]),
        ((0, 1), ["fail", "skipped"]),
    ],
)
def test_stale_input_skips_downstream_models(warehouse, limits, expected):
    inputs = {"raw": "(SELECT localtimestamp() - INTERVAL 2 HOURS AS at)"}
    nodes = [ViewModel("v", SELECT_ALL_SQL), DataTest.fresh("raw", "at", *limits)]
    report = Project(nodes, inputs).build(warehouse, select="+v")
    assert list(get_statuses(report).values()) == expected


def test_ephemeral_models_are_inlined_into_tables_and_views(warehouse, inputs):
    nodes = [
        Ephemeral("base", "SELECT * FROM {{ raw }} WHERE v RLIKE 'a{1}' -- only a"),
        Ephemeral("doubled", lambda base: base.union(base)),
        TableModel(
            "t", "SELECT a.k FROM {{ doubled }} AS a JOIN {{base}} AS b ON a.k = b.k"
        ),
        ViewModel("v", "SELECT k FROM {{ base }}"),
    ]
    report = Project(nodes, inputs).build(warehouse, count_rows=True).raise_errors()
    assert row_multiset(report.to_frame()) == row_multiset(
        [("t", "success", 2), ("v", "success", 1)]
    )
    assert warehouse.relations() == ["raw", "t", "v"]


def test_subsequent_builds_are_incremental_until_full_refresh(warehouse, frame, inputs):
    incremental_sql = f"{SELECT_ALL_SQL} WHERE k > (SELECT max(k) FROM {{{{ this }}}})"
    nodes = [
        IncrementalModel("by_sql", SELECT_ALL_SQL, incremental_query=incremental_sql),
        IncrementalModel(
            "by_python", lambda raw, this: newer_than_stored(raw, this, "k")
        ),
        SnapshotModel("history", SELECT_ALL_SQL, unique_key="k", check_cols="v"),
    ]
    project = Project(nodes, inputs)

    def build_and_count_rows(**options):
        report = project.build(warehouse, count_rows=True, **options).raise_errors()
        return [report.outcomes[node.name].row_count for node in nodes]

    assert build_and_count_rows() == [2, 2, 2]
    build_table(warehouse, "raw", frame("k int, v string", (1, "b"), (3, "c")))
    assert build_and_count_rows() == [3, 3, 4]
    assert build_and_count_rows(full_refresh=True) == [2, 2, 4]


def test_interrupted_build_recovers_on_rerun(spark, warehouse, frame, inputs):
    IncrementalTable(warehouse, "raw").load(frame("k int, v string", (2, "a")))
    inputs = {"raw": warehouse.ref("raw")}
    fact = IncrementalModel("fact", SELECT_ALL_SQL, DeleteInsert("v"), batch_by="k")
    project = Project([fact, TableModel("mart", "SELECT * FROM {{ fact }}")], inputs)
    with crash_at(spark, "DROP IF EXISTS"):
        project.build(warehouse)
    assert project.build(Warehouse(spark, warehouse.database)).succeeded
    assert row_multiset(warehouse.read("mart")) == row_multiset([(2, "a"), (2, None)])


@pytest.mark.parametrize("job", [revenue_after_corrections, project_build])
def test_main_jobs_resume_after_crash(spark, warehouse, data_dir, job):
    with crash_at(spark, "`visit_fact` SET TBLPROPERTIES", occurrence=5):
        job(spark, data_dir, warehouse=warehouse)
    result = job(spark, data_dir, warehouse=Warehouse(spark, warehouse.database))
    assert_matches_sql(result, equivalent_sql(job), data_dir)


def test_only_copied_sources_need_full_refresh_to_load_new_files(warehouse, tmp_path):
    source = FileSource(str(tmp_path), columns={"n": "int"})
    project = Project(
        [ExternalSource("e", source), CopiedSource("c", source), Seed("s", source)]
    )
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("n\n1\n")
        project.build(warehouse).raise_errors()
    assert [warehouse.read(name).count() for name in "ecs"] == [2, 1, 2]
    project.build(warehouse, select="c", full_refresh=True)
    assert warehouse.read("c").count() == 2


@pytest.mark.parametrize(
    ("select", "built"), [("a", "at"), ("+b", "abt"), ("a+", "abct")]
)
def test_selection_follows_dependencies_and_includes_tests(warehouse, select, built):
    nodes = [
        ViewModel("a", "SELECT 1 AS n"),
        ViewModel("b", "SELECT * FROM {{ a }}"),
        ViewModel("c", "SELECT * FROM {{ b }}"),
        ViewModel("d", "SELECT 2 AS n"),
        DataTest.not_null("a", "n", name="t"),
    ]
    assert set(Project(nodes).build(warehouse, select=select).outcomes) == set(built)


def test_concurrent_models_share_audit_table(warehouse):
    nodes = [
        ViewModel(n, "SELECT 1 AS n", hooks=Hooks([audit_row("audit", n)]))
        for n in "abc"
    ]
    Project(nodes, hooks=Hooks(after=[audit_row("audit", "end")])).build(
        warehouse
    ).raise_errors()
    assert sorted(row.state for row in warehouse.read("audit").collect()) == [
        "a",
        "b",
        "c",
        "end",
    ]


def test_dry_run_builds_empty_relations_in_separate_warehouse(spark, warehouse, inputs):
    nodes = [
        ViewModel("v", SELECT_ALL_SQL),
        TableModel("t", "SELECT count(*) AS n FROM {{ v }}"),
    ]
    report = Project(nodes, inputs).dry_run(spark).raise_errors()
    assert [report.warehouse.read(name).count() for name in "vt"] == [0, 0]
    assert warehouse.relations() == ["raw"]


@pytest.mark.parametrize(
    "nodes",
    [
        [ViewModel("a", "FROM {{ b }}"), ViewModel("b", "FROM {{ a }}")],
        [ViewModel("a", "FROM {{ nowhere }}")],
        [ViewModel("a", "SELECT 1"), ViewModel("A", "SELECT 2")],
    ],
)
def test_rejects_invalid_dependency_graph(nodes):
    with pytest.raises(ConfigError):
        Project(nodes)


def test_load_project_parses_sources_and_seeds(warehouse, tmp_path):
    (tmp_path / "7.csv").write_text("n;code\n1;007\nx;008\n")
    file_options = (
        'location = "$here"\npatterns = "*.csv"\ndialect = { delimiter = ";" }'
    )
    (tmp_path / "project.toml").write_text(f"""
        [sources.copied]
        {file_options}
        copy = true
        max_errors_per_file = 1
        columns = [{{ name = "id", type = "int", source = "n" }}]
        path_columns = [{{ name = "file_no", type = "int", regex = "(.)" }}]
        [seeds.listed]
        {file_options}
        column_types = {{ code = "text" }}
    """)
    load_project(tmp_path, {"here": str(tmp_path)}).build(warehouse).raise_errors()
    assert warehouse.read("copied").collect() == [(1, 7)]
    assert row_multiset(warehouse.read("listed")) == row_multiset(
        [("1", "007"), ("x", "008")]
    )


@pytest.mark.parametrize(
    "setting", ['materialized = "materialized_view"', 'grants = "x"']
)
def test_load_project_rejects_unsupported_settings(tmp_path, setting):
    (tmp_path / "project.toml").write_text(f'[models.m]\nquery = "SELECT 1"\n{setting}')
    with pytest.raises(ConfigError):
        load_project(tmp_path)


def test_cli_builds_example_project(warehouse, data_dir, capsys):
    options = ["--database", warehouse.database, "--var", f"data={data_dir}"]
    assert main(["build", EXAMPLE_PROJECT_DIR, *options]) == 0
    assert "monthly_revenue" in capsys.readouterr().out
    assert warehouse.read("monthly_revenue").count() > 0


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "preview_limit" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        main(["run", "preview_limit", "--data", data_dir, "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 100


def test_dry_run_loads_no_rows_from_file_sources(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\n")
    declared = FileSource(str(tmp_path), columns={"n": "int"})
    inferred = FileSource(str(tmp_path))
    nodes = [CopiedSource("a", declared), CopiedSource("b", inferred)]
    nodes += [Seed("c", declared), Seed("d", inferred)]
    warehouse = Project(nodes).dry_run(spark).raise_errors().warehouse
    assert all(
        warehouse.read(n).isEmpty() and warehouse.read(n).columns == ["n"]
        for n in "abcd"
    )


def test_independent_nodes_do_not_block_each_other(warehouse):
    child_started = Event()

    def build_slow():
        assert child_started.wait(60)
        return warehouse.spark.range(1)

    def build_child(quick):
        child_started.set()
        return quick

    nodes = [
        TableModel("slow", build_slow),
        ViewModel("quick", "SELECT 1 n"),
        TableModel("child", build_child),
    ]
    Project(nodes).build(warehouse).raise_errors()


def test_snapshot_is_not_rewritten_without_new_extract(warehouse):
    def build_snapshot(*days):
        values_sql = ", ".join(
            f"(1, {day}, TIMESTAMP_NTZ '2024-01-0{day}')" for day in days
        )
        query = f"FROM VALUES {values_sql} AS extracts(k, v, at)"
        Project([SnapshotModel("h", query, "k", None, "v", extracted_at="at")]).build(
            warehouse
        )
        return data_files(warehouse.location)

    assert build_snapshot(1, 2) == build_snapshot(1, 2) != build_snapshot(1, 2, 3)
    assert warehouse.read("h").count() == 3


def test_hooks_from_project_config_modify_tables(warehouse, data_dir, tmp_path):
    (tmp_path / "project.toml").write_text("""
        inputs.members = "parquet.`$data/members.parquet`"
        [models.contacts]
        materialized = "table"
        query = "SELECT member_id, email, ip_address, newsletter FROM {{ members }}"
        hooks.before = [{ kind = "insert", table = "audit", query = "SELECT 'start' AS state" }]
        hooks.after = [
          { kind = "update", set = { email = "NULL", ip_address = "NULL" }, where = "!newsletter" },
          { kind = "insert", query = "FROM {{ this }} |> SET member_id = -1L" },
          { kind = "delete", where = "member_id = (SELECT min(member_id) FROM {{ this }})" },
          "SELECT count(*) FROM {{ this }}",
          { kind = "insert", table = "audit", query = "SELECT 'end' AS state" },
        ]
    """)
    load_project(tmp_path, {"data": data_dir}).build(warehouse).raise_errors()
    assert_matches_sql(warehouse.read("contacts"), BUILD_HOOKS_SQL, data_dir)
    assert row_multiset(warehouse.read("audit")) == row_multiset([("start",), ("end",)])


def test_cli_previews_model_without_materializing_it(warehouse, data_dir, capsys):
    options = [
        "--database",
        warehouse.database,
        "--var",
        f"data={data_dir}",
        "--limit",
        "3",
    ]
    assert main(["show", EXAMPLE_PROJECT_DIR, "site_dim", *options]) == 0
    assert capsys.readouterr().out.count("\n|") == 1 + 3 and warehouse.relations() == []
