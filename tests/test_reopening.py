"""Tests for reopening a warehouse from its storage location without a metastore."""

import json
import subprocess
import sys
from pathlib import Path

from tablewright import (
    DeleteInsert,
    IncrementalTable,
    Rollup,
    Snapshot,
    TableConfig,
    Warehouse,
    build_table,
    build_view,
    query_rollup,
)
from tablewright.sources import FileSource, stage_external
from tablewright.streaming import drain, parquet_stream
from tests.support import row_multiset, data_files, local_path, local_session


def run_nightly_load(base_dir: Path, run_number: int) -> dict[str, int]:
    """Load all feeds as of the given nightly run and return the row count of each relation."""
    spark = local_session(base_dir)
    warehouse = Warehouse(spark, "shop")
    feed_df = spark.range(1, run_number + 1).selectExpr(
        "id AS load_no", "int(NULL) AS k"
    )
    IncrementalTable(warehouse, "fact", DeleteInsert("k")).load_all(feed_df, "load_no")
    Snapshot(warehouse, "history", "k", check_cols="v").take(
        spark.sql(f"SELECT 1 k, {run_number} v")
    )
    spark.range(1).write.parquet(str(base_dir / "landing"), mode="append")
    stream = parquet_stream(spark, str(base_dir / "landing"), "id long")
    drain(stream, IncrementalTable(warehouse, "log").load, str(base_dir / "checkpoint"))
    return {name: warehouse.read(name).count() for name in warehouse.relations()}


def test_new_process_resumes_from_previous_run(tmp_path):
    for run_number in (1, 2):
        command = [sys.executable, "-m", __name__, str(tmp_path), str(run_number)]
        output = subprocess.check_output(
            command, cwd=Path(__file__).parents[1], timeout=600
        )
        assert json.loads(output) == dict.fromkeys(
            ["fact", "history", "log"], run_number
        )


def test_reopening_restores_all_relation_types(spark, warehouse, frame, tmp_path):
    (tmp_path / "a.csv").write_text("n\n7\n")
    config = TableConfig(
        "p", rollups=[Rollup("r", {"total": "sum(n)"})], description="facts"
    )
    build_table(warehouse, "t", frame("p string, n int", ("", 1), (None, 2)), config)
    build_view(
        warehouse, "z", f"SELECT n FROM {warehouse.ref('t')}", description="numbers"
    )
    build_view(warehouse, "a", f"SELECT n FROM {warehouse.ref('z')} WHERE n > 1")
    stage_external(warehouse, "s", FileSource(str(tmp_path), columns={"n": "int"}))
    build_table(warehouse, "dropped", frame("n int", 1))
    build_view(warehouse, "orphan", f"SELECT * FROM {warehouse.ref('dropped')}")
    warehouse.drop("dropped")
    files_before = data_files(warehouse.location)
    warehouse.detach()

    reopened = Warehouse.at(spark, warehouse.location)
    assert (warehouse.relations(), reopened.relations()) == ([], ["a", "s", "t", "z"])
    assert [reopened.read(name).collect() for name in "as"] == [[(2,)], [(7,)]]
    assert query_rollup(reopened, "t", "r").collect() == [(3,)]
    assert (reopened.table("t").config, reopened.description("z")) == (
        config,
        "numbers",
    )
    assert data_files(warehouse.location) == files_before


def test_truncated_metadata_entry_falls_back_to_previous_version(
    spark, warehouse, frame
):
    for value in (1, 2):
        IncrementalTable(warehouse, "t").load(frame("n int", value))
    (latest_entry,) = local_path(warehouse.location).glob("_relations/*.b")
    latest_entry.write_bytes(latest_entry.read_bytes()[:40])
    assert row_multiset(
        Warehouse.at(spark, warehouse.location).read("t")
    ) == row_multiset([(1,)])


if __name__ == "__main__":
    print(json.dumps(run_nightly_load(Path(sys.argv[1]), int(sys.argv[2]))))
