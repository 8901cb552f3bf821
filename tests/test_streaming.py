"""Tests for exactly-once stream processing across failures, replays and late data."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewright import IncrementalTable, Mark, Rollup
from tablewright.sources import CopyInto, FileSource
from tablewright.streaming import (
    MissingParent,
    StreamMonitor,
    StreamRollup,
    drain,
    parquet_stream,
    raw_file_stream,
    start,
)
from tests.support import row_multiset, crash_at

SCHEMA = "k int, n int"


def make_fail_after_write_sink(sink):
    """Return a sink that writes its batch, then fails before Spark commits the checkpoint."""

    def write_then_fail(batch_df, mark):
        sink(batch_df, mark)
        raise ConnectionError("stopped")

    return write_then_fail


@pytest.fixture
def arrive(spark, frame, tmp_path):
    """Provide a function that appends rows as a new file and returns a stream of all files."""

    def append_file(*rows):
        frame(SCHEMA, *rows).coalesce(1).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        return parquet_stream(
            spark, str(tmp_path / "in"), SCHEMA, max_files_per_batch=1
        )

    return append_file


def test_replayed_batch_is_written_once(warehouse, arrive, tmp_path):
    table = IncrementalTable(warehouse, "t")
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="stopped"):
        drain(
            arrive((1, 1), (1, 1)), make_fail_after_write_sink(table.load), checkpoint
        )
    drain(arrive((None, 2)), table.load, checkpoint)
    assert row_multiset(table.read()) == row_multiset([(1, 1), (1, 1), (None, 2)])


def test_new_checkpoint_reprocesses_source(warehouse, arrive, tmp_path):
    table = IncrementalTable(warehouse, "t")
    stream = arrive((1, 1))
    drain(stream, table.load, str(tmp_path / "first"))
    query = start(
        stream, table.load, str(tmp_path / "second"), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert table.read().count() == 2


def test_file_stream_loads_rows_and_errors_exactly_once(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    source = FileSource(str(tmp_path / "in"), columns={"n": "int"}, patterns="*.csv")
    loader = CopyInto(warehouse, "t", source, max_errors_per_file=None, error_table="e")
    (tmp_path / "in/a.csv").write_text("n\n1\nbad\n")
    with pytest.raises(StreamingQueryException):
        drain(
            raw_file_stream(spark, source),
            make_fail_after_write_sink(loader.load),
            str(tmp_path / "c"),
        )
    for name in ("b.csv", "c.csv", "d.csv.tmp"):
        (tmp_path / "in" / name).write_text("n\n2\n")
    drain(raw_file_stream(spark, source), loader.load, str(tmp_path / "c"))
    assert row_multiset(warehouse.read("t")) == row_multiset([(1,), (2,), (2,)])
    assert warehouse.read("e").select("file_path", "line_text").collect() == [
        ("a.csv", "bad")
    ]


def test_stream_rollup_merges_partial_aggregates_and_counts_late_rows(warehouse, frame):
    aggregates = {"rows": "count(*)", "mean": "avg(n)", "kinds": "count(DISTINCT n)"}
    rollup = StreamRollup(warehouse, Rollup("r", aggregates, "k"), merge_after=2)
    rows = [(1, 1), (None, None), (1, 1), (1, 4)]
    for batch_id in (0, 1, 1, 2, 3):
        rollup.load(frame(SCHEMA, rows[batch_id]), Mark("feed", batch_id))
    assert row_multiset(rollup.read()) == row_multiset(
        [(1, 3, 2.0, 2), (None, 1, None, 0)]
    )
    assert len(warehouse.table("r").partitions()) == 1


def test_monitor_recovers_from_crash_between_table_writes(
    spark, warehouse, frame, both_plans
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    checks = {
        "negative": F.col("n") < 0,
        "unknown": MissingParent("n", frame("id int", 1, 1), "id"),
    }
    monitor = StreamMonitor(warehouse, "m", checks, "k", "at")
    batch_df = frame(
        f"{SCHEMA}, at timestamp_ntz", (1, 1, late), (1, -1, early), (None, None, early)
    )
    with crash_at(spark, "`m__tw_next`"):
        monitor.load(batch_df, Mark("feed", 0))
    monitor.load(batch_df, Mark("feed", 0))
    assert row_multiset(monitor.totals()) == row_multiset(
        [(1, 2, 1, 1, late), (None, 1, 0, 0, early)]
    )
    assert row_multiset(monitor.failures()) == row_multiset(
        [("negative", 1, -1, early), ("unknown", 1, -1, early)]
    )


def test_stream_restart_fails_if_target_table_was_dropped(warehouse, arrive, tmp_path):
    table = IncrementalTable(warehouse, "t")
    checkpoint = str(tmp_path / "checkpoint")
    drain(arrive((1, 1)), table.load, checkpoint)
    warehouse.drop("t")
    with pytest.raises(StreamingQueryException, match="t is gone"):
        drain(arrive((2, 2)), table.load, checkpoint)
