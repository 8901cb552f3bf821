"""Tests that physical plans scale: join strategies, predicate pushdown, and pruning."""

import re
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright import (
    DeleteInsert,
    IncrementalTable,
    KeepNewest,
    Snapshot,
    TableConfig,
)
from tablewright.jobs import histories, quality, reports
from tablewright.jobs.inputs import read_input
from tablewright.operators.incremental import batch_days_predicate
from tests.support import row_multiset, data_files, physical_plan, settings

STORED_ROWS = 50_000


@pytest.fixture
def stored(spark):
    """Yield a DataFrame that far exceeds the broadcast threshold once written to a table."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        yield spark.range(STORED_ROWS).selectExpr("id AS k", "0 AS v")


def capture_write_plans(action):
    """Run ``action`` and return the physical plan of each Parquet write it performs."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        action()
    return plans


@pytest.mark.parametrize(
    "strategy", [DeleteInsert("k"), KeepNewest("k", "v")], ids=repr
)
def test_small_upsert_does_not_shuffle_target_table(warehouse, frame, stored, strategy):
    table = IncrementalTable(warehouse, "t", strategy)
    table.load(stored)
    plans = capture_write_plans(
        lambda: table.load(frame("k bigint, v int", (7, 1), (-1, 1)))
    )
    assert "LeftAnti, BuildRight" in plans[-1] and "SortMergeJoin" not in plans[-1]
    assert row_multiset(table.read().filter("k IN (-1, 7, 8)")) == row_multiset(
        [(-1, 1), (7, 1), (8, 0)]
    )
    assert table.read().count() == STORED_ROWS + 1


def test_large_upsert_of_mostly_new_keys_shuffles_only_keys(spark, warehouse, stored):
    table = IncrementalTable(warehouse, "t", DeleteInsert("k"))
    table.load(stored)
    plans = capture_write_plans(
        lambda: table.load(stored.withColumn("k", F.col("k") + STORED_ROWS - 9))
    )
    assert "LeftAnti, BuildRight" in plans[-1] and "SortMergeJoin" not in plans[-1]
    assert table.read().count() == 2 * STORED_ROWS - 9


def test_small_observation_batch_does_not_shuffle_history(warehouse, frame, stored):
    snapshot = Snapshot(warehouse, "h", "k", check_cols="v")
    snapshot.observe(stored.withColumn("at", F.lit("2024-01-01")), "at")
    observations = [
        (key, value, datetime(2024, 1, 2)) for key, value in [(7, 1), (8, 0), (-1, 0)]
    ]
    batch_df = frame("k bigint, v int, at timestamp_ntz", *observations)
    assert (
        "LeftAnti, BuildRight"
        in capture_write_plans(lambda: snapshot.observe(batch_df, "at"))[-1]
    )
    counts_df = snapshot.read().groupBy("is_current").count()
    assert row_multiset(counts_df) == row_multiset(
        [(True, STORED_ROWS + 1), (False, 1)]
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (histories.snapshot_as_of, "LessThanOrEqual(valid_from"),
        (quality.check_not_null, "IsNull(visit_id)"),
        (reports.date_spine, "GreaterThanOrEqual(visited_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, job, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert pushed in "".join(
            re.findall(r"PushedFilters: \[.*", physical_plan(job(spark, data_dir)))
        )


@pytest.mark.parametrize(
    "job", [quality.check_suite, quality.check_singular, quality.check_relationships]
)
def test_visit_quality_checks_prune_large_columns(spark, data_dir, both_plans, job):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(job(spark, data_dir))
    )
    assert scans and not any("url#" in scan or "tags#" in scan for scan in scans)


@pytest.mark.parametrize(
    "strategy", [DeleteInsert("k"), KeepNewest("k", "v")], ids=repr
)
@pytest.mark.parametrize("table_rows", [4000, 40_000])
def test_single_row_upsert_rewrites_one_slice(
    spark, warehouse, frame, strategy, table_rows
):
    table = IncrementalTable(warehouse, "t", strategy, TableConfig(slice_rows=1000))
    table.load(spark.range(0, table_rows, 1, 2).selectExpr("id AS k", "0 AS v"))
    files_before = data_files(warehouse.location)
    plans = capture_write_plans(lambda: table.load(frame("k bigint, v int", (7, 1))))
    new_files = data_files(warehouse.location) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 1000
    assert table.read().agg(F.count("*"), F.sum("v")).first() == (table_rows, 1)
    # Expect two scans: one for the existing keys and one for the rewritten slice.
    assert (
        "".join(plans).count(f"FileScan parquet spark_catalog.{warehouse.database}.t[")
        == 2
    )


def test_batch_days_predicate_limits_scan_to_affected_days(spark, frame, data_dir):
    batch_df = frame(
        "visited_at timestamp_ntz", *(datetime(2024, 2, n, 5) for n in (1, 2, 9)), None
    )
    visits_df = read_input(spark, data_dir, "visits")
    affected_df = visits_df.filter(batch_days_predicate(batch_df, "visited_at"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert physical_plan(affected_df).count("GreaterThanOrEqual(visited_at") == 2
    is_batch_day = F.to_date("visited_at").isin(
        "2024-02-01", "2024-02-02", "2024-02-09"
    )
    assert (
        affected_df.count()
        == visits_df.filter(is_batch_day | F.isnull("visited_at")).count()
    )


def test_closed_versions_are_not_scanned_without_new_keys(warehouse, frame):
    snapshot = Snapshot(
        warehouse, "h", "k", updated_at="at", invalidate_hard_deletes=True
    )
    for day_number in (1, 2, 3):
        for path in data_files(warehouse.location):
            if "is_current=false" in path.parts:
                path.write_bytes(b"made up for the test: not Parquet")
        snapshot.take(
            frame("k int, at timestamp_ntz", (1, datetime(2024, 1, day_number)))
        )
    assert snapshot.read().filter("is_current").first().at.day == 3
