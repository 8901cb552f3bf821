"""Tests for SCD Type 2 snapshots, staged merges, and history queries and validation."""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import Snapshot, TableConfig, Warehouse, build_table, build_view
from tablewright.errors import BadDataError, ConfigError, SchemaDriftError
from tablewright.functions import string_as_date
from tablewright.operators.history import (
    as_of,
    find_interval_violations,
    join_latest_version,
    point_in_time_join,
)
from tablewright.operators.snapshots import history_config, merge_changes
from tests.support import row_multiset, crash_at, data_files, physical_plan

SOURCE_SCHEMA = "k int, v string, changed timestamp_ntz"
HISTORY_SCHEMA = (
    "scd_id string, k int, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def day(number):
    return None if number is None else datetime(2024, 1, 1) + timedelta(number - 1)


def versions(snapshot):
    """Return each version's key, value, and start and end as days of January."""
    history_df = snapshot.read()
    scd_ids = [row.scd_id for row in history_df.collect()]
    assert None not in scd_ids and len(set(scd_ids)) == len(scd_ids)
    return row_multiset(
        history_df.select("k", "v", F.day("valid_from"), F.day("valid_to"))
    )


def test_only_newer_updated_at_creates_version(warehouse, frame):
    snapshot = Snapshot(warehouse, "h", "k", updated_at="changed")
    initial = [
        (1, "a", day(2)),
        (1, "a", day(2)),
        (2, "a", day(2)),
        (3, "a", day(2)),
        (4, "a", None),
    ]
    later_ts = day(2) + timedelta(microseconds=1)
    snapshot.take(frame(SOURCE_SCHEMA, *initial), day(10))
    snapshot.take(
        frame(SOURCE_SCHEMA, (1, "b", day(2)), (2, "b", day(1)), (3, "b", later_ts)),
        day(11),
    )
    assert versions(snapshot) == row_multiset(
        [(1, "a", 2, None), (2, "a", 2, None), (3, "a", 2, 2), (3, "b", 2, None)]
    )


@pytest.mark.parametrize("check_cols", ["v", "all"])
def test_check_cols_comparison_is_null_safe(warehouse, frame, check_cols):
    snapshot = Snapshot(warehouse, "h", "k", check_cols=check_cols)
    for day_number, value in enumerate([None, None, "", None], 1):
        snapshot.take(frame("k int, v string", (1, value)), day(day_number))
    assert versions(snapshot) == row_multiset(
        [(1, None, 1, 3), (1, "", 3, 4), (1, None, 4, None)]
    )


@pytest.mark.parametrize("detection", [{"updated_at": "changed"}, {"check_cols": "v"}])
def test_hard_delete_closes_version_and_reinsert_opens_new_one(
    warehouse, frame, detection
):
    snapshot = Snapshot(warehouse, "h", "k", invalidate_hard_deletes=True, **detection)
    for day_number, rows in enumerate([[(1, "a", day(1))], [], [(1, "a", day(1))]], 1):
        snapshot.take(frame(SOURCE_SCHEMA, *rows), day(day_number))
    assert versions(snapshot) == row_multiset([(1, "a", 1, 2), (1, "a", 3, None)])


def test_closed_versions_are_never_rewritten(warehouse, frame):
    snapshot = Snapshot(
        warehouse, "h", ["k", "j"], check_cols="v", config=TableConfig("j")
    )
    for day_number in (1, 2):
        snapshot.take(
            frame("k int, j string, v string", (1, "", str(day_number))),
            day(day_number),
        )
    closed_files = {
        path
        for path in data_files(warehouse.location)
        if "is_current=false" in path.parts
    }
    snapshot.take(frame("k int, j string, v string", (1, "", "3")), day(3))
    assert closed_files and closed_files < data_files(warehouse.location)
    assert versions(snapshot) == row_multiset(
        [(1, "1", 1, 2), (1, "2", 2, 3), (1, "3", 3, None)]
    )


def test_crash_or_rerun_does_not_duplicate_versions(spark, warehouse, frame):
    snapshot = Snapshot(warehouse, "h", "k", check_cols="v")
    snapshot.take(frame("k int, v string", (1, "a")), day(1))
    updated_df = frame("k int, v string", (1, "b"))
    with crash_at(spark, "DROP IF EXISTS"):
        snapshot.take(updated_df, day(2))
    snapshot.take(updated_df, day(2))
    snapshot.take(updated_df)
    assert versions(snapshot) == row_multiset([(1, "a", 1, 2), (1, "b", 2, None)])


@pytest.mark.parametrize("detection", [{"updated_at": "changed"}, {"check_cols": "v"}])
@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(None, "a", day(2))], "null in k"),
        ([(1, "a", day(1)), (1, None, day(1))], "differing"),
    ],
)
def test_rejects_null_keys_and_conflicting_duplicates(
    warehouse, frame, detection, rows, complaint
):
    snapshot = Snapshot(warehouse, "h", "k", **detection)
    with pytest.raises(BadDataError, match=complaint):
        snapshot.take(frame(SOURCE_SCHEMA, *rows), day(1))
    snapshot.take(frame(SOURCE_SCHEMA, (1, "a", day(1))), day(1))
    with pytest.raises(BadDataError, match=complaint):
        snapshot.take(frame(SOURCE_SCHEMA, *rows), day(2))
    assert versions(snapshot) == row_multiset([(1, "a", 1, None)])


def test_rejects_invalid_snapshot_config_and_schema_drift(warehouse, frame):
    source_df = frame("k int, v string")
    with pytest.raises(ConfigError, match="either"):
        Snapshot(warehouse, "h", "k")
    with pytest.raises(ConfigError, match="nope"):
        Snapshot(warehouse, "h", "k", check_cols="nope").take(source_df)
    build_view(warehouse, "taken", "SELECT 1 AS a")
    with pytest.raises(ConfigError, match="not a history"):
        Snapshot(warehouse, "taken", "k", check_cols="v").take(source_df)
    snapshot = Snapshot(warehouse, "h", "k", check_cols="v")
    snapshot.take(source_df)
    with pytest.raises(SchemaDriftError, match="added: changed"):
        snapshot.take(frame(SOURCE_SCHEMA))


OBSERVATIONS = st.dictionaries(
    st.tuples(st.integers(1, 6), st.integers(1, 3)),
    st.sampled_from([None, "", "a"]),
    min_size=8,
)


@given(OBSERVATIONS, st.integers(1, 7))
def test_observe_builds_same_history_regardless_of_batching(
    spark, frame, observations, split_index
):
    rows = [
        (key, observations[number, key], day(number))
        for number, key in sorted(observations)
    ]
    snapshot = Snapshot(Warehouse.fresh(spark), "h", "k", check_cols="v")
    for batch in (rows[:split_index] * 2, rows[split_index - 1 :], rows):
        snapshot.observe(frame(SOURCE_SCHEMA, *batch), by="changed")

    expected, current = [], {}
    for key, value, observed_at in rows:
        if key not in current or current[key][1] != value:
            if key in current:
                current[key][3] = observed_at.day
            current[key] = [key, value, observed_at.day, None]
            expected.append(current[key])
    assert versions(snapshot) == row_multiset(expected)


def test_staged_changes_close_open_versions_and_insert_new_ones(
    warehouse, frame, both_plans
):
    existing = [("open", 1, day(1), None)] * 3
    existing += [("shut", 2, day(1), day(2)), ("idle", 3, day(1), None)]
    changes = [
        ("update", "open", 1, day(1), day(5)),
        ("delete", "open", 1, day(1), day(4)),
        ("update", "shut", 2, day(1), day(9)),
        ("update", "idle", 3, day(1), None),
        ("UPDATE", "idle", 3, day(1), day(9)),
        (None, "idle", 3, day(1), day(9)),
        ("insert", "shut", 2, day(7), None),
        *[("insert", "new", 1, day(4), None)] * 3,
    ]
    history = build_table(
        warehouse, "h", frame(HISTORY_SCHEMA, *existing), history_config()
    )
    expected = (
        [("open", 1, day(1), day(4))] * 3
        + existing[3:]
        + [("new", 1, day(4), None)] * 3
    )
    for _ in range(2):
        merge_changes(history, frame(f"change_type string, {HISTORY_SCHEMA}", *changes))
        assert row_multiset(warehouse.read("h").drop("is_current")) == row_multiset(
            expected
        )


def test_as_of_includes_valid_from_and_excludes_valid_to(frame):
    noon = day(2) + timedelta(hours=12)
    history_df = frame(
        HISTORY_SCHEMA,
        ("a", 1, day(1), day(2)),
        ("b", 1, day(2), noon),
        ("c", 1, noon, None),
    )
    result_df = as_of(history_df, string_as_date("2024-01-02 17:45:00"))
    assert [row.scd_id for row in result_df.collect()] == ["b"]


def test_detects_gaps_overlaps_and_inverted_intervals(frame, both_plans):
    expected = {
        "a": None,
        "b": "gap",
        "c": "overlap",
        "d": "inverted",
        "e": "overlap",
        "f": None,
    }
    intervals = [(1, 2), (2, 3), (4, 9), (5, 5), (5, None), (6, 7)]
    rows = [
        (scd_id, 1, *map(day, bounds))
        for scd_id, bounds in zip(expected, intervals, strict=True)
    ]
    duplicates = [("twin", 2, day(1), None)] * 2
    violations_df = find_interval_violations(
        frame(HISTORY_SCHEMA, *rows, *duplicates), "k"
    ).select("scd_id", "problem")
    assert row_multiset(violations_df) == row_multiset(
        [*((n, p) for n, p in expected.items() if p), ("twin", "overlap")]
    )


def test_point_in_time_join_bins_long_history_by_time(frame, both_plans):
    intervals = [(n, n + 1) for n in range(1, 300)] + [
        (300, None),
        (20, 200),
        (250, 10),
    ]
    history = [(str(bounds), 1, *map(day, bounds)) for bounds in intervals] + [
        ("short", 2, day(5), day(9))
    ]
    facts = [
        (key, day(n))
        for key in (1, 2, 3, None)
        for n in (None, -5, 999, *range(1, 302, 4))
    ]
    facts_df = frame("k int, at timestamp_ntz", *facts)
    joined_df = point_in_time_join(facts_df, frame(HISTORY_SCHEMA, *history), "k", "at")

    def get_valid_version_ids(key, ts):
        candidates = (version for version in history if version[1] == key and ts)
        return [
            scd_id
            for scd_id, _, start, end in candidates
            if start <= ts < (end or datetime.max)
        ]

    expected = [
        (*fact, scd_id)
        for fact in facts
        for scd_id in get_valid_version_ids(*fact) or [None]
    ]
    assert row_multiset(joined_df.select("k", "at", "scd_id")) == row_multiset(expected)
    assert "_slice" in physical_plan(joined_df)


def test_joins_each_fact_to_latest_valid_version(frame, both_plans):
    rng = random.Random(0)
    starts = [400 + rng.randrange(-399, 500) / rng.choice([1, 256]) for _ in range(700)]
    ends = [
        rng.choice([*[n + 0.01] * 40, *[n + 1] * 20, n, n - 3, n + 30, None])
        for n in starts
    ]
    intervals = zip(starts, ends, strict=True)
    history = [
        (f"v{n % 9}", 1 + n // 690, day(a), day(b))
        for n, (a, b) in enumerate(intervals)
    ]
    timestamps = [
        None,
        day(-9),
        *(ts for version in history[::3] for ts in version[2:]),
    ]
    facts = [(key, ts) for key in (1, 2, 3, None) for ts in timestamps]
    joined_df = join_latest_version(
        frame("k int, at timestamp_ntz", *facts),
        frame(HISTORY_SCHEMA, *history * 2),
        "k",
        "at",
        "scd_id",
    )

    def get_latest_valid_version(key, ts):
        candidates = (version for version in history if version[1] == key and ts)
        matches = [
            (start, scd_id)
            for scd_id, _, start, end in candidates
            if start <= ts < (end or datetime.max)
        ]
        return max(matches, default=(None, None))

    expected = [(*fact, *get_latest_valid_version(*fact)) for fact in facts]
    assert row_multiset(
        joined_df.select("k", "at", "valid_from", "scd_id")
    ) == row_multiset(expected)
