"""Tests for column functions and type name resolution."""

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import functions as fn
from tablewright.errors import ConfigError
from tablewright.functions.dates import DATE_PARTS
from tablewright.schemas import resolve_type
from tests.support import row_multiset, settings

# This local time does not exist in New York, where DST moved the clocks from 02:00 to 03:00.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 45, 123456)
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


@pytest.fixture(autouse=True)
def new_york(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


def values(df, *columns):
    rows = df.select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def added(unit, amount, start):
    try:
        if unit not in MONTHS_PER_UNIT:
            return start + timedelta(**{f"{unit}s": amount})
        year, month = divmod(
            start.year * 12 + start.month - 1 + amount * MONTHS_PER_UNIT[unit], 12
        )
        return start.replace(
            year, month + 1, min(start.day, monthrange(year, month + 1)[1])
        )
    except (OverflowError, ValueError):
        return None


def reference_date_trunc(unit, ts):
    if unit in MONTHS_PER_UNIT:
        return datetime(ts.year, ts.month - (ts.month - 1) % MONTHS_PER_UNIT[unit], 1)
    return ts - (ts - datetime.min) % timedelta(**{f"{unit}s": 1})


AMOUNTS = st.integers(-50, 50) | st.integers(-(2**31), 2**31 - 1)


@given(
    st.lists(
        st.tuples(st.sampled_from(DATE_PARTS), AMOUNTS, st.datetimes()), min_size=60
    )
)
def test_dateadd_matches_python_reference(frame, cases):
    cases += [
        ("month", 1, datetime(2024, 1, 31)),
        ("day", 1, DST_GAP_TIME - timedelta(1)),
    ]
    cases += product(DATE_PARTS, (-1, 0, 1), (datetime.min, datetime.max))
    df = frame("unit string, n int, start timestamp_ntz", *cases)
    actual = values(df, fn.dateadd(F.col("unit"), F.col("n"), "start"))
    assert actual == [added(*case) for case in cases]


def test_dateadd_accepts_only_known_units_ignoring_ascii_case(frame):
    units = ["WeeK", "wee\N{KELVIN SIGN}", " week", "fortnight", None]
    df = frame("unit string, start date", *((unit, date(2024, 1, 1)) for unit in units))
    actual = values(df, fn.dateadd(F.col("unit"), 1, "start"))
    assert actual == [datetime(2024, 1, 8), *[None] * 4]
    with pytest.raises(ConfigError):
        fn.dateadd("fortnight", 1, "start")


def test_datediff_counts_boundaries(frame):
    before = datetime(1999, 12, 31, 23, 59, 59, 999999)
    after = datetime(2000, 1, 1)
    pairs = [
        (before, after),
        (after, before),
        (before, None),
        (after, datetime(2000, 1, 3)),
    ]
    df = frame("a timestamp_ntz, b timestamp_ntz", *pairs)
    assert values(df, *(fn.datediff("a", "b", part) for part in DATE_PARTS)) == [
        (1, 1, 1, 1, 0, 1, 1, 1),
        (-1, -1, -1, -1, 0, -1, -1, -1),
        (None,) * 8,
        (172_800, 2880, 48, 2, 1, 0, 0, 0),
    ]


@given(st.lists(st.datetimes(), min_size=40))
def test_date_trunc_matches_python_reference(frame, timestamps):
    timestamps += [DST_GAP_TIME, datetime.min, datetime.max]
    actual = values(
        frame("t timestamp_ntz", *timestamps),
        *(fn.date_trunc(p, "t") for p in DATE_PARTS),
    )
    assert actual == [
        tuple(reference_date_trunc(part, ts) for part in DATE_PARTS)
        for ts in timestamps
    ]


def test_last_day_handles_leap_years(frame):
    period_ends = (
        fn.last_day("d", part) for part in ("week", "month", "quarter", "year")
    )
    assert values(frame("d date", date(2024, 2, 1), None), *period_ends) == [
        (date(2024, 2, 4), date(2024, 2, 29), date(2024, 3, 31), date(2024, 12, 31)),
        (None,) * 4,
    ]


def test_current_timestamp_variants_represent_same_instant(spark):
    start = datetime.now(UTC)
    aware, utc, local = (
        fn.current_timestamp(kind) for kind in ("aware", "utc", "local")
    )
    ((instant, utc_ts, new_york_ts),) = set(values(spark.range(20), aware, utc, local))
    assert (
        start
        <= instant.astimezone(UTC)
        == utc_ts.replace(tzinfo=UTC)
        <= datetime.now(UTC)
    )
    assert utc_ts - new_york_ts in (timedelta(hours=4), timedelta(hours=5))


def test_right_handles_zero_and_negative_lengths(frame):
    cases = [
        ("abcd🌿", 2),
        ("abcde", 9),
        ("abcde", -2),
        ("abc", -9),
        (None, 0),
        (None, 1),
    ]
    actual = values(frame("s string, n int", *cases), fn.right("s", F.col("n")))
    assert actual == ["d🌿", "abcde", "bcde", "", "", None]


def test_string_functions_treat_arguments_as_literals(frame):
    actual = values(
        frame("s string, d string", ("🌿.a.b", "."), (None, ".")),
        fn.length("s"),
        fn.position(".b", "s"),
        fn.split_part("s", F.col("d"), 2),
        fn.split_part("s", ".", 9),
        fn.replace("s", ".", "$"),
        fn.concat("s", fn.string_literal("'\\")),
    )
    assert actual == [(5, 4, "a", "", "🌿$a$b", "🌿.a.b'\\"), (None,) * 6]


def test_digest_and_bool_to_text(frame):
    df = frame("s string, b boolean", ("", False), (None, None))
    actual = values(df, fn.digest("s"), fn.bool_to_text("b"))
    assert actual == [("d41d8cd98f00b204e9800998ecf8427e", "false"), (None, None)]


@pytest.mark.parametrize(
    ("type_name", "fitting", "misfits"),
    [
        (
            "int",
            {" +7 ": 7, "-007": -7},
            ["1.0", "1e3", "2147483648", "\t1", "1\n", "١"],
        ),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "-.5": Decimal("-.5"), "12.": 12},
            ["99.995", ".", "1e1", "1,2"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["t", "1", "yes"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
        (
            "timestamp",
            {
                text: datetime.fromisoformat(text)
                for text in ("2024-03-10 02:30:00", "2024-01-01")
            },
            [
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:60",
                "12:00:00",
            ],
        ),
    ],
)
def test_safe_cast_returns_null_for_invalid_input(frame, type_name, fitting, misfits):
    inputs = [*fitting, *misfits, "", None]
    actual = values(frame("s string", *inputs), fn.safe_cast("s", type_name))
    assert actual == [fitting.get(text) for text in inputs]


@pytest.mark.parametrize(
    ("declared", "spark_type"),
    [
        ("VARCHAR(2)", "string"),
        ("Long NOT NULL", "bigint"),
        ("real", "float"),
        ("double  precision", "double"),
        ("numeric", "decimal(38,9)"),
        ("NUMERIC(10, 2)", "decimal(10,2)"),
        ("datetime", "timestamp_ntz"),
        ("timestamptz", "timestamp"),
        ("bytea", "binary"),
        ("ARRAY(ARRAY(INT NULL) NOT NULL)", "array<array<int>>"),
        ("map<string,int>", "map<string,int>"),
    ],
)
def test_resolves_warehouse_types_to_spark_types(declared, spark_type):
    assert resolve_type(declared).simpleString() == spark_type


def test_array_functions_preserve_nulls_and_duplicates(frame):
    df = frame("a array<string>, s string", (["x", None], "x"), ([], None), (None, "x"))
    assert values(df, fn.array_append("a", "s")) == [["x", None, "x"], [None], None]
    concatenated = fn.array_concat("a", fn.array_construct(["s", "s"]))
    assert values(df, concatenated) == [["x", None, "x", "x"], [None, None], None]
    assert df.select(fn.array_construct([], "text")).dtypes[0][1] == "array<string>"


def test_equals_and_aggregates_handle_nulls(frame):
    df = frame(
        "g int, b boolean", (1, None), (1, False), (2, None), (3, True), (3, None)
    )
    assert values(df, fn.equals("b", F.lit(None))) == [True, False, True, False, True]
    aggregated_df = df.groupBy("g").agg(fn.bool_or("b"), fn.any_value("b"))
    assert row_multiset(aggregated_df) == row_multiset(
        [(1, False, False), (2, None, None), (3, True, True)]
    )
