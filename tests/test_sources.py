"""Tests for external tables, bulk loads, seeds and exports. All file contents are synthetic."""

import csv
import gzip
import io
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import Mark, TableConfig, build_view
from tablewright.errors import (
    BadDataError,
    ConfigError,
    MissingRelationError,
    SchemaDriftError,
    UnreadableFileError,
)
from tablewright.sources import (
    EXPORT_DIALECT,
    CopyInto,
    CsvDialect,
    ErrorBudgetExceeded,
    FileSource,
    PathColumn,
    SourceColumn,
    export_csv,
    list_files,
    load_seed,
    load_sheet,
    restore_files,
    scan,
    stage_external,
)
from tablewright.sources.inference import infer_types
from tablewright.sources.paths import batch_roots
from tests.support import row_multiset, crash_at, data_files, settings

COLUMNS = {"id": "int", "memo": "text"}
VALID_LINES = {
    "1,plain": (1, "plain"),
    '"2","a,""b"""': (2, 'a,"b"'),
    '3,""': (3, None),
    ",": (None, None),
    "5, \\ NULL ": (5, " \\ NULL "),
    '6,"' + 'long ""text"", ' * 5000 + '"': (6, 'long "text", ' * 5000),
}
# Deliberately malformed synthetic lines.
INVALID_LINES = [
    '7,"unclosed',
    '8,stray"quote',
    '9,"closed" late',
    "id,memo",
    "x,y",
    " 1,y",
    "1.5,y",
]
INVALID_LINES += ["1", "1,2,3", "99999999999,y", "  "]


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes {relative path: lines} and returns the landing directory."""
    landing_dir = tmp_path / "landing zone"

    def write_files(files, newline="\n"):
        landing_dir.mkdir(exist_ok=True)
        for name, lines in files.items():
            content = "".join(line + newline for line in lines).encode()
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        return str(landing_dir)

    return write_files


def test_scan_returns_only_valid_rows(spark, land):
    landing_dir = land({"a.csv": ["id,memo", *INVALID_LINES, "", *VALID_LINES]})
    assert row_multiset(
        scan(spark, FileSource(landing_dir, columns=COLUMNS))
    ) == row_multiset(VALID_LINES.values())


def test_copy_loads_rejects_or_skips_every_line(warehouse, land, both_plans):
    files = {
        "a.csv.gz": ["id,memo", *INVALID_LINES, "", *VALID_LINES],
        "blank_first.csv": ["", "10,kept"],
        "data_first.csv": ["11,same", "11,same"],
        "header_only.csv": ["id,memo"],
    }
    source = FileSource(land(files), columns=COLUMNS)
    CopyInto(
        warehouse,
        "t",
        source,
        max_errors_per_file=None,
        error_table="e",
        report_table="r",
    ).run()
    assert row_multiset(warehouse.read("t")) == row_multiset(
        [*VALID_LINES.values(), (10, "kept"), (11, "same")]
    )
    errors_df = (
        warehouse.read("e")
        .filter("length(reason) > 0")
        .select("file_path", "line_text")
    )
    assert row_multiset(errors_df) == row_multiset(
        ("a.csv.gz", line) for line in INVALID_LINES
    )
    counts = [(len(VALID_LINES), len(INVALID_LINES)), (1, 0), (1, 0), (0, 0)]
    expected = [(name, *count) for name, count in zip(files, counts, strict=True)]
    assert row_multiset(warehouse.read("r").drop("load_id")) == row_multiset(expected)


def test_multi_split_read_skips_only_header(spark, warehouse, land, both_plans):
    source = FileSource(
        land({"a.csv": [f"{n},x" for n in range(2000)]}), columns=COLUMNS
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        CopyInto(warehouse, "t", source).run()
        scanned_rows = row_multiset(scan(spark, source))
    assert (
        row_multiset(warehouse.read("t"))
        == scanned_rows
        == row_multiset((n, "x") for n in range(1, 2000))
    )


FIELDS = st.text(st.sampled_from("a ,;\"'\\|é🌿\t"), max_size=6)


@given(
    st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=50), st.sampled_from(",|\t")
)
def test_csv_writer_output_round_trips(spark, land, rows, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    dialect = CsvDialect(header=False, delimiter=delimiter, empty_field_as_null=False)
    landing_dir = land({"a.csv": buffer.getvalue().splitlines()})
    source = FileSource(
        landing_dir, "csv", dict.fromkeys("abc", "text"), dialect=dialect
    )
    assert row_multiset(scan(spark, source)) == row_multiset(rows)


def test_filters_files_by_pattern_and_extracts_path_columns(spark, land):
    included_paths = ["in/2024-02-29/a b+c%.csv", "in/2024-02-30/b.csv.gz", "in/c.csv"]
    excluded_paths = ["in/d.CSV", "in/e.csv.tmp", "out/f.csv", "in/old/g.csv"]
    source = FileSource(
        land(dict.fromkeys(included_paths + excluded_paths, ["id,memo", "1,x"])),
        columns=COLUMNS,
        patterns=["in/*.csv", "i?/*.csv.gz"],
        exclude="*/old/*",
        path_columns=[
            PathColumn("day", "date", "in/([^/]+)/"),
            PathColumn("path", "text", "(.*)"),
        ],
    )
    days = [date(2024, 2, 29), None, None]
    expected = [
        (1, "x", day, path) for day, path in zip(days, included_paths, strict=True)
    ]
    assert row_multiset(scan(spark, source)) == row_multiset(expected)
    assert (
        sorted(row.file_path for row in list_files(spark, source).collect())
        == included_paths
    )


def test_path_column_filter_prunes_files(warehouse, land, tmp_path):
    landing_dir = land({"1/a.csv": ["id,memo", "1,x"], "2/a.csv.gz": []})
    next(tmp_path.rglob("*.gz")).write_bytes(b"not gzip")
    source = FileSource(
        landing_dir, columns=COLUMNS, path_columns=[PathColumn("n", "int", r"(\d)/")]
    )
    stage_external(warehouse, "s", source)
    assert warehouse.read("s").filter("n < 2").collect() == [(1, "x", 1)]


def test_staged_source_preserves_definition_and_discovers_new_files(
    warehouse, land, tmp_path
):
    source = FileSource(
        land({"a.csv": ["id,memo", "1,a"]}), columns=COLUMNS, patterns="*.csv"
    )
    assert stage_external(warehouse, "s", source)
    build_view(warehouse, "ids", f"SELECT id FROM {warehouse.ref('s')}")
    assert warehouse.read("ids").count() == 1
    land({"b.csv": ["id,memo", "2,b"], "c.txt": ["id,memo", "3,c"]})
    assert not stage_external(warehouse, "s", replace(source, patterns="*"))
    assert warehouse.read("ids").count() == 2
    assert stage_external(
        warehouse, "s", replace(source, patterns="*"), full_refresh=True
    )
    assert warehouse.read("ids").count() == 3
    warehouse.drop("s")
    assert len(list(tmp_path.glob("*/*"))) == 3 and not data_files(warehouse.location)


def test_json_line_must_be_single_object_matching_schema(spark, warehouse, land):
    valid_lines = {
        '{"s": "caf\\u00e9", "n": -0, "tags": ["", null]}': (0, "café", ["", None]),
        '{"x": {"n": [1, {"a": 1, "a": 2}]}, "n": 1}': (1, None, None),
        ' {"N": 1, "s": null, "tags": []} ': (None, None, []),
        '{"n": "first", "n": 2, "tags": [null]}': (2, None, [None]),
        "{}": (None, None, None),
    }
    invalid_lines = [
        '{"n": 4.0}',
        '{"n": 1e2}',
        '{"n": "1"}',
        '{"n": 2147483648}',
        '{"n": 01}',
        '{"s": 1}',
    ]
    invalid_lines += [
        '{"s": {"a": 1, "a": 2}}',
        '{"tags": ["a", 1]}',
        '{"tags": "a"}',
        '{"tags": [["a"]]}',
    ]
    invalid_lines += [
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1}, {"n": 2}',
        '{"n": 1}]}',
        '{"n": 1',
        "null",
    ]
    invalid_lines += [
        "[{}]",
        "7",
        "{'n': 1}",
        '{"x": NaN}',
        '{"s": "bad \\x"}',
        '{"n": 1,}',
        " ",
    ]
    columns = {"n": "int", "s": "text", "tags": "array(text)"}
    source = FileSource(
        land({"a.json": [*invalid_lines, "", *valid_lines]}), "json", columns
    )
    assert row_multiset(scan(spark, source)) == row_multiset(valid_lines.values())
    CopyInto(warehouse, "t", source, max_errors_per_file=None, error_table="e").run()
    assert row_multiset(warehouse.read("t")) == row_multiset(valid_lines.values())
    assert sorted(row.line_text for row in warehouse.read("e").collect()) == sorted(
        invalid_lines
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_copies_typed_files_with_and_without_column_mapping(
    warehouse, frame, tmp_path, file_format
):
    frame("a bigint, b string", (1, "x"), (2, None)).write.save(
        str(tmp_path / "in"), file_format
    )
    frame("c int", 3).write.save(str(tmp_path / "other"), file_format)
    source = FileSource(str(tmp_path), file_format, patterns="in/*")
    CopyInto(warehouse, "whole", source, where="a > 1", error_table="e").run()
    assert warehouse.read("whole").collect() == [(2, None)]

    columns = [
        SourceColumn("name", "text", source="b", default="?"),
        SourceColumn("c", "int"),
    ]
    mapped_source = replace(source, columns=columns)
    if file_format != "json":
        with pytest.raises(BadDataError, match="no column c"):
            CopyInto(warehouse, "mapped", mapped_source).run()
    CopyInto(warehouse, "mapped", mapped_source, allow_column_mismatch=True).run()
    stage_external(warehouse, "in_place", mapped_source)
    for name in ("mapped", "in_place"):
        assert row_multiset(warehouse.read(name)) == row_multiset(
            [("x", None), ("?", None)]
        )


def test_json_values_and_array_elements_must_match_declared_types(spark, land):
    valid_line = '{"ns": [1, null], "day": "2024-02-29", "price": 2, "ok": true}'
    invalid_lines = [
        '{"ns": [1, 99999999999]}',
        '{"day": "2023-02-29"}',
        '{"price": 1e9}',
        '{"ok": 1}',
    ]
    columns = {
        "ns": "array(int)",
        "day": "date",
        "price": "decimal(5,2)",
        "ok": "boolean",
    }
    source = FileSource(
        land({"a.json": [valid_line, "", *invalid_lines]}, "\r\n"), "json", columns
    )
    assert scan(spark, source).collect() == [([1, None], date(2024, 2, 29), 2, True)]


def test_loads_file_with_many_columns(warehouse, land):
    header, row = (
        ",".join(f"{prefix}{n}" for n in range(150)) for prefix in ("c.", "")
    )
    CopyInto(warehouse, "t", FileSource(land({"a.csv": [header, row]}))).run()
    assert warehouse.read("t").collect() == [tuple(range(150))]


def test_maps_columns_by_header_per_file(warehouse, land, both_plans):
    landing_dir = land(
        {"a.csv": ["x,y,x", "1,a,9", "2,,9", "3,b"], "b.csv": ['other,"x"', "z,4"]}
    )
    columns = [
        SourceColumn("id", "int", source="x"),
        SourceColumn("y", "text", default="none"),
    ]
    source = FileSource(
        landing_dir, columns=[*columns, SourceColumn("first", "text", source=1)]
    )
    with pytest.raises(BadDataError, match=r"b.csv lacks the columns \['y'\]"):
        CopyInto(warehouse, "t", source, max_errors_per_file=None).run()
    CopyInto(
        warehouse, "t", source, allow_column_mismatch=True, max_errors_per_file=1
    ).run()
    assert row_multiset(warehouse.read("t")) == row_multiset(
        [(1, "a", "1"), (2, "none", "2"), (4, "none", "z")]
    )


def test_maps_columns_by_position_without_header(warehouse, land):
    columns = [
        SourceColumn("third", "int", source=3, default=0),
        SourceColumn("first", "text", source=1),
    ]
    landing_dir = land({"a.csv": ['"a::b"::x:y::3::more', "short"]})
    dialect = CsvDialect(header=False, delimiter="::")
    source = FileSource(landing_dir, "csv", columns, dialect=dialect)
    CopyInto(warehouse, "strict", source, max_errors_per_file=1).run()
    CopyInto(warehouse, "loose", source, allow_column_mismatch=True).run()
    assert warehouse.read("strict").collect() == [(3, "a::b")]
    assert row_multiset(warehouse.read("loose")) == row_multiset(
        [(3, "a::b"), (0, "short")]
    )


@pytest.mark.parametrize("keep_empty", [False, True])
def test_parses_custom_dialect_regardless_of_session_time_zone(
    spark, warehouse, land, keep_empty
):
    lines = ["29/02/2024|10/03/2024 02:30|'it\\'s a\\\\b|c'", "NULL||''", ""]
    lines += ["30/02/2024||x", "||a\nb"]
    dialect = CsvDialect(
        header=False,
        delimiter="|",
        newline="\r\n",
        quote="'",
        escape="\\",
        null_string="NULL",
        empty_field_as_null=not keep_empty,
        skip_blank_lines=not keep_empty,
        date_format="dd/MM/yyyy",
        timestamp_format="dd/MM/yyyy HH:mm",
    )
    columns = {"day": "date", "at": "timestamp", "memo": "text"}
    source = FileSource(land({"a.txt": lines}, "\r\n"), "csv", columns, dialect=dialect)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        CopyInto(warehouse, "t", source, max_errors_per_file=1).run()
    empty_rows = (
        [(None, None, ""), (None, None, None)] if keep_empty else [(None, None, None)]
    )
    populated_row = (date(2024, 2, 29), datetime(2024, 3, 10, 2, 30), "it's a\\b|c")
    assert row_multiset(warehouse.read("t")) == row_multiset(
        [populated_row, (None, None, "a\nb"), *empty_rows]
    )


@pytest.mark.parametrize("budget", [0, 2])
def test_exceeding_error_budget_fails_load_without_modifying_table(
    warehouse, land, budget
):
    source = FileSource(land({"a.csv": ["id,memo", "1,a"]}), columns=COLUMNS)
    loader = CopyInto(
        warehouse, "t", source, max_errors_per_file=budget, error_table="e"
    )
    loader.run(Mark("feed", 1))
    land({"b.csv": ["id,memo", "2,b", "x,b", "3", "4,b,c"]})
    with pytest.raises(ErrorBudgetExceeded, match="b.csv has 3 bad lines"):
        loader.run(Mark("feed", 2))
    assert (warehouse.read("t").count(), warehouse.read("e").count()) == (1, 3)
    land({"b.csv": ["id,memo", "2,b"]})
    loader.run(Mark("feed", 2))
    assert (warehouse.read("t").count(), warehouse.read("e").count()) == (3, 0)


def test_copy_retry_after_crash_is_idempotent(spark, warehouse, land):
    source = FileSource(land({"a.csv": ["id,memo", "1,a", "bad"]}), columns=COLUMNS)
    loader = CopyInto(warehouse, "t", source, max_errors_per_file=None, error_table="e")
    with crash_at(spark, "`t__tw_next`"):
        loader.run(Mark("feed", 1))
    loader.run(Mark("feed", 1))
    loader.run(Mark("feed", 1))
    assert (warehouse.read("t").count(), warehouse.read("e").count()) == (1, 1)


def test_missing_table_raises_when_auto_create_is_disabled(warehouse, land):
    with pytest.raises(MissingRelationError):
        CopyInto(
            warehouse, "t", FileSource(land({}), columns=COLUMNS), auto_create=False
        ).run()


def test_infers_schema_on_first_load_then_uses_table_schema(warehouse, land):
    landing_dir = land(
        {
            "a.csv": ["id,zip,day", "1,007,2024-01-01"],
            "b.csv": ["id,day,zip", "2.5,,12"],
        }
    )
    CopyInto(warehouse, "t", FileSource(landing_dir)).run()
    assert dict(warehouse.read("t").dtypes) == {
        "id": "double",
        "zip": "string",
        "day": "date",
    }
    land({"c.txt": ["zip,id,day", "1,3,"], "d.new": ["id,zip,day,extra", "4,,,x"]})
    CopyInto(warehouse, "t", FileSource(landing_dir, patterns="*.txt")).run()
    with pytest.raises(SchemaDriftError, match="extra"):
        CopyInto(warehouse, "t", FileSource(landing_dir, patterns="*.new")).run()
    CopyInto(
        warehouse,
        "t",
        FileSource(landing_dir, patterns="*.new"),
        allow_column_mismatch=True,
    ).run()
    result_df = warehouse.read("t").select("id", "zip")
    assert row_multiset(result_df) == row_multiset(
        [(1, "007"), (2.5, "12"), (3, "1"), (4, None)]
    )


@pytest.mark.parametrize("declared", [True, False])
def test_exported_csv_round_trips(warehouse, frame, tmp_path, declared):
    texts = [
        "a\r\nb",
        "a\nb",
        "\r",
        "\n\n",
        " x ",
        "\\",
        '\\"',
        '"',
        '""',
        "#a",
        "\ufeffx",
        "a\0b",
    ]
    rows = list(enumerate([*texts, "line,\n" * 50_000, None]))
    export_csv(frame("id int, memo string", *rows, (99, "")), str(tmp_path / "out"))
    columns = COLUMNS if declared else ()
    source = FileSource(str(tmp_path / "out"), "csv", columns, dialect=EXPORT_DIALECT)
    CopyInto(warehouse, "t", source).run()
    assert row_multiset(warehouse.read("t")) == row_multiset([*rows, (99, None)])


def test_seed_is_typed_and_overwritten_on_every_load(warehouse, land):
    header = "\ufeffid;zip;at;first name"
    lines = [header, "1;007;20240131T08:00:00Z;", "1;12;2024-02-01 00:00:00;x"]
    source = FileSource(land({"a.csv": lines}), dialect=CsvDialect(delimiter=";"))
    load_seed(
        warehouse, "s", source, {"zip": "text"}, TableConfig(table_type="dimension")
    )
    reloaded = load_seed(warehouse, "s", source, {"zip": "text"})
    assert reloaded.read().columns == ["id", "zip", "at", "first name"]
    assert row_multiset(reloaded.read()) == row_multiset(
        [
            (1, "007", datetime(2024, 1, 31, 8), None),
            (1, "12", datetime(2024, 2, 1), "x"),
        ]
    )
    assert reloaded.config.table_type == "dimension"
    assert (
        load_seed(warehouse, "s", source, full_refresh=True).config.table_type == "fact"
    )


@pytest.mark.parametrize("lines", [["id;memo", "1;a"], ["id,memo", "1,a", "one,b"]])
def test_rejects_seed_with_wrong_delimiter_or_invalid_value(warehouse, land, lines):
    with pytest.raises(BadDataError):
        load_seed(warehouse, "s", FileSource(land({"a.csv": lines})), {"id": "int"})
    with pytest.raises(BadDataError):
        load_seed(warehouse, "s", FileSource(land({"a.csv": lines}), columns=COLUMNS))
    assert warehouse.relations() == []


def test_single_nonconforming_value_widens_inferred_type(frame):
    cases = [
        ("int", None, ""),
        ("int", "-2147483648", "0" * 30 + "7"),
        ("bigint", "1", "2147483648"),
        ("double", "1", "9223372036854775808"),
        ("double", "23.98", "-1"),
        ("boolean", "TRUE", "fAlse"),
        ("date", "2024-02-29", ""),
        ("timestamp_ntz", "20190101T01:01:01Z", "2019-01-01 01:01:01"),
        ("string", "2024-01-01", "2024-01-01 00:00:00"),
        ("string", "true", "1"),
    ]
    unparseable_values = ["1e3", "12.", "+1", " 1", "1\n", "١", "y"]
    unparseable_values += ["2023-02-29", "2024-2-9", "2024-01-01 24:00:00"]
    expected_types, *rows = zip(
        *cases, *(("string", value, None) for value in unparseable_values), strict=True
    )
    sheet_df = frame(
        ", ".join(f"c{index} string" for index in range(len(expected_types))), *rows
    )
    assert tuple(infer_types(sheet_df, sheet_df.columns).values()) == expected_types


def test_load_sheet_rejects_value_not_matching_declared_type(warehouse, frame):
    sheet_df = frame("n bigint, a string, b string", (1, "07", "1.5"), (2, "", "2"))
    assert load_sheet(warehouse, "t", sheet_df, {"a": "text"}) == {
        "a": "int",
        "b": "double",
    }
    with pytest.raises(BadDataError, match="b is not a valid int: 1.5"):
        load_sheet(warehouse, "t", sheet_df.repartition(2), {"b": "int"})
    assert row_multiset(warehouse.read("t")) == row_multiset(
        [(1, "07", 1.5), (2, None, 2.0)]
    )


ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"


def test_restores_original_files_from_archived_lines(frame, tmp_path):
    lines = ["", *(f"é {n}" for n in range(3000)), ""]
    rows = [
        (path, n * 3, line)
        for path in ("a b/c.txt", "d.gz")
        for n, line in enumerate(lines)
    ]
    restore_files(frame(ARCHIVE_SCHEMA, *reversed(rows)), str(tmp_path), "\r\n")
    content = "".join(line + "\r\n" for line in lines).encode()
    assert (tmp_path / "a b/c.txt").read_bytes() == content
    assert gzip.decompress((tmp_path / "d.gz").read_bytes()) == content
    with pytest.raises(FileExistsError):
        restore_files(frame(ARCHIVE_SCHEMA, ("d.gz", 1, "other")), str(tmp_path))
    assert not list(tmp_path.glob("_*"))


@pytest.mark.parametrize("path", ["../up.txt", "/absolute.txt"])
def test_restore_rejects_path_traversal(frame, tmp_path, path):
    with pytest.raises(BadDataError, match="outside"):
        restore_files(frame(ARCHIVE_SCHEMA, (path, 1, "x")), str(tmp_path / "in"))


@pytest.mark.parametrize(
    "define",
    [
        lambda: FileSource("x", columns={"a": None}),
        lambda: FileSource("x", "avro"),
        lambda: FileSource("x", patterns="*.csv", compression="gzip"),
        lambda: FileSource(
            "x", columns=COLUMNS, path_columns=[PathColumn("ID", "int", "(.)")]
        ),
        lambda: PathColumn("a", "int"),
        lambda: PathColumn("a", regex="(.)"),
        lambda: CsvDialect(delimiter=""),
        lambda: CsvDialect(quote=","),
    ],
)
def test_rejects_invalid_source_config(define):
    with pytest.raises(ConfigError):
        define()


def read_with_each_load_method(warehouse, source):
    """Return the source's rows as read by a scan, a staged table and a bulk load."""
    stage_external(warehouse, "staged", source)
    CopyInto(warehouse, "copied", source, max_errors_per_file=None).run()
    table_dfs = (warehouse.read(name) for name in ("staged", "copied"))
    return [row_multiset(df) for df in (scan(warehouse.spark, source), *table_dfs)]


def test_treats_first_line_as_header_regardless_of_content(warehouse, land, both_plans):
    files = {
        "blank.csv": ["", "1,a", "2,b"],
        "spaces.csv.gz": ["  ", "3,c"],
        "data.csv": ["4,d", "5,e", "4,d", "4,d"],
        "odd.csv": ["id,memo", "4,d", "6,x￿y", "7,x￿,y"],
    }
    expected = [(1, "a"), (2, "b"), (3, "c"), (5, "e"), *[(4, "d")] * 3, (6, "x￿y")]
    assert (
        read_with_each_load_method(warehouse, FileSource(land(files), columns=COLUMNS))
        == [row_multiset(expected)] * 3
    )


def test_reads_hidden_directories_except_writer_temp_directories(
    spark, warehouse, land
):
    paths = ["in/a.csv", "in/_late/[b].csv", "in/x/.old/y/c.csv"]
    landing_dir = land(
        dict.fromkeys([*paths, "in/_temporary/0/d.csv", "in/_e.txt"], ["n", "1"])
    )
    path_column = PathColumn("path", "text", "(.*)")
    source = FileSource(
        landing_dir, "csv", {"n": "int"}, "in/*.csv", path_columns=[path_column]
    )
    CopyInto(warehouse, "t", source).run()
    assert (
        row_multiset(scan(spark, source))
        == row_multiset(warehouse.read("t"))
        == row_multiset((1, path) for path in paths)
    )


def test_unreadable_matching_file_is_named_in_error(spark, warehouse, land):
    source = FileSource(land({"in/a.csv": ["n", "1"]}), "csv", {"n": "int"}, "in/*.csv")
    stage_external(warehouse, "s", source)
    land({"in/_d.csv": ["n", "2"]})
    readers = [partial(scan, spark, source), partial(warehouse.read, "s")]
    for read in (*readers, CopyInto(warehouse, "t", source).run):
        with pytest.raises(UnreadableFileError, match="in/_d.csv"):
            read()
    assert (
        read_with_each_load_method(warehouse, replace(source, exclude="*/_*"))
        == [row_multiset([(1,)])] * 3
    )


def test_file_listing_starts_at_pattern_prefixes(spark, land):
    landing_dir = land(
        dict.fromkeys(["in/a/1.csv", "in/ab.csv", "in/b/2.csv", "out/3.csv"], [])
    )

    def get_relative_roots(*patterns):
        roots = batch_roots(spark, FileSource(landing_dir, patterns=patterns))
        return [root.removeprefix(f"{landing_dir}/") for root in roots]

    assert get_relative_roots("in/*.csv", "in/b/*") == ["in/"]
    assert get_relative_roots("in/a*") == ["in/a", "in/ab.csv"]


def test_maps_multiline_files_with_different_column_counts_by_header(warehouse, land):
    files = {
        "1.csv": ["a,b", "1,x"],
        "2.csv": ["c,b,a", "", 'z,"y,\n""",2', "3,4"],
        "3.csv": "a5",
    }
    columns = [
        SourceColumn("a", "int", source="a"),
        SourceColumn("b", "text", source="b"),
    ]
    source = FileSource(land(files), "csv", columns, dialect=EXPORT_DIALECT)
    loader = CopyInto(
        warehouse, "t", source, allow_column_mismatch=True, max_errors_per_file=1
    )
    loader.run()
    assert row_multiset(warehouse.read("t")) == row_multiset(
        [(1, "x"), (2, 'y,\n"'), (5, None)]
    )
    land({"4.csv": ['a"b', "6"]})
    with pytest.raises(BadDataError, match="header of 4.csv"):
        loader.run()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("kind", ["string", "timestamp_ntz", "array<int>"])
def test_copy_fails_if_any_file_is_missing_a_column(
    warehouse, frame, tmp_path, file_format, kind
):
    complete_df = frame(f"a int, b {kind}", (1, None))
    for name in "13":
        complete_df.write.save(str(tmp_path / name), file_format)
    columns = {field.name: field.dataType for field in complete_df.schema}
    loader = CopyInto(warehouse, "t", FileSource(str(tmp_path), file_format, columns))
    loader.run()
    complete_df.drop("b").write.save(str(tmp_path / "2"), file_format)
    with pytest.raises(BadDataError, match="2/part.* has no column b"):
        loader.run()


def test_incremental_copy_skips_already_loaded_files(spark, warehouse, land, tmp_path):
    landing_dir = land({"m.csv.gz": ["id,memo", "1,a"], "empty.csv": ["id,memo"]})
    source = FileSource(landing_dir, columns=COLUMNS)
    loader = CopyInto(warehouse, "t", source, max_errors_per_file=None, error_table="e")
    assert loader.run_new() == 2
    next(tmp_path.rglob("m.csv.gz")).write_bytes(b"not gzip")
    land({"a b%.csv": ["id,memo", "2,b", "bad"]})
    with crash_at(spark, "`t` SET TBLPROPERTIES", 2):
        loader.run_new()
    assert (loader.run_new(), loader.run_new()) == (1, 0)
    assert row_multiset(warehouse.read("t")) == row_multiset([(1, "a"), (2, "b")])
    assert warehouse.read("e").count() == 1
    assert row_multiset(loader.loaded_files()) == row_multiset(
        [("m.csv.gz", 1), ("empty.csv", 1), ("a b%.csv", 2)]
    )
    land({"m.csv.gz": ["id,memo"]})
    assert (loader.run_new(full_refresh=True), loader.run_new()) == (3, 0)
    assert warehouse.read("t").collect() == [(2, "b")]
