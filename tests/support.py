"""Test helpers for comparing results and inspecting query plans and data files."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.skew import HOT_KEY_SETTING
from tablewright.session import session_settings

# Disable automatic broadcast joins and treat keys with three or more rows as hot keys.
LARGE_DATA_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_SETTING: 3}


def local_session(base_dir: Path) -> SparkSession:
    """Return a local SparkSession with logging disabled and its files under ``base_dir``."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=session_settings())
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that raises ``lost task`` when a row is read."""
    first_column = df.columns[0]
    error_expr = F.when(F.spark_partition_id() >= 0, F.raise_error("lost task"))
    return df.withColumn(first_column, error_expr.otherwise(F.col(first_column)))


@contextmanager
def crash_at(
    spark: SparkSession, statement: str, occurrence: int = 1
) -> Iterator[None]:
    """Inject and expect a crash just before the nth SQL query containing ``statement``."""
    original_sql, matched_queries = spark.sql, []

    def run_or_crash(query: str, *args, **kwargs) -> DataFrame:
        matched_queries.extend([query] * (statement in query))
        if len(matched_queries) == occurrence:
            raise KeyboardInterrupt
        return original_sql(query, *args, **kwargs)

    with patch.object(spark, "sql", run_or_crash), pytest.raises(KeyboardInterrupt):
        yield


@contextmanager
def read_only(spark: SparkSession) -> Iterator[None]:
    """Assert that the block runs no SQL statements that modify the catalog."""
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        yield
    statement_types = {call.args[0].split()[0] for call in sql_spy.call_args_list}
    assert statement_types <= {"SELECT", "SHOW", "DESCRIBE"}


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset of tuples, ignoring order but preserving duplicate counts."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match a DuckDB query, with a tolerance for doubles only."""
    expected_columns, expected = run_duckdb(sql, data_dir)
    assert df.columns == expected_columns
    double_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"]
    actual = df.collect()

    def mask_doubles(row: tuple) -> tuple:
        return tuple(v is None if i in double_indices else v for i, v in enumerate(row))

    actual_counts = row_multiset(map(mask_doubles, actual))
    expected_counts = row_multiset(map(mask_doubles, expected))
    assert (
        [*(actual_counts - expected_counts).items()][:5],
        [*(expected_counts - actual_counts).items()][:5],
    ) == ([], [])
    if double_indices:
        sorted_results = (
            sorted(rows, key=lambda row: repr(mask_doubles(row)))
            for rows in (actual, expected)
        )
        for actual_row, expected_row in zip(*sorted_results, strict=True):
            for i in double_indices:
                assert math.isclose(
                    actual_row[i] or 0, expected_row[i] or 0, rel_tol=1e-9
                ), actual_row


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def local_path(location: str) -> Path:
    """Convert a warehouse location URI to a local filesystem path."""
    return Path(urlparse(location).path)


def data_files(location: str) -> set[Path]:
    """Recursively find the Parquet data files under ``location``."""
    return set(local_path(location).rglob("part-*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
