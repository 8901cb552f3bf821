"""Row-level data quality tests for streams."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.skew import skew_aware_join
from tablewright.sqltext import Names, column, quoted
from tablewright.streaming.rollup import StreamRollup
from tablewright.warehouse import Mark, Rollup, Warehouse


@dataclass(frozen=True)
class MissingParent:
    """Referential integrity test: each non-null ``name`` must exist in the parent's ``field``."""

    name: str
    parent: DataFrame
    field: str


@dataclass
class StreamMonitor:
    """Records rows that fail data quality tests and maintains running totals per source.

    Attributes:
        name: the totals table. Failing rows are written to ``<name>_failures``, once per failed
            test.
        tests: maps each test name to a failure condition or a :class:`MissingParent`.
        sources: the columns that identify a source.
        loaded_at: the column whose maximum value indicates source freshness.
    """

    warehouse: Warehouse
    name: str
    tests: Mapping[str, Column | MissingParent]
    sources: Names
    loaded_at: str

    def __post_init__(self) -> None:
        aggregates = {
            "row_count": "count(*)",
            **{test: f"count_if({quoted(test)})" for test in self.tests},
            "max_loaded_at": f"max({quoted(self.loaded_at)})",
        }
        self._totals = StreamRollup(
            self.warehouse, Rollup(self.name, aggregates, self.sources)
        )
        self._failures = IncrementalTable(self.warehouse, f"{self.name}_failures")

    def load(self, batch: DataFrame, mark: Mark) -> None:
        """Validate a batch. Both tables record the mark, so a crash between writes is safe."""
        flagged_df = batch
        for test, rule in self.tests.items():
            flagged_df = _with_flag(flagged_df, test, rule)
        failed_tests = F.array(*(F.when(column(test), test) for test in self.tests))
        invalid_df = flagged_df.filter(" OR ".join(map(quoted, self.tests)))
        failures_df = invalid_df.select(
            F.explode(failed_tests).alias("test_name"), *map(column, batch.columns)
        )
        self._failures.load(failures_df.filter("test_name IS NOT NULL"), mark)
        self._totals.load(flagged_df, mark)

    def totals(self) -> DataFrame:
        """Return ``row_count``, per-test failure counts and ``max_loaded_at`` for each source."""
        return self._totals.read()

    def failures(self) -> DataFrame:
        """Return the failing rows, each with its ``test_name``."""
        return self._failures.read()


def _with_flag(df: DataFrame, test: str, rule: Column | MissingParent) -> DataFrame:
    if not isinstance(rule, MissingParent):
        return df.withColumn(test, rule)
    parent_df = rule.parent.select(column(rule.field).alias(rule.name)).distinct()
    joined_df = skew_aware_join(
        df, parent_df.withColumn(test, F.lit(False)), [rule.name], "left"
    )
    return joined_df.withColumn(
        test, F.coalesce(column(test), column(rule.name).isNotNull())
    )
