"""Data quality checks. Each check queries for failing rows and applies thresholds to them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.operators.skew import skew_aware_join
from tablewright.sqltext import Names, column, name_list, quoted
from tablewright.warehouse import Warehouse


def not_null(rows: DataFrame, name: str) -> DataFrame:
    """Return the rows where the given column is null."""
    return rows.filter(column(name).isNull())


def find_null_cells(rows: DataFrame, columns: Names) -> DataFrame:
    """Check several columns in one scan, returning one row per null with its ``column_name``."""
    columns = name_list(columns)
    null_columns = F.array(*(F.when(column(name).isNull(), name) for name in columns))
    failing = rows.filter(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))
    return failing.withColumn("column_name", F.explode(null_columns)).filter(
        "column_name IS NOT NULL"
    )


def unique(rows: DataFrame, key: Names) -> DataFrame:
    """Return duplicate keys with their count in ``n_records``, ignoring keys containing nulls."""
    key_names = name_list(key)
    non_null_df = rows.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_names)
    )
    counts = non_null_df.groupBy(*map(column, key_names)).agg(
        F.count("*").alias("n_records")
    )
    return counts.filter("n_records > 1")


def accepted_values(rows: DataFrame, name: str, values: Iterable) -> DataFrame:
    """Return non-null column values not in ``values``, with their count in ``n_records``."""
    value = column(name)
    is_accepted = value.isin([accepted for accepted in values if accepted is not None])
    invalid_df = rows.filter(value.isNotNull() & ~is_accepted)
    return invalid_df.groupBy(value).agg(F.count("*").alias("n_records"))


def relationships(
    child: DataFrame, parent: DataFrame, name: str, field: str
) -> DataFrame:
    """Return child rows whose non-null foreign key ``name`` is not in the parent's ``field``."""
    non_null_df = child.filter(column(name).isNotNull())
    return skew_aware_join(
        non_null_df, parent.select(column(field).alias(name)), [name], "left_anti"
    )


@dataclass(frozen=True)
class Thresholds:
    """A check's failure metric and its warning and error thresholds.

    Attributes:
        fail_calc: a SQL aggregate over the failing rows.
        warn_if, error_if: a SQL comparison suffix applied to the metric, such as ``> 10``.
        limit: the maximum number of failing rows to aggregate.
    """

    fail_calc: str = "count(*)"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    limit: int | None = None


@dataclass(frozen=True)
class Check:
    """A named data quality check, defined by its failing rows and thresholds."""

    name: str
    failing: DataFrame
    thresholds: Thresholds = Thresholds()

    def verdict(self) -> DataFrame:
        """Return one row with ``test_name``, ``failures``, ``should_warn`` and ``should_error``.

        Both flags are the strings ``true`` or ``false``. They are evaluated on the raw metric, so
        a null metric triggers neither, although it is reported as 0 failures.
        """
        thresholds = self.thresholds
        failing = (
            self.failing
            if thresholds.limit is None
            else self.failing.limit(thresholds.limit)
        )
        metric_df = failing.agg(F.expr(thresholds.fail_calc).alias("measure"))
        return metric_df.select(
            F.lit(self.name).alias("test_name"),
            F.expr("bigint(coalesce(measure, 0)) AS failures"),
            F.expr(f"if(measure {thresholds.warn_if}, 'true', 'false') AS should_warn"),
            F.expr(
                f"if(measure {thresholds.error_if}, 'true', 'false') AS should_error"
            ),
        )

    def evaluate(self, can_fail: bool = True) -> tuple[str, int]:
        """Run the check; return its status (``pass``, ``warn`` or ``fail``) and failure count."""
        (row,) = self.verdict().collect()
        if can_fail and row.should_error == "true":
            return "fail", row.failures
        return "warn" if row.should_warn == "true" else "pass", row.failures


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Union the check results into one query so Spark can evaluate them in parallel."""
    if not checks:
        raise ConfigError("there are no tests to run")
    return reduce(DataFrame.unionByName, (check.verdict() for check in checks))


def store_check_failures(
    warehouse: Warehouse,
    name: str,
    failing: DataFrame | str,
    store_as: str | None,
    thresholds: Thresholds = Thresholds(),
) -> Check:
    """Store a check's failing rows under its name and return a check over the stored relation.

    A ``table`` snapshots the current rows. A ``view`` reflects live data, so it requires
    ``failing`` to be a SQL string. None stores nothing. Each run overwrites the previous failures.
    """
    if store_as == "view":
        if not isinstance(failing, str):
            raise ConfigError(f"test {name} must be SQL text to be stored as a view")
        warehouse.replace_view(name, failing)
        return Check(name, warehouse.read(name), thresholds)
    failing_df = warehouse.spark.sql(failing) if isinstance(failing, str) else failing
    if store_as == "table":
        failing_df = warehouse.replace_table(name, failing_df).read()
    elif store_as is not None:
        raise ConfigError(
            f"failures are stored as a table or a view, not as {store_as!r}"
        )
    return Check(name, failing_df, thresholds)
