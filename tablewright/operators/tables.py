"""Full builds of tables and views, and bulk updates, deletes and compaction of existing tables."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.operators.rollups import refresh_rollups
from tablewright.operators.skew import skew_aware_join
from tablewright.operators.strategies import partitions_of
from tablewright.schemas import check_contract
from tablewright.session import report_frame
from tablewright.sqltext import column
from tablewright.warehouse import Table, TableConfig, Warehouse
from tablewright.warehouse.layout import PARTITION, derived_columns, values_of, write_of


def build_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    config: TableConfig | None = None,
    *,
    empty: bool = False,
) -> Table:
    """Create a table from ``df``, replacing any relation with that name, and build its rollups.

    ``empty`` makes this a dry run: the table gets its real schema, but no source rows are read.
    """
    table = warehouse.replace_table(name, df.limit(0) if empty else df, config)
    refresh_rollups(table)
    return table


def build_view(
    warehouse: Warehouse,
    name: str,
    query: str,
    contract: Mapping[str, str] | None = None,
    description: str = "",
) -> None:
    """Validate the query against its contract, then create a view, replacing any existing relation.

    Use :meth:`Warehouse.ref` to reference warehouse relations in the query.
    """
    if contract:
        check_contract(name, warehouse.spark.sql(query).schema, contract)
    warehouse.replace_view(name, query, description)


def update_rows(
    table: Table, assignments: Mapping[str, Column], condition: Column
) -> None:
    """Update columns in the rows that match a condition, like SQL's ``UPDATE``.

    Only partitions containing matching rows are rewritten.
    """
    derived_cols = derived_columns(table.config)
    if invalid_cols := set(assignments) - (set(table.schema.names) - set(derived_cols)):
        raise ConfigError(
            f"cannot update {', '.join(sorted(invalid_cols))} of {table.name}"
        )
    update_exprs = {
        name: F.when(condition, value.cast(table.schema[name].dataType)).otherwise(
            column(name)
        )
        for name, value in assignments.items()
    }
    affected_partitions = partitions_of(table.read_partitions().filter(condition))
    with table.load() as load:
        load.rewrite(
            affected_partitions,
            table.read_partitions(affected_partitions)
            .withColumns(update_exprs)
            .drop(*derived_cols),
        )
    refresh_rollups(table)


def delete_rows(table: Table, condition: Column) -> None:
    """Delete the rows that match a condition, like SQL's ``DELETE``."""
    affected_partitions = partitions_of(table.read_partitions().filter(condition))
    with table.load() as load:
        load.rewrite(
            affected_partitions,
            table.read_partitions(affected_partitions).filter(
                ~condition.eqNullSafe(True)
            ),
        )
    refresh_rollups(table)


def compact(table: Table, min_batches: int = 1, file_bytes: int = 128 << 20) -> None:
    """Compact each partition value's small files into sorted files of about ``file_bytes``.

    Frequent small loads produce many small files with overlapping index ranges. A partition value
    is compacted if its small files span at least ``min_batches`` writes and merging reduces the
    file count. Directories whose files already average half the target size or more are skipped,
    so the cost scales with recent loads rather than table size, and compaction is idempotent.
    It runs as a single load and does not modify any rows.
    """
    plan = list(_plan_compaction(table, min_batches, file_bytes))
    single_file_partitions = [
        name for names, num_files in plan if num_files == 1 for name in names
    ]
    multi_file_partitions = [
        name for names, num_files in plan if num_files > 1 for name in names
    ]

    def repartition_by_value(df: DataFrame) -> DataFrame:
        partition_cols = [column(name) for name in table.layout.folder_names]
        return df.repartition(*partition_cols) if partition_cols else df.repartition(1)

    if plan:
        with table.load() as load:
            if single_file_partitions:
                load.add(
                    table.read_partitions(single_file_partitions), repartition_by_value
                )
            if multi_file_partitions:
                num_tasks = sum(num_files for _, num_files in plan if num_files > 1)
                repartition_by_range = partial(table.layout.in_ranges, tasks=num_tasks)
                load.add(
                    table.read_partitions(multi_file_partitions), repartition_by_range
                )
            load.drop(single_file_partitions + multi_file_partitions)
    refresh_rollups(table)


def _plan_compaction(
    table: Table, min_batches: int, file_bytes: int
) -> Iterator[tuple[list[str], int]]:
    """Yield the input partitions and target file count for each partition value to compact."""

    def count_writes(names: list[str]) -> int:
        return len(set(map(write_of, names)))

    partitions_by_value = defaultdict(list)
    for name in table.partitions():
        partitions_by_value[values_of(name)].append(name)
    if not (
        candidates := [
            names
            for names in partitions_by_value.values()
            if count_writes(names) >= min_batches
        ]
    ):
        return
    file_stats = (
        data_files(table)
        .groupBy(PARTITION)
        .agg(F.count("*"), F.sum("file_size"))
        .collect()
    )
    # An empty partition still has one file, which does not show up in a scan.
    file_counts = defaultdict(lambda: 1, {name: count for name, count, _ in file_stats})
    partition_bytes = defaultdict(
        int, {name: total_bytes for name, _, total_bytes in file_stats}
    )
    for names in candidates:
        small_file_partitions = [
            name
            for name in names
            if 2 * partition_bytes[name] < file_counts[name] * file_bytes
        ]
        total_bytes = sum(partition_bytes[name] for name in small_file_partitions)
        target_file_count = math.ceil(max(total_bytes, 1) / file_bytes)
        # Unevenly sized files from a single large write may be the last compaction's output.
        min_writes = max(min_batches, 1 if 2 * total_bytes < file_bytes else 2)
        if (
            target_file_count < sum(file_counts[name] for name in small_file_partitions)
            and count_writes(small_file_partitions) >= min_writes
        ):
            yield small_file_partitions, target_file_count


def data_files(table: Table) -> DataFrame:
    """Return the partition values, ``_partition``, path and size of each non-empty data file."""
    partition_cols = [column(field.name) for field in table.layout.partition_fields]
    partition_expr = (
        f"{table.layout.partition_name_sql(table.state.only_batch)} AS {PARTITION}"
    )
    df = table.read(
        partition_expr, "_metadata.file_path AS _path", "_metadata.file_size AS _size"
    )
    files_df = df.select(*partition_cols, PARTITION, "_path", "_size").distinct()
    return files_df.withColumnsRenamed({"_path": "file_path", "_size": "file_size"})


def read_with_file_numbers(table: Table, name: str = "file_no") -> DataFrame:
    """Read the table, adding the 1-based number of each row's data file.

    Files from the same write are numbered in order of their index range.
    """
    df = table.read("_metadata.file_path AS _file")
    paths = sorted(df.inputFiles(), key=_file_sort_key)
    numbered_paths = (
        (path.replace(":///", ":/", 1), number) for number, path in enumerate(paths, 1)
    )
    file_numbers_df = report_frame(
        df.sparkSession, numbered_paths, f"_file string, {name} int"
    )
    return skew_aware_join(df, file_numbers_df, ["_file"], "left").drop("_file")


def _file_sort_key(path: str) -> tuple[str, int, str]:
    folder, _, file_name = path.rpartition("/")
    return folder, int(file_name.split("-")[1]), file_name
