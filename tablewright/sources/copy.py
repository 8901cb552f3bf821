"""Bulk loads from files into warehouse tables."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import BadDataError, MissingRelationError
from tablewright.operators.incremental import IncrementalTable
from tablewright.operators.strategies import InsertOverwrite
from tablewright.operators.tables import build_table
from tablewright.session import report_frame
from tablewright.sources.definitions import COLUMNAR_FORMATS, FileSource
from tablewright.sources.reading import ColumnarBatch, TextBatch, list_files, read_raw
from tablewright.sqltext import column
from tablewright.storage import scratch_folder
from tablewright.warehouse import Mark, Table, TableConfig, Warehouse
from tablewright.warehouse.catalog import auxiliary_relation_name
from tablewright.warehouse.layout import derived_columns

_FILE_FEED = "new_files"
_LOADED_FILES_SCHEMA = "file_path string, load_no int"


class ErrorBudgetExceeded(BadDataError):
    """Raised when a file has more bad lines than the load allows."""


@dataclass
class CopyInto:
    """Atomically appends the rows of a set of files to a table.

    If the source declares no columns, the schema is taken from the existing table or inferred.

    Attributes:
        where: a SQL predicate on the typed values. Filtered-out rows do not count as errors.
        auto_create: whether to create a missing table instead of failing the load.
        allow_column_mismatch: whether a file may omit a column, which then takes its default.
        max_errors_per_file: the maximum number of bad lines per file; None for no limit.
        error_table: the table that stores bad lines verbatim, with their file and a reason.
        report_table: the table that stores the good and bad line counts of each file.

    The error and report tables are written even if the load is rejected. They are partitioned by
    ``load_id``, so rerunning a load with the same mark overwrites its own partition.
    """

    warehouse: Warehouse
    name: str
    source: FileSource
    where: str | None = None
    auto_create: bool = True
    allow_column_mismatch: bool = False
    max_errors_per_file: int | None = 0
    error_table: str | None = None
    report_table: str | None = None
    config: TableConfig = field(default_factory=TableConfig)

    def run(self, mark: Mark | None = None, *, full_refresh: bool = False) -> None:
        """Load all current source files. Passing a ``mark`` makes the load idempotent."""
        spark = self.warehouse.spark
        self.load(
            read_raw(spark, self.source, spark.read), mark, full_refresh=full_refresh
        )

    def run_new(self, *, full_refresh: bool = False) -> int:
        """Load only the files that this method has not loaded before, and return the file count.

        A run first records its files in the ledger under its load number. The entries take effect
        only once the table commits that number with the rows, so an interrupted run can be retried.
        """
        spark = self.warehouse.spark
        table = self.warehouse.table_to_load(self.name)
        last = None if full_refresh else _last_file_load(table)
        # A replacement table starts a new feed, so that old ledger entries are ignored.
        feed = (
            last.feed if last else f"{_FILE_FEED}{table.state.version if table else ''}"
        )
        mark = Mark(feed, last.position + 1 if last else 1)
        new_df = list_files(spark, self.source).join(
            self._noted(last), "file_path", "left_anti"
        )
        # Collecting is acceptable because Spark needs the paths to scan on the driver anyway.
        if not (files := new_df.select("file_path", "path").collect()):
            return 0
        entries = report_frame(
            spark, ((f.file_path, mark.position) for f in files), _LOADED_FILES_SCHEMA
        )
        entries = entries.withColumn("feed", F.lit(feed))
        config = TableConfig(["feed", "load_no"])
        IncrementalTable(self.warehouse, self._ledger, InsertOverwrite(), config).load(
            entries
        )
        raw = read_raw(spark, self.source, spark.read, [file.path for file in files])
        self.load(raw, mark, full_refresh=full_refresh)
        return len(files)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_path`` and ``load_no`` of each file loaded by :meth:`run_new`."""
        return self._noted(_last_file_load(self.warehouse.find_table(self.name)))

    def create_empty(self) -> None:
        """Create an empty table. Files are read only if the schema must be inferred."""
        spark = self.warehouse.spark
        raw = read_raw(spark, self.source, spark.read)
        with scratch_folder(spark) as scratch_dir:
            df = self._batch(
                raw.limit(0) if self.source.columns else raw, scratch_dir, None
            ).rows()
            build_table(self.warehouse, self.name, df, self.config, empty=True)

    def load(
        self, raw: DataFrame, mark: Mark | None = None, *, full_refresh: bool = False
    ) -> None:
        """Load one batch of raw file content, as returned by :func:`read_raw`."""
        table = None if full_refresh else self.warehouse.table_to_load(self.name)
        if table is None and not (self.auto_create or self.warehouse.kind(self.name)):
            raise MissingRelationError(
                f"{self.name} does not exist and auto_create is off"
            )
        if table and table.has_loaded(mark):
            return

        load_id = f"{mark.feed}:{mark.position}" if mark else str(uuid.uuid4())
        with scratch_folder(self.warehouse.spark) as scratch_dir:
            batch = self._batch(raw, scratch_dir, table)
            if self.error_table:
                self._log(self.error_table, batch.rejects(), load_id)
            if self.report_table:
                self._log(self.report_table, batch.report(), load_id)
            if self.max_errors_per_file is not None and isinstance(batch, TextBatch):
                enforce_error_budget(batch, self.max_errors_per_file)
            df = batch.rows().filter(self.where or "true")
            if table and self.allow_column_mismatch and not self.source.columns:
                df = df.select(
                    *(column(n) for n in df.columns if n in table.schema.names)
                )
            target = IncrementalTable(self.warehouse, self.name, config=self.config)
            target.load(df, mark, full_refresh)

    @property
    def _ledger(self) -> str:
        return auxiliary_relation_name(self.name, "loaded_files")

    def _noted(self, last_mark: Mark | None) -> DataFrame:
        if last_mark is None:
            return report_frame(self.warehouse.spark, [], _LOADED_FILES_SCHEMA)
        is_committed = (F.col("feed") == last_mark.feed) & (
            F.col("load_no") <= last_mark.position
        )
        return self.warehouse.read(self._ledger).filter(is_committed).drop("feed")

    def _batch(
        self, raw: DataFrame, scratch_dir: str, table: Table | None
    ) -> ColumnarBatch | TextBatch:
        source = self.source
        if source.format in COLUMNAR_FORMATS:
            return ColumnarBatch(source, raw, self.allow_column_mismatch)
        known_types = {}
        if table:
            computed_cols = {
                *derived_columns(table.config),
                *(c.name for c in source.path_columns),
            }
            known_types = {
                f.name: f.dataType for f in table.schema if f.name not in computed_cols
            }
        return TextBatch(
            source,
            raw,
            scratch_dir,
            column_types=known_types,
            allow_column_mismatch=self.allow_column_mismatch,
        )

    def _log(self, name: str, entries: DataFrame, load_id: str) -> None:
        config = TableConfig(partition_by="load_id")
        log_table = IncrementalTable(
            self.warehouse, name, InsertOverwrite([load_id]), config
        )
        log_table.load(entries.withColumn("load_id", F.lit(load_id)))


def _last_file_load(table: Table | None) -> Mark | None:
    marks = table.state.marks if table else {}
    return next(
        (Mark(*entry) for entry in marks.items() if entry[0].startswith(_FILE_FEED)),
        None,
    )


def enforce_error_budget(batch: TextBatch, max_errors_per_file: int) -> None:
    """Raise if any file exceeds the error limit, reporting the one with the most bad lines."""
    over_limit_df = batch.report().filter(F.col("bad_lines") > max_errors_per_file)
    if worst := over_limit_df.orderBy(F.desc("bad_lines"), "file_path").first():
        sample_reject = (
            batch.rejects().filter(F.col("file_path") == worst.file_path).first()
        )
        raise ErrorBudgetExceeded(
            f"{worst.file_path} has {worst.bad_lines} bad lines and {max_errors_per_file} are "
            f"allowed (for one: {sample_reject.reason})"
        )
