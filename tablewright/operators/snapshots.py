"""SCD Type 2 history tables: one row per version of a key, with its validity interval.

A history table is partitioned by ``is_current``. Closed versions are immutable, so a run rewrites
only the open versions and its cost does not grow as history accumulates.
"""

import operator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.errors import BadDataError, ConfigError, SchemaDriftError
from tablewright.functions.dates import (
    timestamp_ntz_literal,
    format_utc_timestamp,
    as_timestamp_ntz,
)
from tablewright.functions.logic import equals
from tablewright.operators.incremental import batches
from tablewright.operators.rollups import refresh_rollups
from tablewright.operators.skew import skew_aware_join
from tablewright.schemas import compare_schemas
from tablewright.sizing import is_small
from tablewright.sqltext import Names, column, name_list
from tablewright.storage import materialize, scratch_folder
from tablewright.warehouse import Mark, Table, TableConfig, Warehouse
from tablewright.warehouse.guards import load_error_expr, refusals_as

VERSION_COLUMNS = ("scd_id", "valid_from", "valid_to")
CURRENT = "is_current"


def history_config(config: TableConfig | None = None) -> TableConfig:
    """Return a config that stores open and closed versions in separate partitions."""
    config = config or TableConfig()
    return replace(
        config, partition_by=(f"valid_to IS NULL AS {CURRENT}", *config.partition_by)
    )


@dataclass
class Snapshot:
    """Maintains the SCD Type 2 history of a source with one row per key.

    Changes are detected in one of two ways. With ``updated_at``, a row is a new version if that
    timestamp is later than its open version's ``valid_from``; rows with a null timestamp have no
    effect. With ``check_cols``, it is a new version if one of those columns, or any column for
    ``"all"``, differs under a null-safe comparison.

    With ``invalidate_hard_deletes``, a key deleted from the source has its version closed, and
    gets a new version if it reappears.
    """

    warehouse: Warehouse
    name: str
    unique_key: Names
    updated_at: str | None = None
    check_cols: Names | None = None
    invalidate_hard_deletes: bool = False
    config: TableConfig = field(default_factory=TableConfig)

    def __post_init__(self) -> None:
        self.unique_key = name_list(self.unique_key)
        self.check_cols = name_list(self.check_cols)
        if not self.unique_key:
            raise ConfigError(f"snapshot {self.name} needs a unique_key")
        if bool(self.updated_at) == bool(self.check_cols):
            raise ConfigError(
                f"snapshot {self.name} needs either updated_at or check_cols"
            )

    def read(self) -> DataFrame:
        """Return all versions, both open and closed."""
        return self.warehouse.read(self.name)

    def take(self, source_df: DataFrame, as_of: datetime | str | None = None) -> None:
        """Snapshot the source at ``as_of``, which defaults to now. Timestamps are in UTC.

        Exact duplicates are dropped; null keys and conflicting rows for a key raise an error. A run
        at or before the previous run's timestamp is a no-op, so retries are idempotent.
        """
        snapshot_ts = format_utc_timestamp(as_of or datetime.now(UTC))
        self._take(source_df, snapshot_ts, Mark("as_of", snapshot_ts))

    def take_all(self, extracts_df: DataFrame, by: str) -> None:
        """Take one snapshot per full extract, in ascending order of the extract time ``by``."""
        for mark, extract_df in batches(
            extracts_df.withColumn(by, as_timestamp_ntz(by)), by
        ):
            if mark:
                self.take(extract_df.drop(by), mark.position)
            elif self.warehouse.find_table(self.name) is None:
                self._take(
                    extract_df.drop(by), format_utc_timestamp(datetime.min), None
                )

    def observe(
        self, observations_df: DataFrame, by: str, mark: Mark | None = None
    ) -> None:
        """Apply rows from multiple extracts in one pass, using ``by`` as the observation time.

        For ``check_cols`` snapshots this produces the same history as one run per extract. Partial
        extracts, such as streaming micro-batches, also work, since a missing key is not a delete.
        Rows observed at or before the start of their key's open version are ignored.
        """
        if self.updated_at or self.invalidate_hard_deletes:
            raise ConfigError(
                "observations need check_cols and cannot show hard deletes"
            )
        source_df = observations_df.drop(by)
        table = self._history_for(source_df)
        if table and table.has_loaded(mark):
            return
        timestamped_df = observations_df.withColumn(
            by, as_timestamp_ntz(by)
        ).withColumnRenamed(by, "valid_from")
        incoming_df = _deduplicate_by_key(
            timestamped_df, (*self.unique_key, "valid_from")
        ).select("_row.*")
        incoming_df = incoming_df.withColumn("scd_id", F.lit(None).cast("string"))
        if table is None:
            self._store(None, self._versions_among(incoming_df, source_df), mark)
            return

        open_df = _open_versions(table)
        unmatched_df = open_df.limit(0)
        with scratch_folder(self.warehouse.spark) as scratch_dir:
            if is_small(observations_df) and not is_small(open_df):
                # For a small batch, carry over the unmatched open versions without a shuffle.
                incoming_df = materialize(incoming_df, scratch_dir)
                unmatched_df = skew_aware_join(
                    open_df, incoming_df, self.unique_key, "left_anti"
                )
                open_df = skew_aware_join(
                    open_df, incoming_df, self.unique_key, "left_semi"
                )
            versions_df = self._versions_among(
                self._after_open_versions(incoming_df, open_df), source_df
            )
            self._store(table, versions_df.unionByName(unmatched_df), mark)

    def observe_new(self, extracts_df: DataFrame, by: str) -> None:
        """Like :meth:`observe`, but read only extracts newer than the stored watermark."""
        table = self.warehouse.table_to_load(self.name)
        if watermark := table and table.state.marks.get(by):
            extracts_df = extracts_df.filter(
                as_timestamp_ntz(by) > timestamp_ntz_literal(watermark)
            )
        (latest_ts,) = extracts_df.agg(F.max(as_timestamp_ntz(by))).first()
        if latest_ts or not table:
            self.observe(
                extracts_df, by, latest_ts and Mark(by, format_utc_timestamp(latest_ts))
            )

    def _versions_among(
        self, observations_df: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Return rows that differ from their key's previous row, valid until the next change."""
        tracked_values = F.struct(*map(column, self._checked(source_df)))
        has_changed = ~tracked_values.eqNullSafe(
            F.lag(tracked_values).over(self._timeline())
        )
        changes_df = observations_df.withColumn("_changed", has_changed).filter(
            "_changed"
        )
        return changes_df.select(
            *map(column, source_df.columns),
            F.coalesce("scd_id", self._version_id(F.col("valid_from"))).alias("scd_id"),
            "valid_from",
            F.lead("valid_from").over(self._timeline()).alias("valid_to"),
        )

    def _timeline(self) -> WindowSpec:
        # After deduplication even a hot key has at most one row per extract, which limits skew.
        return Window.partitionBy(*map(column, self.unique_key)).orderBy("valid_from")

    def _after_open_versions(
        self, incoming_df: DataFrame, open_df: DataFrame
    ) -> DataFrame:
        """Union the open versions with incoming rows newer than their key's open version, if any."""
        is_existing = F.col("scd_id").isNotNull()
        valid_from = F.col("valid_from")
        key_window = self._timeline().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        union_df = incoming_df.unionByName(open_df.drop("valid_to"))
        union_df = union_df.withColumn(
            "_open_since", F.max(F.when(is_existing, valid_from)).over(key_window)
        )
        open_since = F.col("_open_since")
        return union_df.filter(
            is_existing | open_since.isNull() | (valid_from > open_since)
        )

    def _take(self, source_df: DataFrame, snapshot_ts: str, mark: Mark | None) -> None:
        table = self._history_for(source_df)
        as_of = timestamp_ntz_literal(snapshot_ts)
        if table is None:
            initial_version = self._new_version(
                source_df, self._changed_at(as_of), as_of
            )
            self._store(
                None,
                _explode_structs(
                    _deduplicate_by_key(source_df, self.unique_key), initial_version
                ),
                mark,
            )
        elif not table.has_loaded(mark):
            with scratch_folder(self.warehouse.spark) as scratch_dir:
                self._store(
                    table,
                    self._next_versions(table, source_df, as_of, scratch_dir),
                    mark,
                )

    def _returning_keys(
        self, table: Table, source_df: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return the source keys that have only closed versions.

        Only keys without an open version are looked up. There are few of them, so the closed
        versions are not shuffled, and the scan is skipped entirely if there are no such keys.
        """
        keys = list(self.unique_key)
        source_keys_df = source_df.select(*map(column, keys)).distinct()
        unmatched_df = materialize(
            source_keys_df.join(_open_versions(table), keys, "left_anti"), scratch_dir
        )
        if unmatched_df.isEmpty():
            return unmatched_df
        closed_keys_df = (
            table.read().filter(f"NOT {CURRENT}").select(*map(column, keys))
        )
        return skew_aware_join(
            closed_keys_df, unmatched_df, keys, "left_semi"
        ).distinct()

    def _next_versions(
        self, table: Table, source_df: DataFrame, as_of: Column, scratch_dir: str
    ) -> DataFrame:
        """Return new versions plus the previously open ones, closing any superseded or deleted."""
        keys = list(self.unique_key)
        deduped_df = _deduplicate_by_key(source_df, keys)
        new_row, old_row = F.col("_row"), F.col("_open")
        initial_valid_from = changed_at = self._changed_at(as_of)
        if self.updated_at and self.invalidate_hard_deletes:
            reinserted_df = self._returning_keys(table, source_df, scratch_dir)
            deduped_df = deduped_df.join(
                reinserted_df.withColumn("_known", F.lit(True)), keys, "left"
            )
            is_reinserted = F.col("_known") & changed_at.isNotNull()
            initial_valid_from = F.when(is_reinserted, as_of).otherwise(changed_at)
        if self.updated_at:
            has_changed = changed_at > old_row["valid_from"]
        else:
            column_diffs = (
                ~equals(new_row[name], old_row[name])
                for name in self._checked(source_df)
            )
            has_changed = reduce(operator.or_, column_diffs)

        open_struct = F.struct(
            *map(column, (*source_df.columns, *VERSION_COLUMNS))
        ).alias("_open")
        joined_df = deduped_df.join(
            _open_versions(table).select(*map(column, keys), open_struct), keys, "full"
        )
        valid_from = F.when(old_row.isNull(), initial_valid_from).when(
            new_row.isNotNull() & has_changed, changed_at
        )
        is_deleted = new_row.isNull() & F.lit(self.invalidate_hard_deletes)
        old_version = old_row.withField(
            "valid_to", F.when(is_deleted, as_of).otherwise(F.col("_start"))
        )
        new_version = self._new_version(source_df, F.col("_start"), as_of)
        return _explode_structs(
            joined_df.withColumn("_start", valid_from), old_version, new_version
        )

    def _changed_at(self, as_of: Column) -> Column:
        return (
            as_timestamp_ntz(F.col("_row")[self.updated_at])
            if self.updated_at
            else as_of
        )

    def _new_version(
        self, source_df: DataFrame, valid_from: Column, as_of: Column
    ) -> Column:
        """Build an open version struct from ``_row``, or null if ``valid_from`` is null."""
        # A deleted and reinserted key can repeat a valid_from, so as_of keeps its IDs unique.
        id_timestamps = (
            (valid_from, as_of) if self.invalidate_hard_deletes else (valid_from,)
        )
        version = F.struct(
            *(F.col("_row")[name].alias(name) for name in source_df.columns),
            self._version_id(*id_timestamps).alias("scd_id"),
            valid_from.alias("valid_from"),
            as_timestamp_ntz(F.lit(None)).alias("valid_to"),
        )
        return F.when(valid_from.isNotNull(), version)

    def _checked(self, source_df: DataFrame) -> tuple[str, ...]:
        return (
            tuple(source_df.columns) if self.check_cols == ("all",) else self.check_cols
        )

    def _version_id(self, *timestamps: Column) -> Column:
        parts = (*map(column, self.unique_key), *timestamps)
        return F.md5(F.to_json(F.array(*(part.cast("string") for part in parts))))

    def _history_for(self, source_df: DataFrame) -> Table | None:
        """Validate the source schema and return the history table, if it exists."""
        source_cols = {name.lower() for name in source_df.columns}
        required_cols = (
            *self.unique_key,
            *self._checked(source_df),
            *name_list(self.updated_at),
        )
        if missing_cols := [
            name for name in required_cols if name.lower() not in source_cols
        ]:
            raise ConfigError(
                f"the source of {self.name} has no column {', '.join(missing_cols)}"
            )
        if reserved_cols := source_cols & {*VERSION_COLUMNS, CURRENT}:
            raise ConfigError(
                f"a snapshot source cannot have {', '.join(sorted(reserved_cols))}"
            )
        table = self.warehouse.table_to_load(self.name)
        if table is None and self.warehouse.kind(self.name):
            raise ConfigError(f"{self.name} exists and is not a history table")
        if table:
            target_fields = [
                f for f in table.schema if f.name not in (*VERSION_COLUMNS, CURRENT)
            ]
            if schema_diff := compare_schemas(source_df.schema, target_fields):
                raise SchemaDriftError(
                    f"the source differs from {self.name} ({schema_diff})"
                )
            if self.config.declared():
                return table.reconfigured(history_config(self.config))
        return table

    def _store(
        self, table: Table | None, versions_df: DataFrame, mark: Mark | None
    ) -> None:
        """Replace the open versions, or create the table if needed, then refresh its rollups."""
        with refusals_as(BadDataError):
            if table is None:
                config = history_config(self.config)
                table = self.warehouse.replace_table(
                    self.name, versions_df, config, batched=True, mark=mark
                )
            else:
                _replace_open_versions(table, versions_df, mark)
        refresh_rollups(table)


def merge_changes(history: Table, changes_df: DataFrame) -> None:
    """Merge staged changes into a history table in a single load.

    Changes have the history table's columns plus ``change_type``. An ``update`` or ``delete``
    closes the open versions matching its ``scd_id``, using the earliest ``valid_to`` for that ID.
    An ``insert`` is appended unless its ``scd_id`` already exists. Other types are ignored.
    """
    change_type = F.col("change_type")
    min_valid_to = (
        F.min("valid_to").cast(history.schema["valid_to"].dataType).alias("_end")
    )
    end_times_df = (
        changes_df.filter(change_type.isin("update", "delete"))
        .groupBy("scd_id")
        .agg(min_valid_to)
    )
    open_df = _open_versions(history)
    updated_df = skew_aware_join(open_df, end_times_df, ["scd_id"], "left")
    updated_df = updated_df.withColumn("valid_to", F.col("_end")).drop("_end")

    inserts_df = changes_df.filter(change_type == "insert").select(
        *map(column, open_df.columns)
    )
    if schema_diff := compare_schemas(inserts_df.schema, open_df.schema):
        raise SchemaDriftError(
            f"the changes differ from {history.name} ({schema_diff})"
        )
    new_versions_df = skew_aware_join(
        inserts_df, history.read(), ["scd_id"], "left_anti"
    )
    _replace_open_versions(history, updated_df.unionByName(new_versions_df), None)
    refresh_rollups(history)


def _open_versions(history: Table) -> DataFrame:
    if CURRENT not in history.layout.folder_names:
        raise ConfigError(
            f"{history.name} is not a history table; build it with history_config()"
        )
    return history.read().filter(CURRENT).drop(CURRENT)


def _replace_open_versions(
    history: Table, versions_df: DataFrame, mark: Mark | None
) -> None:
    with history.load(mark) as load:
        load.add(versions_df)
        load.drop(p for p in history.partitions() if f"{CURRENT}=true" in p.split("/"))


def _deduplicate_by_key(df: DataFrame, keys: Names) -> DataFrame:
    """Return one ``_row`` struct per key. Map-side aggregation avoids skew from duplicates."""
    key_columns = [column(key) for key in keys]
    row_struct = F.struct(*map(column, df.columns))
    min_max_df = df.groupBy(*key_columns).agg(
        F.min(row_struct).alias("_row"), F.max(row_struct).alias("_last")
    )
    has_null_key = reduce(operator.or_, (key.isNull() for key in key_columns))
    key_json = F.to_json(F.struct(*key_columns))
    conflict_message = F.concat(
        F.lit("the snapshot source has differing rows for "), key_json
    )
    validated_row = (
        F.when(
            has_null_key,
            load_error_expr(
                F.lit(f"the snapshot source has a null in {', '.join(keys)}")
            ),
        )
        .when(F.col("_row") == F.col("_last"), F.col("_row"))
        .otherwise(load_error_expr(conflict_message))
    )
    return min_max_df.select(*key_columns, validated_row.alias("_row"))


def _explode_structs(df: DataFrame, *structs: Column) -> DataFrame:
    """Return one row per non-null struct, with its fields as columns."""
    exploded_df = df.select(F.explode(F.array(*structs)).alias("_version"))
    return exploded_df.filter("_version IS NOT NULL").select("_version.*")
