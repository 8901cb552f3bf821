"""Upsert jobs that replace existing rows when a new load contains their keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import (
    DeleteInsert,
    IncrementalTable,
    KeepNewest,
    TableConfig,
    Warehouse,
)
from tablewright.jobs.inputs import amount_total, read_input, row_count
from tablewright.operators.incremental import batches
from tablewright.operators.reconcile import diff_summary
from tablewright.operators.strategies import Strategy
from tablewright.session import run_concurrently

# Each load is a filter over immutable files, so staging does not need to materialize it.
UPSERT_VISITS = DeleteInsert("visit_id", staging="view")
BY_VISIT_DAY = TableConfig(partition_by="to_date(visited_at) AS visit_day")
BY_VISIT_WEEK = TableConfig(partition_by="trunc(visited_at, 'week') AS visit_week")

_VISIT_COLUMNS = ("record_id", "visit_id", "load_no", "visited_at", "status", "amount")

# Result of upserting every load by visit_id: each visit's latest load, plus all null-key rows.
LAST_LOAD_OF_EACH_VISIT_SQL = """
SELECT * FROM visits
QUALIFY visit_id IS NULL OR load_no = max(load_no) OVER (PARTITION BY visit_id)
"""


def load_incremental_table(
    source: DataFrame,
    name: str,
    strategy: Strategy,
    config: TableConfig | None = None,
    by: str = "load_no",
) -> IncrementalTable:
    """Create a table and load all of ``source``, committing one batch per value of ``by``."""
    warehouse = Warehouse.fresh(source.sparkSession)
    table = IncrementalTable(warehouse, name, strategy, config or TableConfig())
    table.load_all(source, by)
    return table


def revenue_after_corrections(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new visits and late-arriving corrections into the fact table, and report revenue.

    A correction reuses the original ``visit_id``, so each load replaces the matching visits. Most
    corrections are recent, so the table is partitioned by week and a load rewrites only the
    affected partitions. Revenue is grouped by visit month and status.

    If ``warehouse`` was used by earlier runs, only new loads are applied.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    fact = IncrementalTable(warehouse, "visit_fact", UPSERT_VISITS, BY_VISIT_WEEK)
    fact.load_all(read_input(spark, data_dir, "visits"), by="load_no")
    month = F.trunc("visited_at", "month").alias("visit_month")
    return (
        fact.read()
        .groupBy(month, "status")
        .agg(row_count(), F.sum("amount").alias("revenue"))
    )


REVENUE_AFTER_CORRECTIONS_SQL = f"""
SELECT date_trunc('month', visited_at)::DATE AS visit_month, status,
       count(*) AS row_count, sum(amount)::DECIMAL(22,2) AS revenue
FROM ({LAST_LOAD_OF_EACH_VISIT_SQL}) GROUP BY ALL
"""


def delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load of visits by ``visit_id``, keeping the rows of each visit's latest load."""
    visits = read_input(spark, data_dir, "visits")
    return (
        load_incremental_table(visits, "visit_fact", UPSERT_VISITS)
        .read()
        .select(*_VISIT_COLUMNS)
    )


DELETE_INSERT_SQL = (
    f"SELECT {', '.join(_VISIT_COLUMNS)} FROM ({LAST_LOAD_OF_EACH_VISIT_SQL})"
)


def delete_insert_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert member extracts by email address, ignoring case and leading or trailing spaces."""
    extracts = read_input(spark, data_dir, "member_extracts")
    strategy = DeleteInsert("lower(trim(email))", staging="view")
    contacts = load_incremental_table(extracts, "contacts", strategy, by="extracted_at")
    return contacts.read().select("member_id", "extracted_at", "email", "tier")


DELETE_INSERT_EXPRESSION_SQL = """
SELECT member_id, extracted_at, email, tier FROM member_extracts
QUALIFY email IS NULL
     OR extracted_at = max(extracted_at) OVER (PARTITION BY lower(trim(email, ' ')))
"""


def delete_insert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert towns on the composite key (state, county, city). Keys with a null never match."""
    towns = read_input(spark, data_dir, "town_visits")
    strategy = DeleteInsert(["state", "county", "city"], staging="view")
    return load_incremental_table(towns, "towns", strategy).read()


DELETE_INSERT_COMPOSITE_SQL = """
SELECT * FROM town_visits AS kept
WHERE NOT EXISTS (
    SELECT 1 FROM town_visits AS later
    WHERE later.load_no > kept.load_no
      AND later.state = kept.state AND later.county = kept.county AND later.city = kept.city)
"""


def delete_insert_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visits, replacing only open ones from February 2024 on. Settled rows are preserved."""
    visits = read_input(spark, data_dir, "visits")
    predicates = [
        "status = 'open'",
        "visited_at >= TIMESTAMP_NTZ '2024-02-01 00:00:00'",
    ]
    fact = load_incremental_table(
        visits, "visit_fact", DeleteInsert("visit_id", predicates, staging="view")
    )
    return fact.read().select(*_VISIT_COLUMNS)


DELETE_INSERT_PREDICATES_SQL = f"""
SELECT {", ".join(_VISIT_COLUMNS)} FROM visits
QUALIFY (visit_id IS NOT NULL AND load_no < max(load_no) OVER (PARTITION BY visit_id)
         AND status = 'open' AND visited_at >= TIMESTAMP '2024-02-01') IS NOT TRUE
"""


def delete_insert_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visits into daily partitions and return daily totals.

    A correction can move a visit to another day. Only partitions with deleted rows are rewritten.
    """
    visits = read_input(spark, data_dir, "visits")
    fact = load_incremental_table(visits, "visit_fact", UPSERT_VISITS, BY_VISIT_DAY)
    return fact.read().groupBy("visit_day").agg(row_count(), amount_total())


DELETE_INSERT_PARTITIONED_SQL = f"""
SELECT visited_at::DATE AS visit_day, count(*) AS row_count,
       sum(amount)::DECIMAL(22,2) AS amount_total
FROM ({LAST_LOAD_OF_EACH_VISIT_SQL}) GROUP BY ALL
"""


def incremental_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest version of each visit, even when versions arrive out of order."""
    columns = ("visit_id", "record_id", "load_no", "updated_at", "status", "amount")
    strategy = KeepNewest("visit_id", order_by=["updated_at", "record_id"])
    fact = load_incremental_table(
        read_input(spark, data_dir, "visits"), "visit_fact", strategy
    )
    return fact.read().select(*columns)


INCREMENTAL_LATEST_VERSION_SQL = """
SELECT visit_id, record_id, load_no, updated_at, status, amount
FROM visits WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visit_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
"""


def incremental_lookback_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a table loaded with a 72-hour lookback window against a fully loaded table.

    The lookback saves work by skipping visits that occurred long before their load started.
    """
    visits = read_input(spark, data_dir, "visits")
    columns = ("visit_id", "visited_at", "status", "amount")
    warehouse = Warehouse.fresh(spark)
    complete = IncrementalTable(warehouse, "complete", UPSERT_VISITS)
    lookback = IncrementalTable(warehouse, "lookback", UPSERT_VISITS)
    loads = list(batches(visits, "load_no"))

    def load_all(table: IncrementalTable) -> None:
        for batch_index, (watermark, batch) in enumerate(loads):
            if table is lookback and batch_index > 0:
                cutoff = batch.select(
                    F.min("loaded_at") - F.expr("INTERVAL 72 HOURS")
                ).scalar()
                batch = batch.filter(F.col("visited_at") >= cutoff)
            table.load(batch, watermark)

    run_concurrently(spark, load_all, [complete, lookback])
    return diff_summary(
        complete.read().select(*columns), lookback.read().select(*columns)
    )


INCREMENTAL_LOOKBACK_RECONCILE_SQL = f"""
WITH recent AS (
    SELECT * FROM visits
    QUALIFY load_no = min(load_no) OVER ()
         OR visited_at >= min(loaded_at) OVER (PARTITION BY load_no) - INTERVAL 72 HOUR),
a AS (SELECT visit_id, visited_at, status, amount FROM ({LAST_LOAD_OF_EACH_VISIT_SQL})),
b AS (
    SELECT visit_id, visited_at, status, amount FROM recent
    QUALIFY visit_id IS NULL OR load_no = max(load_no) OVER (PARTITION BY visit_id))
SELECT (SELECT count(*) FROM a) - (SELECT count(*) FROM b) AS row_count_difference,
       (SELECT count(*) FROM a ANTI JOIN b ON a IS NOT DISTINCT FROM b)
     + (SELECT count(*) FROM b ANTI JOIN a ON a IS NOT DISTINCT FROM b) AS num_mismatched
"""
