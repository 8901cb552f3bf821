"""Jobs that load tables incrementally by appending batches or overwriting partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import (
    Constraint,
    IncrementalTable,
    InsertOverwrite,
    TableConfig,
    Warehouse,
    build_view,
)
from tablewright.errors import ConstraintError
from tablewright.jobs.inputs import (
    amount_total,
    input_relation,
    load_no_of,
    read_input,
    row_count,
)
from tablewright.jobs.upserts import load_incremental_table
from tablewright.operators.incremental import (
    batches,
    newer_than_stored,
    batch_days_predicate,
)
from tablewright.session import report_frame

BY_STATE = TableConfig(partition_by="state")


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model after each load: a full build first, then only rows above the high-water mark.

    Late-arriving rows with an older ``updated_at`` are missed, a known limitation of this pattern.
    """
    columns = ("record_id", "visit_id", "load_no", "updated_at", "status", "amount")
    visits = read_input(spark, data_dir, "visits")
    table = IncrementalTable(Warehouse.fresh(spark), "visit_log")
    for mark, _ in batches(visits, "load_no"):
        available_visits = visits.filter(F.col("load_no") <= load_no_of(mark))
        table.run(partial(newer_than_stored, available_visits, by="updated_at"))
    return table.read().select(*columns)


INCREMENTAL_RUN_SQL = """
WITH loads AS (SELECT load_no, max(updated_at) AS newest FROM visits GROUP BY ALL),
runs AS (
    SELECT load_no, row_number() OVER in_order = 1 AS is_first,
           first_value(newest) OVER in_order IS NOT NULL AS has_mark,
           max(newest) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM loads WINDOW in_order AS (ORDER BY load_no))
SELECT record_id, visit_id, load_no, updated_at, status, amount
FROM visits JOIN runs USING (load_no)
WHERE is_first OR (has_mark AND updated_at > mark)
"""


def incremental_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental model five times and report which runs were full builds.

    Run 1 finds no table and run 3 finds a view in its place. Run 5 forces a full refresh, which
    backfills the late-arriving rows missed by the high-water mark and adds a column.
    """
    visits = read_input(spark, data_dir, "visits")
    warehouse = Warehouse.fresh(spark)
    table = IncrementalTable(warehouse, "visit_updates")

    def run_model(
        source_df: DataFrame, full_refresh: bool = False
    ) -> tuple[bool, int, int]:
        model = partial(newer_than_stored, source_df, by="updated_at")
        was_incremental = table.run(model, full_refresh=full_refresh)
        target_df = table.read()
        return was_incremental, target_df.count(), len(target_df.columns)

    def get_visits_through(load_no: int) -> DataFrame:
        return visits.filter(F.col("load_no") <= load_no).select(
            "record_id", "updated_at"
        )

    runs = [run_model(get_visits_through(1)), run_model(get_visits_through(2))]
    view_sql = f"SELECT record_id, updated_at FROM {input_relation(data_dir, 'visits')}"
    build_view(warehouse, table.name, view_sql)
    runs += [run_model(get_visits_through(3)), run_model(get_visits_through(4))]
    runs += [
        run_model(visits.select("record_id", "updated_at", "amount"), full_refresh=True)
    ]
    return report_frame(
        spark,
        ((run_no, *metrics) for run_no, metrics in enumerate(runs, 1)),
        "run_no int, was_incremental boolean, row_count bigint, column_count int",
    )


INCREMENTAL_FULL_REFRESH_SQL = """
SELECT run_no::INT AS run_no, run_no IN (2, 4) AS was_incremental,
       (SELECT count(*) FROM visits
        WHERE run_no = 5 OR load_no < run_no OR (load_no = run_no AND (
            run_no IN (1, 3)
            OR updated_at > (SELECT max(updated_at) FROM visits WHERE load_no < run_no)))
       ) AS row_count,
       if(run_no = 5, 3, 2) AS column_count
FROM range(1, 6) AS runs(run_no)
"""


def insert_overwrite_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load town visits with dynamic partition overwrite, as each batch resends whole states."""
    towns = read_input(spark, data_dir, "town_visits")
    return load_incremental_table(towns, "towns", InsertOverwrite(), BY_STATE).read()


INSERT_OVERWRITE_DYNAMIC_SQL = """
SELECT * FROM town_visits QUALIFY load_no = max(load_no) OVER (PARTITION BY state)
"""


def insert_overwrite_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load town visits, clearing only the two configured state partitions before each batch."""
    towns = read_input(spark, data_dir, "town_visits")
    strategy = InsertOverwrite(partitions=["Norvesk", "Varn, Upper"])
    return load_incremental_table(towns, "towns", strategy, BY_STATE).read()


INSERT_OVERWRITE_STATIC_SQL = """
SELECT * FROM town_visits
QUALIFY (state IN ('Norvesk', 'Varn, Upper')) IS NOT TRUE OR load_no = max(load_no) OVER ()
"""


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a summary by day and site that accounts for late-arriving rows.

    Distinct member counts are not additive, so each load recomputes the affected day partitions
    from all rows received so far. Other partitions are unchanged.
    """
    visits = read_input(spark, data_dir, "visits").withColumn(
        "visit_day", F.to_date("visited_at")
    )
    config = TableConfig(partition_by="visit_day")
    summary = IncrementalTable(
        Warehouse.fresh(spark), "daily_summary", InsertOverwrite(), config
    )
    for mark, batch in batches(visits, "load_no"):
        is_affected_day = batch_days_predicate(batch, "visited_at")
        affected_visits = visits.filter(
            is_affected_day & (F.col("load_no") <= load_no_of(mark))
        )
        totals = affected_visits.groupBy("visit_day", "site_id").agg(
            row_count(),
            F.count_distinct("member_id").alias("member_count"),
            amount_total(),
        )
        summary.load(totals.withColumn("built_by_load", load_no_of(mark)), mark)
    return summary.read()


INCREMENTAL_DAILY_SUMMARY_SQL = """
SELECT visited_at::DATE AS visit_day, site_id, count(*) AS row_count,
       count(DISTINCT member_id) AS member_count, sum(amount)::DECIMAL(22,2) AS amount_total,
       max(max(load_no)) OVER (PARTITION BY visited_at::DATE) AS built_by_load
FROM visits GROUP BY visited_at::DATE, site_id
"""


def contract_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append visits to a table with a NOT NULL constraint and report which batches are accepted.

    A single null ``site_id`` rejects the entire batch. The unique constraint on ``record_id`` is
    recorded but not enforced.
    """
    visits = read_input(spark, data_dir, "visits")
    constraints = [Constraint("not_null", "site_id"), Constraint("unique", "record_id")]
    config = TableConfig(constraints=constraints)
    fact = IncrementalTable(Warehouse.fresh(spark), "visit_fact", config=config)
    fact.load(visits.limit(0))

    load_results = []
    for load_no, batch_rows in sorted(visits.groupBy("load_no").count().collect()):
        try:
            fact.load(visits.filter(F.col("load_no") == load_no))
            accepted = True
        except ConstraintError:
            accepted = False
        load_results.append((load_no, batch_rows, accepted, fact.read().count()))
    schema = "load_no int, batch_rows bigint, accepted boolean, table_rows bigint"
    return report_frame(spark, load_results, schema)


CONTRACT_CONSTRAINTS_SQL = """
WITH loads AS (
    SELECT load_no, count(*) AS batch_rows, count(site_id) = count(*) AS accepted
    FROM visits GROUP BY load_no)
SELECT *, (sum(if(accepted, batch_rows, 0)) OVER (ORDER BY load_no))::BIGINT AS table_rows
FROM loads
"""
