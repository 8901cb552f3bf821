"""Warehouse maintenance jobs: selective rebuilds, retention, compaction and reopening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import (
    Hooks,
    IncrementalTable,
    Rollup,
    Snapshot,
    TableConfig,
    Warehouse,
    build_view,
    lookup,
    query_rollup,
)
from tablewright.jobs.histories import changed_versions_sql
from tablewright.jobs.inputs import (
    amount_total,
    split_last_load,
    input_relation,
    read_input,
    row_count,
)
from tablewright.jobs.upserts import BY_VISIT_DAY, BY_VISIT_WEEK, UPSERT_VISITS
from tablewright.operators.hooks import Delete, Insert, Update
from tablewright.operators.incremental import batches, newer_than_stored
from tablewright.operators.tables import compact, data_files
from tablewright.plans import IncrementalModel, Project, TableModel, ViewModel
from tablewright.session import report_frame, run_concurrently
from tablewright.storage import materialize, shared_folder
from tablewright.streaming import drain, parquet_stream
from tablewright.warehouse.layout import PARTITION


def _sale_fact(sales: DataFrame, this: DataFrame | None) -> DataFrame:
    return (
        sales
        if this is None or this.isEmpty()
        else newer_than_stored(sales, this, "load_no")
    )


def _category_mart(sale_fact: DataFrame, site_dim: DataFrame) -> DataFrame:
    site_totals = sale_fact.groupBy("site_id").agg(F.sum("amount").alias("amount"))
    with_category = lookup(site_totals, site_dim, "site_id", "category")
    return with_category.groupBy("category").agg(F.sum("amount").alias("amount"))


def _sales_project(inputs: dict[str, str], statuses: str) -> Project:
    channel_sql = (
        "SELECT channel, sum(amount) AS amount FROM {{ source }} GROUP BY channel"
    )
    models = [
        TableModel("site_dim", "FROM {{ sites }}", TableConfig(table_type="dimension")),
        ViewModel("sales", "SELECT * FROM {{ source }} WHERE status IN " + statuses),
        IncrementalModel("sale_fact", _sale_fact),
        TableModel("category_mart", _category_mart),
        TableModel("channel_mart", channel_sql),
    ]
    return Project(models, inputs)


def project_rebuild_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales project, change one model, and rebuild only it and its downstream models.

    The second run ingests the last load of visits and counts refunds as sales. The fact table
    appends only that load. The channel mart is not downstream of the change and is not rebuilt.
    """
    warehouse = Warehouse.fresh(spark)
    source = IncrementalTable(warehouse, "raw_visits")
    earlier_visits, last_visits = split_last_load(
        read_input(spark, data_dir, "visits"), "load_no"
    )
    partitions_before, report = {}, []

    def collect_stats(name: str) -> tuple:
        table = warehouse.find_table(name)
        df = table.read_partitions() if table else warehouse.read(name)
        is_new = (
            ~F.col(PARTITION).isin(partitions_before.get(name, []))
            if table
            else F.lit(False)
        )
        total = amount_total() if "amount" in df.columns else F.lit(None)
        partitions_before[name] = table and table.partitions()
        return df.agg(row_count(), F.count_if(is_new), total).first()

    runs = [
        (earlier_visits, "('paid')", ()),
        (last_visits, "('paid', 'refunded')", "sales+"),
    ]
    for run_no, (batch, statuses, selector) in enumerate(runs, 1):
        source.load(batch)
        inputs = {
            "source": warehouse.ref(source.name),
            "sites": input_relation(data_dir, "sites"),
        }
        project = _sales_project(inputs, statuses)
        outcomes = project.build(warehouse, select=selector).raise_errors().outcomes
        stats = zip(
            project.nodes,
            run_concurrently(spark, collect_stats, project.nodes),
            strict=True,
        )
        report += [
            (run_no, name, name in outcomes, *metrics) for name, metrics in stats
        ]
    schema = (
        "run_no int, model string, built boolean, row_count bigint, rows_written bigint, "
        "amount_total decimal(22,2)"
    )
    return report_frame(spark, report, schema)


PROJECT_REBUILD_SELECTED_SQL = """
WITH runs(run_no) AS (VALUES (1), (2)),
arrived AS (SELECT *, if(load_no < max(load_no) OVER (), 1, 2) AS first_run FROM visits),
fact AS (FROM arrived WHERE status = 'paid' OR (first_run = 2 AND status = 'refunded'))
SELECT run_no, 'site_dim' AS model, run_no = 1 AS built, n AS row_count,
       if(built, n, 0) AS rows_written, NULL::DECIMAL(22,2) AS amount_total
FROM runs, (SELECT count(*) AS n FROM sites)
UNION ALL
SELECT run_no, 'sales', true, count(record_id), 0, sum(amount) FROM runs LEFT JOIN arrived
ON first_run <= run_no AND (status = 'paid' OR (run_no = 2 AND status = 'refunded')) GROUP BY run_no
UNION ALL
SELECT run_no, 'sale_fact', true, count(record_id), count(*) FILTER (first_run = run_no),
       sum(amount) FROM runs LEFT JOIN fact ON first_run <= run_no GROUP BY run_no
UNION ALL
SELECT run_no, 'category_mart', true, count(DISTINCT [category]) FILTER (record_id NOTNULL) AS n, n,
       sum(amount)
FROM runs LEFT JOIN fact ON first_run <= run_no LEFT JOIN sites USING (site_id) GROUP BY run_no
UNION ALL
SELECT run_no, 'channel_mart', run_no = 1, n, if(run_no = 1, n, 0), total
FROM runs, (SELECT count(DISTINCT [channel]) n, sum(amount) total FROM arrived WHERE first_run = 1)
"""


def _older_than_sql(days: int) -> str:
    """Return a SQL predicate for visits over ``days`` days before the latest ``arrivals`` load."""
    cutoff = f"to_timestamp_ntz(date_sub(to_date(max(loaded_at)), {days}))"
    return f"visited_at < (SELECT {cutoff} FROM {{{{ arrivals }}}})"


_RETENTION = Hooks(
    after=[
        # Skip rows that are already anonymised to avoid rewriting their weekly partitions.
        Update(
            {"member_id": "NULL", "url": "NULL"},
            where=f"{_older_than_sql(14)} AND (member_id IS NOT NULL OR url IS NOT NULL)",
        ),
        Insert(
            "SELECT * EXCEPT (visit_week), "
            "(SELECT max(load_no) FROM {{ arrivals }}) AS archived_by_load "
            "FROM {{ this }} WHERE " + _older_than_sql(28),
            table="visit_archive",
        ),
        Delete(where=_older_than_sql(28)),
    ]
)


def retention_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append visits one load at a time, enforcing a retention policy with post-hooks.

    ``member_id`` and ``url`` are set to null after 14 days, and the visit is archived after 28.
    """
    warehouse = Warehouse.fresh(spark)
    visit_log = IncrementalModel(
        "visit_log", "FROM {{ arrivals }}", config=BY_VISIT_WEEK, hooks=_RETENTION
    )
    for watermark, _ in batches(read_input(spark, data_dir, "visits"), "load_no"):
        load_filter = f"load_no = {watermark.position}" if watermark else "false"
        batch_sql = (
            f"(SELECT * FROM {input_relation(data_dir, 'visits')} WHERE {load_filter})"
        )
        Project([visit_log], {"arrivals": batch_sql}).build(warehouse).raise_errors()
    archived = warehouse.read("visit_archive")
    retained = warehouse.read(visit_log.name)
    return archived.unionByName(retained, allowMissingColumns=True).select(
        "record_id",
        "load_no",
        "visited_at",
        "member_id",
        "url",
        "amount",
        "archived_by_load",
    )


RETENTION_HOOKS_SQL = """
WITH runs AS (SELECT load_no AS run, max(loaded_at)::DATE AS run_day FROM visits GROUP BY ALL),
days AS (SELECT DISTINCT load_no, visited_at::DATE AS visit_day FROM visits),
fates AS (
    SELECT load_no, visit_day, bool_or(run_day - visit_day > 14) AS anonymous,
           min(run) FILTER (run_day - visit_day > 28) AS archived_by_load
    FROM days JOIN runs ON run >= load_no GROUP BY ALL)
SELECT record_id, visits.load_no, visited_at, if(anonymous, NULL, member_id) AS member_id,
       if(anonymous, NULL, url) AS url, amount, archived_by_load
FROM visits LEFT JOIN fates ON fates.load_no = visits.load_no AND visit_day = visited_at::DATE
"""


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append visits in daily batches, compact the small files, and report per-partition metrics.

    Each batch has late-arriving visits for many earlier partitions and adds a small file to each.
    """
    measures = {"rollup_rows": "count(*)", "rollup_total": "sum(amount)"}
    config = TableConfig(
        partition_by=BY_VISIT_DAY.partition_by,
        primary_index=["member_id", "visited_at"],
        rollups=[Rollup("totals", measures, ["visit_day", "site_id"])],
    )
    warehouse = Warehouse.fresh(spark)
    visits = read_input(spark, data_dir, "visits")
    visit_log = IncrementalTable(warehouse, "visit_log", config=config)
    for watermark, df in batches(
        visits.withColumn("load_day", F.to_date("loaded_at")), "load_day"
    ):
        visit_log.load(df.drop("load_day"), watermark)

    def count_files_by_day(alias: str) -> DataFrame:
        files = data_files(warehouse.table(visit_log.name))
        return files.groupBy("visit_day").agg(F.count("*").alias(alias))

    report = materialize(count_files_by_day("files_before"))
    compact(warehouse.table(visit_log.name))
    record_count = F.count_distinct("record_id").alias("record_count")
    for metrics in (
        count_files_by_day("files_after"),
        visit_log.read()
        .groupBy("visit_day")
        .agg(row_count(), record_count, amount_total()),
        query_rollup(warehouse, visit_log.name, "totals", by="visit_day"),
    ):
        metrics = metrics.withColumnRenamed("visit_day", "day")
        report = report.join(metrics, F.expr("visit_day <=> day")).drop("day")
    return report


def _load_incrementally(
    warehouse: Warehouse, visits: DataFrame, extracts: DataFrame, stream_dir: str
) -> None:
    """Load only unprocessed source data into the fact, log and history tables."""
    spark = warehouse.spark
    fact = IncrementalTable(warehouse, "visit_fact", UPSERT_VISITS, BY_VISIT_WEEK)
    visit_log = IncrementalTable(warehouse, "visit_log")
    history = Snapshot(warehouse, "tier_history", "member_id", check_cols="tier")
    visit_stream = parquet_stream(spark, f"{stream_dir}/landing", visits.schema)
    loads = [
        lambda: fact.load_all(visits, "load_no"),
        lambda: drain(visit_stream, visit_log.load, f"{stream_dir}/checkpoint"),
        lambda: history.observe_new(extracts, "extracted_at"),
    ]
    run_concurrently(spark, lambda load: load(), loads)


def warehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from all but the last load, reopen it by location, and load the rest.

    Before reopening, all relations are detached from the catalog to simulate a process restart.
    The report lists each relation and its row count after each of the three phases.
    """
    visits = read_input(spark, data_dir, "visits")
    extracts = read_input(spark, data_dir, "member_extracts")
    extracts = extracts.select("member_id", "tier", "extracted_at")
    earlier_visits, last_visits = split_last_load(visits, "load_no")
    stream_dir = shared_folder(spark, "stream")

    def describe_relations(phase: int, wh: Warehouse) -> list[tuple]:
        def describe_relation(name: str) -> tuple:
            return (
                phase,
                name,
                wh.kind(name),
                wh.description(name),
                wh.read(name).count(),
            )

        return run_concurrently(spark, describe_relation, wh.relations())

    original = Warehouse.fresh(spark)
    earlier_visits.write.parquet(f"{stream_dir}/landing")
    _load_incrementally(
        original,
        earlier_visits,
        split_last_load(extracts, "extracted_at")[0],
        stream_dir,
    )
    paid_sql = f"SELECT * FROM {original.ref('visit_fact')} WHERE status = 'paid'"
    build_view(original, "paid_view", paid_sql, description="Paid visits")
    report = describe_relations(1, original)
    original.detach()

    reopened = Warehouse.at(spark, original.location)
    report += describe_relations(2, reopened)
    last_visits.write.parquet(f"{stream_dir}/landing", mode="append")
    _load_incrementally(reopened, visits, extracts, stream_dir)
    report += describe_relations(3, reopened)
    schema = "phase int, relation string, relation_type string, description string, row_count long"
    return report_frame(spark, report, schema)


WAREHOUSE_REOPEN_SQL = f"""
WITH phases(phase) AS (VALUES (1), (2), (3)),
arrived AS (FROM phases JOIN visits ON phase = 3 OR load_no < (SELECT max(load_no) FROM visits)),
fact AS (
    FROM arrived
    QUALIFY visit_id IS NULL OR load_no = max(load_no) OVER (PARTITION BY phase, visit_id)),
stored AS (
    SELECT phase, 'visit_log' AS relation FROM arrived
    UNION ALL SELECT phase, 'visit_fact' FROM fact
    UNION ALL SELECT phase, 'paid_view' FROM fact WHERE status = 'paid'
    UNION ALL SELECT phase, 'tier_history' FROM phases JOIN ({changed_versions_sql("tier")})
              ON phase = 3 OR valid_from < (SELECT max(extracted_at) FROM member_extracts))
SELECT phase, relation, if(relation = 'paid_view', 'VIEW', 'TABLE') AS relation_type,
       if(relation = 'paid_view', 'Paid visits', NULL) AS description,
       count(stored.phase) AS row_count
FROM (SELECT phase, unnest(['visit_log', 'visit_fact', 'paid_view', 'tier_history']) AS relation
      FROM phases)
LEFT JOIN stored USING (phase, relation) GROUP BY ALL
"""
