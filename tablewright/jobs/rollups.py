"""Jobs that store rollups alongside a table and query them without scanning the base table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import (
    Append,
    IncrementalTable,
    InsertOverwrite,
    Rollup,
    TableConfig,
    Warehouse,
    build_table,
    query_rollup,
)
from tablewright.jobs.increments import BY_STATE, INSERT_OVERWRITE_DYNAMIC_SQL
from tablewright.jobs.inputs import load_no_of, read_input
from tablewright.jobs.upserts import UPSERT_VISITS, load_incremental_table
from tablewright.operators.incremental import batches
from tablewright.operators.relational import union_tables
from tablewright.operators.strategies import Strategy
from tablewright.storage import materialize

_VISIT_MEASURES = {
    "row_count": "count(*)",
    "amount_count": "count(amount)",
    "amount_total": "sum(amount)",
    "amount_min": "min(amount)",
    "amount_max": "max(amount)",
    "amount_avg": "avg(amount)",
    "member_count": "count(DISTINCT member_id)",
    "member_estimate": "approx_count_distinct(member_id)",
    "first_visit_at": "min(visited_at)",
    "last_visit_at": "max(visited_at)",
}


def _totals_rollup_config(group_keys: list[str], *measures: str) -> TableConfig:
    """Build a visits table config with a single rollup named ``totals``."""
    aggregates = {name: _VISIT_MEASURES[name] for name in measures}
    return TableConfig(rollups=[Rollup("totals", aggregates, group_keys)])


def _totals_after_each_load(
    visits: DataFrame, strategy: Strategy, config: TableConfig
) -> DataFrame:
    fact = IncrementalTable(
        Warehouse.fresh(visits.sparkSession), "visit_fact", strategy, config
    )
    results = []
    for mark, batch in batches(visits, "load_no"):
        fact.load(batch, mark)
        totals = query_rollup(fact.warehouse, fact.name, "totals")
        results.append(
            materialize(totals.select(load_no_of(mark).alias("after_load"), "*"))
        )
    return union_tables(results)


def rollup_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a visit rollup by site and status, then query it at that grain and by site only."""
    measures = ("row_count", "amount_total", "amount_min", "amount_max", "amount_avg")
    warehouse = Warehouse.fresh(spark)
    visits = read_input(spark, data_dir, "visits")
    build_table(
        warehouse,
        "visit_fact",
        visits,
        _totals_rollup_config(["site_id", "status"], *measures),
    )
    by_site_status = query_rollup(warehouse, "visit_fact", "totals")
    by_site = query_rollup(warehouse, "visit_fact", "totals", by="site_id")
    return by_site_status.select(F.lit("site_status").alias("grain"), "*").unionByName(
        by_site.withColumn("grain", F.lit("site")), allowMissingColumns=True
    )


ROLLUP_KEYED_SQL = """
SELECT if(grouping(status) = 1, 'site', 'site_status') AS grain, site_id, status,
       count(*) AS row_count, sum(amount)::DECIMAL(22,2) AS amount_total,
       min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_avg
FROM visits GROUP BY GROUPING SETS ((site_id, status), (site_id))
"""


def rollup_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and query a global visit rollup that includes an exact distinct member count."""
    count_measures = ("row_count", "amount_count", "member_count")
    other_measures = ("amount_total", "amount_avg", "first_visit_at", "last_visit_at")
    config = _totals_rollup_config([], *count_measures, *other_measures)
    warehouse = Warehouse.fresh(spark)
    build_table(warehouse, "visit_fact", read_input(spark, data_dir, "visits"), config)
    return query_rollup(warehouse, "visit_fact", "totals")


ROLLUP_GLOBAL_SQL = """
SELECT count(*) AS row_count, count(amount) AS amount_count,
       count(DISTINCT member_id) AS member_count, sum(amount)::DECIMAL(22,2) AS amount_total,
       avg(amount) AS amount_avg, min(visited_at) AS first_visit_at,
       max(visited_at) AS last_visit_at
FROM visits
"""


def rollup_maintain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site totals after each append. Each rollup update reads only the new batch."""
    config = _totals_rollup_config(
        ["site_id"], "row_count", "amount_total", "amount_max", "amount_avg"
    )
    return _totals_after_each_load(
        read_input(spark, data_dir, "visits"), Append(), config
    )


_VISITS_SO_FAR_SQL = """
SELECT * FROM (SELECT DISTINCT load_no AS after_load FROM visits)
JOIN visits ON load_no <= after_load
"""

ROLLUP_MAINTAIN_APPEND_SQL = f"""
SELECT after_load, site_id, count(*) AS row_count, sum(amount)::DECIMAL(22,2) AS amount_total,
       max(amount) AS amount_max, avg(amount) AS amount_avg
FROM ({_VISITS_SO_FAR_SQL}) GROUP BY ALL
"""


def rollup_maintain_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site totals after each upsert, which may remove a min, max or distinct member."""
    measures = ("row_count", "member_count", "amount_total", "amount_min", "amount_max")
    visits = read_input(spark, data_dir, "visits")
    config = _totals_rollup_config(["site_id"], *measures)
    return _totals_after_each_load(visits, UPSERT_VISITS, config)


ROLLUP_MAINTAIN_DELETE_INSERT_SQL = f"""
WITH kept AS (
    SELECT * FROM ({_VISITS_SO_FAR_SQL})
    QUALIFY visit_id IS NULL OR load_no = max(load_no) OVER (PARTITION BY after_load, visit_id))
SELECT after_load, site_id, count(*) AS row_count, count(DISTINCT member_id) AS member_count,
       sum(amount)::DECIMAL(22,2) AS amount_total, min(amount) AS amount_min,
       max(amount) AS amount_max
FROM kept GROUP BY ALL
"""


def rollup_maintain_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain county totals as state partitions are overwritten. Counties can span partitions."""
    aggregates = {
        "row_count": "count(*)",
        "visit_total": "sum(visit_count)",
        "latest_visit": "max(last_visit_date)",
    }
    config = replace(BY_STATE, rollups=[Rollup("by_county", aggregates, "county")])
    town_visits = read_input(spark, data_dir, "town_visits")
    towns = load_incremental_table(town_visits, "towns", InsertOverwrite(), config)
    return query_rollup(towns.warehouse, towns.name, "by_county")


ROLLUP_MAINTAIN_OVERWRITE_SQL = f"""
SELECT county, count(*) AS row_count, sum(visit_count)::BIGINT AS visit_total,
       max(last_visit_date) AS latest_visit
FROM ({INSERT_OVERWRITE_DYNAMIC_SQL}) GROUP BY ALL
"""


def rollup_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct member count from daily sketches of bounded size."""
    group_keys = ["site_id", "to_date(visited_at) AS visit_day"]
    config = _totals_rollup_config(group_keys, "row_count", "member_estimate")
    fact = load_incremental_table(
        read_input(spark, data_dir, "visits"), "visit_fact", Append(), config
    )
    return query_rollup(fact.warehouse, fact.name, "totals", by="site_id")
