"""Jobs that build models as tables and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import (
    Hooks,
    IncrementalTable,
    TableConfig,
    Warehouse,
    build_table,
    build_view,
    lookup,
)
from tablewright.jobs.inputs import (
    amount_total,
    split_first_load,
    input_relation,
    read_input,
    row_count,
)
from tablewright.operators import profile
from tablewright.operators.hooks import Run, Update, audit_row
from tablewright.operators.tables import read_with_file_numbers
from tablewright.plans import Ephemeral, Project, TableModel
from tablewright.session import report_frame, run_concurrently
from tablewright.warehouse import Table


def table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the member mart with each member's visit totals, then rebuild it in place.

    Visits are aggregated before the join to avoid skew from the shared guest account.
    """
    visit_totals = (
        read_input(spark, data_dir, "visits")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("visit_rows"),
            amount_total(),
            F.min("visited_at").alias("first_visit_at"),
            F.max("visited_at").alias("last_visit_at"),
        )
    )
    members = read_input(spark, data_dir, "members").select("member_id", "tier")
    mart = members.join(visit_totals, "member_id", "left").fillna({"visit_rows": 0})
    warehouse = Warehouse.fresh(spark)
    build_table(warehouse, "member_mart", mart)
    return build_table(warehouse, "member_mart", mart).read()


TABLE_BUILD_SQL = """
SELECT members.member_id, tier, count(record_id) AS visit_rows,
       sum(amount)::DECIMAL(22,2) AS amount_total,
       min(visited_at) AS first_visit_at, max(visited_at) AS last_visit_at
FROM members LEFT JOIN visits ON visits.member_id = members.member_id GROUP BY ALL
"""


def view_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and replace a view of site totals with a schema contract.

    The view reflects subsequent loads immediately.
    """
    initial_batch, incremental_batch = split_first_load(
        read_input(spark, data_dir, "visits")
    )
    warehouse = Warehouse.fresh(spark)
    fact = IncrementalTable(warehouse, "visit_fact")
    fact.load(initial_batch)
    contract = {
        "site_id": "bigint",
        "row_count": "bigint",
        "amount_total": "decimal(22,2)",
    }
    for status in ("open", "paid"):
        query = f"""
            SELECT site_id, count(*) AS row_count, sum(amount) AS amount_total
            FROM {warehouse.ref(fact.name)} WHERE status = '{status}' GROUP BY site_id"""
        build_view(warehouse, "site_totals", query, contract)
    fact.load(incremental_batch)
    return warehouse.read("site_totals")


VIEW_BUILD_SQL = """
SELECT site_id, count(*) AS row_count, sum(amount)::DECIMAL(22,2) AS amount_total
FROM visits WHERE status = 'paid' GROUP BY ALL
"""


def ephemeral_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of paid visits by device from two ephemeral (non-materialized) models."""
    by_device_sql = """
        SELECT record_id, site_id, amount, 'mobile' AS device FROM {{ base }} WHERE is_mobile
        UNION ALL
        SELECT record_id, site_id, amount, 'desktop' FROM {{ base_copy }} WHERE NOT is_mobile"""
    models = [
        Ephemeral("base", "SELECT * FROM {{ visits }} WHERE status = 'paid'"),
        Ephemeral("base_copy", "SELECT * FROM {{ base }}"),
        TableModel("paid_by_device", by_device_sql),
    ]
    warehouse = Warehouse.fresh(spark)
    Project(models, {"visits": input_relation(data_dir, "visits")}).build(
        warehouse
    ).raise_errors()
    return warehouse.read("paid_by_device")


EPHEMERAL_INLINE_SQL = """
SELECT record_id, site_id, amount, if(is_mobile, 'mobile', 'desktop') AS device
FROM visits WHERE status = 'paid' AND is_mobile IS NOT NULL
"""


def relation_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one relation as a view, a table and a view again, and inspect it after each build."""
    warehouse = Warehouse.fresh(spark)
    name = "selected_visits"

    def build_status_query(status: str) -> str:
        visits = input_relation(data_dir, "visits")
        return f"SELECT * FROM {visits} WHERE status = '{status}'"

    def collect_stats(phase: int) -> tuple:
        totals = warehouse.read(name).agg(row_count(), amount_total()).first()
        return phase, warehouse.kind(name), *totals

    build_view(warehouse, name, build_status_query("open"))
    phase_stats = [collect_stats(1)]
    build_table(warehouse, name, spark.sql(build_status_query("paid")))
    phase_stats.append(collect_stats(2))
    build_view(warehouse, name, build_status_query("refunded"))
    phase_stats.append(collect_stats(3))
    schema = (
        "phase int, relation_type string, row_count bigint, amount_total decimal(22,2)"
    )
    return report_frame(spark, phase_stats, schema)


RELATION_SWAP_SQL = """
SELECT phase, relation_type, count(record_id) AS row_count,
       sum(amount)::DECIMAL(22,2) AS amount_total
FROM (VALUES (1, 'VIEW', 'open'), (2, 'TABLE', 'paid'), (3, 'VIEW', 'refunded'))
     AS phases(phase, relation_type, status)
LEFT JOIN visits USING (status) GROUP BY ALL
"""


def table_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits partitioned by month and channel, and aggregate each partition."""
    config = TableConfig(
        partition_by=["trunc(visited_at, 'month') AS visit_month", "channel"]
    )
    visits = read_input(spark, data_dir, "visits")
    fact = build_table(Warehouse.fresh(spark), "visit_fact", visits, config)
    return (
        fact.read().groupBy("visit_month", "channel").agg(row_count(), amount_total())
    )


TABLE_PARTITIONED_SQL = """
SELECT date_trunc('month', visited_at)::DATE AS visit_month, channel, count(*) AS row_count,
       sum(amount)::DECIMAL(22,2) AS amount_total
FROM visits GROUP BY ALL
"""


def table_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits clustered by member and time, and return each row with its data file number."""
    config = TableConfig(primary_index=["member_id", "visited_at"])
    visits = read_input(spark, data_dir, "visits")
    fact = build_table(Warehouse.fresh(spark), "visit_fact", visits, config)
    visits_with_file_no = read_with_file_numbers(fact)
    return visits_with_file_no.select(
        "record_id", "member_id", "visited_at", "amount", "file_no"
    )


def table_fact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order star schema of facts and dimensions, and aggregate by nation and segment."""
    table_types = {
        "lineitem": "fact",
        "orders": "fact",
        "customer": "dimension",
        "nation": "dimension",
    }
    warehouse = Warehouse.fresh(spark)

    def write_table(name: str) -> Table:
        config = TableConfig(table_type=table_types[name])
        return build_table(warehouse, name, read_input(spark, data_dir, name), config)

    def sum_measures(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(m).alias(m) for m in ("line_count", "price_total"))
        )

    lineitem, orders, customer, nation = run_concurrently(
        spark, write_table, table_types
    )
    # Pre-aggregate to one row per join key to avoid skew from frequent orders or customers.
    lines = lineitem.read().selectExpr(
        "l_orderkey", "1 line_count", "l_extendedprice price_total"
    )
    order_totals = sum_measures(lines, "l_orderkey").join(
        orders.read(), F.col("l_orderkey") == F.col("o_orderkey"), "left"
    )
    customers = lookup(
        customer.read(), nation, {"c_nationkey": "n_nationkey"}, "n_name"
    )
    customer_totals = sum_measures(order_totals, "o_custkey").join(
        customers, F.col("o_custkey") == F.col("c_custkey"), "left"
    )
    return sum_measures(customer_totals, "n_name", "c_mktsegment")


TABLE_FACT_DIMENSION_SQL = """
SELECT n_name, c_mktsegment, count(*) AS line_count, sum(l_extendedprice) AS price_total
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
GROUP BY ALL
"""


def build_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a model that joins visits to sites, and describe the resulting empty table."""
    visits = read_input(spark, data_dir, "visits")
    sites = read_input(spark, data_dir, "sites")
    columns = ("record_id", "visited_at", "amount", "tags", "site_name")
    model = visits.join(sites, "site_id").select(*columns)
    table = build_table(Warehouse.fresh(spark), "site_visits", model, empty=True)
    return profile.describe_columns(table.read()).drop("null_count")


BUILD_EMPTY_SQL = """
SELECT *, 0::BIGINT AS row_count
FROM (VALUES ('record_id', 1, 'bigint'), ('visited_at', 2, 'timestamp_ntz'),
             ('amount', 3, 'decimal(12,2)'), ('tags', 4, 'array<string>'),
             ('site_name', 5, 'string')) AS described(column_name, column_index, column_type)
"""


def build_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contact table with audit hooks, and null the contact details of opted-out members."""
    redact_opted_out = Update(
        {"email": "NULL", "ip_address": "NULL"}, where="NOT newsletter"
    )
    hooks = Hooks(
        before=[audit_row("build_audit", "start")],
        after=[redact_opted_out, audit_row("build_audit", "end")],
    )
    members = read_input(spark, data_dir, "members")
    warehouse = Warehouse.fresh(spark)
    with hooks.around(Run(warehouse, this="contacts")):
        contacts = members.select("member_id", "email", "ip_address", "newsletter")
        build_table(warehouse, "contacts", contacts)
    return warehouse.read("contacts")


BUILD_HOOKS_SQL = """
SELECT member_id, if(newsletter IS FALSE, NULL, email) AS email,
       if(newsletter IS FALSE, NULL, ip_address) AS ip_address, newsletter
FROM members
"""


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table, a dimension table and a view, and return their column metadata."""
    warehouse = Warehouse.fresh(spark)
    dimension_config = TableConfig(table_type="dimension")
    build_table(warehouse, "visit_fact", read_input(spark, data_dir, "visits"))
    build_table(
        warehouse, "site_dim", read_input(spark, data_dir, "sites"), dimension_config
    )
    build_view(
        warehouse, "member_view", f"SELECT * FROM {input_relation(data_dir, 'members')}"
    )
    return profile.column_catalog(spark, schemas=warehouse.database.upper())
