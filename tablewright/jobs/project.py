"""Project definition and build job for the full shop warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tablewright import TableConfig, Warehouse
from tablewright.jobs.histories import changed_versions_sql
from tablewright.jobs.inputs import amount_total, input_relation, read_input, row_count
from tablewright.jobs.upserts import (
    BY_VISIT_WEEK,
    LAST_LOAD_OF_EACH_VISIT_SQL,
    UPSERT_VISITS,
)
from tablewright.plans import (
    DataTest,
    IncrementalModel,
    Project,
    Seed,
    SnapshotModel,
    TableModel,
    ViewModel,
)
from tablewright.sources import EXPORT_DIALECT, FileSource, export_csv
from tablewright.storage import shared_folder


def _site_mart(site_seed: DataFrame, visit_fact: DataFrame) -> DataFrame:
    totals = visit_fact.groupBy("site_id").agg(row_count(), amount_total())
    return site_seed.select("site_id", "site_name", "category").join(totals, "site_id")


def _member_mart(member_view: DataFrame, visit_fact: DataFrame) -> DataFrame:
    totals = visit_fact.groupBy("member_id").agg(row_count(), amount_total())
    return member_view.select("member_id", "email", "tier").join(totals, "member_id")


def shop_project(data_dir: str, sites_source: FileSource) -> Project:
    """Define the shop project from a folder of raw tables and a CSV source of sites."""
    nodes = [
        Seed("site_seed", sites_source, config=TableConfig(table_type="dimension")),
        ViewModel("member_view", "SELECT * FROM {{ members }}"),
        IncrementalModel(
            "visit_fact",
            "FROM {{ visits }}",
            UPSERT_VISITS,
            BY_VISIT_WEEK,
            batch_by="load_no",
        ),
        SnapshotModel(
            "tier_history",
            "SELECT member_id, tier, extracted_at FROM {{ member_extracts }}",
            unique_key="member_id",
            check_cols="tier",
            extracted_at="extracted_at",
        ),
        DataTest.relationships(
            "visit_fact",
            "site_id",
            "site_seed",
            "site_id",
            name="site_known",
            severity="warn",
        ),
        DataTest.not_null("member_view", "email", name="email_filled"),
        TableModel("site_mart", _site_mart),
        TableModel("member_mart", _member_mart),
    ]
    raw_tables = ("members", "visits", "member_extracts")
    return Project(
        nodes, inputs={name: input_relation(data_dir, name) for name in raw_tables}
    )


def project_build(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the seed, view, fact table, snapshot and marts in order, and report on each node.

    Unknown sites only cause a warning. A null member email fails its test, so the member mart,
    which feeds mailings, is skipped. Passing a ``warehouse`` from an earlier run resumes the build.
    """
    sites = read_input(spark, data_dir, "sites")
    folder = shared_folder(spark, "seeds")
    export_csv(sites, folder)
    sites_source = FileSource(
        folder, "csv", dict(sites.dtypes), "*.csv", dialect=EXPORT_DIALECT
    )
    project = shop_project(data_dir, sites_source)
    report = project.build(warehouse or Warehouse.fresh(spark), count_rows=True)
    return report.raise_errors().to_frame()


PROJECT_BUILD_SQL = f"""
WITH fact AS ({LAST_LOAD_OF_EACH_VISIT_SQL}),
emails AS (SELECT count(*) - count(email) AS missing FROM members)
SELECT 'site_seed' AS node, 'success' AS status, count(*) AS row_count FROM sites
UNION ALL SELECT 'member_view', 'success', count(*) FROM members
UNION ALL SELECT 'visit_fact', 'success', count(*) FROM fact
UNION ALL SELECT 'tier_history', 'success', count(*) FROM ({changed_versions_sql("tier")})
UNION ALL SELECT 'site_mart', 'success', count(*) FROM sites SEMI JOIN fact USING (site_id)
UNION ALL SELECT 'site_known', if(count(site_id) > 0, 'warn', 'pass'), count(site_id)
          FROM fact ANTI JOIN sites USING (site_id)
UNION ALL SELECT 'email_filled', if(missing > 0, 'fail', 'pass'), missing FROM emails
UNION ALL SELECT 'member_mart', if(missing > 0, 'skipped', 'success'),
                 if(missing > 0, NULL,
                    (SELECT count(*) FROM members SEMI JOIN fact USING (member_id)))
          FROM emails
"""
