"""The command line: list and run the shop warehouse's jobs, or build a project folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tablewright.errors import ConfigError
from tablewright.jobs import all_jobs
from tablewright.plans import Project, load_project
from tablewright.session import get_session
from tablewright.storage import owning_copies
from tablewright.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except ConfigError as error:
        parser.error(str(error))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of a cluster"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="the folder of the raw Parquet tables"
    )
    run.add_argument(
        "--output", help="a new folder for the result; by default some rows are shown"
    )
    run.add_argument(
        "--database", help="a lasting database, for the jobs that can resume in one"
    )
    run.set_defaults(command=_run_job)

    project = argparse.ArgumentParser(add_help=False)
    project.add_argument("project", help="the folder that holds project.toml")
    project.add_argument("--location", help="where the database keeps its files")
    project.add_argument("--var", action="append", default=[], metavar="NAME=VALUE")

    show = subparsers.add_parser(
        "show", parents=[project], help="preview a model of a project"
    )
    show.add_argument("model")
    show.add_argument(
        "--database", required=True, help="the database that holds its parents"
    )
    show.add_argument("--limit", type=int, default=5, help="rows to show")
    show.set_defaults(command=_show_model)

    build = subparsers.add_parser(
        "build", parents=[project], help="build a project folder"
    )
    target = build.add_mutually_exclusive_group(required=True)
    target.add_argument("--database", help="the database to build in")
    target.add_argument(
        "--dry-run", action="store_true", help="build without rows, elsewhere"
    )
    build.add_argument(
        "--select", nargs="+", default=(), help="nodes, as name, +name or name+"
    )
    build.add_argument(
        "--full-refresh", action="store_true", help="rebuild incremental models"
    )
    build.add_argument("--threads", type=int, default=4, help="nodes to build at once")
    build.set_defaults(command=_build_project)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> int:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    print("\n".join(f"{name:32}{summaries[name]}" for name in sorted(summaries)))
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = all_jobs()[arguments.job]
    if arguments.database and "warehouse" not in inspect.signature(job).parameters:
        raise ConfigError(f"{arguments.job} does not take a database")
    spark = get_session(arguments.cores)
    options = (
        {"warehouse": Warehouse(spark, arguments.database)}
        if arguments.database
        else {}
    )
    with owning_copies(spark):
        result_df = job(spark, arguments.data, **options)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=40)
    return 0


def _project(arguments: argparse.Namespace) -> Project:
    variables = {
        name: value
        for name, _, value in (pair.partition("=") for pair in arguments.var)
    }
    return load_project(arguments.project, variables)


def _show_model(arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(
        get_session(arguments.cores), arguments.database, arguments.location
    )
    preview_df = _project(arguments).preview(
        warehouse, arguments.model, arguments.limit
    )
    preview_df.show(arguments.limit, truncate=40)
    return 0


def _build_project(arguments: argparse.Namespace) -> int:
    project = _project(arguments)
    spark = get_session(arguments.cores)
    if arguments.dry_run:
        report = project.dry_run(spark, arguments.threads)
    else:
        report = project.build(
            Warehouse(spark, arguments.database, arguments.location),
            select=arguments.select,
            full_refresh=arguments.full_refresh,
            threads=arguments.threads,
        )
    for name, outcome in report.outcomes.items():
        failures = f" ({outcome.row_count} failing)" if outcome.row_count else ""
        print(f"{name:32}{outcome.status}{failures}")
    return 0 if report.succeeded else 1
