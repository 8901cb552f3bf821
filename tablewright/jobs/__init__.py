"""Warehouse jobs for a network of shop sites, built with the library.

A job is a function that takes a Spark session and the raw Parquet table directory and returns a
DataFrame. Jobs that write data use a fresh warehouse in the shared directory. The two main jobs,
``revenue_after_corrections`` and ``project_build``, can also update a persistent warehouse.

If a job's result can be expressed in SQL, a ``<JOB_NAME>_SQL`` constant holds the equivalent DuckDB
query over the raw tables. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
