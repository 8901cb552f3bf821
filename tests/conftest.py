"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrame, SparkSession

from tablewright import Warehouse
from tablewright.session import report_frame
from tests.support import LARGE_DATA_SETTINGS, local_session, settings

hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the raw tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.fresh(spark, "test")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        return report_frame(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Force small inputs to use the query plans meant for large, skewed data."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def both_plans(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the query plans for small inputs, and again with those for large inputs."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large plans" else {}):
        yield
