"""Fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_catalogue import write_edge_case_catalogue
from tests.support import LARGE_SCALE_CONF, create_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small catalogue covering every edge case its schemas allow."""
    return write_edge_case_catalogue(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the broadcast (small input) and shuffle (large input) plans."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "shuffled" else {}):
        yield
