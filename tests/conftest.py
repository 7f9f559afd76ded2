"""Fixtures for the shared Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kinscope.operators import components
from kinscope.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_sample_tables() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(
    tmp_path_factory: pytest.TempPathFactory, spark: SparkSession
) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
