import os
from pathlib import Path

import pytest

from placebook.session import create_session, local_settings
from tests.awkward_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="which folder of TEST_DATA_DIR to use"
    )
    parser.addoption(
        "--seed", default=0, type=int, help="which made-up awkward tables to use"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = local_settings(4) | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    session = create_session(settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the directory containing the stored test tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("tables", "sf0.01"))
    )


@pytest.fixture(scope="session")
def awkward_dir(request, spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, output_dir, request.config.getoption("seed", 0))
    return output_dir


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables_dir(request):
    """Parametrize a test over the stored tables and the generated edge-case tables."""
    return request.getfixturevalue(request.param)
