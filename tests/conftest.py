import os
from pathlib import Path

import pytest

from meterlake.plans.lake import Lake
from meterlake.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("meterlake tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), Path(small_dir))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), Path(small_dir), with_rows=False
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)
