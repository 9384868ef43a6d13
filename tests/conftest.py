import os

import pytest

from podium.session import get_session, temporary_settings
from tests.datasets import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose unintended time zone conversions.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to small edge-case tables with ties, nulls and orphaned foreign keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small data spans several partitions, as large data would."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "the target")
